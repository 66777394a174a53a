"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from crawlmap.llm.lexical_search import GROUPS, Query, Vectors, ball_tree, search_documents, search_tree

UPPER = {k: k + 32 for k in range(0x41, 0x5B)}


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


def all_scores(docs, items, top):
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    documents, words = sum(1 for _, c in counted if c), sum(c.total() for _, c in counted)
    holders = Counter(term for _, c in counted for term in c)
    asked = defaultdict(set)
    for item_id, text in items:
        asked[item_id] |= set(terms(text))
    ranked = {}
    for item_id, wanted in asked.items():
        rows = []
        for doc_id, c in counted:
            m = 50 + 50 * c.total() * documents // words
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                        for t in wanted if c[t])
            if score:
                rows.append((-score, doc_id is None, doc_id))
        ranked[item_id] = [(doc_id, -score) for score, _, doc_id in sorted(rows, key=lambda r: (r[0], r[1], r[2] or 0))[:top]]
    return {item_id: rows for item_id, rows in ranked.items() if rows}


@pytest.mark.parametrize("block_terms", [32_768, 20])
def test_ranks_match_all_scores(spark, block_terms):
    rng = random.Random(13)
    words = [f"{a}{b}" for a in ("Tree", "sun", "élan", "ÉLAN", "x2", "Fluß") for b in range(25)]
    docs = [(k, ", ".join(rng.choice(words) for _ in range(rng.randint(1, 60)))) for k in range(600)]
    docs += [(1000 + k, docs[5][1]) for k in range(80)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "?!"), (None, docs[5][1]), (7, docs[7][1]), (2003, " ".join(words * 200))]
    items = [(k, " ".join(rng.choice(words) for _ in range(12))) for k in range(12)]
    items += [(20, docs[5][1]), (21, None), (22, "unknown"), (3, "and sun1 more"), (None, "TREE1")]
    found = defaultdict(list)
    result = search_documents(spark.createDataFrame(docs, "doc_id bigint, text string"),
                              spark.createDataFrame(items, "item_id bigint, text string"), 50, block_terms)
    for row in sorted(result.collect(), key=lambda r: r.rank):
        found[row.item_id].append((row.doc_id, row.score))
        assert row.rank == len(found[row.item_id])
    assert found == all_scores(docs, items, 50)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert search_documents(docs, items.limit(0)).count() == 0
    assert search_documents(docs.limit(0), items).count() == 0


def test_bounds_hold_for_every_document_below_a_node():
    rng = np.random.default_rng(5)
    width, sizes = 40, rng.integers(1, 12, 700)
    rows = [np.sort(rng.choice(width, size, replace=False)) for size in sizes]
    docs = Vectors(np.arange(700), np.concatenate([[0], np.cumsum(sizes)]), np.concatenate(rows), rng.integers(1, 10**10, sizes.sum()))
    nodes = ball_tree(docs, width)
    below = {}
    for k, node in enumerate(nodes):
        below[k] = [k] if node.docs else below[node.children[0]] + below[node.children[1]]
        for leaf in below[k]:
            part = nodes[leaf].docs
            for row in range(len(part.ids)):
                dense = np.zeros(width)
                entries = slice(part.starts[row], part.starts[row + 1])
                dense[part.terms[entries]] = part.values[entries]
                apart = np.bincount(np.arange(width) % GROUPS, (dense - node.centroid) ** 2, minlength=GROUPS)
                assert (np.sqrt(apart) <= node.radii).all()
    assert sorted(i for leaf in below[len(nodes) - 1] for i in nodes[leaf].docs.ids) == list(range(700))
    query = Query(1, rows[0], 0, [])
    search_tree(nodes, np.stack([n.centroid for n in nodes], axis=1), np.stack([n.radii for n in nodes], axis=1), query, np.zeros(width, np.int64), 5)
    has = np.isin(np.arange(width), rows[0]).astype(np.int64)
    assert sorted(score for score, _ in query.best) == sorted(docs.times(has))[-5:]
