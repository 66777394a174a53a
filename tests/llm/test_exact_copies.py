"""Groups of equal texts against a dictionary of normalised texts."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlmap.llm.exact_copies import exact_copies


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: one copied very often, long ones that differ in one word, blanks, nulls, repeated and missing ids."""
    rng = random.Random(11)
    words = [f"w{k}" for k in range(300)]
    long = [rng.choice(words) for _ in range(9000)]
    changed = list(long)
    changed[4500] = "other"
    rows = [(i, "the  same\ttext " if i % 2 else "the same\n\n text ") for i in range(100, 160)]
    rows += [(k, " ".join(rng.choice(words) for _ in range(rng.randint(1, 700)))) for k in range(40)]
    rows += [(40, " ".join(long)), (41, "\n".join(long)), (42, " ".join(changed)), (43, "é" * 3000), (44, "é" * 3000), (45, "e" * 3000),
             (46, None), (47, ""), (48, " "), (49, "\t \n"), (50, "The same text "), (None, "the same text "), (None, "alone"), (60, "alone"),
             (61, "no id"), (61, "no id"), (61, "another text with this id"), (None, "never an id"), (None, "never an id")]
    return spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("kept", F.lit("clash")).withColumn("row", F.lit(1))


@pytest.mark.parametrize("hash_bits", [64, 3])
def test_groups_match_equal_normalised_texts(docs, hash_bits):
    groups = defaultdict(list)
    for row in docs.collect():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", row.text or "")].append(row.doc_id)
    expected = {hashlib.sha256(text.encode()).hexdigest(): ids for text, ids in groups.items()}
    found = defaultdict(list)
    for row in exact_copies(docs, hash_bits).collect():
        found[row.text_sha256].append(row)
    assert found.keys() == expected.keys()
    for digest, rows in found.items():
        ids = expected[digest]
        first = min((i for i in ids if i is not None), default=None)
        assert sorted(r.doc_id or -1 for r in rows) == sorted(i or -1 for i in ids)
        assert {(r.keep_id, r.group_size) for r in rows} == {(first, len(ids))}
        assert [r.doc_id for r in rows if r.kept] == [first]


def test_no_documents(spark):
    assert exact_copies(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


def test_chunks_do_not_depend_on_neighbouring_texts():
    from crawlmap.llm.exact_copies import LONGEST, chunk_ends
    from crawlmap.llm.text_arrays import prefix_sums
    rng = np.random.default_rng(3)
    text, before = rng.integers(97, 123, 60_000, dtype=np.uint8), rng.integers(97, 123, 1001, dtype=np.uint8)
    alone, _ = chunk_ends(prefix_sums(text), np.array([0, len(text)]))
    data = np.concatenate([before, text])
    together, counts = chunk_ends(prefix_sums(data), np.array([0, len(before), len(data)]))
    assert [end - len(before) for end in together[counts[0]:]] == alone
    assert max(np.diff([0, *alone])) <= LONGEST and len(alone) > 10
