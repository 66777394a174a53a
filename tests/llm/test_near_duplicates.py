"""Large groups of near copies against comparing all pairs of texts."""

import random

import pytest

from crawlmap.llm import near_duplicates


def components(rows, percent):
    """The smallest doc_id that each text reaches over links, by comparing all pairs."""
    sets = {}
    for doc_id, text in rows:
        words = text.split()
        sets[doc_id] = {tuple(words[k:k + 5]) for k in range(len(words) - 4)}
    parent = {doc_id: doc_id for doc_id in sets}

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            shared = len(sets[a] & sets[b])
            if 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return {doc_id: root(doc_id) for doc_id in sets}


@pytest.mark.parametrize("edits,percent", [((3, 1), 85), ((5, 2), 80), ((2, 4), 85), ((9, 1), 90)])
def test_members_nearer_to_each_other_than_to_their_centre(spark, edits, percent):
    """Made-up copies of one text in families: so many words changed in a whole family, so many more in each copy."""
    rng = random.Random(sum(edits) * percent)
    original = [f"w{rng.randrange(400)}" for _ in range(150)]
    rows = [(0, " ".join(original))]
    for family in range(20):
        head = list(original)
        for _ in range(edits[0]):
            head[rng.randrange(150)] = f"f{family}x{rng.randrange(9)}"
        for _ in range(rng.randint(1, 20)):
            copy = list(head)
            for _ in range(rng.randint(0, edits[1])):
                copy[rng.randrange(150)] = f"c{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(copy)))
    rng.shuffle(rows)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), percent).collect()
    wanted = components(rows, percent)
    assert {row.doc_id: row.component_id for row in found} == wanted
    assert 1 < len(set(wanted.values())) < len(rows)
