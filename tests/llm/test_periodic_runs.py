"""Runs of repeated words against a search that tries every period at every word."""

import random

import numpy as np
from pyspark.sql import functions as F

from crawlmap.llm.periodic_runs import Texts, find_runs, periodic_runs


def every_run(words):
    """All (start, length, period) with at least four periods and six words, by trying all periods."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            length = stop + period - start
            if stop > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = stop + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def test_random_texts_match_all_periods():
    rng = random.Random(7)
    for _ in range(400):
        texts = []
        for _ in range(rng.randint(1, 4)):
            words = [rng.randrange(rng.choice([1, 2, 3, 30])) for _ in range(rng.randint(0, 40))]
            unit, at = [rng.randrange(3) for _ in range(rng.randint(1, 7))], rng.randint(0, len(words))
            words[at:at] = (unit * 9)[:rng.randint(1, 9 * len(unit))]
            texts.append(words)
        sizes = np.array([len(words) for words in texts])
        found = find_runs(Texts.of(np.array(sum(texts, []), np.int64), sizes)).tolist()
        begins = np.cumsum(sizes) - sizes
        assert found == [[start + begin, length, period] for words, begin in zip(texts, begins.tolist())
                         for start, length, period in every_run(words)]


def test_long_runs_stay_fast():
    for words, run in (([0] * 300_000, [0, 300_000, 1]), ([k % 999 for k in range(300_000)], [0, 300_000, 999])):
        assert find_runs(Texts.of(np.array(words, np.int64), np.array([len(words)]))).tolist() == [run]


def test_documents(spark):
    rng = random.Random(8)
    texts = {1: "home news about " * 5 + "end", 2: None, 3: "", 4: " \t\n", 5: "a a a a a", 6: "\x0b a  a\ta a\na a b a a a a a a ",
             7: " ".join(str(rng.randrange(9)) for _ in range(3000)) + " é ü" * 50, None: "x y " * 4}
    rows = [*texts.items(), (1, texts[1])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("runs", F.lit("clash"))
    found = periodic_runs(docs).collect()
    assert len(found) == len(rows)
    for row in found:
        words = (texts[row.doc_id] or "").split()
        runs = every_run(words)
        again = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row.n_words == len(words)
        assert [tuple(run) for run in row.runs] == runs
        assert row.collapsed == " ".join(word for k, word in enumerate(words) if k not in again)
    assert periodic_runs(docs.limit(0)).count() == 0
