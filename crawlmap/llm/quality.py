"""Text quality scores from random-indexing word vectors and a small neural network.

1. *Random indexing.*  Every word owns a sparse random index vector (four signed ones).  A
   word's context vector is the sum of the index vectors of its neighbours over the whole
   corpus.  Words are runs of letters, digits or other signs, case kept, hashed to a fixed
   number of rows, so the table of vectors has the same size for any corpus and is broadcast
   safely.  Sums are whole numbers: reruns give the same vectors.
2. *Pooling.*  A document is the mean and the spread of its words' vectors, how alike neighbouring
   words are, and its length.
3. *Network.*  Two dense layers in numpy, trained on labelled documents (at most
   ``MAX_TRAINING_ROWS``, chosen by a hash of their id).  A tenth of them is set aside to fit
   the temperature that calibrates the probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlmap.llm.storage import read_corpus
from crawlmap.llm.text_arrays import BYTE_CLASS, mix, runs, text_slices
from crawlmap.session import ship_library

WORD_ROWS, WIDTH, ONES, NEIGHBOURS = 1 << 14, 32, 4, 2
FEATURES = 2 * WIDTH + 3
MAX_TRAINING_ROWS = 20_000
HIDDEN, EPOCHS, BATCH = 48, 60, 256
#: Documents scoring lower are rejected.
KEEP_FROM = 0.7


def _word_rows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes, docs = runs(data, offsets, BYTE_CLASS)
    return (hashes & np.uint64(WORD_ROWS - 1)).astype(np.int64), docs


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Column and sign of each of the ones in every row's random index vector."""
    bits = mix(np.arange(WORD_ROWS * ONES, dtype=np.uint64) + np.uint64(977)).reshape(WORD_ROWS, ONES)
    return (bits % np.uint64(WIDTH)).astype(np.int64), np.where(bits >> np.uint64(63), 1.0, -1.0)


def _context_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums, (columns, signs) = np.zeros(WORD_ROWS * WIDTH), _index_vectors()
    seen = False
    for batch in batches:
        for _, data, offsets in text_slices(batch.column(0)):
            words, docs = _word_rows(data, offsets)
            for step in range(1, NEIGHBOURS + 1):
                together = docs[step:] == docs[:-step]
                left, right = words[:-step][together], words[step:][together]
                for word, other in ((left, right), (right, left)):
                    for k in range(ONES):
                        sums += np.bincount(word * WIDTH + columns[other, k], signs[other, k], WORD_ROWS * WIDTH)
            seen = seen or len(words) > 0
    if seen:
        table = sums.astype(np.int64).reshape(WORD_ROWS, WIDTH)
        used = np.flatnonzero(table.any(axis=1))
        arrays = [pa.array(table[used, k]) for k in range(WIDTH)]
        yield pa.RecordBatch.from_arrays([pa.array(used), *arrays], ["word", *(f"v{k}" for k in range(WIDTH))])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Context vectors (WORD_ROWS x WIDTH, unit length) gathered from every text of docs(text)."""
    ship_library()
    names = [f"v{k}" for k in range(WIDTH)]
    parts = docs.select("text").mapInArrow(_context_batches, "word bigint, " + ", ".join(f"{n} bigint" for n in names))
    table = np.zeros((WORD_ROWS, WIDTH), np.float32)
    for row in parts.groupBy("word").agg(*(F.sum(n).alias(n) for n in names)).collect():  # WORD_ROWS rows at most
        table[row[0]] = row[1:]
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1)


def _pooled(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    out = np.zeros((len(column), FEATURES), np.float32)
    for first, data, offsets in text_slices(column):
        words, docs = _word_rows(data, offsets)
        if not len(words):
            continue
        present, starts = np.unique(docs, return_index=True)
        counts = np.diff(np.append(starts, len(docs)))[:, None]
        taken = vectors[words]
        mean = np.add.reduceat(taken, starts) / counts
        spread = np.sqrt(np.maximum(np.add.reduceat(taken * taken, starts) / counts - mean * mean, 0))
        alike = np.append((taken[1:] * taken[:-1]).sum(axis=1) * (docs[1:] == docs[:-1]), 0)
        size = np.diff(offsets)[present][:, None]
        out[first + present] = np.hstack([mean, spread, np.add.reduceat(alike, starts)[:, None] / counts,
                                          np.log1p(counts) / 10, counts / size])
    return out


@dataclass
class QualityModel:
    """Word vectors, network weights and temperature; small enough to ship with each task."""

    vectors: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return np.maximum((pooled - self.center) / self.scale @ w1 + b1, 0) @ w2 + b2

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        return 1 / (1 + np.exp(-self.logits(_pooled(texts, self.vectors)).astype(np.float64) / self.temperature))


def _train(x: np.ndarray, y: np.ndarray, vectors: np.ndarray) -> QualityModel:
    random = np.random.default_rng(7)
    model = QualityModel(vectors, x.mean(axis=0) if len(x) else np.zeros(x.shape[1]), x.std(axis=0) + 1e-3 if len(x) else 1.0, [
        random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN),
        random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(())])
    if not len(x):
        return model
    order = random.permutation(len(x))
    aside, fit = order[:len(x) // 10], order[len(x) // 10:]
    inputs = (x - model.center) / model.scale
    moments, step = [[np.zeros_like(w), np.zeros_like(w)] for w in model.layers], 0
    for _ in range(EPOCHS):
        for rows in np.array_split(random.permutation(fit), max(1, len(fit) // BATCH)):
            w1, b1, w2, b2 = model.layers
            hidden = np.maximum(inputs[rows] @ w1 + b1, 0)
            error = (1 / (1 + np.exp(-(hidden @ w2 + b2))) - y[rows]) / len(rows)
            back = np.outer(error, w2) * (hidden > 0)
            slopes = [inputs[rows].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum()]
            step += 1
            for weights, slope, (first, second) in zip(range(4), slopes, moments):
                first += 0.1 * (slope - first)
                second += 0.001 * (slope * slope - second)
                model.layers[weights] = model.layers[weights] - 0.002 * (first / (1 - 0.9 ** step)) / (
                    np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    if len(aside):
        logits, labels, grid = model.logits(x[aside]), y[aside], np.geomspace(0.5, 8, 60)
        loss = [np.logaddexp(0, -np.where(labels == 1, 1, -1) * logits / t).sum() for t in grid]
        model.temperature = float(grid[int(np.argmin(loss))])
    return model


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from docs(doc_id, text) and labels(doc_id, quality 0 or 1).

    All texts shape the word vectors; at most ``MAX_TRAINING_ROWS`` labelled texts train the
    network.  Rows without id, label or text are not learned from.  Without any labels every
    text scores near one half.
    """
    vectors = word_vectors(docs)
    chosen = (labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").groupBy("doc_id").agg(F.max("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_TRAINING_ROWS))
    pooled = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        F.col("doc_id").cast("bigint"), F.col("quality").cast("int"), "text")

    def pool(batches):
        for batch in batches:
            rows = _pooled(batch.column(2), vectors)
            offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1),
                                              pa.ListArray.from_arrays(offsets, rows.ravel())], ["doc_id", "quality", "x"])

    rows = sorted(pooled.mapInArrow(pool, "doc_id bigint, quality int, x array<float>").toArrow().to_pylist(),
                  key=lambda row: (row["doc_id"], row["x"]))
    x = np.array([row["x"] for row in rows], np.float64).reshape(len(rows), FEATURES)
    return _train(x, np.array([row["quality"] for row in rows], np.float64), vectors)


def score_quality(docs: DataFrame, model: QualityModel, output: str = "score") -> DataFrame:
    """``docs`` with the probability of good quality of each whole text; null and empty texts get a score too.

    The probability is in column ``output``; one of that name is replaced.
    """
    ship_library()

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series(model.probabilities(pa.array(texts, pa.large_string(), from_pandas=True)))

    return docs.withColumn(output, probability(F.col("text")))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that score at least ``KEEP_FROM``, with unchanged columns."""
    scored = score_quality(docs, fit_quality(docs, labels), "_quality_score")
    return scored.where(F.col("_quality_score") >= KEEP_FROM).select(*[scored[c] for c in docs.columns])


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, learning only from three quarters of the labels.

    A document is held out when the CRC-32 of its doc_id leaves 2 on division by 4; its label
    is never learned, so the labels of held-out rows measure the classifier.
    """
    docs = read_corpus(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_quality(docs, read_corpus(spark, tables_dir, "labels").where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= KEEP_FROM).cast("int").alias("predicted"))
