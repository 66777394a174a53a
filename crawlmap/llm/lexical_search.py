"""The best documents for each of a set of queries, by exact integer scores of shared terms.

Score of a document: for every distinct term of the query, its weight ``floor(1000 * ln((2N + 2) /
(2 df + 1)))`` times ``10**9 tf div (1000 tf + 20 m)``, with ``m = 50 + 50 n N div L`` (N documents
with a term, L terms in all, n terms in this one).  That is an inner product of the document's
weighted vector with the query's set of terms.

Documents are reduced to the terms that some query has.  Every task arranges them, 1,024 at a
time, in a ball tree: a node knows the mean of its documents and, for each of 1,024 groups of
terms, the distance of the farthest one.  So no document in it can score above ``mean * query``
plus, for every group, ``radius * sqrt(terms of the query in the group)``.  (One radius for all
terms would count words that the query doesn't have.)  Each query opens nodes from the highest
bound down and stops below its current last place; leaves are scored exactly.  Bounds are rounded
up, so pruning never changes a result.

Queries are handled in blocks of a bounded number of terms, each against all documents.  The
scores that documents of a small share reach are known before the others are searched: a document
below them can't be among the best, so later tasks return few rows.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlmap.llm.storage import read_corpus, staged
from crawlmap.llm.text_arrays import BYTE_CLASS, runs, text_slices
from crawlmap.session import ship_library

BLOCK_TERMS = 32_768
TREE_DOCUMENTS, LEAF_DOCUMENTS = 1024, 8
FIRST_SHARE = 64
GROUPS = 1024
#: Terms are runs of ASCII letters, ASCII digits and all characters beyond ASCII.
_TERM = np.isin(BYTE_CLASS, (1, 2)).astype(np.uint8)
_FOUND = "item_id bigint, doc_id bigint, score bigint"


class Vectors(NamedTuple):
    """Sparse rows: ids, and for row k the terms and values from starts[k] to starts[k + 1]."""
    ids: np.ndarray
    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        sizes = self.starts[rows + 1] - self.starts[rows]
        starts = np.concatenate([[0], np.cumsum(sizes)])
        places = np.repeat(self.starts[rows] - starts[:-1], sizes) + np.arange(starts[-1])
        return Vectors(self.ids[rows], starts, self.terms[places], self.values[places])

    def times(self, dense: np.ndarray) -> np.ndarray:
        """Inner products with a dense vector; every row has a term."""
        return np.add.reduceat(self.values * dense[self.terms], self.starts[:-1])


class Node(NamedTuple):
    centroid: np.ndarray
    radii: np.ndarray
    docs: Vectors | None
    children: tuple[int, int] | None


def ball_tree(docs: Vectors, width: int) -> list[Node]:
    """Halve the documents by their distance to two far ones until leaves are small; the root comes last."""
    nodes: list[Node] = []

    def grow(docs: Vectors) -> int:
        values = docs.values.astype(np.float64)
        centroid = np.bincount(docs.terms, values, minlength=width) / len(docs.ids)
        cells = np.repeat(np.arange(len(docs.ids)) * GROUPS, np.diff(docs.starts)) + docs.terms % GROUPS

        def grouped(products: np.ndarray) -> np.ndarray:
            return np.bincount(cells, products, minlength=len(docs.ids) * GROUPS).reshape(-1, GROUPS)

        squared, own = grouped(values * values), np.bincount(np.arange(width) % GROUPS, centroid * centroid, minlength=GROUPS)
        apart = squared - 2 * grouped(values * centroid[docs.terms]) + own
        # The subtraction may lose about 1e-13 of its operands; a radius must not come out short.
        radii = np.sqrt(np.maximum(apart.max(axis=0), 0) + 1e-11 * (squared.max(axis=0) + own))
        squares, distances = squared.sum(axis=1), apart.sum(axis=1)
        if len(docs.ids) <= LEAF_DOCUMENTS:
            nodes.append(Node(centroid, radii, docs, None))
            return len(nodes) - 1

        def to_row(k: int) -> np.ndarray:
            dense = np.zeros(width)
            part = slice(docs.starts[k], docs.starts[k + 1])
            dense[docs.terms[part]] = values[part]
            return squares[k] - 2 * docs.times(dense)

        near = to_row(int(distances.argmax()))
        side = near - to_row(int((squares + near).argmax()))
        order = np.argsort(side, kind="stable")
        children = grow(docs.take(order[:len(order) // 2])), grow(docs.take(order[len(order) // 2:]))
        nodes.append(Node(centroid, radii, None, children))
        return len(nodes) - 1

    grow(docs)
    return nodes


class Query(NamedTuple):
    item_id: int | None
    terms: np.ndarray
    floor: int
    best: list


def search_tree(nodes: list[Node], centroids: np.ndarray, radii: np.ndarray, query: Query, has: np.ndarray, top: int) -> None:
    """Add the tree's documents to ``query.best``, a heap of its ``top`` (score, -id) pairs so far."""
    bounds = centroids[query.terms].sum(axis=0) + np.sqrt(np.bincount(query.terms % GROUPS, minlength=GROUPS)) @ radii
    bounds += 1 + bounds * 1e-9
    has[query.terms] = 1
    waiting = [(-bounds[-1], len(nodes) - 1)]
    while waiting:
        bound, k = heapq.heappop(waiting)
        lowest = query.best[0][0] if len(query.best) == top else query.floor
        if -bound < lowest:
            break
        if nodes[k].children:
            for child in nodes[k].children:
                heapq.heappush(waiting, (max(bound, -bounds[child]), child))
            continue
        scores = nodes[k].docs.times(has)
        for row in np.flatnonzero(scores >= max(1, lowest)).tolist():
            entry = int(scores[row]), -int(nodes[k].docs.ids[row])
            if len(query.best) < top:
                heapq.heappush(query.best, entry)
            elif entry > query.best[0]:
                heapq.heapreplace(query.best, entry)
    has[query.terms] = 0


_NO_ID = np.iinfo(np.int64).max


def _search_batches(batches: Iterator[pa.RecordBatch], queries: list[tuple], weights: np.ndarray, documents: int, words: int,
                    top: int) -> Iterator[pa.RecordBatch]:
    queries = [Query(item_id, terms, floor, []) for item_id, terms, floor in queries]
    has = np.zeros(len(weights), np.int64)

    def search(parts: list[Vectors]) -> None:
        starts = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p.starts) for p in parts]))])
        docs = Vectors(np.concatenate([p.ids for p in parts]), starts, np.concatenate([p.terms for p in parts]),
                       np.concatenate([p.values for p in parts]))
        nodes = ball_tree(docs, len(weights))
        centroids = np.stack([node.centroid for node in nodes], axis=1)
        radii = np.stack([node.radii for node in nodes], axis=1)
        for query in queries:
            search_tree(nodes, centroids, radii, query, has, top)

    waiting, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, TREE_DOCUMENTS):
            part = batch.slice(at, TREE_DOCUMENTS)
            ids = part.column(0).fill_null(_NO_ID).to_numpy()
            lists, counts = part.column(2), part.column(3).flatten().to_numpy().astype(np.int64)
            sizes = np.diff(lists.offsets.to_numpy())
            terms = lists.flatten().to_numpy()
            length = 50 + 50 * part.column(1).to_numpy() * documents // words
            values = weights[terms] * (10**9 * counts // (1000 * counts + 20 * np.repeat(length, sizes)))
            waiting.append(Vectors(ids, np.concatenate([[0], np.cumsum(sizes)]), terms, values))
            size += len(ids)
            if size >= TREE_DOCUMENTS:
                search(waiting)
                waiting, size = [], 0
    if size:
        search(waiting)
    found = [(query.item_id, None if doc == -_NO_ID else -doc, score) for query in queries for score, doc in query.best]
    yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in found], pa.int64()) for k in range(3)], ["item_id", "doc_id", "score"])


def _term_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1)):
            terms, rows = runs(data, offsets, _TERM, lower=True)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(row, len(offsets) - 1).take(pa.array(rows)),
                                              pa.array(terms.view(np.int64))], ["item_id", "term"])


def _vector_batches(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1)):
            terms, rows = runs(data, offsets, _TERM, lower=True)
            n_rows = len(offsets) - 1
            place = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
            known = vocabulary[place] == terms
            pairs, counts = np.unique(rows[known] * len(vocabulary) + place[known], return_counts=True)
            lists = np.searchsorted(pairs, np.arange(n_rows + 1) * len(vocabulary)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, n_rows), pa.array(np.bincount(rows, minlength=n_rows).astype(np.int64)),
                 pa.ListArray.from_arrays(lists, pa.array((pairs % len(vocabulary)).astype(np.int32))),
                 pa.ListArray.from_arrays(lists, pa.array(counts.astype(np.int32)))], ["doc_id", "n", "terms", "counts"])


def _best(found: DataFrame, top: int) -> DataFrame:
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search_block(docs: DataFrame, items: dict[int | None, list[int]], top: int) -> DataFrame:
    """The best documents for queries whose terms fit the memory of one task."""
    vocabulary = np.unique(np.concatenate([np.array(terms, np.int64) for terms in items.values()]).view(np.uint64))
    vectors = staged(docs.mapInArrow(lambda batches: _vector_batches(batches, vocabulary),
                                     "doc_id bigint, n bigint, terms array<int>, counts array<int>"), "term-vectors")
    documents, words = vectors.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, holders in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * holders + 1)))
    numbered = {item: np.searchsorted(vocabulary, np.array(terms, np.int64).view(np.uint64)) for item, terms in items.items()}
    useful = vectors.where(F.size("terms") > 0)

    def search(part: DataFrame, floors: dict[int | None, int]) -> DataFrame:
        queries = [(item, terms, floors.get(item, 0)) for item, terms in numbered.items()]
        return _best(part.mapInArrow(lambda batches: _search_batches(batches, queries, weights, documents, words, top), _FOUND), top)

    # Scores that ``top`` documents are known to reach; all documents are searched again below.
    share = search(useful.where(F.pmod(F.xxhash64("doc_id"), F.lit(FIRST_SHARE)) == 0), {})
    floors = {row.item_id: row.score for row in share.where(F.col("rank") == top).collect()}
    return search(useful, floors)


def search_documents(docs: DataFrame, items: DataFrame, top: int = 50, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` documents of ``docs(doc_id, text)`` for every item of ``items(item_id, text)``.

    Returns item_id, rank (from 1), doc_id and score, for scores above 0; equal scores are
    ranked by ascending doc_id.  Other columns are ignored.  Only A-Z are lower-cased; terms are
    compared by 64-bit hashes.  A null text has no terms, and an item without terms, or without a
    term in any document, gives no row.  Rows that repeat an item_id (or lack it) are one item
    with the terms of all of them.  Rows that repeat a doc_id are documents of their own; one
    without doc_id ranks behind others with the same score.
    """
    ship_library()
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    terms = staged(items.select(F.col("item_id").cast("bigint"), "text").mapInArrow(_term_batches, "item_id bigint, term bigint")
                   .distinct(), "item-terms")
    blocks = math.ceil(terms.count() / block_terms)
    found = terms.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    for block in range(blocks):
        part: dict[int | None, list[int]] = {}
        for row in terms.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toLocalIterator():
            part.setdefault(row.item_id, []).append(row.term)
        if part:
            found = found.unionByName(_search_block(docs, part, top).select("item_id", "rank", "doc_id", "score"))
    return found


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that share most with each benchmark item."""
    return search_documents(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
