"""Exact copies of whole texts, compared by lists of verified chunk identifiers.

White space is normalised, and every text is cut where the hash of its last 32 bytes has
eleven zero bits, so equal passages give equal chunks wherever they stand.  Each distinct
chunk crosses the network about once and gets an identifier: its 64-bit hash and a number that
tells different chunks with one hash apart (a hundred terabytes hold hundreds of such pairs).
Texts are equal exactly when their ordered identifier lists are, so whole texts never meet;
a list is under one percent of its text.

A group with more than one row in 4,096 is matched by broadcasting its list: there are at most
4,096 such groups, and together their lists take 4,096 times the mean length at most.  All other
groups are small enough for one task.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlmap.llm.storage import read_corpus, staged
from crawlmap.llm.text_arrays import BYTE_CLASS, prefix_sums, range_hashes, text_slices
from crawlmap.session import ship_library

WINDOW, ZERO_BITS = 32, 11
SHORTEST, LONGEST = 512, 16_384
HEAVY_GROUPS = 4096
_CHUNKED = "doc_id bigint, text_sha256 string, hashes array<bigint>, chunks array<binary>"


def normalise_spaces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace each run of ASCII white space within a text by one space."""
    space = BYTE_CLASS[data] == 0
    keep = np.ones(len(data), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    keep[offsets[:-1][offsets[:-1] < len(data)]] = True
    return np.where(space, np.uint8(0x20), data)[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]


def chunk_ends(sums: np.ndarray, offsets: np.ndarray) -> tuple[list[int], list[int]]:
    """(end of every chunk, chunks in each text); borders depend on a text's own bytes only."""
    starts = np.arange(max(0, len(sums) - WINDOW))
    low = range_hashes(sums, starts, starts + WINDOW) & np.uint64((1 << ZERO_BITS) - 1)
    marks = (np.flatnonzero(low == 0) + WINDOW).tolist()
    ends, counts = [], []
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        before = len(ends)
        while start < end:
            mark = bisect_left(marks, start + SHORTEST)
            start = min(end, start + LONGEST, marks[mark] if mark < len(marks) else end)
            ends.append(start)
        counts.append(len(ends) - before)
    return ends, counts


def _chunk_batches(batches: Iterator[pa.RecordBatch], hash_bits: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in text_slices(batch.column(1)):
            data, offsets = normalise_spaces(data, offsets)
            sums = prefix_sums(data)
            ends, counts = chunk_ends(sums, offsets)
            borders = np.array([0, *ends])
            hashes = range_hashes(sums, borders[:-1], borders[1:]) >> np.uint64(64 - hash_bits)
            whole = data.tobytes()
            digests = [hashlib.sha256(whole[a:b]).hexdigest() for a, b in zip(offsets[:-1], offsets[1:])]
            contents = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(borders.astype(np.int32)), pa.py_buffer(whole)])
            lists = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(counts)), pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(lists, pa.array(hashes.view(np.int64))), pa.ListArray.from_arrays(lists, contents)],
                ["doc_id", "text_sha256", "hashes", "chunks"])


def _recipes(rows: DataFrame) -> DataFrame:
    """Each text's identifier list: ``hashes``, and ``variants`` where different chunks share a hash.

    ``variants`` is empty for nearly all texts; otherwise it holds a number for every chunk.
    """
    parts = rows.select("row", F.posexplode(F.arrays_zip("hashes", "chunks")).alias("place", "part")).select(
        "row", "place", F.col("part.hashes").alias("hash"), F.col("part.chunks").alias("chunk"))
    shared = staged(parts.select("hash", "chunk").distinct().groupBy("hash").agg(F.count("*").alias("contents"))
                    .where("contents > 1").select("hash"), "shared-hashes")
    if shared.isEmpty():
        return rows.withColumn("variants", F.array().cast("array<int>"))
    doubtful = parts.join(shared, "hash", "left_semi")
    numbered = doubtful.select("hash", "chunk").distinct().withColumn(
        "variant", F.row_number().over(Window.partitionBy("hash").orderBy("chunk")))
    lists = (doubtful.join(numbered, ["hash", "chunk"]).groupBy("row")
             .agg(F.sort_array(F.collect_list(F.struct("place", "variant"))).alias("found"))
             .select("row", F.flatten(F.transform("found", lambda x: F.array(x["place"], x["variant"]))).alias("variants")))
    return rows.join(lists, "row", "left").withColumn("variants", F.coalesce("variants", F.array().cast("array<int>")))


def exact_copies(docs: DataFrame, hash_bits: int = 64) -> DataFrame:
    """Group rows whose texts are equal after replacing each run of ASCII white space by one space.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Returns one row per input
    row: doc_id, keep_id (the smallest doc_id of its group), group_size, kept and text_sha256
    (of the normalised text).  Exactly one row of each group is kept: the one with keep_id, and
    any one of them if rows repeat it.  A null text equals an empty one.  Rows without doc_id
    come last; keep_id is null where a group has no other.  ``hash_bits`` changes how often
    identifiers need a number besides the hash, never the result.
    """
    ship_library()
    chunked = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        lambda batches: _chunk_batches(batches, hash_bits), _CHUNKED)
    rows = staged(chunked.withColumn("row", F.monotonically_increasing_id()), "chunks")
    recipe = ["hashes", "variants"]
    listed = _recipes(rows).select("row", "doc_id", "text_sha256", *recipe)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row"))
    groups = staged(listed.groupBy(*recipe).agg(first.alias("first"), F.count("*").alias("group_size"))
                    .where("group_size > 1"), "copied-texts")
    heavy = F.col("group_size") > F.lit(rows.count() / HEAVY_GROUPS)
    common = F.broadcast(groups.where(heavy))
    found = (listed.join(common, recipe).unionByName(
        listed.join(common, recipe, "left_anti").join(groups.where(~heavy), recipe, "left"), allowMissingColumns=True))
    return found.select("doc_id", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
                        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
                        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"), "text_sha256")


def exact_copies_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts among all documents, and the row of each group that stays."""
    return exact_copies(read_corpus(spark, tables_dir, "documents"))
