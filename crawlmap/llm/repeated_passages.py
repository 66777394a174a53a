"""Exact removal of repeated passages, by merging Burrows-Wheeler transforms.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts earlier in the corpus.

Equal strings of that length contain the same *anchor*: the piece of ``ANCHOR`` bytes with the
least hash.  So each text is cut into segments, one per anchor, that together hold all its
strings.  Segments whose anchor is unique repeat nothing.  Segments with equal bytes are one
string of the comparison: all but the earliest are removed.  Different segments around one anchor
can only share a string if they also agree in the CONTEXT bytes before the anchor or in those after
it.  Those that do are compared in full: shards of segments are suffix-sorted into
Burrows-Wheeler transforms, which are merged by refining their interleaving STEP characters at a
time.  After ``LENGTH`` characters the blocks of the interleaving are the repeated strings; no suffix
is sorted again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlmap.llm.storage import drop_staged, read_corpus, staged
from crawlmap.llm.text_arrays import inverse_powers, mix, prefix_sums, range_hashes, text_slices
from crawlmap.session import ship_library

LENGTH, ANCHOR = 100, 24
#: A string has at least this many bytes before its anchor or at least as many after it.
CONTEXT = (LENGTH - ANCHOR) // 2
#: Symbols by which a merge refines its interleaving at once; it divides LENGTH.
STEP = 5
SHARD_BYTES, BATCH_BYTES = 1 << 15, 1 << 16
_SEGMENT = "doc_id bigint, version bigint, anchor bigint, bytes_hash bigint, before int, after int, start bigint, end bigint"


def segments(data: np.ndarray, offsets: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first string, last string, anchor) of every segment of some texts, as byte places."""
    none = (np.zeros(0, np.int64),) * 3
    if len(data) < LENGTH:
        return none
    places = np.arange(len(data) - ANCHOR + 1)
    least = mix((sums[ANCHOR:] - sums[:-ANCHOR]) * inverse_powers(len(places)))
    least &= np.uint64(0xFFFFFFFF00000000)
    least |= places.view(np.uint64)
    window, have = LENGTH - ANCHOR + 1, 1
    while 2 * have <= window:
        least = np.minimum(least[:-have], least[have:])
        have *= 2
    least = np.minimum(least[:len(data) - LENGTH + 1], least[window - have:])
    inside = np.flatnonzero(np.repeat(offsets[1:], np.diff(offsets))[:len(least)] >= places[:len(least)] + LENGTH)
    if not len(inside):
        return none
    anchors = (least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    return inside[first], inside[np.append(first[1:], len(inside)) - 1], anchors[first]


def _segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "version", "anchor", "bytes_hash", "before", "after", "start", "end"]
    for batch in batches:
        for row0, data, offsets in text_slices(batch.column(2)):
            sums = prefix_sums(data)
            first, last, anchor = segments(data, offsets, sums)
            end = last + LENGTH
            row = np.searchsorted(offsets, first, side="right") - 1
            low, high = anchor - CONTEXT, anchor + ANCHOR + CONTEXT
            before = range_hashes(sums, np.maximum(low, first), anchor + ANCHOR).astype(np.uint32).view(np.int32)
            after = range_hashes(sums, anchor, np.minimum(high, end)).astype(np.uint32).view(np.int32)
            columns = [range_hashes(sums, anchor, anchor + ANCHOR).view(np.int64), range_hashes(sums, first, end).view(np.int64)]
            yield pa.RecordBatch.from_arrays([
                *(batch.column(k).take(pa.array(row0 + row)) for k in (0, 1)), *map(pa.array, columns), pa.array(before, mask=low < first),
                pa.array(after, mask=high > end), pa.array(first - offsets[row]), pa.array(end - offsets[row])], names)


def transform(strings: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of some strings (symbols 1 to 255; 0 ends each) and the place of every suffix.

    Each entry packs the STEP symbols before its suffix, so that a merge can go back as many at once.
    """
    text = np.concatenate([np.append(s, 0) for s in strings]).astype(np.uint64)
    ends = np.flatnonzero(text == 0)
    places = np.arange(len(text))
    left = ends[np.searchsorted(ends, places)] - places
    rank, step = text, 1
    while step < LENGTH:
        following = rank[np.minimum(places + step, len(text) - 1)]
        if step < 8:
            rank = (rank << np.uint64(8 * step)) | np.where(left >= step, following, np.uint64(0))
        else:
            rank = rank * np.uint64(len(text) + 1) + np.where(left >= step, following + np.uint64(1), np.uint64(0))
        step *= 2
        if step >= 8:
            rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
    order = np.argsort(rank, kind="stable")
    before = np.zeros(len(text), np.uint64)
    for back in range(STEP, 0, -1):
        before = (before << np.uint64(8)) | np.roll(text, back)
    return before[order], order


def merge(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Interleaving of two transforms (False: next of a) and the starts of its blocks that agree in LENGTH symbols."""
    known, codes = np.unique(np.append(a, b), return_inverse=True)
    codes = codes.astype(np.uint16 if len(known) <= 1 << 16 else np.uint32)
    from_b = np.append(np.zeros(len(a), bool), np.ones(len(b), bool))
    block = np.zeros(len(from_b), np.int32)
    for _ in range(LENGTH // STEP):
        symbols = np.empty(len(from_b), codes.dtype)
        symbols[~from_b], symbols[from_b] = codes[:len(a)], codes[len(a):]
        order = np.argsort(symbols, kind="stable")
        moved, symbol = block[order], symbols[order]
        starts = np.append(True, (moved[1:] != moved[:-1]) | (symbol[1:] != symbol[:-1]))
        from_b, block = from_b[order], np.cumsum(starts, dtype=np.int32)
        if block[-1] == len(block):
            break
    return from_b, starts


def repeated_strings(parts: list[bytes]) -> np.ndarray:
    """For the bytes of ``parts`` joined: does a string of LENGTH bytes start here that also starts earlier?"""
    lengths = np.array([len(p) for p in parts])
    shard = np.cumsum(lengths) * max(2, round(lengths.sum() / SHARD_BYTES)) // (lengths.sum() + 1)
    shards, shift = [], 0
    for of_shard in np.split(np.arange(len(parts)), np.flatnonzero(np.diff(shard)) + 1):
        bwt, places = transform([np.frombuffer(parts[k], np.uint8) + np.uint8(1) for k in of_shard])  # UTF-8 has no byte 255
        shards.append((bwt, places + shift))
        shift += len(bwt)
    if len(shards) == 1:
        shards.append((np.zeros(0, np.uint64), np.zeros(0, np.int64)))
    while len(shards) > 1:
        merged = shards[len(shards) // 2 * 2:]
        for one, other in zip(shards[::2], shards[1::2]):
            from_b, starts = merge(one[0], other[0])
            both = np.empty(len(from_b), np.uint64), np.empty(len(from_b), np.int64)
            for column, x, y in zip(both, one, other):
                column[~from_b], column[from_b] = x, y
            merged.append(both)
        shards = merged
    places = shards[0][1]
    block = np.cumsum(starts) - 1
    earliest = np.minimum.reduceat(places, np.flatnonzero(starts))
    again = np.zeros(shift, bool)
    again[places] = places != earliest[block]
    left = np.concatenate([np.arange(n, -1, -1) for n in lengths])
    return (again & (left >= LENGTH))[left > 0]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    size = 0

    def spans() -> pa.RecordBatch:
        again, out, at = repeated_strings([row[4] for row in held]), [], 0
        for _, doc_id, version, start, part in held:
            hits = np.flatnonzero(again[at:at + len(part)])
            at += len(part)
            for run in np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1) if len(hits) else ():
                out.append((doc_id, version, start + int(run[0]), start + int(run[-1]) + LENGTH))
        return pa.RecordBatch.from_arrays([pa.array([o[k] for o in out], pa.int64()) for k in range(4)], ["doc_id", "version", "start", "end"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= BATCH_BYTES and row[0] != held[-1][0]:
                yield spans()
                held, size = [], 0
            held.append(row)
            size += len(row[4])
    if held:
        yield spans()


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_id, version, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
            numbers = [pa.array([s["anchor"] for s in wanted], pa.int64()), *(pa.array([key] * len(wanted), pa.int64()) for key in (doc_id, version)),
                       pa.array([s["start"] for s in wanted], pa.int64())]
            parts = pa.array([text[s["start"]:s["end"]] for s in wanted], pa.binary())
            yield pa.RecordBatch.from_arrays([*numbers, parts], ["anchor", "doc_id", "version", "start", "part"])


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
            runs: list[list[int]] = []
            for span in sorted((s["start"], s["end"]) for s in spans or ()):
                if runs and span[0] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], span[1])
                else:
                    runs.append(list(span))
            edges = [0, *(x for run in runs for x in run), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((doc_id, len(text), len(text) - len(kept), len(runs), kept))
        columns = list(zip(*out)) or [()] * 5
        yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.binary())],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated(docs: DataFrame) -> DataFrame:
    """docs(doc_id, text) without repeated passages: doc_id, n_bytes, n_removed, n_spans and the bytes kept.

    Texts count as UTF-8 bytes; null and empty texts have none.  Earlier means a smaller doc_id, or
    the same one and an earlier place.  Rows without doc_id are neither compared nor cut.  Equal
    rows of one doc_id count as one document; different texts of one doc_id are compared like
    documents, in the order of their hashes.
    """
    ship_library()
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    # Only ids that occur more than once need the hash; elsewhere a constant takes no room in the tables below.
    several = staged(texts.groupBy("doc_id").agg(F.count("*").alias("rows")).where("doc_id IS NOT NULL AND rows > 1"), "repeated-ids")
    texts = texts.join(several, "doc_id", "left").select(
        "doc_id", F.when(F.col("rows") > 1, F.xxhash64("text")).otherwise(0).alias("version"), "text")
    cut = staged(texts.where("doc_id IS NOT NULL").mapInArrow(
        _segment_batches, _SEGMENT), "segments")
    common = cut.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    repeated = staged(cut.join(common, "anchor"), "repeated-anchors")
    drop_staged(cut)
    firsts = staged(repeated.groupBy("anchor", "bytes_hash").agg(
        F.min(F.struct("doc_id", "version", "start", "end", "before", "after")).alias("first")), "first-segments")
    copies = repeated.join(firsts, ["anchor", "bytes_hash"]).where(
        (F.col("doc_id") != F.col("first.doc_id")) | (F.col("version") != F.col("first.version")) | (F.col("start") != F.col("first.start"))
    ).select("doc_id", "version", "start", "end")
    around = firsts.select("anchor", "first", F.explode(F.array("first.before", "first.after")).alias("context")).where("context IS NOT NULL")
    varied = around.groupBy("anchor", "context").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "context")
    wanted = around.join(varied, ["anchor", "context"]).select("anchor", "first").distinct().groupBy("first.doc_id", "first.version").agg(
        F.collect_list(F.struct("anchor", F.col("first.start").alias("start"), F.col("first.end").alias("end"))).alias("segments"))
    parts = texts.join(wanted, ["doc_id", "version"]).select("doc_id", "version", F.encode("text", "UTF-8").alias("text"), "segments").mapInArrow(
        _cut_out, "anchor bigint, doc_id bigint, version bigint, start bigint, part binary")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # a fixed number: comparing costs more than its bytes suggest
    compared = parts.distinct().repartition(tasks, "anchor").sortWithinPartitions("anchor", "doc_id", "version", "start").mapInArrow(
        _compare, "doc_id bigint, version bigint, start bigint, end bigint")
    spans = staged(copies.unionByName(compared).distinct().groupBy("doc_id", "version").agg(
        F.collect_list(F.struct("start", "end")).alias("spans")), "repeated-spans")
    drop_staged(repeated, firsts)
    return texts.join(spans, ["doc_id", "version"], "left").select("doc_id", F.encode("text", "UTF-8").alias("text"), "spans").mapInArrow(
        _removed, "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")


def repeated_passages_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, bytes removed, removed runs, and a digest of what is kept."""
    return remove_repeated(read_corpus(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
