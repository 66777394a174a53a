"""Benchmark passages in documents, found by q-gram lemma filtering.

A passage of m characters that occurs with at most k edits keeps at least (m - q + 1) - k q of
its character q-grams, all near one diagonal.  Per document the shared q-grams are counted in
overlapping bands of diagonals; bands that meet this bound are verified by banded alignment.
Before that, a running count of q-grams known to the benchmark leaves out text where no window
is dense enough for any item; the bound follows from the same lemma, so nothing is lost.

Texts are compared with letters lower-cased and every run of other signs as one space, so
changed case, punctuation or line breaks don't hide a leak.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from unicodedata import category

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlmap.llm.storage import read_corpus, staged
from crawlmap.llm.text_arrays import text_slices
from crawlmap.session import ship_library

Q = 12
#: Edits allowed per character of an item.
EDIT_SHARE = 0.05
WINDOW = 64
TABLE_BITS = 22
#: Characters of benchmark text that are sent to the executors at once; a larger benchmark takes more passes.
BLOCK_CHARS = 8_000_000


def _fold(sign: str) -> str:
    """Lower-cased letter, digit or mark on a letter, else a space; always one character."""
    if not (sign.isalnum() or category(sign)[0] == "M"):
        return " "
    folded = sign.casefold()  # also makes both Greek forms of a small sigma one
    return folded if len(folded) == 1 else sign.lower()[0]


@cache
def _fold_table() -> np.ndarray:
    """What each code point becomes; made once per process."""
    return np.fromiter((ord(_fold(chr(code))) for code in range(0x110000)), np.uint32, 0x110000)


def _folded(codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Folded characters and the place of each in ``codes``; ``starts`` are the first characters of texts."""
    plain = _fold_table()[codes]
    space = plain == 32
    keep = np.ones(len(plain), bool)
    keep[1:] = ~(space[1:] & space[:-1])
    keep[starts[starts < len(plain)]] = True
    places = np.flatnonzero(keep)
    return plain[places], places


def _grams(text: np.ndarray) -> np.ndarray:
    """A 32-bit hash of the Q = 12 characters from each place on."""
    if len(text) < Q:
        return np.zeros(0, np.uint32)
    two = text[:-1] * np.uint32(0x9E3779B1) + text[1:]
    four = two[:-2] * np.uint32(0x85EBCA6B) + two[2:]
    eight = four[:-4] * np.uint32(0xC2B2AE35) + four[4:]
    twelve = eight[:-4] * np.uint32(0x27D4EB2F) + four[8:]
    twelve ^= twelve >> np.uint32(15)
    twelve *= np.uint32(0x2C1B3C6D)
    return twelve ^ (twelve >> np.uint32(14))


def edit_region(item: np.ndarray, text: np.ndarray, slack: int) -> tuple[int, int]:
    """(fewest edits, end in text) of ``item`` anywhere in ``text``, on diagonals 0 to len(text) - len(item) + slack."""
    width = len(text) - len(item) + 1 + 2 * slack
    if width <= slack:
        return slack + 1, len(text)  # too short for so few edits
    padded = np.concatenate([np.full(slack, 0xFFFFFFFF, np.uint32), text, np.full(slack + 1, 0xFFFFFFFF, np.uint32)])
    steps = np.arange(width)
    row = np.zeros(width, np.int64)
    for i, letter in enumerate(item):
        best = row + (padded[i:i + width] != letter)
        best[:-1] = np.minimum(best[:-1], row[1:] + 1)
        row = np.minimum.accumulate(best - steps) + steps
    at = int(np.argmin(row))
    return int(row[at]), min(max(at + len(item) - slack, 0), len(text))


class Passages:
    """Benchmark items prepared for searching; read-only."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids, self.texts = [], []
        for item_id, text in items:
            codes = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
            folded, _ = _folded(codes, np.zeros(1, np.int64))
            folded = folded[1:] if len(folded) and folded[0] == 32 else folded
            folded = folded[:-1] if len(folded) and folded[-1] == 32 else folded
            if len(folded) >= Q:
                self.ids.append(item_id)
                self.texts.append(folded)
        lengths = np.array([len(t) for t in self.texts], np.int64)
        self.budgets = np.minimum((lengths * EDIT_SHARE).astype(np.int64), (lengths - Q) // Q)
        self.needed = lengths - Q + 1 - self.budgets * Q
        grams = [_grams(t) for t in self.texts] or [np.zeros(0, np.uint32)]
        owners = np.repeat(np.arange(len(self.texts)), [len(g) for g in grams][:len(self.texts)])
        places = np.concatenate([np.arange(len(g)) for g in grams])
        grams = np.concatenate(grams)
        order = np.argsort(grams, kind="stable")
        self.grams, self.owners, self.places = grams[order], owners[order], places[order]
        self.known = np.zeros(1 << TABLE_BITS, bool)
        self.known[self.grams >> np.uint32(32 - TABLE_BITS)] = True
        windows = -(-(lengths + self.budgets) // WINDOW)
        self.dense = int((-(-self.needed // windows)).min()) if len(lengths) else 0

    def find(self, text: np.ndarray, grams: np.ndarray) -> list[tuple[int, int, int, int]]:
        """(item, start, end, edits) of every region of one folded text within an item's budget."""
        first, last = np.searchsorted(self.grams, grams, "left"), np.searchsorted(self.grams, grams, "right")
        at = np.repeat(np.arange(len(grams)), last - first)
        entry = np.arange(len(at)) - np.repeat(np.cumsum(last - first) - (last - first), last - first) + first[at]
        owner, diagonal = self.owners[entry], at - self.places[entry]
        found = []
        order = np.argsort(owner, kind="stable")
        owner, diagonal = owner[order], diagonal[order]
        items, starts = np.unique(owner, return_index=True)
        for item, low, high in zip(items, starts, np.append(starts[1:], len(owner))):
            if high - low < self.needed[item]:
                continue
            budget, pattern = int(self.budgets[item]), self.texts[item]
            width, taken = 2 * budget + 2, []
            for shift in (0, width // 2):
                bands, counts = np.unique((diagonal[low:high] + shift) // width, return_counts=True)
                for first_diagonal in bands[counts >= self.needed[item]] * width - shift:
                    left = max(int(first_diagonal) - budget, 0)
                    if any(left <= start <= first_diagonal + width + budget for _, start, _ in taken):
                        continue  # the other bands' half already gave this region
                    region = text[left:int(first_diagonal) + width + len(pattern) + budget]
                    edits, end = edit_region(pattern, region, budget)
                    length = len(pattern)
                    if 0 < edits <= budget:
                        _, length = edit_region(pattern[::-1], region[:end][::-1][:len(pattern) + budget], budget)
                    if edits <= budget:
                        taken.append((edits, left + end - length, left + end))
            found += [(int(item), start, end, edits) for edits, start, end in taken]
        return found


def _search(batches: Iterator[pa.RecordBatch], passages: Passages) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for first, data, offsets in text_slices(batch.column(1)):
            codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
            chars = np.zeros(len(data) + 1, np.int64)
            np.cumsum((data & 0xC0) != 0x80, out=chars[1:])
            starts = chars[offsets]
            text, places = _folded(codes, starts[:-1])
            grams = _grams(text)
            edges = np.searchsorted(places, starts)
            known = passages.known[grams >> np.uint32(32 - TABLE_BITS)]
            counts = np.zeros(len(text) + WINDOW + 1, np.int32)
            np.cumsum(known, out=counts[1:len(known) + 1])
            counts[len(known) + 1:] = counts[len(known)]
            dense = np.flatnonzero(counts[WINDOW:] - counts[:-WINDOW] >= passages.dense)
            for row in np.unique(np.searchsorted(edges, dense, side="right") - 1):
                if row < len(edges) - 1:
                    low, high = edges[row], edges[row + 1]
                    for item, start, end, edits in passages.find(text[low:high], grams[low:max(high - Q + 1, low)]):
                        where = places[low:high] - starts[row]
                        out.append((first + int(row), passages.ids[item], int(where[start]), int(where[end - 1]) + 1, edits,
                                    len(passages.texts[item])))
        rows = [list(c) for c in zip(*out)] or [[] for _ in range(6)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(rows[0], pa.int64())), *(pa.array(c, pa.int64()) for c in rows[1:])],
            ["doc_id", "item_id", "start", "end", "edits", "item_chars"])


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Every occurrence of a benchmark item in docs(doc_id, text), allowing one edit in twenty characters.

    Returns doc_id, item_id, start and end (characters of the original text, end exclusive),
    edits and item_chars.  Null and empty texts hold no leak; items with fewer than twelve
    letters and digits can't be told from chance and are not searched.  Rows that repeat a
    doc_id each report their own leaks.
    """
    ship_library()
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where("text IS NOT NULL").distinct()
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = total // BLOCK_CHARS + 1
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        passages = Passages(sorted(map(tuple, part.collect()), key=str))
        leaks = docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
            lambda batches, passages=passages: _search(batches, passages),
            "doc_id bigint, item_id bigint, start bigint, end bigint, edits bigint, item_chars bigint")
        found = leaks if found is None else found.unionByName(leaks)
    return found


def drop_leaking(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id has no benchmark leak, with unchanged columns; rows without doc_id stay."""
    leaking = staged(benchmark_leaks(docs, benchmark).select(F.col("doc_id").alias("_leaking_id")).distinct(), "leaking-documents")
    return docs.join(leaking, docs["doc_id"] == leaking["_leaking_id"], "left_anti")


def benchmark_leaks_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that occur in the documents, with their places and edits."""
    return benchmark_leaks(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "benchmark"))
