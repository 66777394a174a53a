"""Word sequences repeated at once, such as menus or lines pasted over and over.

A run is a stretch of consecutive words in which words ``period`` apart are identical, at least
four periods long.  Runs are found from an enhanced suffix array: suffixes are sorted by prefix
doubling, whose rank of every prefix of 1, 2, 4, ... words also tells how far two places agree.
In each interval of suffixes that share ``depth`` words, every suffix outside the largest child
looks up the ranks of the suffixes ``depth`` words before and behind it: both in the interval
make a square.  Squares that the next word ends are moved left as far as the words allow, which
gives each run once per multiple of its period, and the smallest one stays.  No suffix tree is
built, and each word is looked at O(log n) times.

Texts are handled together in slices of about a megabyte; a text is never split, so a task needs
memory for its longest text (4 bytes a word for each doubling of its longest repeat).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from crawlmap.llm.text_arrays import text_slices
from crawlmap.session import ship_library

PERIODS, SHORTEST = 4, 6
_FOUND = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"


class Texts(NamedTuple):
    """Words of several texts in a row: their numbers, and the borders of the text around each."""
    words: np.ndarray
    begin: np.ndarray
    end: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, sizes: np.ndarray) -> Texts:
        ends = np.cumsum(sizes)
        return cls(words, np.repeat(ends - sizes, sizes), np.repeat(ends, sizes))


def prefix_ranks(texts: Texts, doublings: int | None = None) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... words, until all differ.

    Suffixes sort by text first.  Equal prefixes have equal ranks (the place of the first of
    them), so only suffixes that are still equal to another one are sorted again.
    """
    n = len(texts.words)
    key = texts.begin * (int(texts.words.max(initial=0)) + 1) + texts.words
    waiting, ranks = np.arange(n), np.zeros(n, np.int64)
    levels: list[np.ndarray] = []
    while True:
        order = np.argsort(key, kind="stable")
        waiting, key = waiting[order], key[order]
        fresh = np.ones(len(key), bool)
        fresh[1:] = key[1:] != key[:-1]
        if levels:
            old = ranks[waiting]
            group = np.ones(len(key), bool)
            group[1:] = old[1:] != old[:-1]
            places = np.arange(len(key))
            ranks[waiting] = old + np.maximum.accumulate(np.where(fresh, places, 0)) - np.maximum.accumulate(np.where(group, places, 0))
        else:
            ranks[waiting] = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
        levels.append(ranks.astype(np.int32))
        alone = fresh & np.append(fresh[1:], True)
        waiting = waiting[~alone]
        if not len(waiting) or len(levels) == doublings:
            return levels
        ahead = waiting + (1 << len(levels) - 1)
        follower = np.where(ahead < texts.end[waiting], ranks[np.minimum(ahead, n - 1)] + 1, 0)
        key = ranks[waiting] * (n + 1) + follower


def _agreeing(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, limit: np.ndarray, step: int) -> np.ndarray:
    """How many words agree from a and b (a < b) on: forward (step 1) up to ``limit``, or backward (step -1)."""
    length = np.zeros(len(a), np.int64)
    for k in range(len(levels) - 2, -1, -1):
        if step > 0:
            x, y, inside = a + length, b + length, b + length < limit
        else:
            x, y = a - length - (1 << k), b - length - (1 << k)
            inside = x >= limit
        x, y = np.where(inside, x, 0), np.where(inside, y, 0)
        length += (inside & (levels[k][x] == levels[k][y])).astype(np.int64) << k
    return length


def _nearest_smaller(values: np.ndarray, step: int) -> np.ndarray:
    """The nearest place before (step -1) or behind (step 1) each positive value with a smaller one."""
    near = np.arange(len(values)) + step
    open_ = np.flatnonzero(values > 0)
    while len(open_):
        open_ = open_[values[near[open_]] >= values[open_]]
        near[open_] = near[near[open_]]
    return near


def _smaller_children(common: np.ndarray) -> tuple[np.ndarray, ...]:
    """(place in the suffix array, depth, first, last place of the interval) for suffixes outside the largest child.

    ``common`` holds the words that neighbouring suffixes share, with -1 at both ends.
    """
    low, high = _nearest_smaller(common, -1), _nearest_smaller(common, 1) - 1
    inner = np.flatnonzero((common > 0) & (high - low + 1 >= PERIODS))
    inner = inner[np.lexsort((inner, high[inner], low[inner]))]
    if not len(inner):
        return (np.zeros(0, np.int64),) * 4
    first = np.ones(len(inner), bool)
    first[1:] = (low[inner[1:]] != low[inner[:-1]]) | (high[inner[1:]] != high[inner[:-1]])
    ends = np.where(np.append(first[1:], True), high[inner] + 1, np.append(inner[1:], 0))
    interval = np.concatenate([np.cumsum(first), np.arange(1, first.sum() + 1)])
    starts = np.concatenate([inner, low[inner[first]]])
    sizes = np.concatenate([ends, inner[first]]) - starts
    node = np.concatenate([inner, inner[first]])
    order = np.lexsort((sizes, interval))
    largest = np.append(interval[order][1:] != interval[order][:-1], True)
    small = order[~largest]
    sizes = sizes[small]
    node = np.repeat(node[small], sizes)
    places = np.repeat(starts[small] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    return places, common[node], low[node], high[node]


def find_runs(texts: Texts) -> np.ndarray:
    """All runs as rows (start, length, period), by start, then period; starts count over all texts."""
    n = len(texts.words)
    nothing = np.zeros((0, 3), np.int64)
    if not n:
        return nothing
    # A run repeats its first four words at least twice, so texts without such words have none.
    four = prefix_ranks(texts, 3)[-1]
    often = np.bincount(four, minlength=n)[four] >= 3
    if not often.any():
        return nothing
    chosen = np.flatnonzero(np.isin(texts.begin, np.unique(texts.begin[often])))
    if len(chosen) < n:
        _, sizes = np.unique(texts.begin[chosen], return_counts=True)
        found = find_runs(Texts.of(texts.words[chosen], sizes))
        found[:, 0] = chosen[found[:, 0]]
        return found

    levels = prefix_ranks(texts)
    rank = levels[-1].astype(np.int64)
    suffix = np.empty(n, np.int64)
    suffix[rank] = np.arange(n)
    a, b = np.minimum(suffix[:-1], suffix[1:]), np.maximum(suffix[:-1], suffix[1:])
    common = np.full(n + 1, -1, np.int64)
    common[1:-1] = np.where(texts.begin[a] == texts.begin[b], _agreeing(levels, a, b, texts.end[b], 1), -1)
    places, depth, low, high = _smaller_children(common)
    at = suffix[places]
    ahead, behind = at + depth, at - depth
    to = rank[np.minimum(ahead, n - 1)]
    right = (ahead < texts.end[at]) & (low <= to) & (to <= high)
    to = rank[np.maximum(behind, 0)]
    left = (behind >= texts.begin[at]) & (low <= to) & (to <= high)
    start, period = np.concatenate([at[right], behind[left]]), np.concatenate([depth[right], depth[left]])
    stop = start + 2 * period
    ended = (stop == texts.end[start]) | (texts.words[np.minimum(stop, n - 1)] != texts.words[stop - period])
    start, period, stop = start[ended], period[ended], stop[ended]
    start = start - _agreeing(levels, start, start + period, texts.begin[start], -1)
    long = stop - start >= np.maximum(SHORTEST, PERIODS * period)
    start, period, stop = start[long], period[long], stop[long]
    order = np.lexsort((period, stop, start))
    start, period, stop = start[order], period[order], stop[order]
    smallest = np.ones(len(start), bool)
    smallest[1:] = (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    runs = np.stack([start, stop - start, period], axis=1)[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, _, offsets in text_slices(batch.column(1)):
            column = pc.fill_null(batch.column(1).slice(row, len(offsets) - 1), "")
            split = pc.ascii_split_whitespace(column)
            texts_of, words = pc.list_parent_indices(split), pc.list_flatten(split)
            real = pc.not_equal(words, "")
            words, texts_of = words.filter(real), texts_of.filter(real).to_numpy()
            sizes = np.bincount(texts_of, minlength=len(column))
            numbers = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
            runs = find_runs(Texts.of(numbers, sizes))
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, runs[:, 0] + runs[:, 2], 1)
            np.add.at(change, runs[:, 0] + runs[:, 1], -1)
            keep = np.cumsum(change[:-1]) == 0
            kept = np.concatenate([[0], np.cumsum(np.bincount(texts_of[keep], minlength=len(column)))]).astype(np.int32)
            collapsed = pc.binary_join(pa.ListArray.from_arrays(kept, words.filter(pa.array(keep))), " ")
            begins = np.cumsum(sizes) - sizes
            owner = np.searchsorted(np.cumsum(sizes), runs[:, 0], side="right")
            found = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(column)))]).astype(np.int32)
            fields = [pa.array(runs[:, 0] - begins[owner]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, len(column)), pa.array(sizes.astype(np.int64)),
                 pa.ListArray.from_arrays(found, pa.StructArray.from_arrays(fields, ["start", "length", "period"])),
                 collapsed.cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find and collapse runs of repeated words in every text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Words are separated by
    ASCII white space.  Returns one row per input row: doc_id, n_words, runs (start word, length
    and smallest period in words, of all runs with at least four periods and six words, by start,
    then period) and collapsed: the words joined by single spaces, without those that any run
    holds after its first period.  Null and empty texts have no words, no runs and an empty
    ``collapsed``; repeated rows and rows without doc_id are handled like all others.
    """
    ship_library()
    return docs.select(docs["doc_id"].cast("bigint").alias("doc_id"), "text").mapInArrow(_run_batches, _FOUND)
