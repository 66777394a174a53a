"""Words and shingles of whole Arrow text columns as numpy arrays.

Texts are handled as UTF-8 bytes in slices of bounded size, so a task's memory does not
depend on the number or length of its documents (one text is never split).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

#: Class of each byte: 0 white space, 1 letters and all bytes of non-ASCII characters, 2 digits, 3 the rest.
BYTE_CLASS = np.full(256, 3, np.uint8)
BYTE_CLASS[[0x20, *range(0x09, 0x0E)]] = 0
BYTE_CLASS[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1
BYTE_CLASS[0x30:0x3A] = 2


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all bits (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUE_LOWER = _BYTE_VALUE.copy()
_BYTE_VALUE_LOWER[0x41:0x5B] = _BYTE_VALUE[0x61:0x7B]


_POWERS: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least ``n`` powers of the base and of its inverse, kept for the next slice."""
    if "known" not in _POWERS or len(_POWERS["known"][0]) < n:
        up, down = np.full(n, _BASE), np.full(n, _BASE_INVERSE)
        up[0] = down[0] = 1
        _POWERS["known"] = np.cumprod(up), np.cumprod(down)
    return _POWERS["known"]


def inverse_powers(n: int) -> np.ndarray:
    """The factors that make hashes of ranges starting at 0 to n - 1 independent of their place."""
    return _powers(1 << max(20, n.bit_length()))[1][:n]


def text_slices(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) for runs of rows; null texts are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    width = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, starts, data = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(starts, width)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def prefix_sums(data: np.ndarray, values: np.ndarray = _BYTE_VALUE) -> np.ndarray:
    """Running sums from which ``range_hashes`` takes the hash of any range of ``data``."""
    up, _ = _powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[:len(data)], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each range."""
    return mix((sums[ends] - sums[starts]) * inverse_powers(len(sums))[starts])


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = _BYTE_VALUE) -> np.ndarray:
    """``range_hashes`` of data whose sums are needed once."""
    return range_hashes(prefix_sums(data, values), starts, ends)


def runs(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray, lower: bool = False):
    """Maximal runs of bytes of one non-zero kind within each text.

    Returns (hash of the run's bytes, row of its text).
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    kind = kinds[data]
    change = np.ones(len(data) + 1, bool)
    change[1:-1] = kind[1:] != kind[:-1]
    change[offsets] = True
    edges = np.flatnonzero(change)
    keep = kind[edges[:-1]] > 0
    starts, ends = edges[:-1][keep], edges[1:][keep]
    hashes = hash_ranges(data, starts, ends, _BYTE_VALUE_LOWER if lower else _BYTE_VALUE)
    return hashes, np.searchsorted(offsets, starts, side="right") - 1


_WORD = (BYTE_CLASS > 0).astype(np.uint8)


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct ``width``-word shingles as 64-bit hashes.

    Words are runs without ASCII white space, with A-Z lower-cased.  A text with fewer
    words has one shingle of all its words; one without words has an empty set.
    """
    for _, data, offsets in text_slices(column):
        words, rows = runs(data, offsets, _WORD, lower=True)
        edges = np.searchsorted(rows, np.arange(len(offsets)))
        chained = words.copy()
        for step in range(1, width):
            chained = chained[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) + words[step:] if len(chained) > 1 else chained[:0]
        chained = mix(chained)
        for first, last in zip(edges[:-1], edges[1:]):
            if last - first >= width:
                yield np.unique(chained[first:last - width + 1])
            elif last > first:
                short = np.uint64(last - first)
                for word in words[first:last]:
                    short = np.uint64((int(short) * 0xC2B2AE3D27D4EB4F + int(word)) & 0xFFFFFFFFFFFFFFFF)
                yield mix(np.array([short], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
