"""Vectorised text kernels over Arrow string columns.

A batch of texts is seen as one array of UTF-8 bytes plus the offsets of each
text. Words, lines and n-grams then cost a few numpy passes over the bytes,
whatever their number. All word classes used here are made of ASCII
characters and their complements, so working on bytes is exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 18  # the arrays made from a slice take some 50 times as much
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_MIX = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def byte_class(members: bytes) -> np.ndarray:
    """A boolean table over the 256 byte values."""
    table = np.zeros(256, bool)
    table[np.frombuffer(members, np.uint8)] = True
    return table


SPACE = byte_class(b" \t\n\v\f\r")
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts and the n + 1 offsets that cut them; null is an empty text."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = texts.type in (pa.large_string(), pa.large_binary())
    _, cuts, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(cuts, np.int64 if wide else np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return whole[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Consecutive runs of whole texts of about ``limit`` bytes (a longer text is a run of its own)."""
    data, offsets = flat(texts)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def runs(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of member bytes, none across texts, and each text's first run (n + 1)."""
    inside = member[data]
    before = np.zeros(len(data) + 1, bool)
    before[1:] = inside
    before[offsets] = False
    after = np.zeros(len(data) + 1, bool)
    after[:-1] = inside
    after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(h: np.ndarray) -> np.ndarray:
    """A bijection that spreads 64-bit values."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(_MIX[0])
    h = (h ^ (h >> np.uint64(27))) * np.uint64(_MIX[1])
    return h ^ (h >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, _BASE, np.uint64)
    down = np.full(size, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans; equal spans have equal hashes wherever they stand."""
    size = SLICE_BYTES
    while size < len(data) + 1:
        size *= 2
    up, down = _powers(size)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts])


def text_hash(text: str) -> int:
    """The hash that ``span_hashes`` gives the same bytes."""
    data = np.frombuffer(text.encode(), np.uint8)
    return int(span_hashes(data, np.array([0]), np.array([len(data)]))[0])


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each ``width`` consecutive word hashes (those that run past a text's end are the caller's to drop)."""
    total = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        total = mixed(total + words[k:k + len(total)])
    return total


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds."""
    total = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def group_sizes(keys: np.ndarray) -> np.ndarray:
    """For each key, how many are equal to it."""
    order = np.argsort(keys)
    ordered = keys[order]
    cuts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True])))
    sizes = np.empty(len(keys), np.int64)
    sizes[order] = np.repeat(np.diff(cuts), np.diff(cuts))
    return sizes


def repeated_words(words: np.ndarray, first: np.ndarray, width: int = 5) -> np.ndarray:
    """Per text, the words that stand in a window of ``width`` words found twice or more in that text."""
    n = len(words)
    if n < width:
        return np.zeros(len(first) - 1, np.int64)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keys = window_hashes(words, width)
    at = np.flatnonzero(text[:len(keys)] == text[width - 1:])
    sizes = group_sizes(keys[at] + mixed(text[at].astype(np.uint64)))
    hits = at[sizes > 1]
    cover = np.zeros(n + 1, np.int32)
    cover[hits] += 1
    cover[hits + width] -= 1
    return sums(np.cumsum(cover[:-1]) > 0, first)


def duplicate_lines(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per text, lines that hold a word, and those of them equal to an earlier line; ``starts``: where words start."""
    line_start, line_end, first = runs(data, offsets, ~byte_class(b"\n"))
    filled = np.searchsorted(starts, line_end) > np.searchsorted(starts, line_start)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))[filled]
    keys = span_hashes(data, line_start[filled], line_end[filled]) + mixed(text.astype(np.uint64))
    lines = np.bincount(text, minlength=len(offsets) - 1)
    _, index = np.unique(keys, return_index=True)
    return lines, lines - np.bincount(text[index], minlength=len(offsets) - 1)


def word_count_column(text: str = "text"):
    """Number of words (runs of anything but ASCII white space) in each whole text."""
    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        parts = [np.diff(runs(data, offsets, ~SPACE)[2]) for data, offsets in slices(column)]
        return pa.array(np.concatenate(parts) if parts else np.zeros(0), pa.int64())

    return count(F.col(text))
