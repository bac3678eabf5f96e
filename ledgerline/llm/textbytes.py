"""Vectorised views of a batch of texts as UTF-8 bytes: words, lines, spans and their hashes.

All functions take the concatenated bytes of some texts and the texts' boundaries, so that their
cost follows the bytes and not the number of words or lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ledgerline.llm.frames import row_slices

# Bytes of text worked on at once; a longer text is worked on alone.
SLICE_BYTES = 1 << 20

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint64)
LOWER[65:91] += 32

# Multipliers of the polynomial hashes; odd, so that each has an inverse modulo 2**64.
BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First and last row, bytes and boundaries of consecutive parts of a text or binary column; null is empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    for a, b in row_slices(np.diff(bounds).tolist(), limit):
        yield a, b, data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def _powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _POWERS.get(base, (np.zeros(0, np.uint64),) * 2)
    if len(up) < n:
        size = 1 << n.bit_length()
        made = []
        for factor in (base, pow(base, -1, 1 << 64)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        up, down = _POWERS[base] = tuple(made)
    return up, down


class SpanHasher:
    """Hashes of any spans of some bytes, each in constant time."""

    def __init__(self, values: np.ndarray, base: int = BASES[0]):
        up, self.down = _powers(base, len(values) + 1)
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum((values + np.uint64(1)) * up[:len(values)], out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        spans = (self.sums[ends] - self.sums[starts]) * self.down[starts]
        return mix(spans + (ends - starts).astype(np.uint64))


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of all words; words are runs without ASCII white space."""
    inside = ~IS_SPACE[data]
    edges = bounds[bounds < len(data)]
    before = np.concatenate((np.zeros(1, bool), inside))[:-1]
    before[edges] = False
    after = np.concatenate((inside[1:], np.zeros(1, bool)))[:len(data)]
    after[edges[edges > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    return starts, np.flatnonzero(inside & ~after) + 1, np.searchsorted(bounds, starts, "right") - 1


def shingles(data: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, A-Z lower-cased, and their text numbers.

    A text of fewer words has one shingle with all of them, a text without words has none.
    """
    starts, ends, rows = word_spans(data, bounds)
    if not len(starts):
        return np.zeros(0, np.uint64), rows
    words = SpanHasher(LOWER[data])(starts, ends)
    hashes, held = np.zeros(len(words), np.uint64), np.zeros(len(words), np.int64)
    for n in range(min(size, len(words))):
        same = rows[n:] == rows[:len(rows) - n]
        factor = np.uint64(pow(BASES[1], n + 1, 1 << 64))
        hashes[:len(words) - n] += np.where(same, words[n:] * factor, np.uint64(0))
        held[:len(words) - n] += same
    first = np.concatenate((np.ones(1, bool), rows[1:] != rows[:-1]))
    kept = (held == size) | first
    return mix(hashes[kept] + held[kept].astype(np.uint64)), rows[kept]


def line_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and text numbers of all lines; a text without line feeds is one line."""
    feeds = np.flatnonzero(data == 10)
    texts = len(bounds) - 1
    row = np.searchsorted(bounds, feeds, "right") - 1
    at = np.arange(texts) + np.searchsorted(feeds, bounds[:-1])  # number of each text's first line
    starts = np.empty(texts + len(feeds), np.int64)
    rows = np.empty(len(starts), np.int64)
    after = np.arange(len(feeds)) + row + 1
    starts[at], rows[at] = bounds[:-1], np.arange(texts)
    starts[after], rows[after] = feeds + 1, row
    ends = np.empty(len(starts), np.int64)
    ends[after - 1] = feeds
    ends[np.concatenate((at[1:], [len(starts)])) - 1] = bounds[1:]
    return starts, ends, rows


def trimmed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans without ASCII white space at both ends; a span of white space becomes empty."""
    solid = np.flatnonzero(~IS_SPACE[data])
    a, b = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    some = a < b
    first, last = starts.copy(), starts.copy()
    first[some], last[some] = solid[a[some]], solid[b[some] - 1] + 1
    return first, last


def code_points(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Characters of each span."""
    count = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    return count[ends] - count[starts]
