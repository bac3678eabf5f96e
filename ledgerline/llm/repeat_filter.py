"""Finds the hashes that may occur more than once in a corpus, in bounded memory.

Two Bloom filters, one of hashes seen once and one of hashes seen again, are cut into blocks by
the hashes' upper bits. Tasks send four bytes for each distinct hash of a block; one task for
each block streams them through its part of both filters. Every repeated hash is found. Others
pass by chance, more of them the fuller the filters are, so whoever uses the filter confirms its
findings exactly; its size only decides how much that work is. The filter grows with the number of
hashes until it is as large as a broadcast should be; from there on more and more is confirmed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.llm.frames import record_batch

BLOCKS = 64
# One block has 2**21 to 2**24 bits, which makes 16 to 128 MB for the whole filter.
LEAST_BLOCK_BITS, MOST_BLOCK_BITS = 21, 24
BITS_PER_HASH = 8
# Distinct hashes held by a task before it sends them on.
HELD_HASHES = 2_000_000


def block_bits(hashes: int) -> int:
    """The power of two that is one block's size, for so many distinct hashes."""
    return min(max((hashes * BITS_PER_HASH // BLOCKS).bit_length(), LEAST_BLOCK_BITS), MOST_BLOCK_BITS)


def _places(marks: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two places of a hash's lower half in a filter of ``2 ** bits`` bits."""
    return marks & np.uint32((1 << bits) - 1), (marks * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)


class RepeatFilter:
    """Hashes seen, or seen again, at least; some others pass too."""

    def __init__(self, blocks: dict[int, bytes], bits: int):
        self.bits, self.packed = bits, np.zeros((BLOCKS, (1 << bits) // 8), np.uint8)
        for block, held in blocks.items():
            self.packed[block] = np.frombuffer(held, np.uint8)

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        block, found = (hashes >> np.uint64(58)).astype(np.int64), np.ones(len(hashes), bool)
        for bit in _places(hashes.astype(np.uint32), self.bits):
            found &= (self.packed[block, bit >> 3] >> (7 - (bit & 7)).astype(np.uint8)) & 1 == 1
        return found


def _sent(hashes: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Blocks with each distinct hash once, and once more if it was there repeatedly."""
    kinds, counts = np.unique(hashes, return_counts=True)
    kinds = np.repeat(kinds, np.minimum(counts, 2))
    ends = np.searchsorted(kinds >> np.uint64(58), np.arange(BLOCKS + 1, dtype=np.uint64))
    yield record_batch(block=pa.array(np.arange(BLOCKS, dtype=np.int32)),
                       marks=pa.array([kinds[a:b].astype("<u4").tobytes() for a, b in zip(ends, ends[1:])], pa.binary()))


def find_members(rows: DataFrame, expected: int) -> RepeatFilter:
    """The filter of hashes seen at all, over the only column of ``rows``, of 64-bit hashes."""
    return find_repeats(rows, lambda column: iter([column.to_numpy(zero_copy_only=False).view(np.uint64)]), expected, least=1)


def find_repeats(docs: DataFrame, hashes_of: Callable[[pa.Array], Iterator[np.ndarray]], expected: int, least: int = 2) -> RepeatFilter:
    """The filter over all hashes that ``hashes_of`` finds in the only column of ``docs``.

    With ``least`` 1 it passes every hash that occurs, with 2 every one that occurs repeatedly.
    ``expected`` is about the number of distinct hashes; the filter's size follows it.
    """
    bits = block_bits(expected)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for hashes in hashes_of(batch.column(0)):
                held.append(hashes)
                size += len(hashes)
                if size >= HELD_HASHES:
                    yield from _sent(np.concatenate(held))
                    held, size = [], 0
        if held:
            yield from _sent(np.concatenate(held))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, marks in zip(batch.column(0).to_pylist(), batch.column(1)):
                once, again = filters.setdefault(block, np.zeros((2, 1 << bits), bool))
                marks = np.frombuffer(marks.as_py(), "<u4")
                first, second = _places(marks, bits)
                seen = once[first] & once[second]
                seen[1:] |= marks[1:] == marks[:-1]
                again[first[seen]] = again[second[seen]] = True
                once[first] = once[second] = True
        for block, seen in filters.items():
            yield record_batch(block=pa.array([block], pa.int32()), marks=pa.array([np.packbits(seen[least - 1]).tobytes()], pa.binary()))

    kind = "block int, marks binary"
    merged = docs.mapInArrow(send, kind).repartition(BLOCKS, "block").mapInArrow(merge, kind)
    return RepeatFilter({row.block: row.marks for row in merged.collect()}, bits)
