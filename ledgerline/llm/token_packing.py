"""Packing of documents into fixed-length training sequences.

Documents longer than a sequence are cut; full pieces are sequences already. The others are
dealt at random into groups of a fixed mean size, and each group is packed best-fit first and
then improved by local search: the emptiest sequence gives its pieces away, by moves or by
exchanges for smaller pieces, until it is empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.encoding import encoder, tokenizer_path
from ledgerline.llm.frames import record_batch, stored, table

SEQUENCE_TOKENS = 1024
DOCUMENT_END = 2
# Pieces packed together on average. One sequence in some thousand stays partly empty.
GROUP_PIECES = 6000
# Columns of a sequence's pieces, longest first, which exchanges try before they try all pieces.
FIRST_TRIED = 5

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, path: str, end_id: int = DOCUMENT_END, capacity: int = SEQUENCE_TOKENS,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Pieces of at most ``capacity`` tokens of every document, its end token included.

    A null text is empty and gives one piece with the end token alone. If a document is cut,
    its first piece takes the remainder and the others are full.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(path)
        encode = words.encode
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + end
                first = (len(ids) // 4 - 1) % capacity + 1
                cuts = [0, *range(first * 4, len(ids) + 1, capacity * 4)]
                rows += [(doc, n, a // 4, (b - a) // 4, zlib.crc32(ids[a:b])) for n, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield record_batch(**{n: pa.array(c, k) for n, k, c in zip(names, kinds, zip(*rows) if rows else [()] * 5)})
        words.clear()  # the process lives on, and later tasks of other kinds need the memory

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(pieces, PIECES)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Longest piece first, each into the fullest sequence with room for it."""
    bins: list[list[int]] = []
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while a sequence has exactly r free places
    for item in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        fitting = rooms >> lengths[item]
        if fitting:
            room = lengths[item] + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen = capacity, len(bins)
            bins.append([])
        bins[chosen].append(item)
        left = room - lengths[item]
        if left:
            by_room[left].append(chosen)
            rooms |= 1 << left
    return bins


def least_return(bins: list[list[int]], lengths: list[int], rooms: list[int], size: int) -> tuple[int, list[int]] | None:
    """The sequence that takes a piece of ``size`` for the least in return, and the columns of the
    one or two pieces that it returns, which are shorter together. Pieces stand longest first."""
    found, least = None, size
    for n, (pieces, room) in enumerate(zip(bins, rooms)):
        held, needed = [lengths[i] for i in pieces], size - room
        for column, length in enumerate(held):
            if needed <= length < least:
                found, least = (n, [column]), length
        a, b = 0, len(held) - 1
        while a < b:
            both = held[a] + held[b]
            if needed <= both < least:
                found, least = (n, [a, b]), both
            a, b = (a + 1, b) if both >= needed else (a, b - 1)
    return found


def empty_by_exchange(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Local search over the underfull sequences.

    Every step takes tokens from the emptiest sequence and adds them to a fuller one, so the sum
    of squared fills rises and the search ends. A step moves a piece, exchanges it for a shorter
    one, or exchanges it for two that are shorter together.
    """
    fills = [sum(lengths[i] for i in b) for b in bins]
    done = [b for b, f in zip(bins, fills) if f == capacity]
    open_bins = sorted((b for b, f in zip(bins, fills) if f < capacity), key=lambda b: -sum(lengths[i] for i in b))
    if not open_bins:
        return done
    width = FIRST_TRIED
    room = np.array([capacity - sum(lengths[i] for i in b) for b in open_bins])
    held = np.zeros((len(open_bins), width), np.int64)  # lengths of the longest pieces; 0: none
    pairs = list(combinations(range(width), 2))

    def show(n: int) -> None:
        open_bins[n].sort(key=lengths.__getitem__, reverse=True)
        held[n] = ([lengths[i] for i in open_bins[n][:width]] + [0] * width)[:width]
        room[n] = capacity - sum(lengths[i] for i in open_bins[n])

    for n in range(len(open_bins)):
        show(n)
    for source in range(len(open_bins) - 1, 0, -1):
        moved = True
        while moved and open_bins[source]:
            moved = False
            for item in list(open_bins[source]):
                size, free, kept = lengths[item], room[:source], held[:source]
                fits = np.flatnonzero(free >= size)
                if len(fits):
                    target, back = int(fits[np.argmin(free[fits])]), []
                else:
                    single = np.where((kept > 0) & (free[:, None] + kept >= size) & (kept < size), kept, size)
                    best = int(single.argmin())
                    target, column = divmod(best, width)
                    back, least = [column], single.flat[best]
                    if least >= size:
                        both = np.stack([np.where(kept[:, j] > 0, kept[:, i] + kept[:, j], 0) for i, j in pairs], 1)
                        double = np.where((both > 0) & (free[:, None] + both >= size) & (both < size), both, size)
                        best = int(double.argmin())
                        target, column = divmod(best, len(pairs))
                        back, least = list(pairs[column]), double.flat[best]
                        if least >= size:
                            more = np.flatnonzero(kept[:, -1])  # sequences with pieces not tried yet
                            found = least_return([open_bins[n] for n in more], lengths, free[more].tolist(), size)
                            if not found:
                                continue
                            target, back = int(more[found[0]]), found[1]
                returned = [open_bins[target][c] for c in back]
                open_bins[target] = [i for i in open_bins[target] if i not in returned] + [item]
                open_bins[source] = [i for i in open_bins[source] if i != item] + returned
                show(target)
                moved = True
                break
        if open_bins[source]:
            show(source)
    return done + [b for b in open_bins if b]


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece (column ``length``) its ``sequence_id`` and its ``offset`` there.

    ``pieces`` must be a stored table: it is read twice, and its row order deals the groups, so
    that repeated rows spread like any others.
    """
    place = F.monotonically_increasing_id()
    full = (pieces.filter(F.col("length") == capacity)
            .withColumns({"sequence_id": -place - 1, "offset": F.lit(0).cast("long")}))
    rest = pieces.filter(F.col("length") < capacity)
    groups = max(1, round(rest.count() / group_pieces))
    schema = rest.schema.add("sequence_id", "long").add("offset", "long")

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        number, lengths = int(group.pop("_group").iloc[0]), group["length"].tolist()
        bins = empty_by_exchange(best_fit(lengths, capacity), lengths, capacity)
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for n, items in enumerate(bins):
            at = 0
            for item in items:
                sequence[item], offset[item] = (number << 32) + n, at
                at += lengths[item]
        return group.assign(sequence_id=sequence, offset=offset)

    dealt = rest.withColumn("_group", F.pmod(F.xxhash64(place), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(pack, schema).unionByName(full)


def pack_documents(docs: DataFrame, path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = DOCUMENT_END) -> DataFrame:
    """Pieces of all documents with their places in as few sequences as the search finds."""
    return pack_pieces(stored(cut_documents(docs, path, end_id, capacity), "pieces"), capacity)


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document of the corpus, packed into sequences of 1024 tokens."""
    return pack_documents(table(spark, base_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
