"""Removal of passages that occur earlier in the corpus, exact to the byte.

Every string of 100 bytes has an anchor, the 24 bytes in it with the smallest hash, so equal
strings have equal anchors. Neighbouring strings mostly share theirs; such a run of strings is
compared as one. This keeps the index at one entry for some forty bytes of text:

1. A filter of anchors seen again picks the runs that may be repeated.
2. Equal runs are resolved at once: all but the first occurrence are repeats as a whole.
3. Runs that differ but share an anchor, as at the edges of a repeated passage, are compared
   string by string, anchor by anchor and in document order. Each batch of strings becomes a sorted
   array, is scanned against the arrays of earlier batches, and arrays of equal size merge, so that
   few remain.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import column_bytes, record_batch, stored, table
from ledgerline.llm.repeat_filter import RepeatFilter, find_repeats
from ledgerline.llm.textbytes import BASES, SpanHasher, mix, text_slices

MATCH_BYTES = 100
ANCHOR_BYTES = 24
# Bytes of text for each anchor, about.
ANCHOR_SPACING = 40
# Runs are dealt into shares by their anchors, and a task holds one share at a time. There are at
# least so many shares, and more if one would get more than so many anchors on average.
LEAST_SHARES = 4096
SHARE_ANCHORS = 1 << 14
# Bytes of text worked on at once, which take about a hundred times as much memory.
PIECE_BYTES = 1 << 18
# Runs held by a task before it deals them into shares.
HELD_RUNS = 1 << 17
# Stands for a missing document id; such rows come before all others.
NO_ID = -(1 << 63)


def anchored_runs(data: np.ndarray, bounds: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, ...]:
    """All runs of strings of ``length`` bytes with one anchor: text number, start of the first
    string in its text, number of strings, hash of the anchor, and hash of the run's bytes."""
    strings = len(data) - length + 1
    if strings <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    hasher = SpanHasher(data.astype(np.uint64))
    pieces = mix((hasher.sums[anchor:] - hasher.sums[:-anchor]) * hasher.down[:len(data) - anchor + 1])
    # Upper half: hash; lower half: place. The minimum is the leftmost smallest hash.
    least = (pieces & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(pieces), dtype=np.uint64)
    wide, width = 1, length - anchor + 1
    while wide * 2 <= width:
        least = np.minimum(least[:-wide], least[wide:])
        wide *= 2
    if wide < width:
        least = np.minimum(least[:strings], least[width - wide:width - wide + strings])
    place = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    inside = np.zeros(len(data) + 1, np.int32)
    whole = np.diff(bounds) >= length
    np.add.at(inside, bounds[:-1][whole], 1)
    np.add.at(inside, bounds[1:][whole] - length + 1, -1)
    inside = np.cumsum(inside)[:strings] > 0
    edge = np.ones(strings, bool)
    edge[1:] = (place[1:] != place[:-1]) | (inside[1:] != inside[:-1])
    edge[bounds[:-1][bounds[:-1] < strings]] = True
    starts = np.flatnonzero(edge)
    ends = np.append(starts[1:], strings)
    starts, ends = starts[inside[starts]], ends[inside[starts]]
    rows = np.searchsorted(bounds, starts, "right") - 1
    return rows, starts - bounds[rows], ends - starts, pieces[place[starts]], hasher(starts, ends + length - 1)


class StringLevels:
    """Strings seen so far, by their hashes, as sorted arrays of geometrically growing sizes."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, strings: np.ndarray) -> np.ndarray:
        """Which of the strings, in order, were seen before."""
        kinds, first, which = np.unique(strings, return_index=True, return_inverse=True)
        old = np.zeros(len(kinds), bool)
        for level in self.levels:
            at = np.searchsorted(level, kinds)
            old |= level[np.minimum(at, len(level) - 1)] == kinds
        fresh = kinds[~old]
        while self.levels and len(self.levels[-1]) <= len(fresh):
            fresh = np.sort(np.concatenate((fresh, self.levels.pop())), kind="stable")
        if len(fresh):
            self.levels.append(fresh)
        return old[which] | (first[which] != np.arange(len(strings)))


def text_pieces(column: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """First row, start in its text, bytes and boundaries of parts of the texts, with every string of ``length`` bytes in one part."""
    for a, b, data, bounds in text_slices(column, PIECE_BYTES):
        if len(data) <= PIECE_BYTES:
            yield a, 0, data, bounds
            continue
        # One long text, after empty ones at most.
        for start in range(0, len(data) - length + 1, PIECE_BYTES):
            piece = data[start:start + PIECE_BYTES + length - 1]
            yield b - 1, start, piece, np.array([0, len(piece)])


def suspected_runs(column: pa.Array, chosen: RepeatFilter, length: int, anchor: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Row, start, number, anchor and hash of the runs whose anchors pass the filter ``chosen``, their places in some bytes, and these."""
    for first, begin, data, bounds in text_pieces(column, length):
        rows, starts, counts, keys, runs = anchored_runs(data, bounds, length, anchor)
        at = np.flatnonzero(chosen.passes(keys))
        rows, starts = rows[at], starts[at]
        yield rows + first, starts + begin, counts[at], keys[at], runs[at], bounds[rows] + starts, data


def joined_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans in order; those that overlap or touch become one."""
    order = np.argsort(starts)
    starts, ends = starts[order], np.maximum.accumulate(ends[order])
    first = np.flatnonzero(np.concatenate(([True], starts[1:] > ends[:-1])))
    return starts[first], ends[np.append(first[1:], len(starts)) - 1]


def occurrence_hash(docs: np.ndarray, contents: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of one place in one document."""
    return mix(mix(docs.view(np.uint64) + contents.view(np.uint64) * np.uint64(BASES[1])) + starts.astype(np.uint64))


_RUN = np.dtype([("doc", "<i8"), ("content", "<i8"), ("start", "<i4"), ("n", "<i2"), ("anchor", "<u8"), ("run", "<u8")])


def remove_repeated_passages(docs: DataFrame, length: int = MATCH_BYTES, anchor: int = ANCHOR_BYTES,
                             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, the remaining bytes as ``kept``, ``n_bytes``, ``n_removed`` and ``n_spans``.

    A byte goes if a string of ``length`` bytes over it also starts earlier: in a document with a
    smaller id, or before in the same one. Strings are judged on the texts as given. A null text
    is empty. Rows that share an id are one document in which equal starts are equally early; rows
    without an id are one document before all others.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.coalesce(text_column, F.lit("")).alias("text"))
    docs = docs.withColumns({"doc": F.coalesce("doc_id", F.lit(NO_ID)), "content": F.xxhash64("text")})
    context = docs.sparkSession.sparkContext
    placed = docs.select("doc", "content", "text")

    def anchors(column: pa.Array) -> Iterator[np.ndarray]:
        for _, _, data, bounds in text_pieces(column, length):
            yield anchored_runs(data, bounds, length, anchor)[3]

    expected = column_bytes(docs, "text") // ANCHOR_SPACING
    shares = max(LEAST_SHARES, expected // SHARE_ANCHORS)
    repeated = context.broadcast(find_repeats(docs.select("text"), anchors, expected))

    def dealt(records: np.ndarray) -> pa.RecordBatch:
        share = (records["anchor"] >> np.uint64(20)).astype(np.int64) % shares
        order = np.argsort(share, kind="stable")
        held, begins = np.unique(share[order], return_index=True)
        return record_batch(share=pa.array(held), runs=pa.array(
            [records[order[a:b]].tobytes() for a, b in zip(begins, [*begins[1:], len(order)])], pa.binary()))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Suspected runs as packed records, dealt by their anchors."""
        held, size = [], 0
        for batch in batches:
            doc, content = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for rows, starts, counts, keys, runs, _, _ in suspected_runs(batch.column(2), repeated.value, length, anchor):
                records = np.empty(len(rows), _RUN)
                for name, values in zip(_RUN.names, (doc[rows], content[rows], starts, counts, keys, runs)):
                    records[name] = values
                held.append(records)
                size += len(records)
                if size >= HELD_RUNS:
                    yield dealt(np.concatenate(held))
                    held, size = [], 0
        if size:
            yield dealt(np.concatenate(held))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repeats of equal runs, and first occurrences of those that differ under one anchor."""
        rows = ((share, runs.as_py()) for batch in batches for share, runs in zip(batch.column(0).to_pylist(), batch.column(1)))
        for _, share in groupby(rows, key=lambda row: row[0]):
            r = np.frombuffer(b"".join(runs for _, runs in share), _RUN)
            r = r[np.lexsort((r["start"], r["doc"], r["run"], r["anchor"]))]
            new_run = np.ones(len(r), bool)
            new_run[1:] = (r["run"][1:] != r["run"][:-1]) | (r["anchor"][1:] != r["anchor"][:-1])
            # Equal places, as in repeated rows, are equally early.
            first = np.maximum.accumulate(np.where(new_run, np.arange(len(r)), 0))
            is_first = (r["doc"] == r["doc"][first]) & (r["start"] == r["start"][first])
            _, which = np.unique(r["anchor"], return_inverse=True)
            mixed = np.bincount(which, new_run)[which] > 1
            told = r[~is_first | mixed]
            yield record_batch(**{c: pa.array(told[c].astype(k)) for c, k in (("doc", "i8"), ("content", "i8"), ("start", "i4"), ("n", "i4"))},
                               unsure=pa.array(is_first[~is_first | mixed]))

    span = "doc long, content long, start int, n int"
    judged = stored(placed.mapInArrow(send, "share long, runs binary").repartition("share").sortWithinPartitions("share")
                    .mapInArrow(judge, f"{span}, unsure boolean"), "judged-runs")

    def places(column: pa.StructArray) -> Iterator[np.ndarray]:
        yield occurrence_hash(*(column.field(c).to_numpy() for c in range(3)))

    unsure = judged.filter("unsure").select(F.struct("doc", "content", "start"))
    edges = context.broadcast(find_repeats(unsure, places, unsure.count(), least=1))

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes of all unsure runs. A run that passes the filter by chance does no harm: it is as true as the others."""
        for batch in batches:
            doc, content = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for rows, starts, counts, keys, _, begins, data in suspected_runs(batch.column(2), repeated.value, length, anchor):
                at = np.flatnonzero(edges.value.passes(occurrence_hash(doc[rows], content[rows], starts)))
                raw = data.tobytes()
                yield record_batch(doc=pa.array(doc[rows[at]]), content=pa.array(content[rows[at]]), start=pa.array(starts[at].astype(np.int32)),
                                   anchor=pa.array(keys[at].view(np.int64)),
                                   shown=pa.array([raw[b:b + n + length - 1] for b, n in zip(begins[at], counts[at])], pa.binary()))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Neighbouring strings seen earlier, as spans."""
        levels, last, held = StringLevels(), None, None
        for batch in batches:
            # Repeated rows stand next to each other; one of them is enough.
            place = np.stack([batch.column(c).to_numpy() for c in range(3)], 1)
            fresh = np.ones(len(place), bool)
            fresh[1:] = (place[1:] != place[:-1]).any(1)
            fresh[:1] = last is None or (place[:1] != last).any()
            last, batch = place[-1:], batch.filter(pa.array(fresh))
            anchors = batch.column(3).to_numpy()
            for a, b, data, bounds in text_slices(batch.column(4), PIECE_BYTES):
                counts = np.diff(bounds) - length + 1
                row = np.repeat(np.arange(b - a), counts)
                offset = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                begins = bounds[row] + offset
                strings = SpanHasher(data.astype(np.uint64))(begins, begins + length)
                seen = levels.add(strings)
                if anchors[b - 1] != held:
                    # Equal strings have equal anchors, so only those of the last one may come again.
                    held, levels = anchors[b - 1], StringLevels()
                    levels.add(strings[anchors[a + row] == held])
                starts = seen & ~(np.concatenate(([False], seen[:-1])) & (offset > 0))
                ends = seen & ~(np.concatenate((seen[1:], [False])) & (offset < counts[row] - 1))
                at, to = np.flatnonzero(starts), np.flatnonzero(ends)
                rows = pa.array(row[at] + a)
                yield record_batch(doc=batch.column(0).take(rows), content=batch.column(1).take(rows),
                                   start=pa.array((batch.column(2).to_numpy()[row[at] + a] + offset[at]).astype(np.int32)),
                                   n=pa.array((to - at + 1).astype(np.int32)))

    partial = (placed.mapInArrow(show, "doc long, content long, start int, anchor long, shown binary")
               .repartition("anchor").sortWithinPartitions("anchor", "doc", "start", "content").mapInArrow(scan, span))
    spans = (judged.filter("not unsure").drop("unsure").unionByName(partial)
             .groupBy("doc", "content").agg(F.collect_set(F.struct("start", "n")).alias("repeats")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, bounds in text_slices(batch.column(1), PIECE_BYTES):
                kept, removed, parts = [], [], []
                for text, spans in zip((data[x:y] for x, y in zip(bounds, bounds[1:])), batch.column(2).slice(a, b - a)):
                    starts = ends = np.zeros(0, np.int64)
                    if spans.is_valid:
                        first, n = (spans.values.field(c).to_numpy().astype(np.int64) for c in ("start", "n"))
                        starts, ends = joined_spans(first, first + n + length - 1)
                    kept.append(b"".join(text[x:y].tobytes() for x, y in zip([0, *ends], [*starts, len(text)])))
                    removed.append(int((ends - starts).sum()))
                    parts.append(len(starts))
                yield record_batch(doc_id=batch.column(0).slice(a, b - a), kept=pa.array(kept, pa.binary()), n_bytes=pa.array(np.diff(bounds)),
                                   n_removed=pa.array(removed, pa.int64()), n_spans=pa.array(parts, pa.int64()))

    return (docs.join(spans, ["doc", "content"], "left").select("doc_id", "text", "repeats")
            .mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))


def repeated_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document of the corpus without earlier strings of 100 bytes."""
    return remove_repeated_passages(table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
