"""Groups of documents whose sets of word shingles have a high Jaccard similarity.

The search is a T-occurrence search in inverted lists. Two documents that are similar enough
share at least T shingles. A document's longest lists, T - 1 of them, are set aside; a partner
must then stand in one of its remaining, short lists, and only such candidates are looked up in
the long ones, which here means comparing the two whole sets.

Which lists are long is decided by counts of all shingles in a table of fixed size. Documents
with equal sets count once. Within a list every document is first compared with the list's best
placed one; only pairs that are then still in different groups are compared with each other, so
a group of near copies costs its size and not its square. No possible link is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import column_bytes, join_frequent_apart, record_batch, stored, table
from ledgerline.llm.repeat_filter import find_members, find_repeats
from ledgerline.llm.textbytes import mix, shingles, text_slices
from ledgerline.operators.graph import pair_components

# Counters of the shingle counts, by the hashes' upper bits, and the blocks they are summed in.
COUNTER_BITS = 20
COUNTER_BLOCKS = 16


def document_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row and ascending distinct shingles of every text."""
    for a, b, data, bounds in text_slices(column):
        hashes, rows = shingles(data, bounds, words)
        edge = np.searchsorted(rows, np.arange(b - a + 1))
        for row in range(b - a):
            yield a + row, np.unique(hashes[edge[row]:edge[row + 1]])


def set_key(held: np.ndarray) -> int | None:
    """A hash of a whole set; none for the empty one."""
    return int(mix(np.array([mix(held).sum()], np.uint64) + np.uint64(len(held))).view(np.int64)[0]) if len(held) else None


def count_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """Documents by the upper bits of their shingles, over the only column of ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            sets = [s for _, s in document_sets(batch.column(0), words)]
            if sets:
                total += np.bincount(np.concatenate(sets) >> np.uint64(64 - COUNTER_BITS), minlength=len(total))
        parts = total.astype("<u4").reshape(COUNTER_BLOCKS, -1)
        yield record_batch(block=pa.array(np.arange(COUNTER_BLOCKS, dtype=np.int32)), counts=pa.array([p.tobytes() for p in parts], pa.binary()))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[block] = sums.get(block, 0) + np.frombuffer(counts.as_py(), "<u4").astype(np.int64)
        for block, counts in sums.items():
            yield record_batch(block=pa.array([block], pa.int32()), counts=pa.array([np.minimum(counts, 0xFFFFFFFF).astype("<u4").tobytes()], pa.binary()))

    kind = "block int, counts binary"
    rows = texts.mapInArrow(count, kind).repartition(COUNTER_BLOCKS, "block").mapInArrow(add, kind).collect()
    counts = np.zeros((COUNTER_BLOCKS, (1 << COUNTER_BITS) // COUNTER_BLOCKS), np.uint32)
    for row in rows:
        counts[row.block] = np.frombuffer(row.counts, "<u4")
    return counts.ravel()


def _needed(percent: int, n, m):
    """Shingles that sets of ``n`` and ``m`` shingles must share: percent / (100 + percent) of both, rounded up."""
    return F.ceil((F.lit(percent) * (n + m)) / F.lit(100 + percent) - 1e-9)


def _possible(percent: int, x: str, y: str):
    """Whether two documents of one list can be similar, if it is the first list that they share."""
    n, m, i, j = (F.col(f"{side}.{c}") for c in ("n", "place") for side in (x, y))
    return 1 + F.least(n - i - 1, m - j - 1) >= _needed(percent, n, m)


def link_similar(docs: DataFrame, words: int, percent: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    Two documents are linked if 100 times the shingles they share are at least ``percent`` times
    the shingles of both. The component is the smallest id reachable over links. A null text and
    one without words have no shingles and are linked with nothing. Repeated rows are returned
    each; a document without an id is compared like any other, but never names a component.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    # Documents without an id share one place before all others while sets are compared.
    docs = docs.withColumn("doc", F.coalesce("doc_id", F.lit(-(1 << 63))))
    context = docs.sparkSession.sparkContext
    counts = context.broadcast(count_shingles(docs.select("text"), words))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, lists = [], [], []
            for _, held in document_sets(batch.column(1), words):
                n = len(held)
                sizes.append(n)
                keys.append(set_key(held))
                order = np.lexsort((held, counts.value[held >> np.uint64(64 - COUNTER_BITS)]))
                lists.append(held[order[:n - -(-percent * n // 100) + 1]].tobytes() if n else b"")
            yield record_batch(doc_id=batch.column(0), n=pa.array(sizes, pa.int64()), set_key=pa.array(keys, pa.int64()),
                               lists=pa.array(lists, pa.binary()))

    signed = (stored(docs.select("doc_id", "text").mapInArrow(sign, "doc_id long, n long, set_key long, lists binary"), "shingle-lists")
              .withColumn("doc", F.coalesce("doc_id", F.lit(-(1 << 63)))))
    repeated = context.broadcast(find_repeats(
        signed.select("lists"), lambda column: iter([np.frombuffer(b"".join(column.to_pylist()), np.uint64)]),
        column_bytes(signed, "lists") // 8))

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(x, np.uint64) for x in batch.column(2).to_pylist()]
            each = np.array([len(x) for x in held])
            if each.sum():
                shingle, row = np.concatenate(held), np.repeat(np.arange(len(held)), each)
                place = np.arange(len(row)) - np.repeat(np.cumsum(each) - each, each)
                at = np.flatnonzero(repeated.value.passes(shingle))
                yield record_batch(shingle=pa.array(shingle[at].view(np.int64)), set_key=batch.column(1).take(pa.array(row[at])),
                                   n=batch.column(0).take(pa.array(row[at])), place=pa.array(place[at]))

    posted = stored(signed.select("n", "set_key", "lists").mapInArrow(post, "shingle long, set_key long, n long, place long")
                    .distinct(), "inverted-lists")
    best = (posted.groupBy("shingle").agg(F.min(F.struct("place", "set_key", "n")).alias("y"), F.max("set_key").alias("last"),
                                          F.min("set_key").alias("first")).filter("first < last").select("shingle", "y"))
    lists = stored(posted.join(best, "shingle").select("shingle", F.struct("place", "set_key", "n").alias("x"), "y"), "shared-lists")

    shown = signed.filter("set_key is not null").groupBy("set_key").agg(F.min("doc").alias("doc"))
    short_lists = signed.select("doc", "set_key", "n", "lists").dropDuplicates(["set_key", "doc"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pairs that share as many short lists as the overlap that they need implies."""
        for batch in batches:
            a, b, doc_a, doc_b, n, m, lists_a, lists_b = batch.columns
            n, m = n.to_numpy(), m.to_numpy()
            needed = -(-percent * (n + m) // (100 + percent)) + 1 - np.maximum(-(-percent * n // 100), -(-percent * m // 100))
            common = [len(np.intersect1d(np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64), assume_unique=True))
                      for x, y in ((x.as_py(), y.as_py()) for x, y in zip(lists_a, lists_b))]
            yield record_batch(a=a, b=b, doc_a=doc_a, doc_b=doc_b).filter(pa.array(np.array(common, np.int64) >= needed))

    def similar(pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) of sets that are similar: first by their short lists, then whole."""
        side = lambda df, c: df.select(*[F.col(x).alias(c if x == "set_key" else f"{x}_{c}") for x in df.columns])
        for c in "ab":
            pairs = pairs.join(side(shown, c), c)
        for c in "ab":
            pairs = pairs.join(side(short_lists, c), [c, f"doc_{c}"])
        likely = stored(pairs.select("a", "b", "doc_a", "doc_b", "n_a", "n_b", "lists_a", "lists_b")
                        .mapInArrow(merge, "a long, b long, doc_a long, doc_b long"), "likely-pairs")
        members = context.broadcast(find_members(likely.select(F.explode(F.array(F.xxhash64("doc_a"), F.xxhash64("doc_b")))).distinct(),
                                                 2 * likely.count()))

        def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = pa.array(np.flatnonzero(members.value.passes(batch.column(2).to_numpy().view(np.uint64))))
                held = [s for _, s in document_sets(batch.column(1).take(at), words)]
                yield record_batch(doc=batch.column(0).take(at), set_key=pa.array([set_key(s) for s in held], pa.int64()),
                                   held=pa.array([s.view(np.int64) for s in held], pa.list_(pa.int64())))

        sets = (docs.select("doc", "text", F.xxhash64("doc")).mapInArrow(show, "doc long, set_key long, held array<long>")
                .dropDuplicates(["set_key", "doc"]))
        for c in "ab":
            likely = likely.join(side(sets, c), [c, f"doc_{c}"])
        common = F.size(F.array_intersect("held_a", "held_b"))
        return likely.filter(100 * common >= percent * (F.size("held_a") + F.size("held_b") - common)).select("a", "b")

    pair = lambda x, y: (F.least(f"{x}.set_key", f"{y}.set_key").alias("a"), F.greatest(f"{x}.set_key", f"{y}.set_key").alias("b"))
    tried = stored(lists.filter((F.col("x.set_key") != F.col("y.set_key")) & _possible(percent, "x", "y")).select(*pair("x", "y")).distinct(), "pairs")
    links = stored(similar(tried), "links")
    groups = pair_components(links)
    # Members of a list outside the group of its best placed one, against all members of other groups.
    grouped = (lists.join(groups.withColumnRenamed("node", "k"), F.col("x.set_key") == F.col("k"), "left")
               .select("shingle", "x", "y", F.coalesce("component", "x.set_key").alias("group")))
    main = grouped.filter("x.set_key = y.set_key").select("shingle", F.col("group").alias("main"))
    grouped = stored(grouped.drop("y").join(main, "shingle"), "grouped-lists")
    outside = grouped.filter("group != main").select("shingle", F.col("x").alias("y"), F.col("group").alias("other"), F.lit(True).alias("out"))
    rest = (grouped.join(outside, "shingle")
            .filter((F.col("group") != F.col("other")) & ((F.col("group") == F.col("main")) | (F.col("x.set_key") < F.col("y.set_key")))
                    & _possible(percent, "x", "y"))
            .select(*pair("x", "y")).distinct().join(tried, ["a", "b"], "left_anti"))
    groups = pair_components(links.unionByName(stored(similar(rest), "links")))

    named = stored(join_frequent_apart(signed.drop("lists", "doc"), groups.withColumnRenamed("node", "set_key"), "set_key")
                   .select("doc_id", "n", F.coalesce("component", "set_key").alias("root")), "rooted-documents")
    smallest = stored(named.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id")), "group-names")
    return join_frequent_apart(named, smallest, "root").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def similar_document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of the corpus: 4-word shingles, similarity of 0.85 or more."""
    return link_similar(table(spark, base_dir, "documents"), words=4, percent=85)
