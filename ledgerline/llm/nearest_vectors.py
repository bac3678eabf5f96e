"""Approximate nearest neighbours by several shifted Hilbert curves.

Each curve orders all vectors by a Hilbert key of a rotated, shifted projection, and cuts the
order into blocks of equally many vectors. A query is compared with its own and the two
neighbouring blocks of every curve; the best of all curves are ranked by their exact inner
products. Every block holds more vectors than a query has neighbours, so small tables have fewer
blocks and the smallest are compared whole.

Vectors that are equal are indexed once, with their smallest ids. The share of a block is fixed,
so recall stays as the table grows. Data without close neighbours, like random directions, need
wide blocks; for clustered data more ``blocks`` and fewer ``curves`` do.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.frames import record_batch, stored, table

NEIGHBOURS = 20
CURVES = 16
BLOCKS = 30
PROJECTED = 10
KEY_BITS = 6
# Vectors that fit the projection's range; all vectors are indexed.
FITTED_VECTORS = 10_000
# Vectors and queries compared in one task at most, on average.
GROUP_VECTORS = 20_000
GROUP_QUERIES = 2_000


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of each row of cell numbers below ``2**bits``.

    The cells are turned into the transposed form of the key by undoing the curve's rotations
    from the largest cell size down, followed by a Gray code over all axes.
    """
    x = cells.astype(np.int64).T.copy()
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            upper = (axis >> bit) & 1 == 1
            swapped = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swapped)
            axis ^= swapped
    for n in range(1, len(x)):
        x[n] ^= x[n - 1]
    turned = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        turned ^= np.where((x[-1] >> bit) & 1 == 1, (1 << bit) - 1, 0)
    x ^= turned
    keys = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            keys = (keys << 1) | ((axis >> bit) & 1)
    return keys


class Curves:
    """Rotations, shifts and ranges of all curves, the same for every task."""

    def __init__(self, sample: np.ndarray, curves: int, seed: int = 7):
        rng, size = np.random.default_rng(seed), sample.shape[1]
        self.turns = [np.linalg.qr(rng.normal(size=(size, size)))[0][:, :PROJECTED] for _ in range(curves)]
        self.low = [(sample @ t).min(0) for t in self.turns]
        self.span = [np.maximum((sample @ t).max(0) - low, 1e-300) for t, low in zip(self.turns, self.low)]
        self.shifts = [rng.random(t.shape[1]) / 2 for t in self.turns]

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        top = (1 << KEY_BITS) - 1
        return np.stack([hilbert_keys((np.clip((vectors @ t - low) / span, 0, 1) / 2 + shift) * top, KEY_BITS)
                         for t, low, span, shift in zip(self.turns, self.low, self.span, self.shifts)], 1)


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Rows with an id and a finite, non-zero vector of the table's most frequent length."""
    v = F.col("vector")
    whole = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector")).filter(
        F.col("vec_id").isNotNull() & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists(v, lambda x: x != 0))
    usual = whole.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return whole.filter(F.size("vector") == (usual.n if usual else 0))


def block_ends(ordered: DataFrame, curves: int, total: int, blocks: int) -> list[list[tuple[int, int]]]:
    """Key and id of the last vector of every block but the last, for each curve.

    ``ordered`` has ``curve``, ``key`` and ``rep`` of all ``total`` vectors on every curve. The
    places come from one distributed sort, so equal keys are divided too.
    """
    order = ["curve", "key", "rep"]
    ranked = stored(ordered.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("at", F.monotonically_increasing_id()), "curve-order")
    # The upper bits of ``at`` number the partition, the lower ones the row in it.
    sizes = sorted(tuple(r) for r in ranked.groupBy(F.shiftright("at", 33)).count().collect())
    starts = np.cumsum([0, *(n for _, n in sizes)])
    wanted = [curve * total + total * n // blocks - 1 for curve in range(curves) for n in range(1, blocks)]
    held = np.searchsorted(starts, wanted, "right") - 1
    places = [(sizes[part][0] << 33) + int(place - starts[part]) for part, place in zip(held, wanted)]
    ends: list[list[tuple[int, int]]] = [[] for _ in range(curves)]
    for row in sorted(ranked.filter(F.col("at").isin(places)).collect()) if places else ():
        ends[row.curve].append((row.key, row.rep))
    return ends


def nearest(vectors: DataFrame, query_every: int, k: int = NEIGHBOURS, curves: int = CURVES, blocks: int = BLOCKS,
            id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` nearest found for every row whose id is divisible by ``query_every``.

    Nearness is the inner product in double precision; ties go to the smaller id, and a query is
    not its own neighbour. Vectors that are null, zero, of another length than most, or that hold
    a null or non-finite number take no part. Rows repeated with one id count once.
    """
    spark = vectors.sparkSession
    rows = usable_vectors(vectors, id_column, vector_column).dropDuplicates(["vec_id"])
    order = Window.partitionBy("vector").orderBy("vec_id")
    known = stored(rows.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k + 1)
                   .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
                   .withColumn("rep", F.col("ids")[0]), "distinct-vectors")
    sample = known.select("vector").limit(FITTED_VECTORS).toPandas()["vector"]
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    fitted = spark.sparkContext.broadcast(Curves(np.stack(sample), curves))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                keys = fitted.value.keys(batch.column(1).flatten().to_numpy().reshape(len(batch), -1))
                yield record_batch(rep=batch.column(0), vector=batch.column(1), keys=pa.array(list(keys), pa.list_(pa.int64())))

    keyed = lambda df: df.mapInArrow(place, "rep long, vector array<double>, keys array<long>")
    placed = stored(keyed(known.select("rep", "vector")), "hilbert-keys")
    total = placed.count()
    blocks = max(1, min(blocks, total // (k + 1)))
    on_curves = lambda df: df.select("rep", "vector", F.posexplode("keys").alias("curve", "key"))
    ends = spark.sparkContext.broadcast(block_ends(on_curves(placed), curves, total, blocks))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reps, keys = batch.column(0).to_pylist(), batch.column(2).to_pylist()
            held = [[bisect_left(e, (key, rep)) for e, key in zip(ends.value, row)] for rep, row in zip(reps, keys)]
            yield record_batch(rep=batch.column(0), vector=batch.column(1), blocks=pa.array(held, pa.list_(pa.int32())))

    each = lambda df: (df.mapInArrow(number, "rep long, vector array<double>, blocks array<int>")
                       .select("rep", "vector", F.posexplode("blocks").alias("curve", "block")))
    parts = max(1, round(total / blocks / GROUP_VECTORS))
    query_parts = max(1, round(total / query_every / blocks * 3 / GROUP_QUERIES))
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("rep"), F.lit(n)).cast("int")
    stood = each(placed).withColumn("part", dealt(parts)).withColumn("query_part", spread(query_parts))
    asked = (each(keyed(rows.filter(F.col("vec_id") % query_every == 0).select(F.col("vec_id").alias("rep"), "vector")))
             .withColumn("block", F.explode(F.sequence(F.greatest(F.col("block") - 1, F.lit(0)), F.least(F.col("block") + 1, F.lit(blocks - 1)))))
             .withColumn("query_part", dealt(query_parts)).withColumn("part", spread(parts)))

    def compare(queries: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(index):
            return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "rep": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})
        index = index.sort_values("rep")
        q, x, reps = np.stack(queries["vector"]), np.stack(index["vector"]), index["rep"].to_numpy()
        best = min(k + 1, len(x))
        near = np.concatenate([np.argsort(-(q[a:a + 256] @ x.T), axis=1, kind="stable")[:, :best] for a in range(0, len(q), 256)])
        asked_row = np.repeat(np.arange(len(q)), best)
        # Summed in one fixed order, so that a pair has the same score wherever it is found.
        return pd.DataFrame({"query_id": queries["rep"].to_numpy()[asked_row], "rep": reps[near.ravel()],
                             "score": (q[asked_row] * x[near.ravel()]).sum(1)})

    by = ["curve", "block", "part", "query_part"]
    found = (asked.groupBy(*by).cogroup(stood.groupBy(*by)).applyInPandas(compare, "query_id long, rep long, score double")
             .groupBy("query_id", "rep").agg(F.max("score").alias("score")))
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "rep")
    best = found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k + 1).drop("rank")
    return (best.join(known.select("rep", "ids"), "rep").select("query_id", "score", F.explode("ids").alias("vec_id"))
            .filter("vec_id != query_id")
            .withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
            .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return nearest(table(spark, base_dir, "embeddings"), query_every=20)
