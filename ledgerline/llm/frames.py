"""Small helpers that the corpus operators share: stored intermediates and Arrow row passing."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import run_folder


# Folders that ``stored`` has written since each open ``stored_alone`` began.
_PASSING: list[list[str]] = []


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work folder and read it back.

    Cuts the lineage, so that later steps neither repeat the work nor depend on the disks of
    the executors that did it. What only that work needed is then released.
    """
    path = run_folder(df.sparkSession, name)
    if _PASSING:
        _PASSING[-1].append(path)
    df.write.option("compression", "zstd").parquet(path)
    release_unused(df.sparkSession)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_alone(spark: SparkSession, make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store the frame that ``make`` returns, and delete the folders that were stored on the way to it."""
    made: list[str] = []
    _PASSING.append(made)
    try:
        result = stored(make(), name)
        made.pop()
        return result
    finally:
        _PASSING.pop()
        for folder in made:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def release_unused(spark: SparkSession) -> None:
    """Let Spark drop shuffle files and broadcasts that no frame refers to any more.

    It does so only after the driver has collected garbage, which on a driver with little to do may
    take half an hour; until then they fill disks, and the driver's memory grows.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


# A key with more than this share of all rows is joined by broadcast. There are fewer such keys than
# one over the share, however many rows there are.
FREQUENT_SHARE = 0.001


def join_frequent_apart(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """``rows`` left-joined to ``lookup``, which has one row for each key, without a task for all rows of one key.

    ``rows`` should be stored, because it is read several times.
    """
    named = rows.filter(F.col(key).isNotNull())
    frequent = named.groupBy(key).count().filter(F.col("count") > FREQUENT_SHARE * rows.count()).select(key)
    found = stored(frequent.join(lookup, key, "left"), "frequent-keys")
    return (named.join(F.broadcast(found), key)
            .unionByName(named.join(F.broadcast(found.select(key)), key, "left_anti").join(lookup, key, "left"))
            .unionByName(rows.filter(F.col(key).isNull()), allowMissingColumns=True))


def column_bytes(df: DataFrame, column: str) -> int:
    """Bytes in all values of a text or binary column."""
    return df.agg(F.sum(F.octet_length(column))).first()[0] or 0


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def row_slices(sizes, limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges whose sizes add up to about ``limit``; one row may exceed it."""
    first, total = 0, 0
    for row, size in enumerate(sizes):
        if total and total + size > limit:
            yield first, row
            first, total = row, 0
        total += size
    if len(sizes) > first:
        yield first, len(sizes)


def record_batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict(columns)
