"""A result table dealt into buckets by its key, of which an update rewrites only those it touches.

Update ``n`` reads the buckets of its own keys as of update ``n - 1``, merges its rows and writes
these buckets anew; the others stay where they are. A small log then names the buckets written. An
update repeated after a failure rewrites the same files from the same inputs, so repeats change
nothing, and a reader sees the newest update in the log, which is always completely written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET = "_bucket"
# Enough for some gigabytes; a larger table needs a bucket for about each gigabyte.
BUCKETS = 16
# Updates whose state stays readable, at least: a repeated update needs the one before it.
READABLE_UPDATES = 3

Merge = Callable[[DataFrame, DataFrame], DataFrame]


class KeyedTable:
    """The table under folder ``root``; ``buckets`` must stay the same for its whole life."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, buckets: int = BUCKETS):
        self.spark, self.root, self.schema, self.key, self.buckets = spark, root.rstrip("/"), schema, key, buckets
        self._written: dict[int, list[int]] = {}  # updates by bucket that this object wrote and has not removed

    def _path(self, version: int, bucket: int | None = None) -> str:
        return f"{self.root}/version={version}" + ("" if bucket is None else f"/{BUCKET}={bucket}")

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(BUCKET, F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int"))

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(f"version long, {BUCKET} int, filled boolean").parquet(f"{self.root}/_updates/*")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def latest_version(self) -> int | None:
        """The newest complete update, or None before the first."""
        log = self._log()
        return None if log is None else log.agg(F.max("version")).first()[0]

    def placement(self, version: int) -> dict[int, int]:
        """The update that last wrote each bucket, as of ``version``; empty buckets are left out."""
        log = self._log()
        if log is None:
            return {}
        last = (log.filter((F.col("version") <= version) & (F.col(BUCKET) >= 0)).groupBy(BUCKET)
                .agg(F.max(F.struct("version", "filled")).alias("last")).filter("last.filled"))
        return {row[BUCKET]: row.version for row in last.select(BUCKET, "last.version").collect()}

    def read_version(self, version: int, only: set[int] | None = None) -> DataFrame:
        """All rows as of ``version``, or those of some buckets."""
        paths = [self._path(v, b) for b, v in sorted(self.placement(version).items()) if only is None or b in only]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def latest(self) -> DataFrame:
        version = self.latest_version()
        return self.read_version(-1 if version is None else version)

    def create(self, rows: DataFrame) -> None:
        """Fill the new table, as update 0."""
        self._write(rows, 0, set(range(self.buckets)))

    def update(self, batch: DataFrame, version: int, merge: Merge) -> None:
        """Update ``version``: ``merge(previous, batch)`` over the buckets in which ``batch`` has keys."""
        touched = {row[0] for row in self._bucketed(batch.select(self.key)).select(BUCKET).distinct().collect()}
        self._write(merge(self.read_version(version - 1, touched), batch), version, touched)

    def _write(self, rows: DataFrame, version: int, touched: set[int]) -> None:
        columns = [f.name for f in self.schema.fields]
        (self._bucketed(rows.select(*columns)).repartition(BUCKET).write.mode("overwrite")
         .partitionBy(BUCKET).parquet(self._path(version)))
        written = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(BUCKET, T.IntegerType())])).parquet(self._path(version))
        filled = {row[0] for row in written.select(BUCKET).distinct().collect()}
        # The row without a bucket marks updates that touch none.
        log = [(version, -1, False), *((version, bucket, bucket in filled) for bucket in sorted(touched))]
        (self.spark.createDataFrame(log, f"version long, {BUCKET} int, filled boolean").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.root}/_updates/{version}"))
        for bucket in filled:
            if version not in self._written.setdefault(bucket, []):
                self._written[bucket].append(version)
        self._remove_replaced(version - READABLE_UPDATES)

    def _remove_replaced(self, version: int) -> None:
        """Remove buckets that were replaced by ``version``, of those that this object wrote."""
        hadoop = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        for bucket, versions in self._written.items():
            while len(versions) > 1 and versions[1] <= version:
                path = hadoop(self._path(versions.pop(0), bucket))
                path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    def merger(self, merge: Merge) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that makes each micro-batch an update."""

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            # A merge may read the batch twice; kept, its stateful steps run once.
            batch = batch.select(*[f.name for f in self.schema.fields]).persist()
            self.update(batch, batch_id, merge)
            batch.unpersist()

        return write_batch
