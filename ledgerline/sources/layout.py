"""Physical layout of the sources for large clusters: the policy-keyed tables bucketed by
policy number, so joins and aggregations on it read co-partitioned data with no shuffle."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ledgerline.sources.loader import load_table

# Tables keyed by policy number, the key of most joins and roll-ups.
POLICY_KEYED_TABLES = ("policies", "policy_dates", "cover_lines", "receipts")


def bucket_sources(spark: SparkSession, base_dir: str, database: str, location: str, buckets: int,
                   tables: tuple[str, ...] = POLICY_KEYED_TABLES, key: str = "chdrnum") -> None:
    """Store ``tables`` from ``base_dir`` as catalog tables of ``database`` (created at
    ``location`` if missing), bucketed and sorted by ``key`` into ``buckets`` buckets."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name in tables:
        (load_table(spark, base_dir, name).write.mode("errorifexists").format("parquet")
         .bucketBy(buckets, key).sortBy(key).saveAsTable(f"{database}.{name}"))
