"""The feed jobs.

* receipt_stream_latest: each policy's newest temporary receipts (undated newest, ties
  and exact repeats kept), late receipts included.
* receipt_stream_dedup: receipt documents appended once, however late a copy arrives.
* lead_stream_hourly_counts: distinct leads per creation hour, 21 days of lateness allowed.
* policy_link_upsert: each policy's current proposal, upserted as proposals arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerline.operators import top_per_key
from ledgerline.session import run_folder
from ledgerline.sources.keyed import BUCKETS, KeyedTable
from ledgerline.sources.loader import feed_glob, read_feed_stream
from ledgerline.sources.schemas import SCHEMAS

LATEST_RECEIPT_COLUMNS = ("chdrnum", "ttmprcno", "rdocnum", "datime")
POLICY_LINK_COLUMNS = ("policy_no", "pos_application_rk", "pos_application_no", "record_created_dt",
                       "application_status_rk")
LEAD_LATENESS = "21 days"
HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()), T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("lead_count", T.LongType())])


def _subschema(name: str, cols) -> T.StructType:
    fields = {f.name: f for f in SCHEMAS[name].fields}
    return T.StructType([fields[c] for c in cols])


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


# Newest receipts -------------------------------------------------------------------------

def merge_latest_receipts(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """The newest receipts per policy over the kept rows and a new batch."""
    return top_per_key(previous.unionByName(batch), ["chdrnum"], [F.col("datime").desc_nulls_first()])


def start_receipt_latest(spark: SparkSession, feed: str, folder: str, available_now: bool = True,
                         interval: str = "1 minute", max_files: int | None = None,
                             buckets: int = BUCKETS) -> tuple[StreamingQuery, KeyedTable]:
    table = KeyedTable(spark, f"{folder}/table", _subschema("receipts", LATEST_RECEIPT_COLUMNS), "chdrnum", buckets)
    stream = read_feed_stream(spark, feed, "receipts", max_files).select(*LATEST_RECEIPT_COLUMNS)
    writer = (stream.writeStream.foreachBatch(table.merger(merge_latest_receipts))
              .option("checkpointLocation", f"{folder}/checkpoint"))
    return _trigger(writer, available_now, interval).start(), table


# Distinct receipt documents --------------------------------------------------------------

def start_receipt_dedup(spark: SparkSession, feed: str, folder: str, available_now: bool = True,
                        interval: str = "1 minute", max_files: int | None = None) -> StreamingQuery:
    """Append each receipt document once. The state holds every document number seen
    (RocksDB-backed on large feeds), so copies are removed at any delay; the file sink's
    log makes the appends exactly-once across restarts."""
    stream = read_feed_stream(spark, feed, "receipts", max_files).dropDuplicates(["rdocnum"])
    writer = (stream.writeStream.format("parquet").outputMode("append")
              .option("path", f"{folder}/table").option("checkpointLocation", f"{folder}/checkpoint"))
    return _trigger(writer, available_now, interval).start()


# Hourly lead counts ----------------------------------------------------------------------

def _wall_time(column: str) -> F.Column:
    """An instant as its time in UTC, whatever the session's time zone is."""
    return F.expr(f"TIMESTAMP_NTZ'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, unix_seconds({column}))")


def hourly_lead_counts(leads: DataFrame, lateness: str = LEAD_LATENESS) -> DataFrame:
    """Distinct leads per creation hour; creation times have no zone and are taken as UTC. Copies share row id and creation time, so the
    de-duplication on both is bounded by the watermark and its state is evicted with it."""
    timed = (leads.filter(F.col("created").isNotNull())
             .withColumn("_event", F.concat(F.col("created").cast("string"), F.lit("Z")).cast("timestamp"))
             .withWatermark("_event", lateness)
             .dropDuplicates(["row_id", "_event"]))
    counts = timed.groupBy(F.window("_event", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("lead_count"))
    return counts.select(_wall_time("w.start").alias("window_start"), _wall_time("w.end").alias("window_end"), "lead_count")


def merge_window_counts(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """Updated windows replace their earlier counts (update mode sends whole counts)."""
    return previous.join(batch.select("window_start"), "window_start", "left_anti").unionByName(batch)


def start_lead_hourly_counts(spark: SparkSession, feed: str, folder: str, available_now: bool = True,
                             interval: str = "1 minute", max_files: int | None = None,
                             buckets: int = BUCKETS) -> tuple[StreamingQuery, KeyedTable]:
    table = KeyedTable(spark, f"{folder}/table", HOURLY_SCHEMA, "window_start", buckets)
    stream = hourly_lead_counts(read_feed_stream(spark, feed, "leads", max_files))
    writer = (stream.writeStream.outputMode("update").foreachBatch(table.merger(merge_window_counts))
              .option("checkpointLocation", f"{folder}/checkpoint"))
    return _trigger(writer, available_now, interval).start(), table


# Current proposal per policy -------------------------------------------------------------

def merge_policy_links(previous: DataFrame, batch: DataFrame) -> DataFrame:
    """One proposal per policy: newest creation time (undated newest), then largest key."""
    rows = previous.unionByName(batch.filter(F.col("policy_no").isNotNull()))
    w = Window.partitionBy("policy_no").orderBy(F.col("record_created_dt").desc_nulls_first(),
                                                F.col("pos_application_rk").desc_nulls_last())
    return rows.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")


def start_policy_link_upsert(spark: SparkSession, feed: str, folder: str, available_now: bool = True,
                             interval: str = "1 minute", max_files: int | None = None,
                             buckets: int = BUCKETS) -> tuple[StreamingQuery, KeyedTable]:
    table = KeyedTable(spark, f"{folder}/table", _subschema("applications", POLICY_LINK_COLUMNS), "policy_no", buckets)
    stream = read_feed_stream(spark, feed, "applications", max_files).select(*POLICY_LINK_COLUMNS)
    writer = (stream.writeStream.foreachBatch(table.merger(merge_policy_links))
              .option("checkpointLocation", f"{folder}/checkpoint"))
    return _trigger(writer, available_now, interval).start(), table


# Jobs: process everything available in a table's feed, then return the result --------------

def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def receipt_stream_latest(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Each policy's newest receipts, maintained from the receipt feed."""
    q, table = start_receipt_latest(spark, feed_glob(base_dir, "receipts"), folder or run_folder(spark, "receipt_latest"))
    _drain(q)
    return table.latest()


def receipt_stream_dedup(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """One row per receipt document from the receipt feed."""
    folder = folder or run_folder(spark, "receipt_dedup")
    _drain(start_receipt_dedup(spark, feed_glob(base_dir, "receipts"), folder))
    return spark.read.schema(SCHEMAS["receipts"]).parquet(f"{folder}/table")


def lead_stream_hourly_counts(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Distinct leads per creation hour from the lead feed."""
    q, table = start_lead_hourly_counts(spark, feed_glob(base_dir, "leads"), folder or run_folder(spark, "lead_hourly"))
    _drain(q)
    return table.latest()


def policy_link_upsert(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Each policy's current proposal, upserted from the proposal feed."""
    q, table = start_policy_link_upsert(spark, feed_glob(base_dir, "applications"),
                                        folder or run_folder(spark, "policy_link"))
    _drain(q)
    return table.latest()
