import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline import streaming
from ledgerline.sources import SourceTables
from ledgerline.sources.keyed import KeyedTable
from tests.oracle import  rows_of_spark

JOBS = ["receipt_stream_latest", "receipt_stream_dedup", "lead_stream_hourly_counts", "policy_link_upsert"]


def _split_feed(spark, df, root, parts):
    """Write ``df`` as ``parts`` feed files in arrival order; returns their folders."""
    folders = []
    bucket = F.abs(F.xxhash64(*df.columns)) % parts
    for i in range(parts):
        path = os.path.join(root, f"arrival={i:03d}")
        df.filter(bucket == i).coalesce(1).write.parquet(path)
        folders.append(path)
    return folders


def test_dedup_restart_has_no_duplicates(spark, odd):
    receipts = SourceTables(spark, odd).receipts
    scratch = tempfile.mkdtemp(prefix="feed-")
    landing, staged = os.path.join(scratch, "landing"), os.path.join(scratch, "staged")
    parts = _split_feed(spark, receipts, staged, 2)
    os.makedirs(landing)
    job = os.path.join(scratch, "job")
    for part in parts:
        os.rename(part, os.path.join(landing, os.path.basename(part)))
        streaming.start_receipt_dedup(spark, os.path.join(landing, "*", "*.parquet"), job).awaitTermination()
    out = spark.read.parquet(os.path.join(job, "table"))
    assert out.count() == out.select("rdocnum").distinct().count() == receipts.select("rdocnum").distinct().count()


def test_hourly_counts_include_late_leads_and_count_repeats_once(spark, odd):
    leads = SourceTables(spark, odd).leads
    scratch = tempfile.mkdtemp(prefix="feed-")
    landing = os.path.join(scratch, "landing")
    dated = leads.filter(F.col("created").isNotNull())
    t = dated.agg(F.expr("percentile_approx(created, 0.5)")).first()[0]
    c = F.col("created")
    # Arrival order: the past, then five days after t, then the ten days before t (late by
    # at most fifteen days against the newest lead seen), then the rest, then every lead
    # delivered again.
    arrivals = [
        dated.filter(c < F.lit(t) - F.expr("INTERVAL 10 DAYS")),
        dated.filter((c >= F.lit(t)) & (c <= F.lit(t) + F.expr("INTERVAL 5 DAYS"))),
        dated.filter((c >= F.lit(t) - F.expr("INTERVAL 10 DAYS")) & (c < F.lit(t))),
        dated.filter(c > F.lit(t) + F.expr("INTERVAL 5 DAYS")),
        leads,
    ]
    job = os.path.join(scratch, "job")
    for i, part in enumerate(arrivals):
        part.coalesce(1).write.parquet(os.path.join(landing, f"arrival={i:03d}"))
        q, table = streaming.start_lead_hourly_counts(spark, os.path.join(landing, "*", "*.parquet"), job)
        q.awaitTermination()
    want = (dated.groupBy(F.date_trunc("hour", c).cast("timestamp_ntz").alias("window_start"))
            .agg(F.countDistinct("row_id").alias("lead_count")))
    got = table.latest().select("window_start", "lead_count")
    assert rows_of_spark(got) == rows_of_spark(want)


def test_an_update_rewrites_only_the_buckets_of_its_keys(spark):
    schema = T.StructType([T.StructField("policy", T.StringType()), T.StructField("n", T.IntegerType())])
    root = tempfile.mkdtemp(prefix="keyed-")
    table = KeyedTable(spark, root, schema, "policy", buckets=8)
    frame = lambda rows: spark.createDataFrame(rows, schema)
    replace = lambda previous, batch: previous.join(batch.select("policy"), "policy", "left_anti").unionByName(batch.filter("n IS NOT NULL"))
    rows = {f"P{n}": n for n in range(100)}
    table.create(frame([*rows.items()]))
    first = table.placement(0)
    for version in range(1, 7):
        rows["P7"] = version
        table.update(frame([("P7", version)]), version, replace)
    assert sum(first[bucket] != at for bucket, at in table.placement(6).items()) == 1
    assert {r.policy: r.n for r in table.latest().collect()} == rows
    table.update(frame([("P7", 6)]), 6, replace)  # a repeated update
    assert {r.policy: r.n for r in table.latest().collect()} == rows and table.latest().count() == 100
    assert not os.path.exists(f"{root}/version=1/_bucket={next(b for b, at in table.placement(6).items() if at)}")
    table.update(frame([(policy, None) for policy in rows]), 7, replace)
    assert table.latest().count() == 0 and table.latest_version() == 7
