"""Interval overlap join without enumerating every pair of a key.

Pairs of intervals of the same key that overlap are found by a bucketed range join: each
interval is emitted once per month bucket it spans (its end clipped to the key's last
start, since no later interval can begin after it), and each interval's start is looked
up in the bucket of that start. A pair is found exactly once, in the bucket where the
later interval begins, and only pairs that share a bucket are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _month_index(c):
    return (F.year(c) * 12 + F.month(c) - 1).cast("int")


def overlapping_pairs(df: DataFrame, key: str, start: str, end: str, order_cols: Sequence[str]) -> DataFrame:
    """Each unordered pair of distinct rows of the same ``key`` whose closed intervals share a
    day, as ``<col>_1`` / ``<col>_2`` with row 1 not after row 2 in ``order_cols`` order
    (NULL lowest). Rows must be distinct in ``order_cols`` within a key."""
    cols = [c for c in df.columns if c != key]
    last_start = df.groupBy(key).agg(F.max(start).alias("_last_start"))
    spans = (df.join(last_start, key)
             .withColumn("_b0", _month_index(F.col(start)))
             .withColumn("_b1", _month_index(F.least(F.col(end), F.col("_last_start"))))
             .filter(F.col("_b1") >= F.col("_b0"))
             .withColumn("_bucket", F.explode(F.sequence("_b0", "_b1")))
             .select(key, "_bucket", *[F.col(c).alias(f"{c}_1") for c in cols]))
    starts = df.filter(F.col(end) >= F.col(start)).select(
        key, _month_index(F.col(start)).alias("_bucket"), *[F.col(c).alias(f"{c}_2") for c in cols])
    joined = spans.join(starts, [key, "_bucket"])
    first = F.struct(*[F.col(f"{c}_1") for c in order_cols])
    second = F.struct(*[F.col(f"{c}_2") for c in order_cols])
    # Row 2 starts inside row 1; ties on the start are settled by the full order so that
    # each pair appears once with the lesser row first.
    starts_inside = (F.col(f"{start}_2") >= F.col(f"{start}_1")) & (F.col(f"{start}_2") <= F.col(f"{end}_1"))
    return joined.filter(starts_inside & (first < second)).drop("_bucket")
