"""Joins that move few rows: lookups dealt by their key alone, and left joins on keys that many rows lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def distinct_by_key(df: DataFrame, key: str) -> DataFrame:
    """The distinct rows that have a ``key``, dealt and sorted by it as a join on it needs them.

    ``distinct()`` deals rows by all their columns, so that a join has to move them once more. It
    stays the better choice where one key has a large share of all rows, most of them copies.
    """
    place = Window.partitionBy(key).orderBy(*[c for c in df.columns if c != key])
    # Equal rows share a rank, which is the row number of the first of them.
    return (df.filter(F.col(key).isNotNull()).withColumns({"_place": F.row_number().over(place), "_rank": F.rank().over(place)})
            .filter("_place = _rank").drop("_place", "_rank"))


def left_join_spread(df: DataFrame, other: DataFrame, key: str, other_key: str, by: str) -> DataFrame:
    """``df`` left-joined to ``other``, with rows without a ``key`` dealt by column ``by``.

    In a plain left join all rows with a NULL key meet in one task, though they match nothing. The
    join adds column ``_spread_<key>``, which later joins on the same key reuse together with the
    partitioning.
    """
    spread = f"_spread_{key.lstrip('_')}"
    if spread not in df.columns:
        df = df.withColumn(spread, F.coalesce(F.col(key), F.xxhash64(by).cast(df.schema[key].dataType)))
    return df.join(other, (F.col(spread) == F.col(other_key)) & F.col(key).isNotNull(), "left")
