"""Latest-record selection: keep the best rows per key, ties included."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], rank_col: str | None = None) -> DataFrame:
    """Rows ranked first per ``keys`` by ``order``, every tie kept (``dense_rank() == 1``).

    ``order`` must state its NULL placement (``desc_nulls_first()`` for "undated counts as
    newest"). NULL keys form one group, as in SQL windows. Spark plans this as a partial
    window-group limit before the shuffle and a final one after it, so a hot key ships only
    its tied leaders, not all of its rows.
    """
    name = rank_col or "_rank"
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(name, F.dense_rank().over(w)).filter(F.col(name) == 1)
    return ranked if rank_col else ranked.drop(name)
