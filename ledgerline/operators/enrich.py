"""Enrichment operators: key spines, prioritised fallbacks and roll-ups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def key_spine(frames: Sequence[DataFrame], key: str) -> DataFrame:
    """Every distinct ``key`` value that occurs in any of ``frames`` (SQL ``UNION``)."""
    spine = frames[0].select(key)
    for f in frames[1:]:
        spine = spine.union(f.select(key))
    return spine.distinct()


def flag_known(master_value: Column) -> Column:
    """1 when a looked-up master attribute exists and is not NULL or ''; else 0."""
    return F.when(F.length(master_value) > 0, 1).otherwise(0)


def rollup_with_fallback(df: DataFrame, key: str, source_col: str, primary: str, secondary: str,
                         measures: Mapping[str, str]) -> DataFrame:
    """Sum each measure per key for the primary and the secondary source, then prefer the
    primary total per measure (a total over no rows or only NULLs is NULL).

    Both totals come out of one grouped pass with conditional sums, so the input is shuffled
    once and the map-side partial aggregation absorbs hot keys.
    """
    aggs = []
    for out, col in measures.items():
        for tag, state in (("p", primary), ("s", secondary)):
            aggs.append(F.sum(F.when(F.col(source_col) == state, F.col(col))).alias(f"_{tag}_{out}"))
    grouped = df.groupBy(key).agg(*aggs)
    return grouped.select(key, *[F.coalesce(f"_p_{o}", f"_s_{o}").alias(o) for o in measures])


def coalesce_pairs(first: DataFrame, second: DataFrame, key: str, columns: Mapping[str, tuple[str, str]],
                   keys_df: DataFrame | None = None) -> DataFrame:
    """Distinct results of ``coalesce(first.x, second.x)`` over every pairing of a key's
    ``first`` rows with its ``second`` rows (a missing side counts as one NULL row).

    Each side is first restricted to the keys of ``keys_df`` (when given) and reduced to its
    distinct value tuples, so a key with many repeated rows pairs only its distinct values
    and keys outside the result never pair at all; that is exact because the output is
    distinct. ``keys_df`` also adds keys with neither side (one all-NULL row each).
    """
    fcols = [F.col(a).alias(f"_f_{o}") for o, (a, _) in columns.items()]
    scols = [F.col(b).alias(f"_s_{o}") for o, (_, b) in columns.items()]
    f = first.select(key, *fcols)
    s = second.select(key, *scols)
    keys = keys_df.select(key).distinct() if keys_df is not None else None
    if keys is not None:
        f = f.join(keys, key, "left_semi")
        s = s.join(keys, key, "left_semi")
    paired = f.distinct().join(s.distinct(), key, "full")
    if keys is not None:
        paired = keys.join(paired, key, "left")
    out = paired.select(key, *[F.coalesce(f"_f_{o}", f"_s_{o}").alias(o) for o in columns])
    return out.distinct()
