"""Repeatable Bernoulli sampling decided by a hash of the seed and a member key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1


def uniform_from_key(seed: int, *keys: str) -> Column:
    """A value in [0, 1) that depends only on ``seed`` and the key columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(k) for k in keys])
    return h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / float(1 << 53)


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key: str) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by ``seed`` and
    ``key`` alone: the same rows and seed give the same sample, other rows never change a
    row's choice, and every stratum is sampled at the same rate without a shuffle."""
    return df.filter(uniform_from_key(seed, key) < F.lit(float(fraction)))
