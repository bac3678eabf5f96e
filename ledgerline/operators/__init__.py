"""Reusable DataFrame -> DataFrame operators. They take column names and know no table."""
from ledgerline.operators.enrich import (
    coalesce_pairs, flag_known, key_spine, rollup_with_fallback,
)
from ledgerline.operators.joins import distinct_by_key, left_join_spread
from ledgerline.operators.ranking import top_per_key

__all__ = [
    "coalesce_pairs", "flag_known",
    "key_spine", "distinct_by_key", "left_join_spread", "rollup_with_fallback",
    "top_per_key",
]
