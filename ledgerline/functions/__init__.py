"""Column expressions shared by the jobs. Every function returns a native Spark ``Column``."""

from ledgerline.functions.dates import (
    age_in_years, decode_packed_date, decode_short_date, display_date, is_open_end,
    packed_date_within,
)
from ledgerline.functions.text import (
    blank_to_null, clean_email, clean_identifier, clean_phone, full_name, is_blank, pad_code,
    positive_or_fallback,
)

__all__ = [
    "age_in_years", "blank_to_null", "clean_email", "clean_identifier", "clean_phone",
    "decode_packed_date", "decode_short_date", "display_date", "full_name", "is_blank",
    "is_open_end", "packed_date_within", "pad_code", "positive_or_fallback",
]
