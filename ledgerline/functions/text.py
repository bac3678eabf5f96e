"""Text cleaning: blank tests, code padding and contact normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: ColumnOrName) -> Column:
    """True for NULL or the empty string, as a source system that stores '' as NULL sees it.

    Space-only text is not blank. Never NULL itself.
    """
    c = _col(c)
    return F.coalesce(F.length(c), F.lit(0)) == 0


def blank_to_null(c: ColumnOrName) -> Column:
    """The empty string becomes NULL; everything else, space-only text included, is kept."""
    return F.nullif(_col(c), F.lit(""))


def pad_code(c: ColumnOrName, width: int = 8, strict: bool = False) -> Column:
    """Left-pad a code of 1 to ``width - 1`` ASCII digits with zeros; pass anything else through.

    Longer codes, codes with letters, empty text and NULL are unchanged, so padding is
    idempotent and never truncates. With ``strict`` a short code that is not all digits
    fails the query instead of passing through.
    """
    c = _col(c)
    padded = F.when(c.rlike(f"^[0-9]{{1,{width - 1}}}\\z"), F.lpad(c, width, "0"))
    if strict:
        short = (F.length(c) >= 1) & (F.length(c) < width)
        padded = padded.when(short, F.raise_error(F.concat(F.lit("code is not numeric: "), c)))
    return padded.otherwise(c)


def clean_phone(c: ColumnOrName, keep: int = 10) -> Column:
    """Keep the ASCII digits of a phone number, then its last ``keep``; empty gives NULL."""
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.nullif(F.right(digits, F.lit(keep)), F.lit(""))


def clean_identifier(c: ColumnOrName) -> Column:
    """Keep ASCII letters and digits, upper-cased; empty gives NULL."""
    return F.nullif(F.upper(F.regexp_replace(_col(c), "[^0-9A-Za-z]", "")), F.lit(""))


def clean_email(c: ColumnOrName) -> Column:
    """Remove every space (U+0020) and upper-case; other characters stay; empty gives NULL."""
    return F.nullif(F.upper(F.replace(_col(c), F.lit(" "), F.lit(""))), F.lit(""))


def full_name(given: ColumnOrName, surname: ColumnOrName) -> Column:
    """Trimmed given name and surname joined by one space; a missing part drops out."""
    parts = [F.nullif(F.trim(_col(p)), F.lit("")) for p in (given, surname)]
    return F.nullif(F.concat_ws(" ", *parts), F.lit(""))


def positive_or_fallback(value: ColumnOrName, fallback: ColumnOrName) -> Column:
    """A value of zero or less becomes the fallback (0 when that is NULL); NULL stays NULL."""
    value = _col(value)
    return F.when(value <= 0, F.coalesce(_col(fallback), F.lit(0).cast("decimal(18,2)"))).otherwise(value)
