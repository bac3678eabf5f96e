"""Packed-date decoding, display formatting and date arithmetic."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.text import ColumnOrName, _col

# Packed values that mean "no date" in the policy system.
PACKED_SENTINELS = ("0", "99999999")
# End date that marks an open-ended (current) interval.
OPEN_END = dt.date(9999, 12, 31)


def decode_packed_date(c: ColumnOrName, sentinels: tuple[str, ...] = PACKED_SENTINELS,
                       strict: bool = False) -> Column:
    """Read packed ``YYYYMMDD`` text as a date.

    NULL, a sentinel, text that is not eight ASCII digits and impossible calendar dates
    (30 February) give NULL. With ``strict`` an undecodable non-sentinel value raises.
    """
    c = _col(c)
    if strict:
        return F.when(c.isNotNull() & ~c.isin(*sentinels), F.to_date(c, "yyyyMMdd"))
    return F.when(c.rlike("^[0-9]{8}$") & ~c.isin(*sentinels), F.try_to_date(c, "yyyyMMdd"))


def packed_date_within(c: ColumnOrName, start: dt.date | None = None, end: dt.date | None = None) -> Column:
    """Whether packed text is a real date from ``start`` to ``end``, both included.

    Packed dates sort like dates, so the bounds are compared as text, which Spark hands to the
    file scan; it then skips row groups outside them.
    """
    c = _col(c)
    held = decode_packed_date(c).isNotNull()
    if start is not None:
        held = (c >= start.isoformat().replace("-", "")) & held
    return held if end is None else (c <= end.isoformat().replace("-", "")) & held


def decode_short_date(c: ColumnOrName, sentinels: tuple[str, ...] = ("0",)) -> Column:
    """Read packed ``YYMMDD`` text (leading zeros possibly lost) as a 20yy date."""
    c = _col(c)
    padded = F.lpad(c, 6, "0")
    return F.when(c.rlike("^[0-9]{1,6}$") & ~c.isin(*sentinels), F.try_to_date(padded, "yyMMdd"))


def display_date(c: ColumnOrName) -> Column:
    """Format a date or timestamp as ``DD/MM/YYYY`` text (date part only)."""
    return F.date_format(_col(c).cast("date"), "dd/MM/yyyy")


def is_open_end(c: ColumnOrName, open_ends: tuple[dt.date, ...] = (OPEN_END,)) -> Column:
    """True when an interval end marks an open (current) interval; NULL end gives False."""
    return F.coalesce(_col(c).isin(*[F.lit(d) for d in open_ends]), F.lit(False))


def age_in_years(birth: ColumnOrName, on: ColumnOrName) -> Column:
    """Completed years from ``birth`` to ``on``; a 29 February birthday completes on 1 March."""
    birth, on = _col(birth), _col(on)
    years = F.year(on) - F.year(birth)
    not_reached = (F.month(on) < F.month(birth)) | (
        (F.month(on) == F.month(birth)) & (F.dayofmonth(on) < F.dayofmonth(birth)))
    return (years - F.when(not_reached, 1).otherwise(0)).cast("int")
