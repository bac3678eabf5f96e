import datetime as dt
from decimal import Decimal

import pytest

from ledgerline.functions import (
    age_in_years, clean_email, clean_identifier, clean_phone, decode_packed_date, decode_short_date, display_date,
    full_name, is_blank, positive_or_fallback,
)


def _col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_phone_and_identifier_cleaning(spark):
    phones = _col(spark, ["+1 (202) 555-0100", "12-34", "n/a", None, "٣٤٥ 12"])
    assert [r[0] for r in phones.select(clean_phone("v")).collect()] == ["2025550100", "1234", None, None, "12"]
    ids = _col(spark, [" ab-cde 1234f ", "N.A.", "", "ÄB1"])
    assert [r[0] for r in ids.select(clean_identifier("v")).collect()] == ["ABCDE1234F", "NA", None, "B1"]
    mails = _col(spark, ["a b@x.test", "\ta@x.test", "   ", None])
    assert [r[0] for r in mails.select(clean_email("v")).collect()] == ["AB@X.TEST", "\tA@X.TEST", None, None]


def test_full_name_and_blank(spark):
    df = spark.createDataFrame([(" Ana ", " Ruiz "), (None, "Ruiz"), ("  ", None), (None, None)], "g string, s string")
    assert [r[0] for r in df.select(full_name("g", "s")).collect()] == ["Ana Ruiz", "Ruiz", None, None]
    b = _col(spark, [None, "", " ", "x"])
    assert [r[0] for r in b.select(is_blank("v")).collect()] == [True, True, False, False]


def test_positive_or_fallback(spark):
    df = spark.createDataFrame([(Decimal(0), Decimal(500)), (Decimal(-1), None), (None, Decimal(500)),
                                (Decimal(7), Decimal(500))], "v decimal(18,2), f decimal(18,2)")
    got = [r[0] for r in df.select(positive_or_fallback("v", "f")).collect()]
    assert got == [Decimal("500.00"), Decimal("0.00"), None, Decimal("7.00")]


def test_packed_dates(spark):
    df = _col(spark, ["20210304", "0", "99999999", "20230230", "2021034", None, "2021-03-04"])
    got = [r[0] for r in df.select(decode_packed_date("v")).collect()]
    assert got == [dt.date(2021, 3, 4), None, None, None, None, None, None]
    short = _col(spark, ["210304", "50101", "0", None])
    assert [r[0] for r in short.select(decode_short_date("v")).collect()] == [dt.date(2021, 3, 4), dt.date(2005, 1, 1), None, None]
    shown = spark.createDataFrame([(dt.date(2021, 3, 4),), (None,)], "d date")
    assert [r[0] for r in shown.select(display_date("d")).collect()] == ["04/03/2021", None]


def test_strict_packed_dates_raise_on_impossible_dates(spark):
    with pytest.raises(Exception):
        _col(spark, ["20230230"]).select(decode_packed_date("v", strict=True)).collect()
    ok = _col(spark, ["0", "20210304"]).select(decode_packed_date("v", strict=True)).collect()
    assert [r[0] for r in ok] == [None, dt.date(2021, 3, 4)]


def test_age_completes_on_birthday_and_after_leap_day(spark):
    df = spark.createDataFrame([(dt.date(1980, 2, 29), dt.date(2021, 2, 28)), (dt.date(1980, 2, 29), dt.date(2021, 3, 1)),
                                (dt.date(1980, 6, 15), dt.date(2020, 6, 15)), (dt.date(1980, 6, 15), dt.date(2020, 6, 14))],
                               "b date, on date")
    assert [r[0] for r in df.select(age_in_years("b", "on")).collect()] == [40, 41, 40, 39]
