import io
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions import clean_email, clean_identifier, clean_phone, pad_code
from ledgerline.plans import  quality
from ledgerline.sources import SourceTables

TEXT = st.lists(st.one_of(st.none(), st.text(alphabet=st.characters(codec="utf-8"), max_size=24),
                          st.from_regex(r"[0-9 +()\-.]{0,20}", fullmatch=True)), min_size=1, max_size=60)


@settings(max_examples=8, deadline=None)
@given(values=TEXT)
def test_cleaning_twice_equals_cleaning_once(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    for fn in (pad_code, clean_phone, clean_identifier, clean_email):
        once = df.select(fn("v").alias("v"))
        twice = once.select(fn("v").alias("v"))
        assert [r[0] for r in once.collect()] == [r[0] for r in twice.collect()], fn.__name__


def _shuffled(spark, base):
    """The same tables, split into odd partition counts and reversed row order."""
    t = SourceTables(spark, base)
    for name in ("policies", "policy_dates", "cover_lines", "receipts", "applications", "distributor_details",
                 "employee_codes", "agents", "agent_channels", "leads", "lead_users", "client_profiles"):
        df = getattr(t, name)
        t._cache[name] = df.withColumn("_o", F.monotonically_increasing_id()).repartition(3).orderBy(
            F.col("_o").desc()).drop("_o")
    return t


def test_quarantine_holds_every_invalid_value(spark, odd):
    counts = quality.packed_date_audit(spark, odd)
    invalid = sum(r["invalid_count"] for r in counts.collect())
    tables = [t for t in spark.catalog.listTables("ledgerline") if t.name.startswith("packed_date_quarantine_")]
    assert tables and invalid > 0
    assert max(spark.table(f"ledgerline.{t.name}").count() for t in tables) == invalid


def test_pad_code_cases_and_strict_mode(spark):
    df = spark.createDataFrame([("123",), ("123456789",), ("AB1",), (None,), ("",), ("00000042",)], "v string")
    assert [r[0] for r in df.select(pad_code("v")).collect()] == ["00000123", "123456789", "AB1", None, "", "00000042"]
    with pytest.raises(Exception, match="code is not numeric"):
        df.select(pad_code("v", strict=True)).collect()
    ok = spark.createDataFrame([("7",), ("12345678",)], "v string")
    assert [r[0] for r in ok.select(pad_code("v", strict=True)).collect()] == ["00000007", "12345678"]
