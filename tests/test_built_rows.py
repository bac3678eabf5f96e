"""Small built tables for cases that loaded data rarely or never shows."""

import datetime as dt
from decimal import Decimal

from ledgerline.functions import pad_code
from ledgerline.operators.graph import connected_components
from ledgerline.plans import covers, enrichment
from ledgerline.sources.schemas import LOOKUP_SCHEMAS, SCHEMAS
from ledgerline.streaming import feeds


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS.get(name) or LOOKUP_SCHEMAS[name])


def test_a_chain_of_300_clients_is_one_group(spark):
    nodes = spark.createDataFrame([(f"{n:04}",) for n in range(302)], "client string")
    links = [(f"{n:04}", f"v{n // 2 if side else (n + 1) // 2 + 1000}") for n in range(300) for side in (0, 1)]
    got = connected_components(nodes, "client", spark.createDataFrame(links, "client string, value string"), "value")
    found = {r.client: r.component for r in got.collect()}
    assert {found[f"{n:04}"] for n in range(300)} == {"0000"}
    assert found["0300"] == "0300" and found["0301"] == "0301"


def test_hours_do_not_depend_on_the_session_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        rows = [("L1", dt.datetime(2024, 5, 1, 10, 59)), ("L1", dt.datetime(2024, 5, 1, 10, 59)), ("L2", dt.datetime(2024, 5, 1, 11, 0))]
        leads = spark.createDataFrame(rows, "row_id string, created timestamp_ntz")
        got = {(r.window_start, r.window_end, r.lead_count) for r in feeds.hourly_lead_counts(leads).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    hour = lambda h: dt.datetime(2024, 5, 1, h)
    assert got == {(hour(10), hour(11), 1), (hour(11), hour(12), 1)}


def test_a_code_with_a_line_feed_is_not_padded(spark):
    df = spark.createDataFrame([("123\n",), ("123",)], "v string")
    assert [r[0] for r in df.select(pad_code("v")).collect()] == ["123\n", "00000123"]


def test_insured_parties_have_their_incomes_and_answers(spark):
    got = enrichment.insured_parties(
        frame(spark, "applications", [(1, "APP1", None, None, None, None, None), (2, "APP2", None, None, None, None, None)]),
        frame(spark, "party_roles", [(1, 11, 27578, None), (1, 11, 27578, dt.datetime(2024, 1, 1)), (1, 12, 27579, None), (2, 13, 27578, None)]),
        frame(spark, "parties", [(11, Decimal("100"), 5)]), frame(spark, "party_details", [(11, Decimal("90"), 7)]),
        frame(spark, "party_answers", [(11, 214, "yes"), (11, 216, "no"), (11, 999, "other")]))
    rows = {r.pos_application_no: r.asDict() for r in got.collect()}
    assert got.count() == 2
    assert (rows["APP1"]["yearly_income"], rows["APP1"]["annual_income"]) == (Decimal("100.00"), Decimal("90.00"))
    assert (rows["APP1"]["answer_214"], rows["APP1"]["answer_216"], rows["APP1"]["answer_220"]) == ("yes", "no", None)
    assert rows["APP2"]["yearly_income"] is None


def test_cover_lines_without_a_policy_are_found(spark, tmp_path):
    line = lambda number: (number, "issued", "01", "00", "TL", None, None, None, None, None, None, None)
    frame(spark, "cover_lines", [line("1"), line("2"), line("2")]).write.parquet(f"{tmp_path}/cover_lines.parquet")
    frame(spark, "policies", [("1", *[None] * 7, None, None, None, None)]).write.parquet(f"{tmp_path}/policies.parquet")
    assert {r.chdrnum for r in covers.orphan_cover_lines(spark, str(tmp_path)).collect()} == {"2"}
