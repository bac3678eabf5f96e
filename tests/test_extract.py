import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerline.plans import extract
from ledgerline.sources.loader import SourceTables
from ledgerline.sources.schemas import LOOKUP_SCHEMAS, SCHEMAS


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_every_column_is_filled(spark, request, folder):
    df = extract.policy_extract(spark, request.getfixturevalue(folder))
    assert df.columns == extract.EXTRACT_COLUMNS
    filled = df.select(*[F.count(c).alias(c) for c in df.columns]).first().asDict()
    assert all(filled.values()), [c for c, n in filled.items() if not n]


def test_named_runs_fail_or_replace(spark, sf001):
    first = extract.policy_extract(spark, sf001, run="monthly").count()
    with pytest.raises(AnalysisException, match="already exists"):
        extract.policy_extract(spark, sf001, run="monthly")
    assert extract.policy_extract(spark, sf001, run="monthly", mode="overwrite").count() == first


def _frame(spark, name, rows):
    schema = SCHEMAS.get(name) or LOOKUP_SCHEMAS[name]
    return spark.createDataFrame(rows, schema)


def _policy(chdrnum, cnttype="END", statcode="IF", billfreq="01", cownnum="C1", tranno=1, agntnum="A1"):
    return (chdrnum, "2", cnttype, statcode, "20250101", billfreq, "D", cownnum, tranno, agntnum, "BR", None)


@pytest.fixture(scope="module")
def built(spark):
    """Small made-up tables covering the extract's branches."""
    pols = [_policy("1000000001"), _policy("9000000001", cnttype="HRI", billfreq=None, tranno=3),
            _policy("9000000002", cnttype="GHS", billfreq=None, tranno=3),
            _policy("1000000002", agntnum="UNMAPPED"), _policy("1000000003"), _policy("1000000004")]
    dates = [("1000000001", "2", "20200101", "20200105", "20200110"), ("9000000001", "2", "0", "0", "20200301"),
             ("9000000002", "2", "0", "0", "20200301"), ("1000000002", "2", "0", "20200101", "20200101"),
             ("1000000003", "2", "0", "0", "20200101"), ("1000000004", "2", "0", "0", "20200101")]
    covers = [("1000000001", "issued", "01", "00", "TL", Decimal("10"), Decimal("10"), Decimal("0"), 10, 5, "0", "0"),
              ("1000000001", "issued", "01", "01", "TL", Decimal("5"), Decimal("5"), Decimal("0"), 10, 5, "0", "0"),
              ("1000000001", "proposed", "01", "00", "TL", Decimal("99"), Decimal("99"), Decimal("0"), 12, 6, "0", "0")]
    apps = [(1, "APP1", "1000000001", None, None, dt.datetime(2020, 1, 1), 7),
            (3, "APP3", "1000000003", None, None, dt.datetime(2020, 1, 1), 9),
            (4, "APP4", "1000000004", None, None, dt.datetime(2020, 1, 1), None)]
    t = SourceTables(spark, "unused")
    t._cache.update({
        "policies": _frame(spark, "policies", pols), "policy_dates": _frame(spark, "policy_dates", dates),
        "cover_lines": _frame(spark, "cover_lines", covers), "receipts": _frame(spark, "receipts", []),
        "applications": _frame(spark, "applications", apps),
        "client_profiles": _frame(spark, "client_profiles", [("C1", "A", "B", "F", "M", "19800229", "O1",
                                                              "+1 (202) 555-0100", None, " ab-cde 1234f ", None, None)]),
        "agent_channels": _frame(spark, "agent_channels", [("A1", "Bancassurance", "Retail", None, None)]),
    })
    t.lookups.update({
        "group_billing": _frame(spark, "group_billing", [("9000000001", 3, "12", "N")]),
        "group_plans": _frame(spark, "group_plans", [("9000000001", "2", Decimal("500")), ("9000000002", "1", Decimal("1")),
                                                     ("9000000002", "2", Decimal("700"))]),
        "application_channels": _frame(spark, "application_channels", [("APP1", "Aggregators")]),
        "party_roles": _frame(spark, "party_roles", [(1, 11, 27578, None), (1, 12, 27578, None)]),
        "parties": _frame(spark, "parties", [(11, Decimal("100"), None), (12, Decimal("200"), None)]),
        "income_history": _frame(spark, "income_history", [("C1", None, None, Decimal("0"), dt.datetime(2020, 1, 1))]),
        "party_details": _frame(spark, "party_details", [(11, Decimal("500"), None)]),
    })
    x = extract.ExtractInputs.from_tables(t)
    return {r["policy_no"]: r for r in extract.build_extract(x).collect()}, extract.build_extract(x).collect()


def test_group_policy_routing(built):
    by_no, _ = built
    assert by_no["9000000001"]["frequency"] == "12"          # group billing for the same transaction
    assert by_no["9000000001"]["sum_assured"] is None          # HRI product: no group sum assured
    assert by_no["9000000002"]["sum_assured"] == Decimal("700.00")  # highest plan


def test_mapped_application_and_parties(built):
    _, rows = built
    first = [r for r in rows if r["policy_no"] == "1000000001"]
    assert {(r["channel"], r["sub_channel"]) for r in first} == {("Strategic Alliances", "Others")}
    assert sorted(r["income02"] for r in first) == [Decimal("100.00"), Decimal("200.00")]
    assert {r["income01"] for r in first} == {Decimal("500.00"), Decimal("0.00")}
    r = first[0]
    assert (r["premium_paying_term"], r["policy_term"]) == (6, 12)     # proposed base cover first
    assert r["premium_amt"] == Decimal("15.00")                       # issued total wins
    assert r["rmblphone_clean"] == "2025550100" and r["zpanno_clean"] == "ABCDE1234F"
    assert r["cltdob"] == "29/02/1980"


def test_filters(built):
    by_no, _ = built
    assert "1000000002" not in by_no          # no channel mapping: NULL sub-channel fails the filter
    assert "1000000003" not in by_no          # no conversion date and a proposal status
    assert "1000000004" in by_no              # no conversion date and no proposal status


def test_optional_columns_and_group_sources(spark):
    """Made-up rows: a tie between quotes, a conversion known only from the group's transaction, and one value for every optional column."""
    day = dt.datetime(2020, 1, 1)
    t = SourceTables(spark, "unused")
    t._cache.update({name: _frame(spark, name, rows) for name, rows in {
        "policies": [_policy("1000000001"), _policy("9000000001", cnttype="GHS", billfreq=None, tranno=3)],
        "policy_dates": [("1000000001", "2", "20200101", "20200105", "20200110"), ("9000000001", "2", "0", "0", "20200301")],
        "cover_lines": [("1000000001", "issued", "01", "00", "TL", Decimal("10"), Decimal("10"), Decimal("0"), 10, 5, "20300101", "20250101")],
        "receipts": [], "applications": [(1, "APP1", "1000000001", dt.datetime(2019, 12, 30), dt.datetime(2019, 12, 31), day, 7)],
        "client_profiles": [("C1", "Ana", "Bo", "F", "M", "19800229", "O1", None, " a@x.example ", None, "0 22-1234 567890", "n/a")],
        "agent_channels": [("A1", "Bancassurance", "Retail", None, None)]}.items()})
    t.lookups.update({name: _frame(spark, name, rows) for name, rows in {
        "quotes": [(1, 12, 28286, "LATER", day), (1, 11, 29231, "FIRST", day), (1, 10, 5, "OTHER STATUS", day), (1, 9, 28286, "OLDER", dt.datetime(2019, 1, 1))],
        "group_transactions": [("9000000001", 1, "T903", "50101"), ("9000000001", 2, "T903", "60101")],
        "group_terms": [("9000000001", 7, 20)], "group_members": [("9000000001", "00", "20240630"), ("9000000001", "01", "20250101")],
        "agent_payees": [("A1", "C9")], "client_addresses": [("C1", "Town", "State", "12345")]}.items()})
    x = extract.ExtractInputs.from_tables(t)
    rows = {r.policy_no: r for r in extract.build_extract(x, extended=True).collect()}
    one, group = rows["1000000001"], rows["9000000001"]
    assert one.quote_lead_id == "FIRST" and one.application_no == "APP1"
    assert (one.login_dt, one.proposal_received_dt) == ("30/12/2019", "31/12/2019")
    assert (one.risk_cess_date, one.prem_cess_date) == ("01/01/2030", "01/01/2025")
    assert (one.rinternet_clean, one.cltphone01_clean, one.payclt) == ("A@X.EXAMPLE", "1234567890", "C9")
    assert (one.cltaddr04, one.cltaddr05, one.cltpcode) == ("Town", "State", "12345")
    assert group.conversion_dt == "01/01/2005" and group.quote_lead_id is None
    routed = extract.route_group_policies(x).collect()
    assert [(r.policy_no, r.paid_to_dt, r.premium_paying_term, r.policy_term, r.conversion_dt) for r in routed] == [
        ("9000000001", "30/06/2024", 7, 20, "01/01/2005")]
