import datetime as dt
from decimal import Decimal

from ledgerline.plans import enrichment
from ledgerline.sources.schemas import LOOKUP_SCHEMAS, SCHEMAS


def _df(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS.get(name) or LOOKUP_SCHEMAS[name])


def _pol(chdrnum, cownnum="C1", agntnum="A1", register="BR1"):
    return (chdrnum, "2", "END", "IF", "20250101", "01", "D", cownnum, 1, agntnum, register, None)


def test_latest_residency_keeps_ties_and_undated_newest(spark):
    pols = _df(spark, "policies", [_pol("P1"), _pol("P2"), _pol("P3")])
    hist = _df(spark, "residency_history", [
        ("P1", "N", dt.datetime(2020, 1, 1)), ("P1", "Y", dt.datetime(2021, 1, 1)),
        ("P2", "Y", dt.datetime(2021, 1, 1)), ("P2", "N", None),
        ("P3", "Y", dt.datetime(2022, 1, 1)), ("P3", "N", dt.datetime(2022, 1, 1))])
    got = sorted(tuple(r) for r in enrichment.latest_residency(pols, hist).collect())
    assert got == [("P1", "Y"), ("P2", "N"), ("P3", "N"), ("P3", "Y")]


def test_code_descriptions_use_valid_items_and_their_tables(spark):
    pols = _df(spark, "policies", [_pol("P1", register="B1"), _pol("P2", register="B2", cownnum="C2")])
    clients = _df(spark, "client_profiles", [("C1", None, None, None, None, None, "O1", None, None, None, None, None),
                                             ("C2", None, None, None, None, None, "O2", None, None, None, None, None)])
    desc = _df(spark, "code_descriptions", [
        ("IT", "2", "T5696", "B1", "E", "Branch one"), ("IT", "2", "T5696", "B1", "H", "Shakha one"),
        ("IT", "2", "T5696", "B2", "E", "Branch two"),
        ("IT", "9", "T3644", "O1", "H", "Occupation one"), ("IT", "9", "T3644", "O2", "E", "Occupation two")])
    items = _df(spark, "code_items", [("IT", "T5696", "B1", "1"), ("IT", "T5696", "B2", "0"),
                                      ("IT", "T3644", "O1", "1"), ("IT", "T3644", "O2", "1")])
    got = {r["chdrnum"]: (r["branch_name"], r["occupation"]) for r in enrichment.describe_codes(pols, clients, desc, items).collect()}
    assert got == {"P1": ("Branch one", "Occupation one"), "P2": (None, "Occupation two")}


def test_income_fallback_replaces_non_positive_only(spark):
    pols = _df(spark, "policies", [_pol("P1", cownnum="C1"), _pol("P2", cownnum="C2"), _pol("P3", cownnum="C3")])
    apps = _df(spark, "applications", [(1, "A1", "P1", None, None, None, None), (2, "A2", "P2", None, None, None, None),
                                       (3, "A3", "P3", None, None, None, None)])
    receipts = _df(spark, "receipts", [])
    income = _df(spark, "income_history", [("C1", None, None, Decimal("0"), None), ("C2", None, None, Decimal("-1"), None),
                                            ("C3", None, None, Decimal("7"), None)])
    roles = _df(spark, "party_roles", [(1, 11, 27578, None), (2, 12, 27578, None), (3, 13, 27578, None)])
    parties = _df(spark, "parties", [(11, Decimal("1"), None)])
    details = _df(spark, "party_details", [(11, Decimal("500"), None), (13, Decimal("500"), None)])
    got = {r["chdrnum"]: (r["income01"], r["income02"]) for r in
           enrichment.owner_income(pols, apps, receipts, income, roles, parties, details).collect()}
    assert got == {"P1": (Decimal("500.00"), Decimal("1.00")), "P2": (Decimal("0.00"), Decimal("0.00")),
                   "P3": (Decimal("7.00"), Decimal("0.00"))}


def test_channel_precedence_and_rebucketing(spark):
    pols = _df(spark, "policies", [_pol("P1"), _pol("P2"), _pol("P3"), _pol("P4", agntnum="NONE")])
    apps = _df(spark, "applications", [(1, "A1", "P1", None, None, None, None), (2, "A2", "P2", None, None, None, None),
                                       (3, "A3", "P3", None, None, None, None)])
    hierarchy = _df(spark, "agent_channels", [("A1", "Agency", "Retail", None, None)])
    pchan = _df(spark, "policy_channels", [("P3", "Direct", "Web")])
    achan = _df(spark, "application_channels", [("A1", "Aggregators"), ("A2", "Omni Channel")])
    got = {r["chdrnum"]: (r["channel"], r["sub_channel"]) for r in enrichment.classify_policy_channels(
        pols, apps, _df(spark, "receipts", []), hierarchy, pchan, achan).collect()}
    assert got == {"P1": ("Strategic Alliances", "Others"), "P2": ("TEMP_SCHEMA_1", "Omni Channel"),
                   "P3": ("Direct", "Web"), "P4": (None, None)}
