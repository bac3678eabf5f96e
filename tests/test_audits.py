"""The audits around an extract run and the branch scorecard, against plain computations."""

import io
from collections import defaultdict
from contextlib import redirect_stdout
from decimal import Decimal

import pytest

from ledgerline.plans import audits, branches, extract
from ledgerline.sources import SourceTables
from ledgerline.sources.schemas import LOOKUP_SCHEMAS, RECORD_TABLES, SCHEMAS
from tests.oracle import duck


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_broken_links_are_counted(spark, folder):
    con = duck(folder)
    record_table = {kind: table for table, kinds in RECORD_TABLES.items() for kind in kinds}

    def values(name):
        table, column = name.split(".")
        kind = f" WHERE record = '{table}'" if table in record_table else ""
        return [r[0] for r in con.execute(f"SELECT {column} FROM {record_table.get(table, table)}{kind}").fetchall()]

    want = {}
    for source, target in audits.SOURCE_LINKS:
        rows, known = values(source), set(values(target))
        lost = [v for v in rows if v is not None and v not in known]
        want[source, target] = (len(rows), rows.count(None), len(lost), len(set(lost)))
    assert {(r[0], r[1]): tuple(r[2:]) for r in audits.source_link_audit(spark, folder).collect()} == want


def test_links_are_counted_without_joining_values(spark, sf001):
    """Values are only grouped: the one join is that of the short list of links."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        buf = io.StringIO()
        with redirect_stdout(buf):
            audits.source_link_audit(spark, sf001).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert buf.getvalue().count("Join") == 1


def test_links_of_empty_tables_are_listed(spark):
    names = {end.split(".")[0] for link in audits.SOURCE_LINKS for end in link}
    empty = {n: spark.createDataFrame([], SCHEMAS.get(n) or LOOKUP_SCHEMAS[n]) for n in names}
    rows = audits.count_broken_links(empty).collect()
    assert len(rows) == len(audits.SOURCE_LINKS) and all(tuple(r[2:]) == (0, 0, 0, 0) for r in rows)


def test_exclusions_explain_every_missing_policy(spark, folder):
    x = extract.ExtractInputs.from_tables(SourceTables(spark, folder))
    policies = defaultdict(list)
    for r in extract.build_extract(x, include_filtered=True).collect():
        policies[r.policy_no].append((
            r.policy_no[:1] == "8", r.sub_channel is None, r.sub_channel in ("XYZ", "XYZ Upsell", "OL-XYZ"),
            r.policy_status in (None, "QR"), r.conversion_dt is None and r.application_status_rk is not None))
    want = {no: tuple(all(flags) for flags in zip(*rows)) for no, rows in policies.items() if all(any(r) for r in rows)}
    got = audits.extract_exclusion_audit(spark, folder).collect()
    assert len(got) == len(want) and {r[0]: tuple(r[1:]) for r in got} == want
    kept = {r.policy_no for r in extract.build_extract(x).select("policy_no").collect()}
    assert kept == set(policies) - set(want)


def test_credits_count_once_in_every_group_above(spark):
    attribution = spark.createDataFrame(
        [("1", "R1"), ("1", "R2"), ("1", "none"), ("2", "R1"), ("3", None), ("3", "none"), (None, "R1")], "chdrnum string, repnum string")
    places = spark.createDataFrame(
        [("R1", "North", "A", "B1"), ("R1", "North", "A", "B1"), ("R2", "North", "A", "B2"), ("R2", "South", None, "B3")],
        "lg_code string, zone string, region string, branch_code string")
    policy = lambda number, status: (number, "2", "END", status, *[None] * 8)
    policies = spark.createDataFrame([policy("1", "IF"), policy("1", "LA"), policy("2", "LA"), policy("3", "IF")], SCHEMAS["policies"])
    line = lambda number, premium: (number, "issued", "01", "00", "TL", None, Decimal(premium), None, None, None, None, None)
    covers = spark.createDataFrame([line("1", 10), line("1", 5), line("2", 7)], SCHEMAS["cover_lines"])
    rows = branches.score_branches(branches.credited_branches(attribution, places), policies, covers).collect()
    assert len(rows) == 11 and {tuple(r[:4]): tuple(r[4:]) for r in rows} == {
        ("branch", "North", "A", "B1"): (2, 1, 22), ("branch", "North", "A", "B2"): (1, 1, 15),
        ("branch", "South", None, "B3"): (1, 1, 15), ("branch", None, None, None): (1, 1, None),
        ("region", "North", "A", None): (2, 1, 22), ("region", "South", None, None): (1, 1, 15), ("region", None, None, None): (1, 1, None),
        ("zone", "North", None, None): (2, 1, 22), ("zone", "South", None, None): (1, 1, 15), ("zone", None, None, None): (1, 1, None),
        ("total", None, None, None): (3, 2, 22)}
