"""Premium forecasts, policies without an agent, campaigns and ambiguous extract rows."""

from decimal import Decimal

import pytest

from ledgerline.plans import audits, branches, result_sql, servicing
from tests.oracle import assert_same_rows, duck


@pytest.mark.parametrize("name", ["policies_to_reassign", "premium_due_forecast"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    assert_same_rows(getattr(servicing, name)(spark, base), duck(base), result_sql(name))


def test_ambiguous_rows_name_the_columns_that_differ(spark):
    rows = [("P1", "a", None, 1), ("P1", "a", "x", 1), ("P2", "a", None, 1), ("P3", None, "x", 1), ("P3", None, "x", 2), ("P3", None, "y", 2)]
    got = audits.find_ambiguous_policies(spark.createDataFrame(rows, "policy_no string, a string, b string, c int"))
    assert sorted(tuple(r) for r in got.collect()) == [("P1", 2, ["b"]), ("P3", 3, ["b", "c"])]


def test_campaigns_keep_leads_without_policies(spark):
    leads = spark.createDataFrame([("L1", "C1"), ("L1", "C1"), ("L2", "C1"), ("L3", None), ("L4", "C2")], "row_id string, src_id string")
    credits = spark.createDataFrame([("P1", "C1"), ("P1", "C1"), ("P2", None)], "chdrnum string, src_id string")
    policies = spark.createDataFrame([("P1", "IF"), ("P1", "LA"), ("P2", "LA")], "chdrnum string, statcode string")
    covers = spark.createDataFrame([("P1", "issued", Decimal(5), Decimal(7), Decimal(0))], "chdrnum string, cover_state string, sumins decimal(18,2), instprem decimal(18,2), singp decimal(18,2)")
    got = {r.src_id: tuple(r)[1:] for r in branches.score_campaigns(credits, leads, policies, covers).collect()}
    assert got == {"C1": (2, 1, 1, Decimal("7.00")), None: (1, 1, 0, None), "C2": (1, 0, 0, None)}
