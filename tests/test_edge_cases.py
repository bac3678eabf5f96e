"""Hand-built rows for the semantics that give plausible wrong answers rather than errors."""

import datetime as dt

from ledgerline.plans import  links
from ledgerline.sources.schemas import SCHEMAS

D = dt.date
T = dt.datetime


def _df(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def _app(rk, received):
    return (rk, f"A{rk}", None, None, received, None, None)


def test_numbered_receipts_for_attribution_all_receipts_for_the_extract(spark):
    pol = _df(spark, "policies", [("1000000001", "2", "END", "IF", None, None, None, None, 1, None, None, None)])
    apps = _df(spark, "applications", [])
    rec = _df(spark, "receipts", [("1000000001", None, "R2", None, T(2021, 1, 1)),
                                  ("1000000001", "A1", "R1", None, T(2020, 1, 1))])
    numbered = links.resolve_proposal_numbers(pol.select("chdrnum"), apps, rec, numbered_receipts_only=True)
    extract_view = links.link_policies_for_extract(pol, apps, rec)
    assert [r["pos_application_no"] for r in numbered.collect()] == ["A1"]
    assert [r["application_no"] for r in extract_view.collect()] == [None]


def _lead(row_id, offer, policy, created, user="U1", status="Open", branch=None):
    return (row_id, offer, policy, f"L{row_id}", created, "x", status, f"partner-{row_id}", user, branch, None, None)
