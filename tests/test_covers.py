import pytest

from ledgerline.plans import covers, result_sql
from tests import expected
from tests.oracle import assert_same_rows, duck

JOBS = ["cover_rollup", "base_cover_terms", "cessation_dates", "issued_vs_proposed_gap", "orphan_cover_lines"]
WORKED_OUT = ["policy_premium_summary"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    assert_same_rows(getattr(covers, name)(spark, base), duck(base), result_sql(name))


@pytest.mark.parametrize("name", WORKED_OUT)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_rows_worked_out_in_python(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    expected.assert_rows(getattr(covers, name)(spark, base), getattr(expected, name)(expected.Tables(base)))


def test_rollup_types(spark, sf001):
    df = covers.cover_rollup(spark, sf001)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string"] + ["decimal(28,2)"] * 3
