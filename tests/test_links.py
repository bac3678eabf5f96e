import pytest

from ledgerline.plans import links, result_sql
from tests import expected
from tests.oracle import assert_same_rows, duck

JOBS = ["latest_receipt_per_policy", "latest_application_per_policy", "application_tie_audit"]
WORKED_OUT = ["policy_scope", "proposal_window_scope", "extract_application_links", "policies_without_application"]


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    assert_same_rows(getattr(links, name)(spark, base), duck(base), result_sql(name))


@pytest.mark.parametrize("name", WORKED_OUT)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_rows_worked_out_in_python(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    expected.assert_rows(getattr(links, name)(spark, base), getattr(expected, name)(expected.Tables(base)))


def test_window_scope_is_nonempty(spark, sf001):
    assert links.proposal_window_scope(spark, sf001).count() > 0
