"""Randomised source tables: the agency-repair and linking jobs against plain Python."""

import datetime as dt
import os
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerline.plans import links
from ledgerline.sources.schemas import SCHEMAS
from tests import expected

RK = st.integers(1, 6)
SELLER = st.sampled_from(["42", "43", "00000042", "4A", "", " ", None])
AGENCY = st.sampled_from([None, "", " ", "00010001"])
DAY = st.one_of(st.none(), st.dates(dt.date(2019, 1, 1), dt.date(2021, 12, 31)))
END = st.one_of(st.none(), st.just(dt.date(9999, 12, 31)), st.just(dt.date(1999, 12, 31)),
                st.dates(dt.date(2019, 1, 1), dt.date(2021, 12, 31)))
USRID = st.sampled_from(["1", "12", "1234567", "12345678", "AB12", "", None])

tables = st.fixed_dictionaries({
    "applications": st.lists(st.tuples(RK, DAY), max_size=6, unique_by=lambda r: r[0]),
    "distributor_details": st.lists(st.tuples(RK, SELLER, AGENCY), max_size=8),
    "employee_codes": st.lists(st.tuples(st.sampled_from([42, 43]), st.sampled_from(["0050", "0010"]), USRID,
                                         st.dates(dt.date(2019, 1, 1), dt.date(2021, 12, 31)), END),
                               max_size=8, unique=True),
    "agents": st.lists(st.tuples(st.sampled_from(["00000001", "00000012", "01234567", "12345678", "AB12"]),
                                 st.sampled_from(["2", "9"]), st.sampled_from(["IA", "", " ", None])), max_size=6),
})


def _write(spark, folder, data):
    apps = [(rk, f"A{rk}", None, None,
             None if d is None else dt.datetime.combine(d, dt.time(10)), None, None) for rk, d in data["applications"]]
    rows = {
        "applications": apps,
        "distributor_details": [(rk, s, a, None) for rk, s, a in data["distributor_details"]],
        "employee_codes": data["employee_codes"],
        "agents": [(n, c, t, None) for n, c, t in data["agents"]],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))


POLICY = st.sampled_from(["1000000001", "1000000002", "7000000003", "9000000004", "2000000005"])
STAMP = st.one_of(st.none(), st.sampled_from([dt.datetime(2020, 1, d, 10) for d in (1, 2, 3)]))
NUMBER = st.sampled_from(["A1", "A2", "A3", None])

attribution_tables = st.fixed_dictionaries({
    "policy_dates": st.lists(st.tuples(POLICY, st.sampled_from(["2", "9", None])), min_size=1, max_size=6),
    "policies": st.lists(st.tuples(POLICY, st.sampled_from(["END", "SPG", None]), st.integers(1, 3)), max_size=6),
    "applications": st.lists(st.tuples(st.integers(1, 9), NUMBER, st.one_of(st.none(), POLICY), STAMP),
                             max_size=6, unique_by=lambda r: r[0]),
    "receipts": st.lists(st.tuples(POLICY, NUMBER, st.sampled_from(["R1", "R2", "R3"]), STAMP), max_size=6),
    "leads": st.lists(st.tuples(st.sampled_from(["1-A", "1-B", "1-C", "1-D"]), NUMBER, st.one_of(st.none(), POLICY),
                                STAMP, st.sampled_from(["Open", "Converted", "Invalid", None]),
                                st.sampled_from(["U1", "U2", "U3"]), st.sampled_from(["P1", "P2"])), max_size=8),
    "lead_users": st.lists(st.tuples(st.sampled_from(["U1", "U2"]), st.sampled_from(["LG000001", "EAIADMIN", None])),
                           max_size=2, unique_by=lambda r: r[0]),
})


def _write_attribution(spark, folder, data):
    rows = {
        "policy_dates": [(c, k, "20200101", "0", "20200101") for c, k in data["policy_dates"]],
        "policies": [(c, "2", p, "IF", None, None, None, None, n, None, None, None) for c, p, n in data["policies"]],
        "applications": [(rk, no, pol, None, None, ts, 7) for rk, no, pol, ts in data["applications"]],
        "receipts": [(c, n, d, None, ts) for c, n, d, ts in data["receipts"]],
        "leads": [(r, o, p, f"L{r}", ts, "x", st_, part, u, None, None, None) for r, o, p, ts, st_, u, part in data["leads"]],
        "lead_users": data["lead_users"],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))


@pytest.mark.parametrize("name", ["policy_scope", "extract_application_links"])
@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=attribution_tables)
def test_linking_and_lead_jobs_match_python_on_generated_tables(spark, name, data):
    folder = tempfile.mkdtemp(prefix="generated-")
    _write_attribution(spark, folder, data)
    expected.assert_rows(getattr(links, name)(spark, folder), getattr(expected, name)(expected.Tables(folder)))
