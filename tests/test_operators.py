"""Operators against brute-force Python on small generated rows (with NULLs, ties, repeats)."""

import datetime as dt
import io
from collections import Counter
from contextlib import redirect_stdout
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators import coalesce_pairs, distinct_by_key, left_join_spread, top_per_key
from ledgerline.operators.intervals import overlapping_pairs
from ledgerline.plans import links, quality

KEYS = st.sampled_from(["a", "b", "c", None])
SMALL = st.one_of(st.none(), st.integers(0, 3))


@settings(max_examples=10, deadline=None)
@given(rows=st.lists(st.tuples(KEYS, SMALL, st.integers(0, 5)), min_size=1, max_size=40))
def test_top_per_key_keeps_all_ties_with_null_newest(spark, rows):
    df = spark.createDataFrame(rows, "k string, v int, x int")
    got = Counter(tuple(r) for r in top_per_key(df, ["k"], [F.col("v").desc_nulls_first()]).collect())
    want = Counter()
    for k in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == k]
        vals = [r[1] for r in group]
        best = None if None in vals else max(vals)
        want.update(r for r in group if r[1] == best)
    assert got == want


@settings(max_examples=10, deadline=None)
@given(first=st.lists(st.tuples(st.sampled_from(["a", "b"]), SMALL, SMALL), max_size=12),
       second=st.lists(st.tuples(st.sampled_from(["a", "c"]), SMALL, SMALL), max_size=12))
def test_coalesce_pairs_equals_distinct_of_all_pairings(spark, first, second):
    schema = "k string, p int, q int"
    keys = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "k string")
    got = {tuple(r) for r in coalesce_pairs(spark.createDataFrame(first, schema), spark.createDataFrame(second, schema),
                                            "k", {"p": ("p", "p"), "q": ("q", "q")}, keys_df=keys).collect()}
    want = set()
    for k in "abcd":
        f = [r for r in first if r[0] == k] or [(k, None, None)]
        s = [r for r in second if r[0] == k] or [(k, None, None)]
        for a, b in product(f, s):
            want.add((k, a[1] if a[1] is not None else b[1], a[2] if a[2] is not None else b[2]))
    assert got == want


DAY = dt.date(2020, 1, 1)


@settings(max_examples=10, deadline=None)
@given(spans=st.lists(st.tuples(st.sampled_from([1, 2]), st.integers(0, 120), st.integers(-5, 90),
                                st.one_of(st.none(), st.sampled_from(["u1", "u2", "u3"]))), max_size=14, unique=True))
def test_overlapping_pairs_equal_brute_force(spark, spans):
    rows = list({(k, DAY + dt.timedelta(days=b), DAY + dt.timedelta(days=b + n), u) for k, b, n, u in spans})
    df = spark.createDataFrame(rows, "pernr int, begda date, endda date, usrid string")
    got = Counter((r["pernr"], r["begda_1"], r["endda_1"], r["usrid_1"], r["begda_2"], r["endda_2"], r["usrid_2"])
                  for r in overlapping_pairs(df, "pernr", "begda", "endda", ["begda", "endda", "usrid"]).collect())

    def order(r):
        return (r[1], r[2], (r[3] is not None, r[3] or ""))

    want = Counter()
    for a, b in product(rows, rows):
        if a[0] == b[0] and order(a) < order(b) and max(a[1], b[1]) <= min(a[2], b[2]):
            want[(a[0], a[1], a[2], a[3], b[1], b[2], b[3])] += 1
    assert got == want


def test_rows_without_a_key_are_spread_over_all_tasks(spark):
    df = spark.range(20_000).select(F.col("id").cast("string").alias("row"), F.when(F.col("id") % 10 == 0, F.col("id")).alias("key"))
    other = spark.range(0, 20_000, 20).select(F.col("id").alias("other"), F.lit("x").alias("found"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        joined = left_join_spread(df, other, "key", "other", by="row")
        tasks = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(tasks) == 8 and max(tasks) < 1.5 * min(tasks)
    assert joined.count() == 20_000 and joined.filter("found = 'x'").count() == 1000


def test_date_bounds_reach_the_scan(spark, sf001):
    out = io.StringIO()
    with redirect_stdout(out):
        links.proposal_window_scope(spark, sf001).explain("formatted")
        quality.premium_overdue_policies(spark, sf001).explain("formatted")
    pushed = " ".join(line for line in out.getvalue().splitlines() if "PushedFilters" in line)
    assert "GreaterThanOrEqual(hpropdte,20191201)" in pushed and "LessThanOrEqual(ptdate,20260629)" in pushed


def test_distinct_by_key_keeps_one_of_equal_rows_and_no_row_without_key(spark):
    rows = [("a", 1, None), ("a", 1, None), ("a", None, 1), ("a", 2, None), ("b", None, None), ("b", None, None), (None, 1, 1)]
    df = spark.createDataFrame(rows, "k string, x int, y int")
    assert sorted(map(str, distinct_by_key(df, "k").collect())) == sorted(map(str, df.filter("k IS NOT NULL").distinct().collect()))
