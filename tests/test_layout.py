import io
import re
import tempfile
from contextlib import redirect_stdout
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerline.plans import covers, extract
from ledgerline.session import run_suffix
from ledgerline.sources import SourceTables
from ledgerline.sources.layout import bucket_sources
from tests.oracle import rows_of_spark


def test_bucketed_sources_join_without_shuffle(spark, odd):
    db = f"bucketed_{run_suffix()}"
    bucket_sources(spark, odd, db, tempfile.mkdtemp(prefix="bucketed-"), buckets=8)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        t = SourceTables(spark, odd, catalog=db)
        df = covers.find_orphan_covers(t.cover_lines, t.policies)
        buf = io.StringIO()
        with redirect_stdout(buf):
            df.explain("formatted")
        assert len(re.findall(r"^\(\d+\) Exchange", buf.getvalue(), re.M)) == 0
        plain = SourceTables(spark, odd)
        assert rows_of_spark(df) == rows_of_spark(covers.find_orphan_covers(plain.cover_lines, plain.policies))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_extract_joins_bucketed_tables_without_shuffle(spark, odd):
    db = f"bucketed_{run_suffix()}"
    bucket_sources(spark, odd, db, tempfile.mkdtemp(prefix="bucketed-"), buckets=8)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        x = extract.ExtractInputs.from_tables(SourceTables(spark, odd, catalog=db))
        joined = extract.join_policy_dates_and_group_sources(x.policies, x).join(
            extract.summarize_covers(x.cover_lines), F.col("chdrnum") == F.col("_cv_chdrnum"), "left")
        buf = io.StringIO()
        with redirect_stdout(buf):
            joined.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = buf.getvalue().splitlines()
    depth = lambda line: len(re.match(r"[ :|+-]*", line).group())
    scans = [n for n, line in enumerate(lines) if f"{db}." in line]
    assert len(scans) == 3
    for n in scans:
        inner = depth(lines[n])
        for line in reversed(lines[:n]):
            if depth(line) < inner:
                inner = depth(line)
                assert "Exchange" not in line


def test_policy_rows_are_shuffled_once(spark, odd):
    """The extract's wide rows move by policy number only; owners and proposals are brought to them."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        x = extract.ExtractInputs.from_tables(SourceTables(spark, odd))
        x.agent_hierarchy, x.products = F.broadcast(x.agent_hierarchy), F.broadcast(x.products)
        buf = io.StringIO()
        with redirect_stdout(buf):
            extract.build_extract(x).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    lines = buf.getvalue().splitlines()
    depth = lambda line: len(re.match(r"[ :|+-]*", line).group())
    at = next(n for n, line in enumerate(lines) if "FileScan" in line and "statcode" in line)
    inner, above = depth(lines[at]), []
    for line in reversed(lines[:at]):
        if depth(line) < inner:
            inner = depth(line)
            above.append(line)
    assert sum("Exchange" in line for line in above) == 1 and any("SortMergeJoin" in line for line in above)


def test_lookups_of_the_extract_are_dealt_by_their_key_alone(spark, odd):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        buf = io.StringIO()
        with redirect_stdout(buf):
            extract.build_extract(extract.ExtractInputs.from_tables(SourceTables(spark, odd))).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    dealt = re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", buf.getvalue())
    for key in ("_pf_clntnum", "_pa_no", "_cp_party", "_hp_chdrnum", "_co_chdrnum"):
        assert {len(columns.split(", ")) for columns in dealt if f"{key}#" in columns} == {1}


def test_lookups_start_from_reported_policies(spark, odd):
    x = extract.ExtractInputs.from_tables(SourceTables(spark, odd))
    staged = {}
    rows = extract.build_extract(x, stage=lambda df, name: staged.setdefault(name, df))
    reported = staged["reportable_policies"].select("chdrnum").distinct()
    assert {r[0] for r in reported.collect()} == {r[0] for r in rows.select("policy_no").distinct().collect()}


def test_cover_totals_are_exact(spark):
    most, least = Decimal("9999999999999999.99"), Decimal("-9999999999999999.99")
    rows = [("1", "issued", most, least, None), ("1", "issued", most, least, None), ("1", "proposed", Decimal("1.00"), None, Decimal("-0.01")),
            ("2", "proposed", Decimal("-42949672.97"), Decimal("0.01"), None)]
    states = {"issued": extract.ISSUED, "proposed": extract.PROPOSED}
    covers_ = spark.createDataFrame([(n, states[s], *v) for n, s, *v in rows],
                                    "chdrnum string, cover_state string, sumins decimal(18,2), instprem decimal(18,2), singp decimal(18,2)")
    found = {r[0]: tuple(r[1:]) for r in extract.summarize_covers(covers_).collect()}
    assert found == {"1": (2 * most, 2 * least, Decimal("-0.01")), "2": (Decimal("-42949672.97"), Decimal("0.01"), None)}
