"""Data-quality and date jobs: packed-date decoding and audits, duplicate and overlap checks,
and the day counts derived from decoded dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import age_in_years, decode_packed_date, display_date, packed_date_within
from ledgerline.functions.dates import PACKED_SENTINELS
from ledgerline.operators.intervals import overlapping_pairs
from ledgerline.plans.covers import individual_policies
from ledgerline.sources import SourceTables, TableStore

# Every packed YYYYMMDD column of the source tables, as (table, column).
PACKED_DATE_COLUMNS = (
    ("policies", "ptdate"), ("policy_dates", "hpropdte"), ("policy_dates", "hoissdte"),
    ("policy_dates", "hissdte"), ("cover_lines", "risk_cess_date"), ("cover_lines", "prem_cess_date"),
    ("client_profiles", "cltdob"),
)


def decode_policy_dates(policy_dates: DataFrame) -> DataFrame:
    return policy_dates.select("chdrnum", decode_packed_date("hpropdte").alias("proposal_date"),
                               decode_packed_date("hoissdte").alias("conversion_date"),
                               decode_packed_date("hissdte").alias("issue_date"))


def paid_to_dates(policies: DataFrame) -> DataFrame:
    return individual_policies(policies).select(
        "chdrnum", "tranno", display_date(decode_packed_date("ptdate")).alias("paid_to_dt"))


def classify_packed_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Long-format (table_name, column_name, value, kind) over every packed date column; each
    table is scanned once, reading only its date columns."""
    parts = []
    by_table: dict[str, list[str]] = {}
    for table, column in PACKED_DATE_COLUMNS:
        by_table.setdefault(table, []).append(column)
    for table, columns in by_table.items():
        pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
        long = tables[table].select(*columns).selectExpr(
            f"stack({len(columns)}, {pairs}) as (column_name, value)")
        parts.append(long.withColumn("table_name", F.lit(table)))
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    v = F.col("value")
    kind = (F.when(v.isNull(), "null").when(v.isin(*PACKED_SENTINELS), "sentinel")
            .when(decode_packed_date(v).isNotNull(), "valid").otherwise("invalid"))
    return values.select("table_name", "column_name", "value", kind.alias("kind"))


def quarantine_and_count(classified: DataFrame, store: TableStore) -> DataFrame:
    """Store the invalid values and return the counts by kind of every packed date column.

    The quarantine has a row for each invalid value, repeats included. A column of an empty table has zeros.
    """
    kinds = ("null", "sentinel", "valid", "invalid")
    store.create_table_as(classified.filter(F.col("kind") == "invalid").drop("kind"), "packed_date_quarantine")
    counts = {(r.table_name, r.column_name, r.kind): r.n for r in
              classified.groupBy("table_name", "column_name", "kind").agg(F.count("*").alias("n")).collect()}
    rows = [(*column, *(counts.get((*column, kind), 0) for kind in kinds)) for column in PACKED_DATE_COLUMNS]
    return classified.sparkSession.createDataFrame(
        rows, "table_name string, column_name string, " + ", ".join(f"{kind}_count long" for kind in kinds))


def overdue_policies(policies: DataFrame, as_of: dt.date) -> DataFrame:
    paid = decode_packed_date("ptdate")
    return (policies.filter((F.col("statcode") == "IF") & packed_date_within("ptdate", end=as_of - dt.timedelta(days=1)))
            .select("chdrnum", paid.alias("paid_to_date")).distinct()
            .withColumn("days_overdue", F.datediff(F.lit(as_of), F.col("paid_to_date"))))


def days_lead_to_issue(leads: DataFrame, policy_dates: DataFrame) -> DataFrame:
    first = (leads.filter(F.col("x_proposal_num").isNotNull() & F.col("created").isNotNull())
             .groupBy(F.col("x_proposal_num").alias("chdrnum")).agg(F.min("created").alias("first_lead_created")))
    issued = (decode_policy_dates(policy_dates).filter(F.col("issue_date").isNotNull())
              .groupBy("chdrnum").agg(F.min("issue_date").alias("issue_date")))
    return first.join(issued, "chdrnum", "inner").select(
        "chdrnum", "first_lead_created", "issue_date",
        F.datediff("issue_date", F.col("first_lead_created").cast("date")).alias("lead_to_issue_days"))


def owner_ages(policies: DataFrame, policy_dates: DataFrame, clients: DataFrame) -> DataFrame:
    births = (clients.select("clntnum", decode_packed_date("cltdob").alias("_birth"))
              .filter(F.col("_birth").isNotNull()))
    issued = (decode_policy_dates(policy_dates).filter(F.col("issue_date").isNotNull())
              .select(F.col("chdrnum").alias("_pd_chdrnum"), "issue_date").distinct())
    owners = policies.select("chdrnum", "cownnum").distinct()
    j = (owners.join(births, F.col("cownnum") == F.col("clntnum"), "inner")
         .join(issued, F.col("chdrnum") == F.col("_pd_chdrnum"), "inner"))
    return j.select("chdrnum", "cownnum", "issue_date", age_in_years("_birth", "issue_date").alias("age_years")).distinct()


def count_copies(receipts: DataFrame) -> DataFrame:
    return (receipts.groupBy("rdocnum").agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") >= 2))


def employee_overlaps(employee_codes: DataFrame) -> DataFrame:
    rows = employee_codes.filter((F.col("subty") == "0050") & F.col("endda").isNotNull()).select(
        "pernr", "begda", "endda", "usrid")
    pairs = overlapping_pairs(rows, "pernr", "begda", "endda", order_cols=["begda", "endda", "usrid"])
    return pairs.select("pernr", "begda_1", "endda_1", "usrid_1", "begda_2", "endda_2", "usrid_2",
                        (F.datediff(F.least("endda_1", "endda_2"), F.greatest("begda_1", "begda_2")) + 1)
                        .cast("int").alias("overlap_days"))


# Jobs ------------------------------------------------------------------------------------

def policy_dates_decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Proposal, conversion and issue dates decoded, sentinels and impossible dates NULL."""
    return decode_policy_dates(SourceTables(spark, base_dir).policy_dates)


def individual_paid_to_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Individual policies' paid-to dates as DD/MM/YYYY text."""
    return paid_to_dates(SourceTables(spark, base_dir).policies)


def packed_date_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null, sentinel, valid and invalid counts of every packed date column; invalid values
    are written to a quarantine table."""
    t = SourceTables(spark, base_dir)
    classified = classify_packed_values({name: getattr(t, name) for name, _ in PACKED_DATE_COLUMNS})
    return quarantine_and_count(classified, TableStore(spark))


def premium_overdue_policies(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """In-force policies paid up only to a date before ``as_of``, with the days overdue."""
    return overdue_policies(SourceTables(spark, base_dir).policies, as_of)


def lead_to_issue_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from each issued policy's first lead to its issue date."""
    t = SourceTables(spark, base_dir)
    return days_lead_to_issue(t.leads, t.policy_dates)


def owner_age_at_issue(spark: SparkSession, base_dir: str) -> DataFrame:
    """The owner's age in completed years on each policy's issue date."""
    t = SourceTables(spark, base_dir)
    return owner_ages(t.policies, t.policy_dates, t.client_profiles)


def duplicate_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Receipt documents loaded more than once, with their copy counts."""
    return count_copies(SourceTables(spark, base_dir).receipts)


def employee_interval_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of one employee's agent-code intervals that share at least one day."""
    return employee_overlaps(SourceTables(spark, base_dir).employee_codes)
