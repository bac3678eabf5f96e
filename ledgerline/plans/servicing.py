"""Work that in-force policies need: premiums that fall due, and agents who have left."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import decode_packed_date
from ledgerline.operators import top_per_key
from ledgerline.plans.agency import pad_agent_codes
from ledgerline.plans.covers import BASE_RIDER, roll_up_covers
from ledgerline.plans.reports import IN_FORCE
from ledgerline.sources import SourceTables

# Months between premiums, by payments a year.
INSTALMENT_MONTHS = {"01": 12, "02": 6, "04": 3, "12": 1}


def current_policies(policies: DataFrame) -> DataFrame:
    """The newest versions of each policy, ties kept, that are in force."""
    return top_per_key(policies, ["chdrnum"], [F.col("tranno").desc()]).filter(F.col("statcode") == IN_FORCE)


def find_orphaned_policies(policies: DataFrame, employee_codes: DataFrame, cover_lines: DataFrame, as_of: dt.date) -> DataFrame:
    """In-force policies whose agent held an agent code once, but not on ``as_of``."""
    day = F.lit(as_of)
    agents = pad_agent_codes(employee_codes).groupBy("agntnum").agg(
        F.max(F.coalesce(day.between(F.col("begda"), F.col("endda")), F.lit(False))).alias("_serves"),
        F.max(F.when(F.col("endda") < day, F.col("endda"))).alias("left_on")).filter(~F.col("_serves"))
    return (current_policies(policies).select("chdrnum", "agntnum").distinct().join(agents, "agntnum")
            .join(roll_up_covers(cover_lines).select("chdrnum", "premium"), "chdrnum", "left")
            .select("chdrnum", "agntnum", "left_on", "premium"))


def forecast_premiums(policies: DataFrame, cover_lines: DataFrame, start: dt.date, months: int) -> DataFrame:
    """Instalments that fall due in each of ``months`` months from ``start``, the first day of a month.

    Only the instalments inside the forecast are written out, however long ago a policy was paid.
    """
    month = lambda d: F.year(d) * 12 + F.month(d)
    due = F.create_map(*[F.lit(v) for pair in INSTALMENT_MONTHS.items() for v in pair])
    paid = (current_policies(policies).filter(F.col("billfreq").isin(*INSTALMENT_MONTHS))
            .select("chdrnum", decode_packed_date("ptdate").alias("paid_to"), due[F.col("billfreq")].alias("step"))
            .filter(F.col("paid_to").isNotNull()).distinct())
    ends = (cover_lines.filter(F.col("rider") == BASE_RIDER).groupBy("chdrnum")
            .agg(F.max(decode_packed_date("prem_cess_date")).alias("ends")))
    ahead = F.lit(start.year * 12 + start.month) - month(F.col("paid_to"))
    first, last = F.greatest(F.lit(0), F.ceil(ahead / F.col("step"))), F.floor((ahead + months - 1) / F.col("step"))
    instalments = (paid.withColumn("_n", F.explode(F.when(first <= last, F.sequence(first, last))))
                   .withColumn("due", F.add_months("paid_to", (F.col("_n") * F.col("step")).cast("int")))
                   .join(ends, "chdrnum", "left").filter(F.col("ends").isNull() | (F.col("due") < F.col("ends"))))
    premiums = roll_up_covers(cover_lines).select("chdrnum", "premium")
    # Counted per policy first: a policy has few instalments in a month, a month very many policies.
    per_policy = (instalments.groupBy(F.trunc("due", "month").alias("month_start"), "chdrnum").agg(F.count("*").alias("n"))
                  .join(premiums, "chdrnum", "left"))
    totals = per_policy.groupBy("month_start").agg(
        F.count("*").alias("policy_count"), F.sum("n").alias("due_count"), F.sum(F.coalesce("premium", F.lit(0)) * F.col("n")).alias("due_premium"))
    calendar = policies.sparkSession.range(months).select(F.add_months(F.lit(start), F.col("id").cast("int")).alias("month_start"))
    return calendar.join(totals, "month_start", "left").select(
        "month_start", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("policy_count", "due_count")],
        F.coalesce("due_premium", F.lit(0)).cast("decimal(38,2)").alias("due_premium"))


# Jobs ------------------------------------------------------------------------------------

def policies_to_reassign(spark: SparkSession, base_dir: str, as_of: dt.date = dt.date(2026, 6, 30)) -> DataFrame:
    """In-force policies whose servicing agent has left, since when, and their premium."""
    t = SourceTables(spark, base_dir)
    return find_orphaned_policies(t.policies, t.employee_codes, t.cover_lines, as_of)


def premium_due_forecast(spark: SparkSession, base_dir: str, start: dt.date = dt.date(2026, 7, 1), months: int = 12) -> DataFrame:
    """Policies, instalments and premium that fall due in each coming month."""
    t = SourceTables(spark, base_dir)
    return forecast_premiums(t.policies, t.cover_lines, start, months)
