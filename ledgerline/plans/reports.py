"""Production and funnel reports over policies, covers, proposals and leads.

Counts of distinct policies per group first reduce to distinct (group, policy) pairs, a
shuffle spread over both columns, so a servicing agent holding a large share of the book
does not gather its policies in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.functions import decode_packed_date
from ledgerline.operators import top_per_key
from ledgerline.plans.covers import roll_up_covers
from ledgerline.sources import SourceTables

IN_FORCE = "IF"
TOP_AGENTS = 20


def summarize_agents(policies: DataFrame, cover_lines: DataFrame) -> DataFrame:
    pairs = (policies.filter(F.col("agntnum").isNotNull())
             .groupBy("agntnum", "chdrnum")
             .agg(F.max(F.when(F.col("statcode") == IN_FORCE, 1).otherwise(0)).alias("_in_force")))
    rolled = roll_up_covers(cover_lines).select("chdrnum", "premium")
    return (pairs.join(rolled, "chdrnum", "left").groupBy("agntnum")
            .agg(F.count(F.lit(1)).alias("policy_count"), F.sum("_in_force").cast("bigint").alias("in_force_count"),
                 F.sum("premium").cast("decimal(38,2)").alias("total_premium")))


def summarize_channels(policies: DataFrame, agent_channels: DataFrame, cover_lines: DataFrame) -> DataFrame:
    pairs = policies.select("chdrnum", "agntnum").distinct()
    ch = agent_channels.select(F.col("agntnum").alias("_agent"), "channel", "sub_channel")
    grouped = (pairs.join(ch, F.col("agntnum") == F.col("_agent"), "left")
               .select("channel", "sub_channel", "chdrnum").distinct())
    rolled = roll_up_covers(cover_lines).select("chdrnum", "total_sum_assured")
    return (grouped.join(rolled, "chdrnum", "left").groupBy("channel", "sub_channel")
            .agg(F.count(F.lit(1)).alias("policy_count"),
                 F.sum("total_sum_assured").cast("decimal(38,2)").alias("total_sum_assured")))


def summarize_owners(policies: DataFrame, cover_lines: DataFrame) -> DataFrame:
    pairs = policies.filter(F.col("cownnum").isNotNull()).select("cownnum", "chdrnum").distinct()
    rolled = roll_up_covers(cover_lines).select("chdrnum", "total_sum_assured")
    return (pairs.join(rolled, "chdrnum", "left").groupBy("cownnum")
            .agg(F.count(F.lit(1)).alias("policy_count"),
                 F.sum("total_sum_assured").cast("decimal(38,2)").alias("total_sum_assured")))


def mix_products_statuses(policies: DataFrame) -> DataFrame:
    return policies.groupBy("cnttype", "statcode").agg(
        F.countDistinct("chdrnum").alias("policy_count"), F.count(F.lit(1)).alias("row_count"))


def rank_top_agents(agent_summary: DataFrame, top: int = TOP_AGENTS) -> DataFrame:
    """Agents whose rank (1 + agents with a strictly greater total) is at most ``top``.

    Only the ``top`` largest distinct totals can qualify, so they are taken with a bounded
    top-k (no global sort), ranked over those few rows by a running count of the agents
    ahead, and joined back to the agents on the total.
    """
    scored = agent_summary.filter(F.col("total_premium").isNotNull()).select("agntnum", "total_premium")
    levels = (scored.groupBy("total_premium").agg(F.count(F.lit(1)).alias("_n"))
              .orderBy(F.col("total_premium").desc()).limit(top))
    ahead = Window.orderBy(F.col("total_premium").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (levels.withColumn("premium_rank", (F.coalesce(F.sum("_n").over(ahead), F.lit(0)) + 1).cast("int"))
              .filter(F.col("premium_rank") <= top).select("total_premium", "premium_rank"))
    return scored.join(ranked, "total_premium").select("agntnum", "total_premium", "premium_rank")


def conversion_by_month(applications: DataFrame, policies: DataFrame) -> DataFrame:
    known = policies.select(F.col("chdrnum").alias("_known")).distinct()
    j = applications.join(known, F.col("policy_no") == F.col("_known"), "left")
    return (j.groupBy(F.trunc(F.col("proposal_received_dt").cast("date"), "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("applications"), F.count("_known").alias("converted"))
            .withColumn("conversion_rate", F.col("converted").cast("double") / F.col("applications")))


def lead_funnel(leads: DataFrame, applications: DataFrame, policies: DataFrame) -> DataFrame:
    one = leads.dropDuplicates(["row_id"])
    props = applications.select(F.col("pos_application_no").alias("_prop")).filter(F.col("_prop").isNotNull()).distinct()
    pols = policies.select(F.col("chdrnum").alias("_pol")).distinct()
    j = (one.join(props, F.col("offer_num") == F.col("_prop"), "left")
         .join(pols, F.col("x_proposal_num") == F.col("_pol"), "left"))
    return (j.groupBy(F.trunc(F.col("created").cast("date"), "month").alias("month_start"), "status_cd")
            .agg(F.count(F.lit(1)).alias("lead_count"), F.count("_prop").alias("with_proposal"),
                 F.count("_pol").alias("with_policy")))


# Jobs ------------------------------------------------------------------------------------

def agent_production_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per servicing agent: policies, policies in force, total instalment premium."""
    t = SourceTables(spark, base_dir)
    return summarize_agents(t.policies, t.cover_lines)


def channel_production_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per agent channel and sub-channel: policies and total sum assured."""
    t = SourceTables(spark, base_dir)
    return summarize_channels(t.policies, t.agent_channels, t.cover_lines)


def owner_portfolio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per policy owner: policies held and total cover sum assured."""
    t = SourceTables(spark, base_dir)
    return summarize_owners(t.policies, t.cover_lines)


def product_status_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policies and rows per product and status."""
    return mix_products_statuses(SourceTables(spark, base_dir).policies)


def top_agents_by_premium(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty servicing agents with the largest instalment premium, ties kept."""
    t = SourceTables(spark, base_dir)
    return rank_top_agents(summarize_agents(t.policies, t.cover_lines))


def application_conversion_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per received month: proposals, proposals linked to an existing policy, and the rate."""
    t = SourceTables(spark, base_dir)
    return conversion_by_month(t.applications, t.policies)


def lead_funnel_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per creation month and status: leads, and those reaching a proposal or a policy."""
    t = SourceTables(spark, base_dir)
    return lead_funnel(t.leads, t.applications, t.policies)


# Added reports ---------------------------------------------------------------------------

LAPSED_STATUSES = ("LA", "SU")


def current_status_rows(policies: DataFrame) -> DataFrame:
    """Each policy's rows with the highest transaction number (ties kept)."""
    return top_per_key(policies, ["chdrnum"], [F.col("tranno").desc_nulls_last()])


def persistency(policies: DataFrame, policy_dates: DataFrame) -> DataFrame:
    """Per issue month: policies issued, still in force and lapsed or surrendered, judged on
    each policy's latest transaction; the persistency rate is in force over issued."""
    issued = (policy_dates.select("chdrnum", decode_packed_date("hissdte").alias("_issue"))
              .filter(F.col("_issue").isNotNull()).groupBy("chdrnum").agg(F.min("_issue").alias("_issue")))
    status = current_status_rows(policies).groupBy("chdrnum").agg(
        F.max((F.col("statcode") == IN_FORCE).cast("int")).alias("_if"),
        F.max(F.col("statcode").isin(*LAPSED_STATUSES).cast("int")).alias("_lapsed"))
    j = issued.join(status, "chdrnum", "inner")
    return (j.groupBy(F.trunc("_issue", "month").alias("issue_month"))
            .agg(F.count(F.lit(1)).alias("issued"), F.sum(F.coalesce("_if", F.lit(0))).cast("bigint").alias("in_force"),
                 F.sum(F.coalesce("_lapsed", F.lit(0))).cast("bigint").alias("lapsed"))
            .withColumn("persistency_rate", F.col("in_force").cast("double") / F.col("issued")))


def summarize_branches(policies: DataFrame, cover_lines: DataFrame) -> DataFrame:
    """Per registering branch: policies, policies in force, instalment premium and sum assured."""
    pairs = (policies.groupBy("register", "chdrnum")
             .agg(F.max(F.when(F.col("statcode") == IN_FORCE, 1).otherwise(0)).alias("_in_force")))
    rolled = roll_up_covers(cover_lines).select("chdrnum", "premium", "total_sum_assured")
    return (pairs.join(rolled, "chdrnum", "left").groupBy("register")
            .agg(F.count(F.lit(1)).alias("policy_count"), F.sum("_in_force").cast("bigint").alias("in_force_count"),
                 F.sum("premium").cast("decimal(38,2)").alias("total_premium"),
                 F.sum("total_sum_assured").cast("decimal(38,2)").alias("total_sum_assured")))


def collections_by_month(receipts: DataFrame) -> DataFrame:
    """Per receipt month: distinct receipt documents, amount collected (each document once,
    copies share every column) and paying policies. Undated receipts form their own group."""
    docs = receipts.dropDuplicates(["rdocnum"])
    return (docs.groupBy(F.trunc(F.col("datime").cast("date"), "month").alias("month_start"))
            .agg(F.count(F.lit(1)).alias("receipts"), F.sum("origamt").cast("decimal(38,2)").alias("amount"),
                 F.countDistinct("chdrnum").alias("paying_policies")))


def persistency_by_issue_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each issue month's policies still in force."""
    t = SourceTables(spark, base_dir)
    return persistency(t.policies, t.policy_dates)


def branch_production_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per registering branch: policies, in force, instalment premium and sum assured."""
    t = SourceTables(spark, base_dir)
    return summarize_branches(t.policies, t.cover_lines)


def receipt_collections_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per month: receipt documents, amount collected and paying policies."""
    return collections_by_month(SourceTables(spark, base_dir).receipts)


def lapse_by_channel(policies: DataFrame, agent_channels: DataFrame) -> DataFrame:
    """Per agent channel and sub-channel: policies judged on their latest transaction, those
    lapsed or surrendered, and the lapse rate. An agent mapped twice counts in both groups."""
    status = current_status_rows(policies).groupBy("chdrnum", "agntnum").agg(
        F.max(F.col("statcode").isin(*LAPSED_STATUSES).cast("int")).alias("_lapsed"))
    ch = agent_channels.select(F.col("agntnum").alias("_agent"), "channel", "sub_channel")
    grouped = (status.join(ch, F.col("agntnum") == F.col("_agent"), "left")
               .groupBy("channel", "sub_channel", "chdrnum").agg(F.max("_lapsed").alias("_lapsed")))
    return (grouped.groupBy("channel", "sub_channel")
            .agg(F.count(F.lit(1)).alias("policy_count"),
                 F.sum(F.coalesce("_lapsed", F.lit(0))).cast("bigint").alias("lapsed_count"))
            .withColumn("lapse_rate", F.col("lapsed_count").cast("double") / F.col("policy_count")))


def lapse_rate_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of each sales channel's policies lapsed or surrendered at their latest transaction."""
    t = SourceTables(spark, base_dir)
    return lapse_by_channel(t.policies, t.agent_channels)
