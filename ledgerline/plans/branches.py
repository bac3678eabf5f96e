"""Business that sales attribution credits: to bank branches, regions and zones, and to marketing campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.plans.attribution import _policy_links, attribute_leads, build_attribution
from ledgerline.plans.covers import roll_up_covers
from ledgerline.plans.reports import IN_FORCE
from ledgerline.sources import SourceTables, TableStore

# The columns that name a group on each level of the report.
LEVELS = {"branch": ("zone", "region", "branch_code"), "region": ("zone", "region"), "zone": ("zone",), "total": ()}
PLACE = LEVELS["branch"]


def credited_branches(attribution: DataFrame, bank_branches: DataFrame) -> DataFrame:
    """Distinct (chdrnum, zone, region, branch_code) of the branches that a policy's
    representatives name. A policy without any such branch has one row without a place."""
    credited = attribution.filter(F.col("chdrnum").isNotNull()).select("chdrnum", "repnum").distinct()
    named = bank_branches.select("lg_code", *PLACE).distinct()
    pairs = (credited.join(named, F.col("repnum") == F.col("lg_code"), "left")
             .select("chdrnum", F.col("lg_code").isNotNull().alias("_named"), *PLACE).distinct())
    any_named = F.max("_named").over(Window.partitionBy("chdrnum"))
    return (pairs.withColumn("_any", any_named).filter(F.col("_named") | ~F.col("_any"))
            .select("chdrnum", *PLACE))


def score_branches(credits: DataFrame, policies: DataFrame, cover_lines: DataFrame) -> DataFrame:
    """Policies, policies in force and premium per group of each level. A policy credited to
    several branches counts in each of them, but once in every group above."""
    in_force = policies.filter(F.col("statcode") == IN_FORCE).select("chdrnum", F.lit(1).alias("_in_force")).distinct()
    measured = (credits.join(in_force, "chdrnum", "left")
                .join(roll_up_covers(cover_lines).select("chdrnum", "premium"), "chdrnum", "left"))
    levels = F.explode(F.array(*[
        F.struct(F.lit(level).alias("level"),
                 *[(F.col(c) if c in kept else F.lit(None).cast("string")).alias(c) for c in PLACE])
        for level, kept in LEVELS.items()]))
    # Distinct over group and policy spreads large groups before they are totalled.
    once = measured.select(levels.alias("_group"), "chdrnum", "_in_force", "premium").select(
        "_group.*", "chdrnum", "_in_force", "premium").distinct()
    return once.groupBy("level", *PLACE).agg(
        F.count(F.lit(1)).alias("policy_count"), F.count("_in_force").alias("in_force_count"),
        F.sum("premium").cast("decimal(38,2)").alias("total_premium"))


def score_campaigns(credits: DataFrame, leads: DataFrame, policies: DataFrame, cover_lines: DataFrame) -> DataFrame:
    """Leads, credited policies, policies in force and premium of every campaign (``src_id``).

    ``credits`` has the policies credited to each campaign. Leads without a campaign are one group.
    """
    in_force = policies.filter(F.col("statcode") == IN_FORCE).select("chdrnum", F.lit(1).alias("_in_force")).distinct()
    credited = (credits.distinct().join(in_force, "chdrnum", "left")
                .join(roll_up_covers(cover_lines).select("chdrnum", "premium"), "chdrnum", "left")
                .groupBy("src_id").agg(F.count("chdrnum").alias("policy_count"), F.count("_in_force").alias("in_force_count"),
                                       F.sum("premium").cast("decimal(38,2)").alias("total_premium")))
    # Distinct pairs first, which spreads a large campaign.
    counted = leads.select("src_id", "row_id").distinct().groupBy(F.col("src_id").alias("_campaign")).agg(F.count("*").alias("lead_count"))
    return counted.join(credited, F.col("_campaign").eqNullSafe(F.col("src_id")), "left").select(
        F.col("_campaign").alias("src_id"), "lead_count", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("policy_count", "in_force_count")], "total_premium")


# Jobs ------------------------------------------------------------------------------------

def credited_branch_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policies, policies in force and premium credited per branch, region, zone and in total."""
    t = SourceTables(spark, base_dir)
    attribution = build_attribution(spark, t, TableStore(spark))
    return score_branches(credited_branches(attribution, t.lookup("bank_branches")), t.policies, t.cover_lines)


def campaign_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each marketing campaign brought in: leads, credited policies and their premium."""
    t = SourceTables(spark, base_dir)
    links, scope = _policy_links(t)
    credited = attribute_leads(links, t.leads, t.lead_users, scope, attributes=("lg_code", "src_id"))
    # An eligible lead always has a code, so a row without one was credited to no lead.
    credits = credited.filter(F.col("lg_code").isNotNull() & F.col("chdrnum").isNotNull()).select("chdrnum", "src_id")
    return score_campaigns(credits, t.leads, t.policies, t.cover_lines)
