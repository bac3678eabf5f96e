"""Scoring models: lapse risk of policies and conversion chance of leads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.operators.scoring import train_and_score
from ledgerline.plans.covers import roll_up_covers
from ledgerline.sources import SourceTables, TableStore

LAPSED = ("LA", "SU")
CONVERTED = "Converted"


def lapse_units(policies: DataFrame, cover_lines: DataFrame, agent_channels: DataFrame) -> DataFrame:
    """One row per policy (its highest transaction number) with label and features; the
    status and paid-to date are left out of the features."""
    w = Window.partitionBy("chdrnum").orderBy(F.col("tranno").desc_nulls_last(), F.col("agntnum").asc_nulls_last())
    latest = policies.withColumn("_n", F.row_number().over(w)).filter("_n = 1").drop("_n")
    channel = agent_channels.groupBy("agntnum").agg(F.min("channel").alias("channel"),
                                                   F.min("sub_channel").alias("sub_channel"))
    rolled = roll_up_covers(cover_lines)
    u = latest.join(rolled, "chdrnum", "left").join(channel, "agntnum", "left")
    label = F.when(F.col("statcode").isin(*LAPSED), 1).when(F.col("statcode").isNotNull(), 0)
    return u.select(
        "chdrnum", label.alias("label"), "cnttype", "billfreq", "billchnl", "register", "chdrcoy", "channel",
        "sub_channel", F.col("repnum").isNotNull().cast("string").alias("has_repnum"),
        F.substring("chdrnum", 1, 1).alias("book"), F.col("tranno").cast("double").alias("tranno"),
        F.log1p(F.greatest(F.col("total_sum_assured").cast("double"), F.lit(0.0))).alias("log_sum_assured"),
        F.log1p(F.greatest(F.col("premium").cast("double"), F.lit(0.0))).alias("log_premium"),
        F.log1p(F.greatest(F.col("singprem").cast("double"), F.lit(0.0))).alias("log_single_premium"),
        F.col("premium").isNull().cast("double").alias("no_cover"))


def lead_units(leads: DataFrame) -> DataFrame:
    """One row per lead (copies share the row id) with label and features."""
    one = leads.dropDuplicates(["row_id"])
    label = F.when(F.col("status_cd") == CONVERTED, 1).when(F.col("status_cd").isNotNull(), 0)
    return one.select(
        "row_id", label.alias("label"), "x_channel_partner", "created_by", "x_lg_id",
        "x_branch_code",
        F.col("offer_num").isNotNull().cast("string").alias("has_offer"),
        F.col("x_proposal_num").isNotNull().cast("string").alias("has_policy"),
        F.col("x_fulfiller_id").isNotNull().cast("string").alias("has_fulfiller"),
        F.col("src_id").isNotNull().cast("string").alias("has_campaign"),
        F.hour("created").cast("double").alias("hour"), F.dayofweek("created").cast("double").alias("weekday"),
        F.month("created").cast("double").alias("month"),
        (F.year("created") * 12 + F.month("created")).cast("double").alias("month_index"))


LAPSE_CATEGORICAL = ["cnttype", "billfreq", "billchnl", "register", "chdrcoy", "channel", "sub_channel",
                     "has_repnum", "book"]
LAPSE_NUMERIC = ["tranno", "log_sum_assured", "log_premium", "log_single_premium", "no_cover"]
LEAD_CATEGORICAL = ["x_channel_partner", "created_by", "x_lg_id", "x_branch_code", "has_offer", "has_policy",
                    "has_fulfiller", "has_campaign"]
LEAD_NUMERIC = ["hour", "weekday", "month", "month_index"]


def lapse_train_mask():
    """Policies trained on: number not ending in 0 or 5 (those are held out)."""
    return ~F.substring(F.col("chdrnum"), -1, 1).isin("0", "5")


def lead_train_mask():
    """Leads trained on: row id ending in a letter (those ending in a digit are held out)."""
    return F.substring(F.col("row_id"), -1, 1).rlike("^[A-Za-z]$")


def score_lapse(policies: DataFrame, cover_lines: DataFrame, agent_channels: DataFrame, store: TableStore) -> DataFrame:
    """Stored lapse scores of every policy, with label and training flag."""
    units = lapse_units(policies, cover_lines, agent_channels)
    return train_and_score(units, "chdrnum", "label", lapse_train_mask(), LAPSE_CATEGORICAL, LAPSE_NUMERIC,
                           "lapse_score", store, "lapse_scores")


def score_leads(leads: DataFrame, store: TableStore) -> DataFrame:
    """Stored conversion scores of every lead, with label and training flag."""
    return train_and_score(lead_units(leads), "row_id", "label", lead_train_mask(), LEAD_CATEGORICAL,
                           LEAD_NUMERIC, "conversion_score", store, "conversion_scores", sparse=1.0)


# Jobs ------------------------------------------------------------------------------------

def lapse_risk_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """A lapse-or-surrender risk score in [0, 1] for every policy."""
    t = SourceTables(spark, base_dir)
    return score_lapse(t.policies, t.cover_lines, t.agent_channels, TableStore(spark)).select("chdrnum", "lapse_score")


def lead_conversion_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """A conversion score in [0, 1] for every lead."""
    return score_leads(SourceTables(spark, base_dir).leads, TableStore(spark)).select("row_id", "conversion_score")
