"""Policy scoping and policy-to-proposal linking.

A policy is tied to its point-of-sale proposal through the newest proposal that names it,
or, failing that, the proposal number written on its newest temporary receipt. Undated
rows count as the newest (the source system sorts NULL first when descending), and ties
are kept, so a policy can carry several proposal numbers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import packed_date_within
from ledgerline.operators import top_per_key
from ledgerline.sources import SourceTables

# Books outside the extract (first digit of the policy number), and products kept out of scope.
EXCLUDED_BOOKS = ("7", "8", "9")
EXCLUDED_PRODUCTS = ("SPG",)
LIFE_COMPANY_NUMBER = 2


def _company_is(c, number: int = LIFE_COMPANY_NUMBER):
    return c.try_cast("decimal(38,10)") == F.lit(number)


def _in_scope_policies(policies: DataFrame) -> DataFrame:
    return policies.filter(F.col("cnttype").isNotNull() & ~F.col("cnttype").isin(*EXCLUDED_PRODUCTS))


# The number in policy_dates of a row whose scoped number may be NULL.
LISTED_NUMBER = "_listed"


def scope_policies(policy_dates: DataFrame, policies: DataFrame, listed: bool = False) -> DataFrame:
    """One row per policy-dates row and matching in-scope policy row; an out-of-scope or
    unmatched row stays as one row with a NULL number (the conditions sit in the join).
    ``listed`` adds the number as listed, by which later joins spread the rows without one."""
    pd = policy_dates.select(F.col("chdrnum").alias("_pd_chdrnum"), F.col("chdrcoy").alias("_pd_chdrcoy"))
    p = _in_scope_policies(policies).select("chdrnum")
    cond = ((F.col("chdrnum") == F.col("_pd_chdrnum")) & _company_is(F.col("_pd_chdrcoy"))
            & ~F.substring("_pd_chdrnum", 1, 1).isin(*EXCLUDED_BOOKS))
    return pd.join(p, cond, "left").select("chdrnum", *([F.col("_pd_chdrnum").alias(LISTED_NUMBER)] if listed else []))


def scope_policies_by_proposal_window(policy_dates: DataFrame, policies: DataFrame,
                                      start: dt.date = dt.date(2019, 12, 1),
                                      end: dt.date = dt.date(2019, 12, 31)) -> DataFrame:
    """The switched-off variant of scoping: policy-dates rows proposed within [start, end]
    that have an in-scope policy row; the scan skips what lies outside the window."""
    pd = (policy_dates
          .filter(packed_date_within("hpropdte", start, end)
                  & ~F.substring("chdrnum", 1, 1).isin(*EXCLUDED_BOOKS)
                  & _company_is(F.col("chdrcoy")))
          .select(F.col("chdrnum").alias("_pd_chdrnum")))
    p = _in_scope_policies(policies).select("chdrnum")
    return pd.join(p, F.col("chdrnum") == F.col("_pd_chdrnum"), "inner").select("chdrnum")


def latest_applications(applications: DataFrame, policy_numbers: DataFrame | None = None) -> DataFrame:
    """Per linked policy number, the most recently created proposals (NULL newest, ties kept).

    ``policy_numbers`` (one column ``chdrnum``) restricts the proposals before ranking.
    """
    apps = applications.filter(F.col("policy_no").isNotNull())
    if policy_numbers is not None:
        keep = policy_numbers.select(F.col("chdrnum").alias("policy_no")).filter(F.col("policy_no").isNotNull())
        apps = apps.join(keep.distinct(), "policy_no", "left_semi")
    return top_per_key(apps, ["policy_no"], [F.col("record_created_dt").desc_nulls_first()])


def latest_receipts(receipts: DataFrame, policy_numbers: DataFrame | None = None,
                    numbered_only: bool = False) -> DataFrame:
    """Per policy, the newest temporary receipts (NULL datime newest, ties kept).

    ``numbered_only`` first drops receipts without a proposal number; attribution does,
    the extract does not, so the two can resolve different proposals.
    """
    r = receipts.filter(F.col("ttmprcno").isNotNull()) if numbered_only else receipts
    if policy_numbers is not None:
        r = r.join(policy_numbers.select("chdrnum").filter(F.col("chdrnum").isNotNull()).distinct(),
                   "chdrnum", "left_semi")
    return top_per_key(r, ["chdrnum"], [F.col("datime").desc_nulls_first()])


def resolve_proposal_numbers(policy_rows: DataFrame, applications: DataFrame, receipts: DataFrame,
                             numbered_receipts_only: bool, restrict: bool = False) -> DataFrame:
    """``policy_rows`` (with ``chdrnum``) plus ``pos_application_no``: the newest proposal's
    number, else the newest receipt's. Every proposal x receipt tie is a row.

    The rankings are partitioned by the policy number, so restricting them to the policies
    of ``policy_rows`` first (``restrict``) changes no result; it only pays off when those
    policies are a small share of all proposals and receipts."""
    numbers = policy_rows.select("chdrnum") if restrict else None
    a = latest_applications(applications, numbers).select(
        F.col("policy_no").alias("_a_policy"), F.col("pos_application_no").alias("_a_no"))
    r = latest_receipts(receipts, numbers, numbered_only=numbered_receipts_only).select(
        F.col("chdrnum").alias("_r_policy"), F.col("ttmprcno").alias("_r_no"))
    # Rows out of scope have no number; joined by the listed one they don't meet in one task.
    number = F.col(LISTED_NUMBER if LISTED_NUMBER in policy_rows.columns else "chdrnum")
    joined = (policy_rows.join(a, (number == F.col("_a_policy")) & F.col("chdrnum").isNotNull(), "left")
              .join(r, (number == F.col("_r_policy")) & F.col("chdrnum").isNotNull(), "left"))
    return joined.withColumn("pos_application_no", F.coalesce("_a_no", "_r_no")).drop(
        "_a_policy", "_a_no", "_r_policy", "_r_no", LISTED_NUMBER)


def link_policies_for_extract(policies: DataFrame, applications: DataFrame, receipts: DataFrame) -> DataFrame:
    """Every policies row with the extract's proposal number and that proposal's status."""
    base = policies.select("chdrnum")
    linked = resolve_proposal_numbers(base, applications, receipts, numbered_receipts_only=False, restrict=False)
    status = applications.select(F.col("pos_application_no").alias("_no"), "application_status_rk")
    return (linked.join(status, F.col("pos_application_no") == F.col("_no"), "left")
            .select("chdrnum", F.col("pos_application_no").alias("application_no"), "application_status_rk"))


# Jobs ------------------------------------------------------------------------------------

def policy_scope(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policy-dates rows scoped to company 2, outside excluded books and products."""
    t = SourceTables(spark, base_dir)
    return scope_policies(t.policy_dates, t.policies)


def proposal_window_scope(spark: SparkSession, base_dir: str, start: dt.date = dt.date(2019, 12, 1),
                          end: dt.date = dt.date(2019, 12, 31)) -> DataFrame:
    """Policies proposed within a date window (default December 2019), otherwise scoped alike."""
    t = SourceTables(spark, base_dir)
    return scope_policies_by_proposal_window(t.policy_dates, t.policies, start, end)


def policy_applications(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scoped policies with the proposal number attribution uses."""
    t = SourceTables(spark, base_dir)
    scope = scope_policies(t.policy_dates, t.policies, listed=True)
    return resolve_proposal_numbers(scope, t.applications, t.receipts, numbered_receipts_only=True,
                                    restrict=False).select("chdrnum", "pos_application_no")


def latest_receipt_per_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each policy's newest temporary receipts, undated counting as newest, ties kept."""
    r = latest_receipts(SourceTables(spark, base_dir).receipts)
    return r.select("chdrnum", "ttmprcno", "rdocnum", "datime")


def latest_application_per_policy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each linked policy's most recently created proposals, ties kept."""
    a = latest_applications(SourceTables(spark, base_dir).applications)
    return a.select("policy_no", "pos_application_rk", "pos_application_no", "record_created_dt")


def application_tie_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linked policies whose newest proposal is ambiguous (several share the newest time)."""
    a = latest_applications(SourceTables(spark, base_dir).applications)
    return (a.groupBy("policy_no")
            .agg(F.count(F.lit(1)).alias("tied_count"), F.countDistinct("pos_application_no").alias("distinct_numbers"))
            .filter(F.col("tied_count") >= 2))


def extract_application_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every policies row with the extract's proposal number and proposal status."""
    t = SourceTables(spark, base_dir)
    return link_policies_for_extract(t.policies, t.applications, t.receipts)


def policies_without_application(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policies the extract cannot tie to any proposal number, and whether a receipt exists."""
    t = SourceTables(spark, base_dir)
    links = link_policies_for_extract(t.policies, t.applications, t.receipts)
    unlinked = (links.groupBy("chdrnum").agg(F.max(F.col("application_no").isNotNull().cast("int")).alias("_linked"))
                .filter(F.col("_linked") == 0).select("chdrnum"))
    with_receipt = t.receipts.select("chdrnum").distinct().withColumn("_has", F.lit(True))
    return (unlinked.join(with_receipt, "chdrnum", "left")
            .select("chdrnum", F.coalesce("_has", F.lit(False)).alias("has_receipt")))
