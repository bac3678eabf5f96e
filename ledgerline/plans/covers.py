"""Coverage roll-ups: premiums, sums assured, base-cover terms and cessation dates.

Cover rows come in two states: issued (in force) and proposed (not yet issued). Totals
prefer the issued rows and fall back to the proposed ones per measure; base-cover terms
and dates prefer the proposed cover. The group master scheme holds a large share of all
cover rows, so every total is a grouped aggregation (partial sums before the shuffle)
and every pairing first reduces each side to its distinct values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import decode_packed_date
from ledgerline.operators import coalesce_pairs, rollup_with_fallback
from ledgerline.plans.links import link_policies_for_extract, resolve_proposal_numbers
from ledgerline.sources import SourceTables

ISSUED, PROPOSED = "issued", "proposed"
BASE_RIDER = "00"
SINGLE_PREMIUM_FREQUENCY = "00"
GROUP_PREFIX = "9"

ROLLUP_MEASURES = {"total_sum_assured": "sumins", "premium": "instprem", "singprem": "singp"}


def roll_up_covers(cover_lines: DataFrame) -> DataFrame:
    """Per policy: sum assured, instalment and single premium, issued total else proposed."""
    return rollup_with_fallback(cover_lines, "chdrnum", "cover_state", ISSUED, PROPOSED, ROLLUP_MEASURES)


def individual_policies(policies: DataFrame) -> DataFrame:
    return policies.filter(F.substring("chdrnum", 1, 1) != GROUP_PREFIX)


def _base_covers(cover_lines: DataFrame, state: str) -> DataFrame:
    """Base-cover rows of individual policies in one state (group rows never pair)."""
    return cover_lines.filter((F.col("rider") == BASE_RIDER) & (F.col("cover_state") == state)
                              & ~F.col("chdrnum").startswith(GROUP_PREFIX))


def base_terms(policies: DataFrame, cover_lines: DataFrame) -> DataFrame:
    """Distinct premium-paying and policy terms of each individual policy's base cover."""
    keys = individual_policies(policies).select("chdrnum")
    return coalesce_pairs(_base_covers(cover_lines, PROPOSED), _base_covers(cover_lines, ISSUED), "chdrnum",
                          {"premium_paying_term": ("prem_cess_term", "prem_cess_term"),
                           "policy_term": ("risk_cess_term", "risk_cess_term")}, keys_df=keys)


def base_cessation_dates(policies: DataFrame, cover_lines: DataFrame) -> DataFrame:
    """Distinct premium and risk cessation dates of each individual policy's base cover;
    the preferred text is decoded once (a bad date is not replaced by the fallback)."""
    keys = individual_policies(policies).select("chdrnum")
    text = coalesce_pairs(_base_covers(cover_lines, PROPOSED), _base_covers(cover_lines, ISSUED), "chdrnum",
                          {"prem_cess_date": ("prem_cess_date", "prem_cess_date"),
                           "risk_cess_date": ("risk_cess_date", "risk_cess_date")}, keys_df=keys)
    return text.select("chdrnum", decode_packed_date("prem_cess_date").alias("prem_cess_date"),
                       decode_packed_date("risk_cess_date").alias("risk_cess_date")).distinct()


def premium_amount(billfreq, rollup_prefix: str = "") -> F.Column:
    """Single premium for single-premium policies, else the instalment premium."""
    return F.when(billfreq == SINGLE_PREMIUM_FREQUENCY, F.col(f"{rollup_prefix}singprem")).otherwise(
        F.col(f"{rollup_prefix}premium"))


def summarize_premiums(policies: DataFrame, cover_lines: DataFrame, applications: DataFrame,
                       receipts: DataFrame) -> DataFrame:
    """Extract-eligible policies with premium, cover sum assured and proposal number."""
    eligible = policies.filter((F.substring("chdrnum", 1, 1) != "8") & F.col("statcode").isNotNull()
                               & (F.col("statcode") != "QR")).select("chdrnum", "billfreq")
    rolled = roll_up_covers(cover_lines)
    links = resolve_proposal_numbers(policies.select("chdrnum"), applications, receipts,
                                     numbered_receipts_only=False, restrict=False).select(
        F.col("chdrnum").alias("_l_chdrnum"), F.col("pos_application_no").alias("application_no")).distinct()
    j = (eligible.join(rolled, "chdrnum", "left")
         .join(links, F.col("chdrnum") == F.col("_l_chdrnum"), "left"))
    return j.select("chdrnum", premium_amount(F.col("billfreq")).alias("premium_amt"),
                    F.col("total_sum_assured").alias("cover_sum_assured"), "application_no").distinct()


def compare_issued_proposed(cover_lines: DataFrame) -> DataFrame:
    """Issued and proposed sum assured of policies that have both kinds of cover."""
    g = cover_lines.groupBy("chdrnum").agg(
        F.sum(F.when(F.col("cover_state") == ISSUED, F.col("sumins"))).alias("issued_sumins"),
        F.sum(F.when(F.col("cover_state") == PROPOSED, F.col("sumins"))).alias("proposed_sumins"),
        F.count(F.when(F.col("cover_state") == ISSUED, 1)).alias("_n_issued"),
        F.count(F.when(F.col("cover_state") == PROPOSED, 1)).alias("_n_proposed"))
    return (g.filter((F.col("_n_issued") > 0) & (F.col("_n_proposed") > 0))
            .select("chdrnum", "issued_sumins", "proposed_sumins",
                    (F.col("issued_sumins") - F.col("proposed_sumins")).alias("gap")))


def find_orphan_covers(cover_lines: DataFrame, policies: DataFrame) -> DataFrame:
    """Cover policy numbers missing from the policy table, with row counts (counted first,
    so the anti-join sees one row per policy number)."""
    counts = cover_lines.groupBy("chdrnum").agg(
        F.count(F.lit(1)).alias("cover_rows"),
        F.count(F.when(F.col("cover_state") == ISSUED, 1)).alias("issued_rows"))
    return counts.join(policies.select("chdrnum").distinct(), "chdrnum", "left_anti")


# Jobs ------------------------------------------------------------------------------------

def cover_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per policy totals of sum assured, instalment and single premium."""
    return roll_up_covers(SourceTables(spark, base_dir).cover_lines)


def base_cover_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Individual policies' base-cover premium-paying and policy terms, proposed first."""
    t = SourceTables(spark, base_dir)
    return base_terms(t.policies, t.cover_lines)


def cessation_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Individual policies' base-cover premium and risk cessation dates, proposed first."""
    t = SourceTables(spark, base_dir)
    return base_cessation_dates(t.policies, t.cover_lines)


def policy_premium_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Premium, cover sum assured and proposal number of each extract-eligible policy."""
    t = SourceTables(spark, base_dir)
    return summarize_premiums(t.policies, t.cover_lines, t.applications, t.receipts)


def issued_vs_proposed_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Issued minus proposed sum assured where a policy has both."""
    return compare_issued_proposed(SourceTables(spark, base_dir).cover_lines)


def orphan_cover_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cover rows whose policy is missing from the policy table."""
    t = SourceTables(spark, base_dir)
    return find_orphan_covers(t.cover_lines, t.policies)
