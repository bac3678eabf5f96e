"""Lookup-driven enrichments of policies: residency, income, insured parties, code
descriptions, channel classification and group-scheme routing.

The records they read come from the source tables (see ``sources.schemas.RECORD_TABLES``)
unless a job is given other frames for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import positive_or_fallback
from ledgerline.operators import top_per_key
from ledgerline.plans.extract import (
    BRANCH_CODES, INSURED_ROLE, OCCUPATION_CODES, ExtractInputs, _valid_descriptions, classify_channel,
    route_group_policies,
)
from ledgerline.plans.links import latest_applications, latest_receipts
from ledgerline.sources import SourceTables

# Questionnaire items attached to insured parties: question id -> output column.
PARTY_QUESTIONS = {216: "answer_216", 214: "answer_214", 220: "answer_220"}


def _tables(spark: SparkSession, base_dir: str, lookups: dict[str, DataFrame] | None) -> SourceTables:
    return SourceTables(spark, base_dir, lookups=dict(lookups or {}))


def policy_proposals(policies: DataFrame, applications: DataFrame, receipts: DataFrame) -> DataFrame:
    """Distinct (chdrnum, application_no) as the extract resolves them."""
    apl = latest_applications(applications).select(F.col("policy_no").alias("_a"), F.col("pos_application_no").alias("_an"))
    rct = latest_receipts(receipts).select(F.col("chdrnum").alias("_r"), F.col("ttmprcno").alias("_rn"))
    return (policies.select("chdrnum").distinct()
            .join(apl, F.col("chdrnum") == F.col("_a"), "left").join(rct, F.col("chdrnum") == F.col("_r"), "left")
            .select("chdrnum", F.coalesce("_an", "_rn").alias("application_no")).distinct())


def latest_residency(policies: DataFrame, residency_history: DataFrame) -> DataFrame:
    """Each policy's latest non-resident flag (undated newest, ties kept as rows)."""
    latest = (top_per_key(residency_history, ["chdrnum"], [F.col("datime").desc_nulls_first()])
              .select(F.col("chdrnum").alias("_n"), F.col("nriflag").alias("nri")).distinct())
    return (policies.select("chdrnum").distinct().join(latest, F.col("chdrnum") == F.col("_n"), "left")
            .select("chdrnum", "nri"))


def insured_parties(applications: DataFrame, party_roles: DataFrame, parties: DataFrame,
                    party_details: DataFrame, party_answers: DataFrame | None = None) -> DataFrame:
    """Per proposal, each party in the insured role with incomes, education and occupation
    references and (optionally) questionnaire answers, one filtered join per question."""
    roles = (party_roles.filter(F.col("party_role_rk") == INSURED_ROLE)
             .select("pos_application_rk", "party_rk").distinct())
    p = parties.select("party_rk", "yearly_income", "education_qualification_rk")
    d = party_details.select("party_rk", "annual_income", "occupation_type_rk")
    out = (applications.select("pos_application_rk", "pos_application_no").join(roles, "pos_application_rk")
           .join(p, "party_rk", "left").join(d, "party_rk", "left"))
    if party_answers is not None:
        for qid, col in PARTY_QUESTIONS.items():
            a = (party_answers.filter(F.col("question_rk") == qid)
                 .select(F.col("party_rk").alias(f"_{col}_party"), F.col("answer").alias(col)))
            out = out.join(a, F.col("party_rk") == F.col(f"_{col}_party"), "left").drop(f"_{col}_party")
    return out


def owner_income(policies: DataFrame, applications: DataFrame, receipts: DataFrame, income_history: DataFrame,
                 party_roles: DataFrame, parties: DataFrame, party_details: DataFrame) -> DataFrame:
    """Per policy owner and insured party: the latest declared yearly income, a value of
    zero or less replaced by the party's annual income; and the party's yearly income."""
    latest = (top_per_key(income_history, ["clntnum"], [F.col("datime").desc_nulls_first()])
              .select(F.col("clntnum").alias("_c"), F.col("zyearinc01").alias("_declared")).distinct())
    links = policy_proposals(policies, applications, receipts)
    party = insured_parties(applications, party_roles, parties, party_details).select(
        F.col("pos_application_no").alias("_app"), "party_rk", "yearly_income", "annual_income")
    base = policies.select("chdrnum", "cownnum").distinct().join(links, "chdrnum", "left")
    j = (base.join(latest, F.col("cownnum") == F.col("_c"), "left")
         .join(party, F.col("application_no") == F.col("_app"), "left"))
    return j.select("chdrnum", "cownnum", "application_no", "party_rk",
                    positive_or_fallback("_declared", "annual_income").alias("income01"),
                    F.coalesce("yearly_income", F.lit(0).cast("decimal(18,2)")).alias("income02")).distinct()


def describe_codes(policies: DataFrame, clients: DataFrame, descriptions: DataFrame, items: DataFrame) -> DataFrame:
    """Per policy: branch (register) name and owner occupation text from the generic code
    tables, valid items only."""
    branch = _valid_descriptions(descriptions, items, **BRANCH_CODES).select(
        F.col("descitem").alias("_b"), F.col("longdesc").alias("branch_name"))
    occ = _valid_descriptions(descriptions, items, **OCCUPATION_CODES).select(
        F.col("descitem").alias("_o"), F.col("longdesc").alias("occupation"))
    owners = clients.select(F.col("clntnum").alias("_clnt"), F.col("occpcode"))
    return (policies.select("chdrnum", "register", "cownnum").distinct()
            .join(branch, F.col("register") == F.col("_b"), "left")
            .join(owners, F.col("cownnum") == F.col("_clnt"), "left")
            .join(occ, F.col("occpcode") == F.col("_o"), "left")
            .select("chdrnum", "register", "branch_name", "cownnum", "occpcode", "occupation").distinct())


def classify_policy_channels(policies: DataFrame, applications: DataFrame, receipts: DataFrame,
                             hierarchy: DataFrame, policy_channels: DataFrame, application_channels: DataFrame) -> DataFrame:
    links = policy_proposals(policies, applications, receipts)
    amap = application_channels.select(F.col("app_no").alias("_am"), F.col("channel").alias("_am_channel")).distinct()
    cop = policy_channels.select(F.col("chdrnum").alias("_cop"), F.col("channel").alias("_cop_channel"),
                                 F.col("sub_channel").alias("_cop_sub")).distinct()
    h = hierarchy.select(F.col("agntnum").alias("_h"), F.col("channel").alias("_h_channel"),
                         F.col("sub_channel").alias("_h_sub")).distinct()
    j = (policies.select("chdrnum", "agntnum").distinct().join(links, "chdrnum", "left")
         .join(amap, F.col("application_no") == F.col("_am"), "left")
         .join(cop, F.col("chdrnum") == F.col("_cop"), "left")
         .join(h, F.col("agntnum") == F.col("_h"), "left"))
    channel, sub = classify_channel(F.col("_am_channel"), F.col("_am").isNotNull(), F.col("_cop_channel"),
                                    F.col("_h_channel"), F.col("_cop_sub"), F.col("_h_sub"))
    return j.select("chdrnum", "application_no", channel.alias("channel"), sub.alias("sub_channel")).distinct()


GROUP_ROUTED_COLUMNS = ["policy_no", "paid_to_dt", "premium_paying_term", "policy_term", "sum_assured",
                        "frequency", "payment_channel", "conversion_dt"]


# Jobs ------------------------------------------------------------------------------------

def residency_flag(spark: SparkSession, base_dir: str, lookups: dict[str, DataFrame] | None = None) -> DataFrame:
    """Each policy's latest non-resident flag from its flag history."""
    t = _tables(spark, base_dir, lookups)
    return latest_residency(t.policies, t.lookup("residency_history"))


def income_fallback(spark: SparkSession, base_dir: str, lookups: dict[str, DataFrame] | None = None) -> DataFrame:
    """The owner's latest declared income, non-positive values replaced by the insured
    party's annual income, with the party's yearly income."""
    t = _tables(spark, base_dir, lookups)
    return owner_income(t.policies, t.applications, t.receipts, t.lookup("income_history"), t.lookup("party_roles"),
                        t.lookup("parties"), t.lookup("party_details"))


def party_attributes(spark: SparkSession, base_dir: str, lookups: dict[str, DataFrame] | None = None) -> DataFrame:
    """Proposal parties in the insured role with incomes and questionnaire answers."""
    t = _tables(spark, base_dir, lookups)
    return insured_parties(t.applications, t.lookup("party_roles"), t.lookup("parties"), t.lookup("party_details"),
                           t.lookup("party_answers"))


def code_descriptions(spark: SparkSession, base_dir: str, lookups: dict[str, DataFrame] | None = None) -> DataFrame:
    """Branch names and occupation texts of each policy, valid code items only."""
    t = _tables(spark, base_dir, lookups)
    return describe_codes(t.policies, t.client_profiles, t.lookup("code_descriptions"), t.lookup("code_items"))


def channel_classification(spark: SparkSession, base_dir: str, lookups: dict[str, DataFrame] | None = None) -> DataFrame:
    """Each policy's channel and sub-channel: mapped application first (re-bucketed), then
    policy mapping, then the agent hierarchy (the agent channels unless supplied)."""
    t = _tables(spark, base_dir, lookups)
    hierarchy = t.lookups.get("agent_hierarchy", t.agent_channels)
    return classify_policy_channels(t.policies, t.applications, t.receipts, hierarchy,
                                    t.lookup("policy_channels"), t.lookup("application_channels"))


def group_policy_routing(spark: SparkSession, base_dir: str, lookups: dict[str, DataFrame] | None = None) -> DataFrame:
    """Group-scheme policies with the columns routed to group sources: paid-to date, terms,
    sum assured, billing and conversion date (before the extract's reporting filter)."""
    return route_group_policies(ExtractInputs.from_tables(_tables(spark, base_dir, lookups)))
