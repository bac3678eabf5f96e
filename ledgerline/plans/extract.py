"""The policy extract: one reporting row per policy and distinct combination of its dates,
product, terms, premium, owner details, cleaned contacts, branch status, channel and
residency, filtered to the reportable population.

Individual policies read their own header and covers; group-scheme policies (number
starting with 9) read the group tables. Tables that a deployment lacks count as empty, so the
columns they feed are NULL.

Every lookup is reduced to the columns the extract reads and de-duplicated before it is
joined (the extract is distinct, so only sums must see all rows). The extract's filter comes
first, so that only reported policies are looked up further. What hangs on a policy's owner or
proposal is joined to their keys alone and then brought to the policy, so the wide rows are
joined and made distinct by policy number only, where they already are.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import (
    clean_email, clean_identifier, clean_phone, decode_packed_date, decode_short_date, display_date, full_name,
    positive_or_fallback,
)
from ledgerline.operators import distinct_by_key, left_join_spread, top_per_key
from ledgerline.plans.attribution import build_attribution
from ledgerline.plans.covers import BASE_RIDER, GROUP_PREFIX, ISSUED, PROPOSED
from ledgerline.plans.links import latest_applications, latest_receipts
from ledgerline.sources import SourceTables, TableStore
from ledgerline.sources.schemas import BRANCH_ATTRIBUTES

# Products whose group sum assured is not reported.
NO_GROUP_SUM_ASSURED_PRODUCTS = ("HRI", "HRN")
# Dependant number of the main member, and the transaction that converts a group scheme.
MAIN_MEMBER = "00"
CONVERSION_TRANSACTION = ("T903", 1)
# Party role of the life insured on a proposal.
INSURED_ROLE = 27578
# Application-channel mapping: the aggregator label, its replacement, and the channels kept
# as sub-channels (others become 'Others').
AGGREGATOR_CHANNEL = ("Aggregators", "Strategic Alliances")
MAPPED_CHANNEL_LABEL = "TEMP_SCHEMA_1"
KEPT_SUB_CHANNELS = ("Omni Channel", "Self Sourced", "Telemarketing CVM", "QROPS")
OTHER_SUB_CHANNEL = "Others"
# Final filter: excluded book, sub-channels and status.
EXCLUDED_BOOK = "8"
EXCLUDED_SUB_CHANNELS = ("XYZ", "XYZ Upsell", "OL-XYZ")
EXCLUDED_STATUS = "QR"

EXTRACT_COLUMNS = [
    "policy_no", "conversion_dt", "policy_issue_dt", "paid_to_dt", "product_cd", "product_name",
    "policy_status", "pips", "p_np_ul", "lob", "frequency", "payment_channel", "premium_paying_term",
    "policy_term", "premium_amt", "sum_assured", "marryd", "cltsex", "cltdob", "occupation_code",
    "income01", "income02", "client_no", "rmblphone_clean", "zpanno_clean", "status", "channel",
    "sub_channel", "application_status_rk", "nri",
]


@dataclass
class ExtractInputs:
    """The frames the extract reads. ``agent_hierarchy`` defaults to the agent channels."""

    policies: DataFrame
    policy_dates: DataFrame
    cover_lines: DataFrame
    receipts: DataFrame
    applications: DataFrame
    clients: DataFrame
    agent_hierarchy: DataFrame
    products: DataFrame
    group_billing: DataFrame
    group_terms: DataFrame
    group_members: DataFrame
    group_plans: DataFrame
    group_transactions: DataFrame
    residency_history: DataFrame
    income_history: DataFrame
    party_roles: DataFrame
    parties: DataFrame
    party_details: DataFrame
    policy_channels: DataFrame
    application_channels: DataFrame
    bank_branches: DataFrame
    code_descriptions: DataFrame | None = None
    code_items: DataFrame | None = None
    quotes: DataFrame | None = None
    agent_payees: DataFrame | None = None
    client_addresses: DataFrame | None = None
    branch_status: DataFrame | None = None

    @classmethod
    def from_tables(cls, t: SourceTables) -> "ExtractInputs":
        lk = t.lookup
        hierarchy = t.lookups.get("agent_hierarchy", t.agent_channels)
        return cls(t.policies, t.policy_dates, t.cover_lines, t.receipts, t.applications, t.client_profiles,
                   hierarchy, lk("products"), lk("group_billing"), lk("group_terms"), lk("group_members"),
                   lk("group_plans"), lk("group_transactions"), lk("residency_history"), lk("income_history"),
                   lk("party_roles"), lk("parties"), lk("party_details"), lk("policy_channels"),
                   lk("application_channels"), lk("bank_branches"), lk("code_descriptions"), lk("code_items"),
                   lk("quotes"), lk("agent_payees"), lk("client_addresses"))


def summarize_covers(covers: DataFrame) -> DataFrame:
    """Issued-else-proposed totals per policy (``_sa``, ``_prem``, ``_single``), in one grouped pass.

    Amounts are added in hundredths, by their upper and lower 32 bits: such sums are exact, and move
    in a fraction of the bytes of decimal ones.
    """
    measures = (("sa", "sumins"), ("prem", "instprem"), ("single", "singp"))
    cents = {c: (F.col(c) * 100).cast("long") for _, c in measures}
    halves = {"hi": lambda v: F.shiftright(v, 32), "lo": lambda v: v.bitwiseAND(F.lit(0xFFFFFFFF))}
    g = covers.groupBy(F.col("chdrnum").alias("_cv_chdrnum")).agg(*[
        F.sum(F.when(F.col("cover_state") == state, half(cents[c]))).alias(f"_{tag}{n}_{at}")
        for tag, state in (("i", ISSUED), ("p", PROPOSED)) for n, c in measures for at, half in halves.items()])

    def total(name: str) -> F.Column:
        whole = F.col(f"{name}_hi").cast("decimal(20,0)") * F.lit(1 << 32).cast("decimal(10,0)") + F.col(f"{name}_lo")
        return (whole * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(28,2)")

    return g.select("_cv_chdrnum", *[F.coalesce(total(f"_i{n}"), total(f"_p{n}")).alias(f"_{n}") for n, _ in measures])


def base_terms(covers: DataFrame, state: str, tag: str, with_dates: bool = False) -> DataFrame:
    """Distinct base-cover terms of individual policies in one cover state, named by ``tag``.

    Group-scheme rows are left out, so the group master scheme adds nothing.
    """
    columns = {"ppt": "prem_cess_term", "pt": "risk_cess_term"} | ({"pcd": "prem_cess_date", "rcd": "risk_cess_date"} if with_dates else {})
    base = (F.col("rider") == BASE_RIDER) & ~F.col("chdrnum").startswith(GROUP_PREFIX) & (F.col("cover_state") == state)
    terms = covers.filter(base).select(F.col("chdrnum").alias(f"_{tag}_chdrnum"), *[F.col(c).alias(f"_{tag}_{n}") for n, c in columns.items()])
    return distinct_by_key(terms, f"_{tag}_chdrnum")


# The extract's names of a branch's own code and name; its other attributes keep theirs.
BRANCH_NAMES = {"branch_code": "h_bank_br_cd", "branch_name": "h_bank_br_nm"}
BRANCH_COLUMNS = [BRANCH_NAMES.get(c, c) for c in BRANCH_ATTRIBUTES]


def branch_status_by_policy(attribution: DataFrame, bank_branches: DataFrame, extended: bool = False) -> DataFrame:
    """Per attributed policy row, the status of the bank branch its representative names
    (NULL when none matches); distinct. ``extended`` adds the seller's lead-generator code
    and the branch attributes."""
    extra = ["lg_cd"] if extended else []
    battrs = [F.col(c).alias(BRANCH_NAMES.get(c, c)) for c in BRANCH_ATTRIBUTES] if extended else []
    reps = attribution.select("chdrnum", "repnum", *extra).distinct()
    br = distinct_by_key(bank_branches.select(F.col("lg_code"), F.col("status"), *battrs), "lg_code")
    out = ["status"] + (["lg_cd", *BRANCH_COLUMNS] if extended else [])
    found = reps.join(br, F.col("repnum") == F.col("lg_code"), "left").select(F.col("chdrnum").alias("_lg_chdrnum"), *out)
    return distinct_by_key(found, "_lg_chdrnum")


def classify_channel(app_channel: F.Column, app_mapped: F.Column, policy_channel: F.Column,
                     agent_channel: F.Column, policy_sub: F.Column, agent_sub: F.Column) -> tuple[F.Column, F.Column]:
    """Channel and sub-channel: a mapped application overrides (aggregators are relabelled,
    its channel becomes the sub-channel when it is a kept one); otherwise the policy
    mapping, then the agent hierarchy."""
    channel = F.when(~app_mapped, F.coalesce(policy_channel, agent_channel)).otherwise(
        F.when(app_channel == AGGREGATOR_CHANNEL[0], F.lit(AGGREGATOR_CHANNEL[1])).otherwise(F.lit(MAPPED_CHANNEL_LABEL)))
    sub = F.when(~app_mapped, F.coalesce(policy_sub, agent_sub)).otherwise(
        F.when(app_channel.isin(*KEPT_SUB_CHANNELS), app_channel).otherwise(F.lit(OTHER_SUB_CHANNEL)))
    return channel, sub


def _valid_descriptions(descriptions: DataFrame, items: DataFrame, table: str, company: str,
                        prefix: str | None = None, language: str | None = None) -> DataFrame:
    """Distinct (item, long description) of one code table, for items flagged valid."""
    d = descriptions.filter((F.col("desctabl") == table) & (F.col("desccoy") == company))
    if prefix is not None:
        d = d.filter(F.col("descpfx") == prefix)
    if language is not None:
        d = d.filter(F.col("language") == language)
    valid = (items.filter(F.col("validflag") == "1")
             .select(F.col("itempfx").alias("descpfx"), F.col("itemtabl").alias("desctabl"),
                     F.col("itemitem").alias("descitem")).distinct())
    return d.join(valid, ["descpfx", "desctabl", "descitem"], "left_semi").select("descitem", "longdesc").distinct()


# Code tables the extract describes: branch names and occupations.
BRANCH_CODES = {"table": "T5696", "company": "2", "prefix": "IT", "language": "E"}
OCCUPATION_CODES = {"table": "T3644", "company": "9"}
# Quote statuses whose lead id the extended extract reports.
REPORTED_QUOTE_STATUSES = (28286, 29231)


def conversion_transactions(group_transactions: DataFrame) -> DataFrame:
    code, number = CONVERSION_TRANSACTION
    return group_transactions.filter((F.col("tranno") == number) & (F.col("batctrcde") == code))


def newest_proposal_numbers(applications: DataFrame, receipts: DataFrame) -> DataFrame:
    """Distinct (chdrnum, _app_no): the number of a policy's newest proposal, else of its newest
    receipt (a full join of the two per-policy sets, both already partitioned by policy number)."""
    apl = latest_applications(applications).select(F.col("policy_no").alias("_a_policy"), F.col("pos_application_no").alias("_a_no"))
    rct = latest_receipts(receipts).select(F.col("chdrnum").alias("_r_policy"), F.col("ttmprcno").alias("_r_no"))
    return (apl.join(rct, F.col("_a_policy") == F.col("_r_policy"), "full")
            .select(F.coalesce("_a_policy", "_r_policy").alias("chdrnum"), F.coalesce("_a_no", "_r_no").alias("_app_no")).distinct())


def exclusion_tests() -> dict[str, F.Column]:
    """The conditions over extract columns of which any keeps a row out of the extract."""
    sub_channel, status = F.col("sub_channel"), F.col("policy_status")
    return {
        "excluded_book": F.col("policy_no").startswith(EXCLUDED_BOOK),
        "no_sub_channel": sub_channel.isNull(),
        "excluded_sub_channel": F.coalesce(sub_channel.isin(*EXCLUDED_SUB_CHANNELS), F.lit(False)),
        "excluded_status": status.isNull() | (status == EXCLUDED_STATUS),
        "not_converted": F.col("conversion_dt").isNull() & F.col("application_status_rk").isNotNull(),
    }


def join_policy_dates_and_group_sources(cd: DataFrame, x: "ExtractInputs") -> DataFrame:
    """Policy rows joined to their decoded issue dates and the group-scheme sources: billing
    for the same transaction, terms, main-member paid-to date, the highest plan's sum
    assured (not for HRI / HRN products) and the conversion transaction's date."""
    gc = distinct_by_key(x.group_billing.select(F.col("chdrnum").alias("_gc_chdrnum"), F.col("tranno").alias("_gc_tranno"),
                                                F.col("billfreq").alias("_gc_billfreq"), F.col("billchnl").alias("_gc_billchnl")), "_gc_chdrnum")
    zp = x.group_terms.select(F.col("chdrnum").alias("_zp_chdrnum"), "zppterm", "zpolterm").distinct()
    gm = (x.group_members.filter(F.col("dpntno") == MAIN_MEMBER)
          .select(F.col("chdrnum").alias("_gm_chdrnum"), F.col("ptdate").alias("_gm_ptdate")).distinct())
    gl = (top_per_key(x.group_plans.filter(F.substring("chdrnum", 1, 1) == GROUP_PREFIX), ["chdrnum"],
                      [F.col("planno").desc_nulls_first()])
          .select(F.col("chdrnum").alias("_gl_chdrnum"), F.col("fixsi").alias("_gl_fixsi")).distinct())
    hp = distinct_by_key(x.policy_dates.select(F.col("chdrnum").alias("_hp_chdrnum"), decode_packed_date("hoissdte").alias("_hp_conv"),
                                               decode_packed_date("hissdte").alias("_hp_issue")), "_hp_chdrnum")
    gd = (conversion_transactions(x.group_transactions)
          .select(F.col("chdrnum").alias("_gd_chdrnum"), decode_short_date("transaction_date").alias("_gd_date")).distinct())
    # Transactions are compared as a range, so that the join's only key is the policy number, by which
    # both sides may be bucketed.
    same_transaction = F.col("tranno").between(F.col("_gc_tranno"), F.col("_gc_tranno"))
    return (cd.join(hp, F.col("chdrnum") == F.col("_hp_chdrnum"), "left")
            .join(gc, (F.col("chdrnum") == F.col("_gc_chdrnum")) & same_transaction, "left")
            .join(zp, F.col("chdrnum") == F.col("_zp_chdrnum"), "left")
            .join(gm, F.col("chdrnum") == F.col("_gm_chdrnum"), "left")
            .join(gl, (F.col("chdrnum") == F.col("_gl_chdrnum")) & ~F.col("cnttype").isin(*NO_GROUP_SUM_ASSURED_PRODUCTS), "left")
            .join(gd, F.col("chdrnum") == F.col("_gd_chdrnum"), "left"))


def route_group_policies(x: "ExtractInputs") -> DataFrame:
    """Group-scheme policies with the columns the extract takes from group sources."""
    cd = (x.policies.filter(F.col("chdrnum").startswith(GROUP_PREFIX))
          .select("chdrnum", "ptdate", "cnttype", "billfreq", "billchnl", "tranno"))
    j = join_policy_dates_and_group_sources(cd, x)
    return j.select(
        F.col("chdrnum").alias("policy_no"),
        display_date(decode_packed_date("_gm_ptdate")).alias("paid_to_dt"),
        F.col("zppterm").alias("premium_paying_term"), F.col("zpolterm").alias("policy_term"),
        F.col("_gl_fixsi").cast("decimal(28,2)").alias("sum_assured"),
        F.coalesce("billfreq", "_gc_billfreq").alias("frequency"),
        F.coalesce("billchnl", "_gc_billchnl").alias("payment_channel"),
        display_date(F.coalesce("_hp_conv", "_gd_date")).alias("conversion_dt")).distinct()


def owner_attributes(x: "ExtractInputs", policies: DataFrame, extended: bool = False) -> DataFrame:
    """Per policy number and owner (``_ow_chdrnum``, ``_ow_client``) of ``policies``, what the extract takes from the owner; distinct."""
    contact = ([full_name("lgivname", "lsurname").alias("client_name"), clean_phone("cltphone01").alias("cltphone01_clean"),
                clean_phone("cltphone02").alias("cltphone02_clean"), clean_email("rinternet").alias("rinternet_clean")]
               if extended else [])
    pf = distinct_by_key(x.clients.select(F.col("clntnum").alias("_pf_clntnum"), "marryd", "cltsex",
                                          display_date(decode_packed_date("cltdob")).alias("cltdob"),
                                          F.col("occpcode").alias("occupation_code"),
                                          clean_phone("rmblphone").alias("rmblphone_clean"),
                                          clean_identifier("zpanno").alias("zpanno_clean"), *contact), "_pf_clntnum")
    zc = (top_per_key(x.income_history, ["clntnum"], [F.col("datime").desc_nulls_first()])
          .select(F.col("clntnum").alias("_zc_clntnum"), F.col("zyearinc01").alias("_zc_income")).distinct())
    owned = (policies.select(F.col("chdrnum").alias("_ow_chdrnum"), F.col("cownnum").alias("_ow_client")).dropna().distinct()
             .join(pf, F.col("_ow_client") == F.col("_pf_clntnum"), "left")
             .join(zc, F.col("_ow_client") == F.col("_zc_clntnum"), "left"))
    if extended:
        occ = _valid_descriptions(x.code_descriptions, x.code_items, **OCCUPATION_CODES).select(
            F.col("descitem").alias("_oc_item"), F.col("longdesc").alias("occupation"))
        addresses = distinct_by_key(x.client_addresses.select(F.col("clntnum").alias("_ad_client"), "cltaddr04", "cltaddr05", "cltpcode"), "_ad_client")
        owned = (owned.join(addresses, F.col("_ow_client") == F.col("_ad_client"), "left")
                 .join(occ, F.col("occupation_code") == F.col("_oc_item"), "left"))
    return owned.drop("_pf_clntnum", "_zc_clntnum", "_ad_client", "_oc_item").distinct()


def proposal_attributes(x: "ExtractInputs", extended: bool = False) -> DataFrame:
    """Per policy number (``_pr_chdrnum``), what the extract takes from its newest proposal."""
    app_dates = ([display_date("proposal_dt").alias("login_dt"),
                  display_date("proposal_received_dt").alias("proposal_received_dt")] if extended else [])
    pa = distinct_by_key(x.applications.select(F.col("pos_application_no").alias("_pa_no"), F.col("pos_application_rk").alias("_pa_rk"),
                                               "application_status_rk", *app_dates), "_pa_no")
    amap = distinct_by_key(x.application_channels.select(F.col("app_no").alias("_am_no"), F.col("channel").alias("_am_channel")), "_am_no")
    j = newest_proposal_numbers(x.applications, x.receipts).withColumnRenamed("chdrnum", "_pr_chdrnum")
    # A policy without a proposal has none of the following keys.
    j = left_join_spread(j, pa, "_app_no", "_pa_no", by="_pr_chdrnum")
    j = left_join_spread(j, amap, "_app_no", "_am_no", by="_pr_chdrnum")
    return j.select("_pr_chdrnum", "_app_no", "_pa_rk", "application_status_rk", "_am_no", "_am_channel",
                    *(["login_dt", "proposal_received_dt"] if extended else []))


def insured_attributes(x: "ExtractInputs", policies: DataFrame, extended: bool = False) -> DataFrame:
    """Per policy number and proposal key (``_in_chdrnum``, ``_in_rk``) of ``policies``, the insured party's incomes; distinct.
    ``extended`` adds the lead id of the proposal's newest quote."""
    cpx = distinct_by_key(x.party_roles.filter(F.col("party_role_rk") == INSURED_ROLE)
                          .select(F.col("pos_application_rk").alias("_cpx_rk"), F.col("party_rk").alias("_cpx_party")), "_cpx_rk")
    cp = distinct_by_key(x.parties.select(F.col("party_rk").alias("_cp_party"), F.col("yearly_income").alias("_cp_yearly")), "_cp_party")
    cpd = distinct_by_key(x.party_details.select(F.col("party_rk").alias("_cpd_party"), F.col("annual_income").alias("_cpd_annual")), "_cpd_party")
    j = policies.select(F.col("chdrnum").alias("_in_chdrnum"), F.col("_pa_rk").alias("_in_rk")).dropna().distinct()
    j = j.join(cpx, F.col("_in_rk") == F.col("_cpx_rk"), "left")
    if extended:
        quotes = (top_per_key(x.quotes.filter(F.col("status_rk").isin(*REPORTED_QUOTE_STATUSES)), ["pos_application_rk"],
                              [F.col("record_created_dt").desc_nulls_first(), F.col("quote_rk").asc_nulls_last()])
                  .select(F.col("pos_application_rk").alias("_qt_rk"), F.col("lead_id").alias("quote_lead_id")).distinct())
        j = j.join(quotes, F.col("_in_rk") == F.col("_qt_rk"), "left")
    j = left_join_spread(j, cp, "_cpx_party", "_cp_party", by="_in_chdrnum")
    j = left_join_spread(j, cpd, "_cpx_party", "_cpd_party", by="_in_chdrnum")
    return distinct_by_key(j.select("_in_chdrnum", "_in_rk", "_cp_yearly", "_cpd_annual", *(["quote_lead_id"] if extended else [])), "_in_chdrnum")


def reportable_policies(x: "ExtractInputs", include_filtered: bool = False, extended: bool = False) -> DataFrame:
    """The policy rows that the extract reports, with everything its filter looks at and what comes with that; distinct."""
    cd = x.policies.select("chdrnum", "ptdate", "statcode", "cnttype", "billfreq", "billchnl", "cownnum",
                           "tranno", "agntnum")
    cop = distinct_by_key(x.policy_channels.select(F.col("chdrnum").alias("_cop_no"), F.col("channel").alias("_cop_channel"),
                                                   F.col("sub_channel").alias("_cop_sub")), "_cop_no")
    hier = x.agent_hierarchy.select(F.col("agntnum").alias("_h_agent"), F.col("channel").alias("_h_channel"),
                                    F.col("sub_channel").alias("_h_sub")).distinct()
    j = (join_policy_dates_and_group_sources(cd, x)
         .join(cop, F.col("chdrnum") == F.col("_cop_no"), "left")
         .join(proposal_attributes(x, extended), F.col("chdrnum") == F.col("_pr_chdrnum"), "left")
         .join(hier, F.col("agntnum") == F.col("_h_agent"), "left"))

    def paid_to(col):
        return display_date(decode_packed_date(col))

    channel, sub = classify_channel(F.col("_am_channel"), F.col("_am_no").isNotNull(), F.col("_cop_channel"),
                                    F.col("_h_channel"), F.col("_cop_sub"), F.col("_h_sub"))
    individual = F.substring("chdrnum", 1, 1) != GROUP_PREFIX
    rows = j.select(
        "chdrnum", F.col("chdrnum").alias("policy_no"), "cnttype", "billfreq", "cownnum", "agntnum", "_pa_rk",
        display_date(F.coalesce("_hp_conv", "_gd_date")).alias("conversion_dt"),
        display_date("_hp_issue").alias("policy_issue_dt"),
        F.when(individual, paid_to("ptdate")).otherwise(paid_to("_gm_ptdate")).alias("paid_to_dt"),
        F.col("statcode").alias("policy_status"),
        F.coalesce("billfreq", "_gc_billfreq").alias("frequency"),
        F.coalesce("billchnl", "_gc_billchnl").alias("payment_channel"),
        "zppterm", "zpolterm", "_gl_fixsi", channel.alias("channel"), sub.alias("sub_channel"), "application_status_rk",
        *(["_app_no", "login_dt", "proposal_received_dt"] if extended else []))
    if not include_filtered:
        rows = rows.filter(reduce(lambda kept, failed: kept & ~failed, exclusion_tests().values(), F.lit(True)))
    return rows.drop("policy_no").distinct()


def build_extract(x: ExtractInputs, include_filtered: bool = False, extended: bool = False,
                  stage: Callable[[DataFrame, str], DataFrame] = lambda df, name: df) -> DataFrame:
    """The extract's rows. ``stage`` stores the reported policies, from which several lookups start."""
    rows = stage(reportable_policies(x, include_filtered, extended), "reportable_policies")
    nri = (top_per_key(x.residency_history, ["chdrnum"], [F.col("datime").desc_nulls_first()])
           .select(F.col("chdrnum").alias("_nri_chdrnum"), F.col("nriflag").alias("nri")).distinct())
    issued, proposed = (base_terms(x.cover_lines, state, tag, extended) for state, tag in ((ISSUED, "co"), (PROPOSED, "ct")))
    # Owners and proposals are compared as a range too, so that the policy number stays the only key.
    same_owner = F.col("cownnum").between(F.col("_ow_client"), F.col("_ow_client"))
    same_proposal = F.col("_pa_rk").between(F.col("_in_rk"), F.col("_in_rk"))

    j = (rows.join(summarize_covers(x.cover_lines), F.col("chdrnum") == F.col("_cv_chdrnum"), "left")
         .join(issued, F.col("chdrnum") == F.col("_co_chdrnum"), "left")
         .join(proposed, F.col("chdrnum") == F.col("_ct_chdrnum"), "left")
         .join(nri, F.col("chdrnum") == F.col("_nri_chdrnum"), "left")
         .join(owner_attributes(x, rows, extended), (F.col("chdrnum") == F.col("_ow_chdrnum")) & same_owner, "left")
         .join(insured_attributes(x, rows, extended), (F.col("chdrnum") == F.col("_in_chdrnum")) & same_proposal, "left"))
    if x.branch_status is not None:
        j = j.join(x.branch_status, F.col("chdrnum") == F.col("_lg_chdrnum"), "left")
    else:
        j = j.withColumn("status", F.lit(None).cast("string"))
        if extended:
            j = j.select("*", *[F.lit(None).cast("string").alias(c) for c in ("lg_cd", *BRANCH_COLUMNS)])

    prodm = x.products.select(F.col("cnttype").alias("_p_cnttype"), "product_name",
                              F.col("pips_classification").alias("pips"), F.col("par_npar_ul").alias("p_np_ul"),
                              "lob").distinct()
    j = j.join(prodm, F.col("cnttype") == F.col("_p_cnttype"), "left")

    if extended:
        payees = x.agent_payees.select(F.col("agntnum").alias("_al_agent"), "payclt").distinct()
        j = j.join(payees, F.col("agntnum") == F.col("_al_agent"), "left")

    individual = F.substring("chdrnum", 1, 1) != GROUP_PREFIX
    return j.select(
        F.col("chdrnum").alias("policy_no"), "conversion_dt", "policy_issue_dt", "paid_to_dt",
        F.col("cnttype").alias("product_cd"), "product_name", "policy_status",
        "pips", "p_np_ul", "lob", "frequency", "payment_channel",
        F.when(individual, F.coalesce("_ct_ppt", "_co_ppt")).otherwise(F.col("zppterm")).alias("premium_paying_term"),
        F.when(individual, F.coalesce("_ct_pt", "_co_pt")).otherwise(F.col("zpolterm")).alias("policy_term"),
        F.when(F.col("billfreq") == "00", F.col("_single")).otherwise(F.col("_prem")).alias("premium_amt"),
        F.when(individual, F.col("_sa")).otherwise(F.col("_gl_fixsi").cast("decimal(28,2)")).alias("sum_assured"),
        "marryd", "cltsex", "cltdob", "occupation_code",
        positive_or_fallback("_zc_income", "_cpd_annual").alias("income01"),
        F.coalesce(F.col("_cp_yearly"), F.lit(0).cast("decimal(18,2)")).alias("income02"),
        F.col("cownnum").alias("client_no"), "rmblphone_clean", "zpanno_clean", "status",
        "channel", "sub_channel", "application_status_rk", "nri",
        *(_extended_columns() if extended else []),
    ).distinct()


EXTENDED_COLUMNS = [
    "application_no", "login_dt", "proposal_received_dt", "prem_cess_date", "risk_cess_date", "occupation",
    "client_name", "cltphone01_clean", "cltphone02_clean", "rinternet_clean", "payclt", "cltaddr04",
    "cltaddr05", "cltpcode", *BRANCH_COLUMNS, "quote_lead_id", "lg_cd",
]


def _extended_columns() -> list:
    def cess(tag_col):
        return decode_packed_date(F.coalesce(F.col(f"_ct_{tag_col}"), F.col(f"_co_{tag_col}")))
    return [F.col("_app_no").alias("application_no"), "login_dt", "proposal_received_dt",
            display_date(cess("pcd")).alias("prem_cess_date"), display_date(cess("rcd")).alias("risk_cess_date"),
            "occupation", "client_name", "cltphone01_clean", "cltphone02_clean", "rinternet_clean", "payclt",
            "cltaddr04", "cltaddr05", "cltpcode", *BRANCH_COLUMNS, "quote_lead_id", "lg_cd"]


def run_extract(spark: SparkSession, t: SourceTables, store: TableStore, mode: str = "errorifexists",
                extended: bool = False) -> DataFrame:
    """Build the attribution, which names each policy's branch, then store the extract."""
    x = ExtractInputs.from_tables(t)
    x.branch_status = branch_status_by_policy(build_attribution(spark, t, store, mode), x.bank_branches, extended=extended)
    name = "policy_extract_extended" if extended else "policy_extract"
    with store.staging():
        return store.create_table_as(build_extract(x, extended=extended, stage=store.stage), name, mode=mode)


# Jobs ------------------------------------------------------------------------------------

def policy_extract(spark: SparkSession, base_dir: str, lookups: dict[str, DataFrame] | None = None,
                   run: str | None = None, mode: str = "errorifexists", catalog: str | None = None) -> DataFrame:
    """The stored 30-column policy extract over the tables under ``base_dir``.

    ``catalog`` names a database from which tables are read first, such as bucketed ones, whose
    joins by policy number need no shuffle.

    ``run`` names the stored tables; a second run of that name fails unless ``mode`` is ``overwrite``.
    """
    t = SourceTables(spark, base_dir, lookups=dict(lookups or {}), catalog=catalog)
    return run_extract(spark, t, TableStore(spark, run=run), mode)


def extended_extract_columns(spark: SparkSession, base_dir: str, lookups: dict[str, DataFrame] | None = None,
                             run: str | None = None, mode: str = "errorifexists", catalog: str | None = None) -> DataFrame:
    """The stored extract with its switched-off columns added: proposal number and dates,
    cessation dates, occupation text, client name, landlines, e-mail, payee, address, branch
    attributes, quote lead id and the seller's lead-generator code."""
    t = SourceTables(spark, base_dir, lookups=dict(lookups or {}), catalog=catalog)
    return run_extract(spark, t, TableStore(spark, run=run), mode, extended=True)
