"""Declared schemas of the source tables the jobs read.

Identifiers stay text (leading zeros matter), packed dates stay text until decoded,
money is decimal(18,2) and version stamps are timestamps without time zone.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()
MONEY = T.DecimalType(18, 2)
D = T.DateType()
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # policy header, one row per policy version
    "policies": _schema(
        ("chdrnum", S), ("chdrcoy", S), ("cnttype", S), ("statcode", S), ("ptdate", S),
        ("billfreq", S), ("billchnl", S), ("cownnum", S), ("tranno", I), ("agntnum", S),
        ("register", S), ("repnum", S)),
    # proposal, original-issue and issue dates, packed YYYYMMDD
    "policy_dates": _schema(
        ("chdrnum", S), ("chdrcoy", S), ("hpropdte", S), ("hoissdte", S), ("hissdte", S)),
    # issued and proposed coverages
    "cover_lines": _schema(
        ("chdrnum", S), ("cover_state", S), ("life", S), ("rider", S), ("crtable", S),
        ("sumins", MONEY), ("instprem", MONEY), ("singp", MONEY), ("risk_cess_term", I),
        ("prem_cess_term", I), ("risk_cess_date", S), ("prem_cess_date", S)),
    # temporary premium receipts
    "receipts": _schema(
        ("chdrnum", S), ("ttmprcno", S), ("rdocnum", S), ("origamt", MONEY), ("datime", TS)),
    # point-of-sale proposals
    "applications": _schema(
        ("pos_application_rk", L), ("pos_application_no", S), ("policy_no", S), ("proposal_dt", TS),
        ("proposal_received_dt", TS), ("record_created_dt", TS), ("application_status_rk", L)),
    # seller of a proposal
    "distributor_details": _schema(
        ("pos_application_rk", L), ("fls_cd", S), ("fls_agency_cd", S), ("lg_cd", S)),
    # effective-dated employee communication records
    "employee_codes": _schema(
        ("pernr", L), ("subty", S), ("usrid", S), ("begda", D), ("endda", D)),
    # agent master
    "agents": _schema(("agntnum", S), ("agntcoy", S), ("agtype", S), ("agntbr", S)),
    # agent-wise channel, sub-channel and attribution rules
    "agent_channels": _schema(
        ("agntnum", S), ("channel", S), ("sub_channel", S), ("lg_to_be_mapped_to", S),
        ("brnch_cd_to_be_mapped_to", S)),
    # CRM leads
    "leads": _schema(
        ("row_id", S), ("offer_num", S), ("x_proposal_num", S), ("lead_num", S), ("created", TS),
        ("created_by", S), ("status_cd", S), ("x_channel_partner", S), ("x_lg_id", S),
        ("x_branch_code", S), ("x_fulfiller_id", S), ("src_id", S)),
    # lead-generator users
    "lead_users": _schema(("par_row_id", S), ("login", S)),
    # client master with contact and tax-id details
    "client_profiles": _schema(
        ("clntnum", S), ("lgivname", S), ("lsurname", S), ("cltsex", S), ("marryd", S), ("cltdob", S),
        ("occpcode", S), ("rmblphone", S), ("rinternet", S), ("zpanno", S), ("cltphone01", S),
        ("cltphone02", S)),
}

# Attributes of a bank branch and its managers besides its representative code and status.
BRANCH_ATTRIBUTES = (
    "branch_code", "branch_name", "bm_name", "rpm", "sr_rpm", "regional_head_tpp", "zone", "zonal_head", "region",
    "cluster_head", "circle_head", "regional_head", "bbh_head", "segment", "segment1", "lg_type", "rbi_cat",
    "bm_emp_code", "bm_email_id", "ch_email_id", "cms_code", "cms_name", "tm_code", "tm_name", "rm", "zm")

# Tables that hold several kinds of record; a kind's rows have its name in the column ``record``.
RECORD_TABLES = {
    "policy_records": ("residency_history", "policy_channels", "group_billing", "group_terms", "group_members",
                       "group_plans", "group_transactions"),
    "client_records": ("income_history", "client_addresses"),
    "proposal_records": ("party_roles", "parties", "party_details", "party_answers", "quotes", "application_channels"),
    "reference_records": ("products", "bank_branches", "agent_payees", "code_descriptions", "code_items"),
}

# The kinds of record and their columns. Where a deployment lacks a table, its kinds are empty.
LOOKUP_SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(("cnttype", S), ("product_name", S), ("pips_classification", S),
                        ("par_npar_ul", S), ("lob", S)),
    "group_billing": _schema(("chdrnum", S), ("tranno", I), ("billfreq", S), ("billchnl", S)),
    "group_terms": _schema(("chdrnum", S), ("zppterm", I), ("zpolterm", I)),
    "group_members": _schema(("chdrnum", S), ("dpntno", S), ("ptdate", S)),
    "group_plans": _schema(("chdrnum", S), ("planno", S), ("fixsi", MONEY)),
    "group_transactions": _schema(("chdrnum", S), ("tranno", I), ("batctrcde", S),
                                  ("transaction_date", S)),
    "residency_history": _schema(("chdrnum", S), ("nriflag", S), ("datime", TS)),
    "income_history": _schema(("clntnum", S), ("occpcode", S), ("zqlfctn", S),
                              ("zyearinc01", MONEY), ("datime", TS)),
    "party_roles": _schema(("pos_application_rk", L), ("party_rk", L), ("party_role_rk", L),
                           ("record_updated_dt", TS)),
    "parties": _schema(("party_rk", L), ("yearly_income", MONEY), ("education_qualification_rk", L)),
    "party_details": _schema(("party_rk", L), ("annual_income", MONEY), ("occupation_type_rk", L)),
    "party_answers": _schema(("party_rk", L), ("question_rk", L), ("answer", S)),
    "policy_channels": _schema(("chdrnum", S), ("channel", S), ("sub_channel", S)),
    "application_channels": _schema(("app_no", S), ("channel", S)),
    "bank_branches": _schema(("lg_code", S), ("status", S), *[(c, S) for c in BRANCH_ATTRIBUTES]),
    "client_addresses": _schema(("clntnum", S), ("cltaddr04", S), ("cltaddr05", S), ("cltpcode", S)),
    "code_descriptions": _schema(("descpfx", S), ("desccoy", S), ("desctabl", S), ("descitem", S),
                                 ("language", S), ("longdesc", S)),
    "code_items": _schema(("itempfx", S), ("itemtabl", S), ("itemitem", S), ("validflag", S)),
    "agent_payees": _schema(("agntnum", S), ("payclt", S)),
    "quotes": _schema(("pos_application_rk", L), ("quote_rk", L), ("status_rk", L), ("lead_id", S),
                      ("record_created_dt", TS)),
}
