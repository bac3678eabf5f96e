"""Audits around an extract run: links between the source tables that lead nowhere, and the
reasons why policies are missing from the extract."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import decode_packed_date, decode_short_date
from ledgerline.plans.extract import (
    ExtractInputs, classify_channel, conversion_transactions, exclusion_tests, newest_proposal_numbers, run_extract,
)
from ledgerline.sources import SourceTables, TableStore
from ledgerline.sources.schemas import SCHEMAS

# Columns that refer to another table's column, as (source, target).
SOURCE_LINKS = (
    ("policies.cownnum", "client_profiles.clntnum"),
    ("policies.agntnum", "agents.agntnum"),
    ("policies.agntnum", "agent_channels.agntnum"),
    ("policies.cnttype", "products.cnttype"),
    ("policy_dates.chdrnum", "policies.chdrnum"),
    ("cover_lines.chdrnum", "policies.chdrnum"),
    ("receipts.chdrnum", "policies.chdrnum"),
    ("applications.policy_no", "policies.chdrnum"),
    ("leads.x_proposal_num", "policies.chdrnum"),
    ("receipts.ttmprcno", "applications.pos_application_no"),
    ("leads.offer_num", "applications.pos_application_no"),
    ("leads.x_lg_id", "lead_users.par_row_id"),
    ("distributor_details.pos_application_rk", "applications.pos_application_rk"),
    ("party_roles.pos_application_rk", "applications.pos_application_rk"),
    ("party_roles.party_rk", "parties.party_rk"),
)


def count_broken_links(tables: dict[str, DataFrame]) -> DataFrame:
    """Per link: source rows, those without a value, those whose value the target lacks, and
    how many such values there are. A link of an empty table has zeros.

    Sources and target of the links to one column are counted together by value: a value that many
    rows share is one row, and no join is needed. Each column is read on its own, so that a task
    holds the values of one column only.
    """
    targets = list(dict.fromkeys(target for _, target in SOURCE_LINKS))
    sources = [[s for s, t in SOURCE_LINKS if t == target] for target in targets]
    places = range(max(map(len, sources)))

    def column(name: str, target: int, place: int) -> DataFrame:
        """The column's values with the numbers of their link; the target itself has place -1."""
        table, col = name.split(".")
        return tables[table].select(F.lit(target).alias("target"), F.col(col).cast("string").alias("value"), F.lit(place).alias("place"))

    read = [column(name, n, place) for n, target in enumerate(targets) for place, name in enumerate([target, *sources[n]], -1)]
    counted = reduce(DataFrame.unionByName, read).groupBy("target", "value").agg(
        *[F.count(F.when(F.col("place") == place, 1)).alias(f"n{place}") for place in (-1, *places)])
    lost = F.col("value").isNotNull() & (F.col("n-1") == 0)
    measures = {"row_count": lambda n: F.sum(n), "null_count": lambda n: F.sum(F.when(F.col("value").isNull(), n)),
                "unmatched_count": lambda n: F.sum(F.when(lost, n)), "unmatched_values": lambda n: F.count(F.when(lost & (n > 0), 1))}
    totals = counted.groupBy("target").agg(*[
        F.struct(*[total(F.col(f"n{place}")).alias(name) for name, total in measures.items()]).alias(f"link{place}") for place in places])
    links = [(s, t, targets.index(t), sources[targets.index(t)].index(s)) for s, t in SOURCE_LINKS]
    spark = next(iter(tables.values())).sparkSession
    found = totals.select("target", F.posexplode(F.array(*[f"link{place}" for place in places])).alias("place", "link")).select(
        F.col("target").alias("_target"), F.col("place").alias("_place"), "link.*")
    return (spark.createDataFrame(links, "source string, target string, _target int, _place int")
            .join(found, ["_target", "_place"], "left").drop("_target", "_place").na.fill(0, list(measures)))


def explain_exclusions(x: ExtractInputs) -> DataFrame:
    """Per policy without any row in the extract, the tests that all of its rows fail.

    Only what the extract's filter looks at is joined, in the extract's way. Rows that fail
    different tests leave all flags false.
    """
    rows = x.policies.select("chdrnum", "statcode", "agntnum").distinct()
    dates = x.policy_dates.select(F.col("chdrnum").alias("_d_no"), decode_packed_date("hoissdte").alias("_d_date")).distinct()
    group = conversion_transactions(x.group_transactions).select(
        F.col("chdrnum").alias("_g_no"), decode_short_date("transaction_date").alias("_g_date")).distinct()
    own = x.policy_channels.select(F.col("chdrnum").alias("_o_no"), F.col("channel").alias("_o_channel"),
                                   F.col("sub_channel").alias("_o_sub")).distinct()
    agent = x.agent_hierarchy.select(F.col("agntnum").alias("_h_agent"), F.col("channel").alias("_h_channel"),
                                     F.col("sub_channel").alias("_h_sub")).distinct()
    numbers = newest_proposal_numbers(x.applications, x.receipts).withColumnRenamed("chdrnum", "_n_no")
    status = x.applications.select(F.col("pos_application_no").alias("_s_no"), "application_status_rk").distinct()
    mapped = x.application_channels.select(F.col("app_no").alias("_m_no"), F.col("channel").alias("_m_channel")).distinct()
    joined = (rows.join(dates, F.col("chdrnum") == F.col("_d_no"), "left")
              .join(group, F.col("chdrnum") == F.col("_g_no"), "left")
              .join(own, F.col("chdrnum") == F.col("_o_no"), "left")
              .join(numbers, F.col("chdrnum") == F.col("_n_no"), "left")
              .join(agent, F.col("agntnum") == F.col("_h_agent"), "left")
              .join(status, F.col("_app_no") == F.col("_s_no"), "left")
              .join(mapped, F.col("_app_no") == F.col("_m_no"), "left"))
    _, sub_channel = classify_channel(F.col("_m_channel"), F.col("_m_no").isNotNull(), F.col("_o_channel"),
                                      F.col("_h_channel"), F.col("_o_sub"), F.col("_h_sub"))
    tests = exclusion_tests()
    judged = joined.select(
        F.col("chdrnum").alias("policy_no"), F.col("statcode").alias("policy_status"), sub_channel.alias("sub_channel"),
        F.coalesce("_d_date", "_g_date").alias("conversion_dt"), "application_status_rk").select(
        "policy_no", *[failed.alias(name) for name, failed in tests.items()])
    kept = ~reduce(lambda a, b: a | b, [F.col(name) for name in tests])
    return (judged.groupBy(F.col("policy_no").alias("chdrnum"))
            .agg(F.bool_or(kept).alias("_kept"), *[F.bool_and(name).alias(name) for name in tests])
            .filter(~F.col("_kept")).drop("_kept"))


def find_ambiguous_policies(extract_rows: DataFrame, key: str = "policy_no") -> DataFrame:
    """Keys with several rows, how many, and the columns in which these rows differ."""
    columns = [c for c in extract_rows.columns if c != key]
    grouped = extract_rows.groupBy(key).agg(F.count("*").alias("row_count"), *[
        ((F.min(c) != F.max(c)) | ((F.count(c) > 0) & (F.count(c) < F.count("*")))).alias(c) for c in columns])
    differing = F.array_compact(F.array(*[F.when(F.col(c), F.lit(c)) for c in columns]))
    return grouped.filter("row_count > 1").select(key, "row_count", differing.alias("differing_columns"))


# Jobs ------------------------------------------------------------------------------------

def source_link_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and values of every link between the source tables that lead nowhere."""
    t = SourceTables(spark, base_dir)
    names = {end.split(".")[0] for link in SOURCE_LINKS for end in link}
    return count_broken_links({n: getattr(t, n) if n in SCHEMAS else t.lookup(n) for n in sorted(names)})


def extract_exclusion_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policies missing from the policy extract, with the tests that keep them out."""
    return explain_exclusions(ExtractInputs.from_tables(SourceTables(spark, base_dir)))


def extract_ambiguity_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Policies with several rows in the extract, and the columns that cause it."""
    return find_ambiguous_policies(run_extract(spark, SourceTables(spark, base_dir), TableStore(spark)))
