"""Client jobs: owner details for the extract, contact and identity cleaning, identity checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import (
    clean_email, clean_identifier, clean_phone, decode_packed_date, display_date, full_name,
)
from ledgerline.sources import SourceTables


def attach_owner_details(policies: DataFrame, clients: DataFrame) -> DataFrame:
    c = clients.select(F.col("clntnum").alias("_clntnum"), "marryd", "cltsex",
                       display_date(decode_packed_date("cltdob")).alias("cltdob"),
                       F.col("occpcode").alias("occupation_code"))
    return (policies.select("chdrnum", "cownnum").join(c, F.col("cownnum") == F.col("_clntnum"), "left")
            .select("chdrnum", F.col("cownnum").alias("client_no"), "marryd", "cltsex", "cltdob", "occupation_code"))


def clean_contacts(clients: DataFrame) -> DataFrame:
    return clients.select("clntnum", clean_phone("rmblphone").alias("rmblphone_clean"),
                          clean_identifier("zpanno").alias("zpanno_clean"))


def shared_identities(clients: DataFrame) -> DataFrame:
    """Cleaned tax identity numbers held by two or more clients (pre-aggregated per value)."""
    ids = clean_contacts(clients).filter(F.col("zpanno_clean").isNotNull())
    return (ids.groupBy("zpanno_clean")
            .agg(F.countDistinct("clntnum").alias("client_count"), F.min("clntnum").alias("first_clntnum"))
            .filter(F.col("client_count") >= 2))


# Jobs ------------------------------------------------------------------------------------

def owner_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each policy row with its owner's marital status, sex, birth date and occupation."""
    t = SourceTables(spark, base_dir)
    return attach_owner_details(t.policies, t.client_profiles)


def owner_contact_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each client's mobile number (last ten digits) and tax identity number (A-Z, 0-9)."""
    return clean_contacts(SourceTables(spark, base_dir).client_profiles)


def owner_full_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each client's display name from given name and surname."""
    c = SourceTables(spark, base_dir).client_profiles
    return c.select("clntnum", full_name("lgivname", "lsurname").alias("full_name"))


def owner_email_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each client's e-mail address without spaces, upper-cased."""
    c = SourceTables(spark, base_dir).client_profiles
    return c.select("clntnum", clean_email("rinternet").alias("email_clean"))


def extra_phones_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each client's two landline numbers cleaned to their last ten digits."""
    c = SourceTables(spark, base_dir).client_profiles
    return c.select("clntnum", clean_phone("cltphone01").alias("phone01_clean"),
                    clean_phone("cltphone02").alias("phone02_clean"))


def client_identity_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned tax identity numbers shared by more than one client."""
    return shared_identities(SourceTables(spark, base_dir).client_profiles)
