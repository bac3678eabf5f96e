"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, base_dir)`` and works on what the stage before it kept. All but
the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.decontaminate import find_contaminated
from ledgerline.llm.encoding import tokenizer_path
from ledgerline.llm.frames import stored, stored_alone, table
from ledgerline.llm.line_dedup import drop_shared_lines
from ledgerline.llm.quality_rules import score_quality
from ledgerline.llm.similar_documents import link_similar
from ledgerline.llm.token_packing import pack_documents


# A key of each row's own. Ids may be missing or shared by different texts.
ROW = "_row"


def with_rows(docs: DataFrame) -> DataFrame:
    """``docs``, stored with ``ROW``, so that every later read sees the same keys."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "document-rows")


def good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Without the documents that the quality score rejects."""
    rows = with_rows(docs)
    rejected = score_quality(rows, table(spark, base_dir, "labels"), row_column=ROW).filter("predicted = 0").select(ROW)
    return rows.join(rejected, ROW, "left_anti").select(*docs.columns)


def unshared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Without lines that three or more documents share, except in the last of them."""
    return (drop_shared_lines(with_rows(docs), row_column=ROW)
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near copies: five-word shingles, similarity 0.8 or more."""
    rows = with_rows(docs)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)).alias("first")

    def first_of_each_group() -> DataFrame:
        groups = link_similar(rows, words=5, percent=80, id_column=ROW).select(F.col("doc_id").alias(ROW), "component_id")
        return groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id").agg(first).select(f"first.{ROW}")

    return rows.join(stored_alone(spark, first_of_each_group, "distinct-rows"), ROW, "left_semi").select(*docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Without documents that hold an item of the benchmark."""
    rows = with_rows(docs)
    found = find_contaminated(rows, table(spark, base_dir, "benchmark"), id_column=ROW).select(F.col("doc_id").alias(ROW)).distinct()
    return rows.join(found, ROW, "left_anti").select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Places of all documents in training sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", unshared_lines),
    ("n-gram Jaccard join", distinct_documents),
    ("benchmark decontamination", without_benchmark),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages in order, each one's result stored before the next begins."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
