"""Stages of the corpus pipeline on documents whose ids are missing or shared."""

import pytest

import corpus_pipeline
from ledgerline.llm.frames import stored, stored_alone
from tests.llm.conftest import PROSE, SHARED

# Texts without common words.
APART = [" ".join(f"{w}{n}" for n in range(60)) for w in ("ane", "bor", "cit", "dul", "efa")]
NOISE = "w1 " * 80
ITEM = "which of these seven rivers runs north through the old town"


@pytest.fixture(scope="module")
def base_dir(spark, tmp_path_factory):
    """Made-up labels, for prose and for one word over and over, and one benchmark item."""
    folder = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame([(n, int(n % 3 > 0)) for n in range(300)], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def kept(stage, spark, rows, base_dir):
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_chars long")
    got = stage(spark, docs, base_dir)
    assert got.columns == docs.columns
    return sorted(((r.doc_id, r.text) for r in got.collect()), key=str)


def test_only_rejected_documents_go(spark, base_dir):
    known = [(n, f"{PROSE[n % 6]} {n}" if n % 3 else f"w{n} " * 60) for n in range(300)]
    got = kept(corpus_pipeline.good_quality, spark, [*known, (None, PROSE[0]), (None, PROSE[1]), (None, NOISE), (700, PROSE[2]), (700, NOISE)], base_dir)
    assert [r for r in got if r[0] in (None, 700)] == sorted([(None, PROSE[0]), (None, PROSE[1]), (700, PROSE[2])], key=str)


def test_one_document_of_each_group_of_copies_stays(spark, base_dir):
    rows = [(9, APART[0]), (4, APART[0]), (None, APART[0]), (None, APART[1]), (None, APART[1]), (None, APART[2]), (5, APART[3]), (5, APART[4])]
    want = [(4, APART[0]), (None, APART[1]), (None, APART[2]), (5, APART[3]), (5, APART[4])]
    assert kept(corpus_pipeline.distinct_documents, spark, rows, base_dir) == sorted(want, key=str)


def test_documents_with_benchmark_items_go(spark, base_dir):
    rows = [(None, f"{PROSE[0]} {ITEM}"), (None, PROSE[1]), (3, f"{ITEM} {PROSE[2]}"), (3, PROSE[3])]
    assert kept(corpus_pipeline.without_benchmark, spark, rows, base_dir) == sorted([rows[1], rows[3]], key=str)


def test_shared_lines_stay_in_the_document_with_the_largest_id(spark, base_dir):
    rows = [(8, f"{SHARED}\neight"), (None, f"{SHARED}\nnone"), (2, f"{SHARED}\ntwo"), (2, f"{SHARED}\nother")]
    want = [(8, f"{SHARED}\neight"), (None, "none"), (2, "two"), (2, "other")]
    assert kept(corpus_pipeline.unshared_lines, spark, rows, base_dir) == sorted(want, key=str)


def test_only_the_result_of_a_step_stays_stored(spark):
    before, passing = stored(spark.range(3), "before"), []

    def double():
        passing.append(stored(before.selectExpr("2 * id AS id"), "passing"))
        return passing[0].filter("id > 0")

    assert sorted(r.id for r in stored_alone(spark, double, "result").collect()) == [2, 4] and before.count() == 3
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(passing[0].inputFiles()[0])
    assert not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
