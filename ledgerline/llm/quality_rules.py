"""A text quality score from a sparse ensemble of readable rules.

Small trees over text statistics are grown on labelled documents. Every path in them is a rule,
a conjunction of comparisons. A logistic regression with an L1 penalty weighs the rules and
drops most of them, and what is left becomes one Spark column expression.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.frames import record_batch, stored, table
from ledgerline.llm.textbytes import LOWER, SpanHasher, code_points, line_spans, text_slices, word_spans

# Labelled rows that fit the rules at most, chosen by a hash of their ids.
TRAINING_ROWS = 30_000
TREES = 16
TREE_DEPTH = 4
PENALTY = 0.001
ACCEPTED = 0.3
HELD_OUT_SHARE = 5

STATISTICS = ("characters", "words", "word_length", "line_words", "upper", "digits", "marks", "symbols", "foreign",
              "distinct_words", "doubled_words", "top_word", "repeated_lines", "long_words")


def _byte_kind(kept: str) -> np.ndarray:
    kind = np.zeros(256, bool)
    kind[[ord(c) for c in kept]] = True
    return kind


_KINDS = {"upper": _byte_kind("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), "digits": _byte_kind("0123456789"), "marks": _byte_kind(".,;:!?'\"()-"),
          "symbols": _byte_kind("#$%&*+/<=>@[\\]^_`{|}~"), "foreign": np.arange(256) >= 128}


def text_statistics(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; shares of nothing are zero."""
    texts = len(bounds) - 1
    size, starts, ends = np.diff(bounds), *word_spans(data, bounds)[:2]
    rows = np.searchsorted(bounds, starts, "right") - 1
    words = np.bincount(rows, minlength=texts)
    hasher = SpanHasher(LOWER[data])
    share = lambda part, whole: part / np.maximum(whole, 1)
    out = {"characters": code_points(data, bounds[:-1], bounds[1:]), "words": words}
    letters = code_points(data, starts, ends)
    out["word_length"] = share(np.bincount(rows, letters, texts), words)
    out["long_words"] = share(np.bincount(rows, letters > 15, texts), words)
    for name, kind in _KINDS.items():
        count = np.concatenate(([0], np.cumsum(kind[data])))
        out[name] = share(count[bounds[1:]] - count[bounds[:-1]], size)
    key = hasher(starts, ends)
    out["doubled_words"] = share(np.bincount(rows[1:], (key[1:] == key[:-1]) & (rows[1:] == rows[:-1]), texts), words)
    order = np.lexsort((key, rows))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (key[order][1:] != key[order][:-1]) | (rows[order][1:] != rows[order][:-1])
    first = np.flatnonzero(fresh)
    top = np.zeros(texts, np.int64)
    np.maximum.at(top, rows[order][first], np.diff(np.append(first, len(order))))
    out["distinct_words"], out["top_word"] = share(np.bincount(rows[order][first], minlength=texts), words), share(top, words)
    a, b, line_rows = line_spans(data, bounds)
    lines, line_key = np.bincount(line_rows, minlength=texts), hasher(a, b)
    order = np.lexsort((line_key, line_rows))
    same = (line_key[order][1:] == line_key[order][:-1]) & (line_rows[order][1:] == line_rows[order][:-1])
    out["repeated_lines"] = share(np.bincount(line_rows[order][1:], same, texts), lines)
    out["line_words"] = share(words, lines)
    return np.stack([np.asarray(out[name], float) for name in STATISTICS], 1)


def with_statistics(docs: DataFrame, text_column: str = "text", id_column: str = "doc_id", row_column: str | None = None) -> DataFrame:
    """``doc_id``, the row column if one is named, and the statistics of every whole text; a null text is empty."""
    keys = {"doc_id": id_column} | ({row_column: row_column} if row_column else {})

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, bounds in text_slices(batch.column(len(keys))):
                yield record_batch(**{n: c.slice(a, b - a) for n, c in zip(keys, batch.columns)}, **{
                    n: pa.array(c) for n, c in zip(STATISTICS, text_statistics(data, bounds).T)})

    return docs.select(*[F.col(c).cast("long") for c in keys.values()], F.col(text_column)).mapInArrow(
        measure, ", ".join([*(f"{n} long" for n in keys), *(f"{n} double" for n in STATISTICS)]))


def tree_rules(node, conditions: tuple = ()) -> set[tuple]:
    """All paths from a tree's root as conjunctions of (statistic, above, threshold)."""
    rules = {conditions} if conditions else set()
    if node.subtreeDepth():
        statistic, threshold = STATISTICS[node.split().featureIndex()], node.split().threshold()
        for child, above in ((node.leftChild(), False), (node.rightChild(), True)):
            rules |= tree_rules(child, (*conditions, (statistic, above, threshold)))
    return rules


def rule_column(rule: tuple) -> Column:
    held = F.lit(True)
    for statistic, above, threshold in rule:
        held = held & (F.col(statistic) > threshold if above else F.col(statistic) <= threshold)
    return held.cast("double")


def fit_rules(labelled: DataFrame, label: str) -> Column:
    """The score as an expression over ``STATISTICS``.

    Without labelled rows of both classes the score is the share of good ones, or 0.5 without any.
    """
    counts = {r[label]: r["count"] for r in labelled.groupBy(label).count().collect()}
    if len(counts) < 2:
        return F.lit(float(next(iter(counts), 0.5)))
    assembled = VectorAssembler(inputCols=list(STATISTICS), outputCol="_all").transform(labelled)
    forest = RandomForestClassifier(featuresCol="_all", labelCol=label, numTrees=TREES, maxDepth=TREE_DEPTH, seed=11,
                                    featureSubsetStrategy="onethird").fit(assembled)
    rules = sorted(set().union(*(tree_rules(t._java_obj.rootNode()) for t in forest.trees)))
    if not rules:
        return F.lit(counts.get(1, 0) / sum(counts.values()))

    def hold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Which rules each row meets, as one array and not as hundreds of columns."""
        for batch in batches:
            values = {name: batch.column(name).to_numpy() for name in STATISTICS}
            met = [np.logical_and.reduce([(values[s] > t) == above for s, above, t in rule]) for rule in rules]
            yield record_batch(label=batch.column(0), held=pa.array(list(np.stack(met, 1).astype(float)), pa.list_(pa.float64())))

    held = labelled.select(F.col(label).cast("double"), *STATISTICS).mapInArrow(hold, "label double, held array<double>")
    held = held.select("label", array_to_vector("held").alias("held")).cache()
    model = LogisticRegression(featuresCol="held", labelCol="label", elasticNetParam=1.0, regParam=PENALTY, standardization=False,
                               maxIter=60).fit(held)
    held.unpersist()
    total = F.lit(float(model.intercept))
    for rule, weight in zip(rules, model.coefficients.toArray().tolist()):
        if weight:
            total = total + F.lit(weight) * rule_column(rule)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def is_held_out(id_column: str = "doc_id") -> Column:
    """A fifth of all ids, which never train the score."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % HELD_OUT_SHARE == 0, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", id_column: str = "doc_id",
                  row_column: str | None = None) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` of every document, empty ones too.

    Labels other than 0 and 1 and labels of unknown or held-out documents are not used. A document
    labelled repeatedly trains with each of its labels. ``row_column`` may name a numeric key of the
    rows, which is then returned too and tells documents apart that share an id or have none.
    """
    measured = stored(with_statistics(docs, id_column=id_column, row_column=row_column), "text-statistics")
    known = labels.select(F.col(id_column).cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")).filter(F.col("label").isin(0, 1))
    labelled = measured.join(known.filter(~is_held_out()), "doc_id")
    # Hashes are spread evenly, so a bound on them leaves few rows to sort, however many are labelled.
    share = 1.5 * TRAINING_ROWS / max(1, known.count())
    if share < 1:
        labelled = labelled.filter(F.xxhash64("doc_id") < int(2 ** 64 * share) - 2 ** 63)
    training = stored(labelled.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS), "labelled").cache()
    score = fit_rules(training, "label")
    training.unpersist()
    return (measured.select("doc_id", *([row_column] if row_column else []), is_held_out().alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quality score of every document of the corpus."""
    return score_quality(table(spark, base_dir, "documents"), table(spark, base_dir, "labels"))
