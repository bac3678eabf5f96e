"""Train-and-score with Spark ML: categorical indexing, one-hot encoding, numeric
features with missing-value indicators, and a distributed classifier.

Every unit gets a score in [0, 1]; units without a label are scored but not trained on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.sinks import TableStore


def _pipeline(categorical: Sequence[str], numeric: Sequence[str], penalty: float = 0.01, sparse: float = 0.0) -> Pipeline:
    """Index and one-hot categoricals (sparse, so cardinality may grow with the data),
    impute numerics by median, then fit a regularised logistic regression."""
    idx = [f"{c}__idx" for c in categorical]
    vec = [f"{c}__vec" for c in categorical]
    num = [f"{c}__num" for c in numeric]
    stages = []
    if categorical:
        stages.append(StringIndexer(inputCols=list(categorical), outputCols=idx, handleInvalid="keep",
                                    stringOrderType="frequencyDesc"))
        stages.append(OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"))
    if numeric:
        stages.append(Imputer(inputCols=list(numeric), outputCols=num, strategy="median"))
    stages.append(VectorAssembler(inputCols=vec + num, outputCol="features", handleInvalid="keep"))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=penalty, elasticNetParam=sparse, maxIter=50))
    return Pipeline(stages=stages)


def train_and_score(units: DataFrame, key: str, label: str, train_mask: Column, categorical: Sequence[str],
                    numeric: Sequence[str], score_col: str, store: TableStore, table: str,
                    penalty: float = 0.01, sparse: float = 0.0) -> DataFrame:
    """Fit on labelled units selected by ``train_mask``, score every unit and store the
    scores (with ``label`` and the ``_train`` flag) as ``table``. ``sparse`` is the share of the
    penalty on absolute weights, which drops rare categories that tell little.

    The feature rows are persisted (memory, spilling to disk) while the pipeline stages and
    the optimiser passes read them, and released once the scores are stored.
    """
    data = units.select(key, F.col(label).cast("double").alias("label"), train_mask.alias("_train"),
                        *[F.coalesce(F.col(c).cast("string"), F.lit("<missing>")).alias(c) for c in categorical],
                        *[F.col(c).cast("double").alias(c) for c in numeric]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fitted = _pipeline(categorical, numeric, penalty, sparse).fit(data.filter(F.col("_train") & F.col("label").isNotNull()))
        scored = fitted.transform(data).select(
            key, vector_to_array("probability")[1].alias(score_col), "label", "_train")
        return store.create_table_as(scored, table)
    finally:
        data.unpersist()


def held_out_auc(scored: DataFrame, score_col: str) -> float:
    """ROC AUC of ``score_col`` on the labelled units that were not trained on."""
    test = scored.filter(~F.col("_train") & F.col("label").isNotNull())
    ev = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol="label", metricName="areaUnderROC")
    return ev.evaluate(test)
