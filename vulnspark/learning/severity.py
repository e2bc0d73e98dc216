"""Predict severity from a CVE's description, to triage CVEs that have no rating yet.

The model is a logistic regression on hashed word features, so it needs no vocabulary and its size
does not depend on the data.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnspark.functions.text import words_of
from vulnspark.learning.folds import assign_fold
from vulnspark.operators.views import get_current_ratings, get_descriptions_by_lang
from vulnspark.sources import files
from vulnspark.sources.scratch import materialize_with_metrics

_NUM_HASH_FEATURES = 2**14
# Divided by the training row count to get regParam, so regularization weakens as the data grows.
_REG_PENALTY_ROWS = 10.0
_MAX_ITERATIONS = 15


def examples(descriptions: DataFrame, impact: DataFrame) -> DataFrame:
    """Return each English description with its ``fold`` and ``severity`` (null if unrated)."""
    severities = get_current_ratings(impact, "severity")
    with_severity = get_descriptions_by_lang(descriptions).join(
        severities, "cve_id", "left"
    )
    fold = assign_fold(F.isnotnull("severity"), "unrated")
    return with_severity.select("cve_id", fold, "severity", "description")


def train(train_df: DataFrame, model_dir: str) -> None:
    """Fit the model on ``description`` and ``severity`` and save it under ``model_dir``."""
    class_counts = dict(train_df.groupBy("severity").count().collect())
    labels = sorted(class_counts)
    label_index = F.array_position(F.lit(labels), F.col("severity")) - 1
    classifier = LogisticRegression(
        family="multinomial",
        regParam=_REG_PENALTY_ROWS / sum(class_counts.values()),
        standardization=False,
        maxIter=_MAX_ITERATIONS,
    )
    model = classifier.fit(_with_features(train_df).withColumn("label", label_index))
    model.write().overwrite().save(f"{model_dir}/severity")
    files.write_text(
        train_df.sparkSession, f"{model_dir}/severity/labels.json", json.dumps(labels)
    )


def predict(df: DataFrame, model_dir: str) -> DataFrame:
    """Load the saved model and add a ``predicted`` severity column based on ``description``."""
    model = LogisticRegressionModel.load(f"{model_dir}/severity")
    scored_df = (
        model.setRawPredictionCol("")
        .setProbabilityCol("")
        .transform(_with_features(df))
    )
    labels = json.loads(
        files.read_text(df.sparkSession, f"{model_dir}/severity/labels.json")
    )
    predicted_label = F.lit(labels)[F.col("prediction").cast("int")]
    return scored_df.select(*df.columns, predicted_label.alias("predicted"))


def train_and_predict(
    descriptions: DataFrame, impact: DataFrame, model_dir: str
) -> DataFrame:
    """Fit on the ``train`` fold and predict for all folds; predict null if ``train`` is empty."""
    is_train = F.col("fold") == "train"
    examples_df, counts = materialize_with_metrics(
        examples(descriptions, impact), train=F.count_if(is_train)
    )
    if counts["train"] == 0:
        return examples_df.drop("description").withColumn(
            "predicted", F.lit(None).cast("string")
        )
    train(examples_df.filter(is_train), model_dir)
    return predict(examples_df, model_dir).drop("description")


def _with_features(df: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        numFeatures=_NUM_HASH_FEATURES,
        binary=True,
        inputCol="words",
        outputCol="features",
    )
    return hashing_tf.transform(df.withColumn("words", words_of("description")))
