"""Predict CVSS 3 base scores from CVSS 2 ratings, so old and new CVEs can be ranked on one scale.

The model is a ridge regression on the CVSS 2 scores and categorical metrics. With only a few dozen
features, it is solved exactly in a single pass over the data.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vulnspark.learning.folds import assign_fold
from vulnspark.operators.views import newest
from vulnspark.sources.scratch import materialize_with_metrics
from vulnspark.tables import BOOLEAN_TYPE, IMPACT, SCORE_TYPE, Field


def examples(impact: DataFrame) -> DataFrame:
    """Encode each CVSS 2 rating as ``inputs``, labelled with the CVE's ``v3_score`` if any."""
    v3_by_cve = impact.filter("version in (3.0, 3.1)").groupBy("cve_id")
    features = F.array(
        *(feature for field in IMPACT.fields for feature in _encode_field(field))
    )
    return (
        impact.filter("version = 2.0")
        .join(v3_by_cve.agg(newest("base_score").alias("v3_score")), "cve_id", "left")
        .select(
            "cve_id",
            assign_fold(F.isnotnull("v3_score"), "unrated"),
            F.col("base_score").alias("v2_score"),
            "v3_score",
            features.alias("inputs"),
        )
    )


def train(train_df: DataFrame, model_dir: str) -> None:
    """Fit the model on ``examples`` that have a ``v3_score`` and save it under ``model_dir``."""
    regression = LinearRegression(labelCol="v3_score", solver="normal", regParam=0.01)
    regression.fit(_with_features(train_df)).write().overwrite().save(
        f"{model_dir}/v3_score"
    )


def predict(df: DataFrame, model_dir: str) -> DataFrame:
    """Score ``examples`` with the saved model and add ``predicted``, clipped to [0, 10]."""
    scored = LinearRegressionModel.load(f"{model_dir}/v3_score").transform(
        _with_features(df)
    )
    clipped = F.least(F.greatest(F.round("prediction", 2), F.lit(0.0)), F.lit(10.0))
    return scored.select(*df.columns, clipped.alias("predicted"))


def train_and_predict(impact: DataFrame, model_dir: str) -> DataFrame:
    """Fit on the ``train`` fold and score all rows. Predictions are null if that fold is empty."""
    is_train = F.col("fold") == "train"
    df, counts = materialize_with_metrics(examples(impact), train=F.count_if(is_train))
    if counts["train"] == 0:
        return df.drop("inputs").withColumn("predicted", F.lit(None).cast("double"))
    train(df.filter(is_train), model_dir)
    return predict(df, model_dir).drop("inputs")


def _encode_field(field: Field) -> list[Column]:
    """Encode a field as numeric features, treating null as a separate category."""
    value = F.col(field.name)
    if field.data_type == SCORE_TYPE:
        return [
            F.coalesce(value.cast("double"), F.lit(0.0)),
            value.isNull().cast("double"),
        ]
    categories = (True, False) if field.data_type == BOOLEAN_TYPE else field.domain
    return [value.eqNullSafe(category).cast("double") for category in categories]


def _with_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("inputs")))
