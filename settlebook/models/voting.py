"""A weighted voting classifier for short texts: each feature votes for its most frequent label.

Training is an aggregation and prediction is a join, so the model is a DataFrame that is never
collected to the driver. The cost does not grow with label cardinality or feature frequency.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.operators.keyed import look_up

# Smoothing pseudo-count added to each feature, distributed according to the label priors.
_PRIOR_EXAMPLES = 2


def to_prefixed_features(prefix: str, values: Column) -> Column:
    """Convert an array of values to prefixed features, dropping nulls and empty strings."""
    non_empty = F.filter(values, lambda value: value != "")
    return F.transform(non_empty, lambda value: F.concat(F.lit(f"{prefix}: "), value))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase words; 'DEPOT_LOST' and 'DepotLost' both yield two tokens."""
    spaced = F.regexp_replace(
        F.coalesce(text, F.lit("")), r"(?<=\p{Ll})(?=\p{Lu})", " "
    )
    return F.split(F.lower(spaced), r"[^\p{L}\p{N}]+")


def _explode_features(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*columns, F.explode(F.array_distinct("features")).alias("feature"))


def fit_feature_weights(train_df: DataFrame) -> DataFrame:
    """Fit a label and weight per feature from the label and features columns of ``train_df``.

    The weight is the log ratio of the label's prior error rate to its error rate given the feature.
    Uninformative features and features with a tie for the most frequent label are dropped.
    """
    example_count = train_df.agg(F.count("*")).scalar()
    priors = train_df.groupBy("label").agg(
        (F.count("*") / example_count).alias("prior")
    )
    top_labels = (
        _explode_features(train_df, "label")
        .groupBy("feature", "label")
        .count()
        .groupBy("feature")
        .agg(
            F.min_by("label", F.struct(-F.col("count"), "label")).alias("label"),
            F.max_by("label", F.struct("count", "label")).alias("last_of_tied"),
            F.max("count").alias("hits"),
            F.sum("count").alias("seen"),
        )
        .where(F.col("label") == F.col("last_of_tied"))
    )
    prior = F.col("prior")
    precision = (F.col("hits") + prior * _PRIOR_EXAMPLES) / (
        F.col("seen") + _PRIOR_EXAMPLES
    )
    weight = F.log(F.try_divide(1 - prior, 1 - precision))
    return (
        look_up(top_labels, priors, ["label"])
        .select("feature", "label", weight.cast("decimal(12,6)").alias("weight"))
        .where(F.col("weight") > 0)
    )


def predict(train_df: DataFrame, inference_df: DataFrame, key: str) -> DataFrame:
    """Train on ``train_df`` and add label, confidence and evidence columns to ``inference_df``.

    ``inference_df`` needs a features column and a unique ``key``. The evidence is the predicted
    label's highest-weighted feature. Rows with no matching features fall back to the majority
    class, with a confidence of 0.
    """
    score = F.col("score")
    top_prediction = F.min(F.struct((-score).alias("rank"), "label", "evidence"))
    confidence = (1 - F.exp(-F.max(score))) * F.max(score) / F.sum(score)
    predictions = (
        look_up(
            _explode_features(inference_df, key),
            fit_feature_weights(train_df),
            ["feature"],
            "inner",
        )
        .groupBy(key, "label")
        .agg(
            F.sum("weight").alias("score"),
            F.max_by("feature", F.struct("weight", "feature")).alias("evidence"),
        )
        .groupBy(key)
        .agg(
            top_prediction["label"].alias("label"),
            confidence.alias("confidence"),
            top_prediction["evidence"].alias("evidence"),
        )
    )
    majority_label = (
        train_df.groupBy("label")
        .count()
        .agg(F.min_by("label", F.struct(-F.col("count"), "label")))
    )
    return (
        inference_df.drop("label", "features")
        .join(predictions, key, "left")
        .withColumn("label", F.coalesce("label", majority_label.scalar()))
        .fillna({"confidence": 0.0})
    )
