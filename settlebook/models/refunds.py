"""Predict which sold orders will be refunded."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.functions.money import total
from settlebook.operators import skus
from settlebook.sources.scratch import materialize
from settlebook.terms import ORDER, PRINCIPAL, REFUND

_FEATURES = ["country", "product_type", "brand", "log_price", "log_items"]


def build_order_features(
    lines: DataFrame, sku_map: DataFrame, products: DataFrame
) -> DataFrame:
    """Return one row per sold order with its refund label and the features known at sale time.

    Features cover the country, order price, SKU count, and attributes of the highest-priced SKU.
    """
    is_sale, is_refund = (
        F.col("transaction_type") == txn_type for txn_type in (ORDER, REFUND)
    )
    is_sold = F.col("sold")
    orders = (
        lines.where(
            (F.col("amount_description") == PRINCIPAL) & F.col("order_id").isNotNull()
        )
        .where(is_sale | is_refund)
        .groupBy("country", "order_id", "sku")
        .agg(
            F.bool_or(is_sale).alias("sold"),
            F.bool_or(is_refund).alias("refunded"),
            total("amount", "price", where=f"transaction_type = '{ORDER}'"),
        )
        .groupBy("country", "order_id")
        .agg(
            F.count_if(is_sold).alias("items"),
            F.bool_or("refunded").alias("refunded"),
            total("price"),
            F.max(F.when(is_sold, F.struct("price", "sku")))["sku"].alias("sku"),
        )
        .where(F.col("items") > 0)
    )
    features_df = orders.withColumns(
        {
            "log_price": F.log1p(F.greatest("price", F.lit(0))),
            "log_items": F.log("items"),
        }
    )
    enriched_df = skus.attach_product(skus.clean_skus(features_df, sku_map), products)
    return skus.fill_product_defaults(enriched_df).select(
        "order_id", "refunded", *_FEATURES
    )


def predict_refunds(orders: DataFrame, is_holdout: Column) -> DataFrame:
    """Score the output of ``build_order_features`` with logistic regression.

    Orders matching ``is_holdout`` are scored but excluded from training, for model evaluation.
    """
    examples = materialize(orders.withColumn("held_out", is_holdout), "orders")
    output_cols = ("country", "order_id", "refunded", "held_out")
    is_training = ~F.col("held_out")
    label = F.col("refunded").cast("double")
    (refund_rate,) = examples.where(is_training).agg(F.avg(label)).first()
    if refund_rate in (None, 0.0, 1.0):
        return examples.select(
            *output_cols, F.lit(refund_rate or 0.0).alias("refund_probability")
        )

    hasher = FeatureHasher(
        inputCols=_FEATURES, outputCol="features", numFeatures=1 << 12
    )
    features_df = hasher.transform(examples).withColumn("label", label)
    model = LogisticRegression(regParam=0.003, maxIter=25, tol=1e-4).fit(
        features_df.where(is_training)
    )
    probability = vector_to_array(F.col("probability"))[1]
    return model.transform(features_df).select(
        *output_cols, probability.alias("refund_probability")
    )
