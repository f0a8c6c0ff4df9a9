"""Predict missing brands for catalogue products."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.models.voting import predict, to_prefixed_features, words
from settlebook.operators.skus import deduplicate_products
from settlebook.sources.scratch import materialize

# Sellers often prefix a SKU with a brand abbreviation.
_PREFIX_LENGTHS = (1, 2, 3, 4)


def _build_features() -> Column:
    sku = F.upper("sku")
    prefixes = F.array(*(sku.substr(1, length) for length in _PREFIX_LENGTHS))
    return F.concat(
        to_prefixed_features("sku begins with", prefixes),
        to_prefixed_features("sku part", words(sku)),
        to_prefixed_features("name", words("product_name")),
        to_prefixed_features("product", F.array("product")),
        to_prefixed_features("type", F.array("product_type")),
    )


def predict_brands(products: DataFrame, is_holdout: Column) -> DataFrame:
    """Predict each missing brand from the SKU, product name, product line and type.

    Branded SKUs matching ``is_holdout`` are excluded from training and also scored, so that
    prediction accuracy can be evaluated.
    """
    has_brand = F.col("brand").isNotNull()
    features_df = materialize(
        deduplicate_products(products).select(
            "sku",
            (has_brand & is_holdout).alias("held_out"),
            F.when(~is_holdout, F.col("brand")).alias("label"),
            _build_features().alias("features"),
        )
    )
    has_label = F.col("label").isNotNull()
    return predict(
        features_df.where(has_label), features_df.where(~has_label), "sku"
    ).select("sku", "held_out", F.col("label").alias("predicted_brand"), "confidence")
