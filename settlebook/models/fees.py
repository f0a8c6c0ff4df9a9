"""Estimate marketplace fee rates and suggest ledger accounts for unmapped fees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.functions.money import total
from settlebook.models.voting import predict, to_prefixed_features, words
from settlebook.operators import skus
from settlebook.operators.fees import FEE_KEY
from settlebook.sources.scratch import materialize
from settlebook.terms import COMPONENTS


def fit_item_fees(
    items: DataFrame, products: DataFrame, min_items: int = 10
) -> DataFrame:
    """Fit fee = base_fee + rate * principal to sold items, by country and product type."""
    fee = F.col("fee").cast("double")
    principal = F.col("principal").cast("double")
    enriched_df = skus.attach_product(items.where(F.col("fee") > 0), products)
    return (
        skus.fill_product_defaults(enriched_df)
        .groupBy("country", "product_type")
        .agg(
            F.count("*").alias("item_count"),
            F.regr_intercept(fee, principal).alias("base_fee"),
            F.regr_slope(fee, principal).alias("rate"),
            F.when(F.min("fee") < F.max("fee"), F.regr_r2(fee, principal)).alias(
                "r_squared"
            ),
            (F.min("principal") < F.max("principal")).alias("has_slope"),
        )
        .where((F.col("item_count") >= min_items) & F.col("has_slope"))
        .drop("has_slope")
    )


def _normalize_description(description: Column | str) -> Column:
    """Lowercase a description and remove whitespace and punctuation."""
    return F.regexp_replace(F.lower(description), r"[^\p{L}\p{N}]+", "")


def _build_description_lookup(fee_accounts: DataFrame) -> DataFrame:
    """Map each normalized description to an account prediction, or null if it is ambiguous."""
    prediction = F.struct(
        F.min("account_id").alias("label"),
        F.lit(1.0).alias("confidence"),
        F.concat(F.lit("spelled like: "), F.min("amount_description")).alias(
            "evidence"
        ),
    )
    return fee_accounts.groupBy(
        _normalize_description("amount_description").alias("spelling")
    ).agg(
        F.when(F.min("account_id") == F.max("account_id"), prediction).alias(
            "respelled"
        )
    )


def _summarize_fees(lines: DataFrame) -> DataFrame:
    """Return the line count, total and most frequent amount/transaction type per description."""
    most_frequent = F.max(F.struct("line_count", "amount_type", "transaction_type"))
    return (
        lines.where(F.col("amount_description").isNotNull())
        .groupBy(*FEE_KEY)
        .agg(F.count("*").alias("line_count"), total("amount"))
        .groupBy("amount_description")
        .agg(
            F.sum("line_count").alias("line_count"),
            total("amount"),
            most_frequent["amount_type"].alias("amount_type"),
            most_frequent["transaction_type"].alias("transaction_type"),
        )
    )


def suggest_accounts(
    lines: DataFrame, fee_accounts: DataFrame, ledger_accounts: DataFrame
) -> DataFrame:
    """Suggest a ledger account for each unmapped fee from its description and statement types.

    Each mapped description is one training example, so frequent fees do not outweigh rare ones.
    A description that matches a mapped one after normalization gets its account directly. Order
    components are not fees and are excluded, also by normalized description.
    """
    description_col = "amount_description"
    features = F.concat(
        to_prefixed_features("word", words(description_col)),
        to_prefixed_features("amount type", F.array("amount_type")),
        to_prefixed_features(
            "listed under",
            F.array(F.concat_ws(" / ", "transaction_type", "amount_type")),
        ),
    )
    labels_df = fee_accounts.select(description_col, F.col("account_id").alias("label"))
    features_df = materialize(
        _summarize_fees(lines)
        .join(labels_df, description_col, "full")
        .withColumn("features", features)
    )
    is_mapped = F.col("label").isNotNull()
    is_component = _normalize_description(description_col).isin(
        *(_normalize_description(F.lit(c)) for c in COMPONENTS.values())
    )
    predictions = predict(
        features_df.where(is_mapped),
        features_df.where(~is_mapped & ~is_component),
        description_col,
    )
    # Discard the majority-class fallback, since no feature supports that account.
    model_prediction = F.when(
        F.col("evidence").isNotNull(), F.struct("label", "confidence", "evidence")
    )
    suggestion_cols = ("account_id", "account_name", "confidence", "evidence")
    return (
        predictions.withColumn("spelling", _normalize_description(description_col))
        .join(_build_description_lookup(fee_accounts), "spelling", "left")
        .withColumn("verdict", F.coalesce("respelled", model_prediction))
        .select(description_col, "line_count", "amount", "verdict.*")
        .withColumnRenamed("label", "account_id")
        .fillna({"confidence": 0.0})
        .join(ledger_accounts, "account_id", "left")
        .select(description_col, *suggestion_cols, "line_count", "amount")
    )
