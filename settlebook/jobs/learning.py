"""Jobs that train models on past periods to support the next close."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlebook.analytics.products import sold_items
from settlebook.jobs.context import open_close
from settlebook.models import brands, fees, refunds, settlements
from settlebook.sources.inputs import Inputs


def fit_item_fee_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fixed and proportional fees per sold item, for accruals and fee checks."""
    close = open_close(spark, data_dir)
    return fees.fit_item_fees(sold_items(close.statement), close.inputs["products"])


def predict_missing_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict missing product brands, holding out branded rows with ``row_seq`` divisible by 5."""
    return brands.predict_brands(
        Inputs(spark, data_dir)["products"], F.col("row_seq") % 5 == 0
    )


def predict_order_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each sold order's refund probability; ids ending in 0, 1 or 2 form the test set."""
    close = open_close(spark, data_dir).keep("normalized_skus")
    features_df = refunds.build_order_features(
        close.statement, close.sku_map, close.inputs["products"]
    )
    return refunds.predict_refunds(
        features_df, F.substring("order_id", -1, 1).isin("0", "1", "2")
    )


def suggest_fee_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a ledger account for each fee missing from ``fee_accounts``."""
    close = open_close(spark, data_dir)
    lookup_tables = (close.inputs["fee_accounts"], close.inputs["ledger_accounts"])
    return fees.suggest_accounts(close.statement, *lookup_tables)


def flag_unusual_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each settlement's composition against its country's and flag outliers for review."""
    shares_df = settlements.compute_settlement_shares(
        open_close(spark, data_dir).statement
    )
    return settlements.flag_outliers(shares_df)
