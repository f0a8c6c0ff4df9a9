"""Jobs that clean the statement and enrich it with customer and product data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlebook.jobs.context import open_close, write_by_batch
from settlebook.operators import customers, skus
from settlebook.operators.statement import drop_repeated_headers
from settlebook.sources.inputs import Inputs
from settlebook.terms import BATCH


def normalize_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each seller SKU by stripping its prefixes and suffixes."""
    return open_close(spark, data_dir).normalized_skus


def clean_statement_skus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the statement with seller SKUs resolved to catalogue SKUs."""
    close = open_close(spark, data_dir).keep_sku_map()
    cleaned = skus.clean_skus(
        drop_repeated_headers(close.inputs["statement_lines"]), close.sku_map
    )
    output_df = write_by_batch(cleaned, output_dir, "cleaned_statement")
    return output_df.select("row_seq", *BATCH, "raw_sku", "sku", "resolved")


def enrich_statement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the parsed statement enriched with customer, product and region columns."""
    enriched = open_close(spark, data_dir).keep("order_customers").enriched
    line_columns = (
        "row_seq",
        *BATCH,
        "order_id",
        "amount_description",
        "sku",
        "amount",
        "total_amount",
    )
    return write_by_batch(enriched, output_dir, "enriched_statement").select(
        *line_columns,
        *customers.CUSTOMER_COLUMNS,
        *skus.PRODUCT_DEFAULTS,
        "region_path",
    )


def order_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the customer of each ERP order, ignoring tax agencies on its lines."""
    return open_close(spark, data_dir).order_customers


def payout_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Give each batch's payout and currency, to compare with the bank."""
    payouts = open_close(spark, data_dir).payouts
    return payouts.select(*BATCH, "payout", "currency", "settlement_count")


def tax_like_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers whose name suggests a tax agency that is missing from tax_agencies."""
    inputs = Inputs(spark, data_dir)
    names = customers.resolve_order_customer_names(
        inputs["erp_orders"], inputs["tax_agencies"]
    )
    return customers.find_tax_like_names(names)


def unmatched_principals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the principal lines left unreconciled because of a missing customer id."""
    unmatched = open_close(spark, data_dir).unmatched_principals
    return write_by_batch(unmatched, output_dir, "unmatched_principals")


def unmatched_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each batch's unmatched principal amounts, which the journals will not cover."""
    return customers.summarize_unmatched_exposure(
        open_close(spark, data_dir).unmatched_principals
    )


def unmatched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List orders with unmatched principal lines, for manual lookup in the ERP."""
    return customers.get_unmatched_orders(
        open_close(spark, data_dir).unmatched_principals
    )
