"""Jobs that aggregate marketplace fees and report those that cannot be posted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlebook.jobs.context import open_close, write_by_batch
from settlebook.operators import fees


def fee_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each batch's totals by amount type and description, with a grand total."""
    return write_by_batch(
        open_close(spark, data_dir).fee_summary, output_dir, "reports/fees"
    )


def brand_fee_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write commission and fulfilment fees by brand, with batch totals."""
    return write_by_batch(
        open_close(spark, data_dir).brand_fees, output_dir, "reports/brand_fees"
    )


def clawback_breakdown(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write inventory reimbursements and clawbacks, enriched with customer and product."""
    return write_by_batch(
        open_close(spark, data_dir).clawbacks, output_dir, "clawbacks"
    )


def missing_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the SKUs that were charged fees but have no brand in the catalogue."""
    return fees.find_missing_skus(open_close(spark, data_dir).item_fees)


def unmapped_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fee descriptions and amounts that have no account mapping in ``fee_accounts``."""
    close = open_close(spark, data_dir)
    return fees.find_unmapped_fees(close.fee_summary, close.inputs["fee_accounts"])
