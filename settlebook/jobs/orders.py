"""Jobs that reconcile orders against ERP bookings and triage the variances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlebook.jobs.context import open_close, write_by_batch
from settlebook.operators import reconcile, triage
from settlebook.operators.triage import ORDER_AMOUNT_COLUMNS
from settlebook.sources import import_files
from settlebook.sources.csv_files import write_csv_files
from settlebook.sources.scratch import materialize, resolve_output_folder
from settlebook.terms import BATCH, BATCH_ORDER


def order_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each order's statement amount into price, shipping, taxes and other charges."""
    return open_close(spark, data_dir).order_components.select(*reconcile.ORDER_COLUMNS)


def reconcile_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each order's variance between the statement and the ERP bookings."""
    orders_df = open_close(spark, data_dir).reconciliation.select(
        *BATCH_ORDER,
        "customer_id",
        "principal",
        "grand_total",
        *reconcile.OUTCOME_COLUMNS,
    )
    return write_by_batch(orders_df, output_dir, "reconciliation")


def reconcile_us_sales_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sales tax withheld on each US order with the tax booked in the ERP."""
    close = open_close(spark, data_dir)
    is_withholding_country = F.col("country").isin(*close.rules.withholding_countries)
    return close.reconciliation.where(is_withholding_country).select(
        *BATCH_ORDER, "tax", "facilitator_tax", "tax_adjust", "mf_tax", "delta"
    )


def retry_red_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile red orders again, counting both their payments and their refunds."""
    close = open_close(spark, data_dir)
    red_df = triage.red_orders(close.reconciliation).withColumn(
        "first_delta", F.col("delta")
    )
    return triage.with_reason(
        reconcile.retry_red_matches(red_df, close.rules), close.rules
    ).select(*BATCH_ORDER, "first_delta", "sale", "credit", "delta", "tier", "reason")


def match_refunds_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match orders with a missing refund to the same customer's refunds that have no order id."""
    close = open_close(spark, data_dir)
    missing_refund_df = materialize(
        close.reconciliation.where(reconcile.is_missing_refund())
    )
    matched_df = reconcile.match_refunds_by_customer(
        missing_refund_df.withColumn("first_delta", F.col("delta")),
        close.bookings,
        close.rules,
    )
    return matched_df.withColumnRenamed("refund_status", "status").select(
        *BATCH_ORDER,
        "customer_code",
        "status",
        "first_delta",
        "credit",
        "delta",
        "tier",
    )


def reconcile_with_second_passes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile all orders with red-order retries and refund matching by customer enabled."""
    close = open_close(spark, data_dir, retry_red=True, match_loose_refunds=True)
    orders_df = close.keep("first_match").reconciliation
    return orders_df.select(
        *BATCH_ORDER, "grand_total", *reconcile.OUTCOME_COLUMNS, "refund_status"
    )


def classify_red_deltas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the orders whose variance needs review, each with its most likely cause."""
    exceptions_df = open_close(spark, data_dir).exceptions
    red_df = exceptions_df.select(
        *BATCH_ORDER, "principal", *ORDER_AMOUNT_COLUMNS, "reason"
    )
    return write_by_batch(red_df, output_dir, "red_orders")


def exception_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the red-order report, flagging orders with a return already in progress."""
    close = open_close(spark, data_dir).keep("exceptions")
    report_df = write_by_batch(close.exception_report, output_dir, "reports/red_deltas")
    return report_df.select(
        *BATCH_ORDER, "customer_id", "delta", "reason", "report_reason"
    )


def rma_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ERP product lines needed to create the missing refunds."""
    close = open_close(spark, data_dir).keep("exceptions").keep("return_lines")
    line_cols = ("row_seq", "order_id", "doc_id", "doc_type", "item")
    return triage.describe_return_lines(
        close.return_candidates, close.return_lines
    ).select(*BATCH, *line_cols, "line_count", "pending_receipt")


def pending_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List refunded orders with an RMA pending receipt so staff can follow up on the goods."""
    close = open_close(spark, data_dir).keep("exceptions")
    return triage.find_pending_receipts(close.return_candidates)


def rma_worklist(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a per-batch CSV worklist of the RMAs that staff still need to create."""
    worklist_df = materialize(
        open_close(spark, data_dir).keep("exceptions").return_worklist
    )
    folder = resolve_output_folder(spark, output_dir) / "returns/worklist"
    write_csv_files(folder, [import_files.worklist_file(worklist_df)])
    return worklist_df


def rma_upload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a per-batch CSV import file that creates RMAs for single-product documents."""
    close = open_close(spark, data_dir).keep("exceptions").keep("return_lines")
    upload_df = materialize(close.return_upload)
    folder = resolve_output_folder(spark, output_dir) / "returns/upload"
    write_csv_files(folder, [import_files.upload_file(upload_df)])
    return upload_df
