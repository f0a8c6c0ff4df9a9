"""Jobs that run the end-to-end period close."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlebook.functions.money import total
from settlebook.jobs.context import open_close, statement_records
from settlebook.plans.close import CloseOptions
from settlebook.plans.deliveries import (
    close_delivery,
    close_saved_statement,
    save_statement_as_csv,
)
from settlebook.plans.hand_over import export_close
from settlebook.plans.late_payments import StoredReconciliation
from settlebook.plans.reports import REPORTS, build_report_manifest
from settlebook.plans.run import CloseRun, run_close
from settlebook.session import run_concurrently
from settlebook.sources.inputs import Inputs
from settlebook.sources.scratch import resolve_output_folder
from settlebook.sources.tables import save
from settlebook.terms import BATCH, BATCH_ORDER, PAYMENT_JOURNAL

_JOURNAL_SUMMARY_COLUMNS = (
    "je1_lines",
    "je2_lines",
    "je1_amount",
    "je2_amount",
    "statement_total",
)
_CLOSE_SUMMARY_COLUMNS = (
    *BATCH,
    "region_path",
    "currency",
    "payout",
    "order_count",
    "red_orders",
    "rma_orders",
    *_JOURNAL_SUMMARY_COLUMNS,
    "difference",
)


def close_period(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Close and summarize each batch, writing journals, reports, RMA files and audits."""
    summary_df = run_close(
        Inputs(spark, data_dir), resolve_output_folder(spark, output_dir).path
    )
    return summary_df.select(*_CLOSE_SUMMARY_COLUMNS)


def close_cleaned_and_corrected(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Close all batches with cleaned SKUs and a levy adjustment so that the journals tie out."""
    options = CloseOptions(clean_skus=True, correct=True)
    summary_df = run_close(
        Inputs(spark, data_dir), resolve_output_folder(spark, output_dir).path, options
    )
    correction_cols = (
        "resolved_lines",
        "missing_sku_count",
        "difference_before",
        "corrected_journal",
    )
    return summary_df.select(*BATCH, *correction_cols, *_JOURNAL_SUMMARY_COLUMNS)


def close_from_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the ERP tables from their exports, then run the close on incoming statement files."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    summary_df = close_delivery(
        inputs, statement_records(inputs), inputs["erp_files"], folder.path
    )
    return summary_df.select(*_CLOSE_SUMMARY_COLUMNS)


def close_from_saved_statement(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save incoming statements as CSV, then close all saved batches in a separate run."""
    folder = resolve_output_folder(spark, output_dir)
    statement_folder = folder / "saved_statement"
    save_statement_as_csv(statement_records(Inputs(spark, data_dir)), statement_folder)
    summary_df = close_saved_statement(
        Inputs(spark, data_dir), statement_folder.path, folder.path
    )
    saved_lines = F.col("line_count").alias("saved_lines")
    return summary_df.select(*BATCH, saved_lines, *_CLOSE_SUMMARY_COLUMNS[len(BATCH) :])


def hand_over_close_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a CSV folder per batch for staff and return a file manifest with control totals."""
    close = open_close(spark, data_dir, correct=True)
    return export_close(close, resolve_output_folder(spark, output_dir) / "hand_over")


def resume_close(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a restart by stopping a close between its two journal exports and resuming it.

    Returns exported journal totals by account, which must match those of an uninterrupted close.
    """
    inputs = Inputs(spark, data_dir)
    path = resolve_output_folder(spark, output_dir).path
    CloseRun(inputs, path, resume=True).compute().publish(
        [f"journals/{PAYMENT_JOURNAL}"]
    )
    resumed_run = CloseRun(inputs, path, resume=True).compute().publish()
    return (
        resumed_run.exported_journals()
        .groupBy(*BATCH, "journal", "account_id")
        .agg(
            F.count("*").alias("line_count"),
            total("debit"),
            total("credit"),
        )
    )


def reclose_after_late_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply late-arriving payment exports to a stored close and return the changed orders."""
    close = open_close(spark, data_dir)
    return (
        StoredReconciliation(resolve_output_folder(spark, output_dir), close.rules)
        .start_from(close)
        .apply(close.inputs["erp_files"], close.bookings)
        .select(
            *BATCH_ORDER, "old_delta", "old_tier", "sale", "credit", "delta", "tier"
        )
    )


def publish_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the five reports for each batch and return their row counts and control totals."""
    close = open_close(spark, data_dir).keep("order_customers").keep("reconciliation")
    folder = resolve_output_folder(spark, output_dir) / "reports"
    run_concurrently(
        spark, (partial(report.write, close, folder) for report in REPORTS)
    )
    return build_report_manifest(folder)


def table_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write row counts for each input and stage so auditors can verify that no rows were lost."""
    close = (
        open_close(spark, data_dir)
        .keep("order_customers", "payouts")
        .keep("reconciliation")
    )
    return save(
        close.table_counts,
        resolve_output_folder(spark, output_dir) / "audits/table_counts",
    )
