"""The five reports that staff use to review a close."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook.functions.money import total
from settlebook.operators.fees import FEE_KEY
from settlebook.operators.keyed import union_tables
from settlebook.operators.reconcile import RECONCILIATION_COLUMNS
from settlebook.plans.close import Close
from settlebook.sources.folders import Folder
from settlebook.sources.tables import PartitionedTable, Scope
from settlebook.terms import BATCH


@dataclass(frozen=True)
class Report:
    """A report definition.

    Attributes:
        name: The output table name.
        title: The user-facing CSV file name.
        rows: A function that builds the report DataFrame from a close.
        order: The sort columns for the CSV file.
        control_column: The column that is summed to check completeness.
    """

    name: str
    title: str
    rows: Callable[[Close], DataFrame]
    order: tuple[str, ...]
    control_column: str

    def write(self, close: Close, folder: Folder, partitions: Scope = None) -> None:
        """Overwrite the given batch partitions of this report. Empty batches get no partition."""
        PartitionedTable(folder / self.name).write(self.rows(close), partitions)

    def describe(self, folder: Folder) -> DataFrame:
        """Read back the saved report and return its row count and control total per batch."""
        report_df = PartitionedTable(folder / self.name).read()
        is_detail = "NOT is_total" if "is_total" in report_df.columns else "true"
        return report_df.groupBy(*BATCH).agg(
            F.lit(self.name).alias("report"),
            F.count("*").alias("row_count"),
            total(self.control_column, "control_total", where=is_detail),
        )


REPORTS = (
    Report(
        "reconciliation",
        "Recon Summary",
        lambda close: close.reconciliation.select(*RECONCILIATION_COLUMNS),
        ("order_id",),
        "delta",
    ),
    Report(
        "red_deltas",
        "Red Deltas Report",
        lambda close: close.exception_report,
        ("order_id",),
        "delta",
    ),
    Report(
        "unmatched_principals",
        "Principals Missing Internal IDs",
        lambda close: close.unmatched_principals,
        ("row_seq",),
        "amount",
    ),
    Report(
        "fees",
        "Overall Fees Summary",
        lambda close: close.fee_summary,
        ("is_total", *FEE_KEY),
        "amount",
    ),
    Report(
        "brand_fees",
        "Brand Comm. & Fulfil. Fees",
        lambda close: close.brand_fees,
        ("is_total", "brand"),
        "grand_total",
    ),
)


def build_report_manifest(folder: Folder) -> DataFrame:
    """Return one row per batch and report saved in ``folder``."""
    return union_tables(*(report.describe(folder) for report in REPORTS))
