"""Export a close for staff as one folder of descriptively named CSV files per batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.functions.money import MONEY, total
from settlebook.plans.close import Close
from settlebook.plans.reports import REPORTS, Report
from settlebook.session import run_concurrently
from settlebook.sources import import_files
from settlebook.sources.csv_files import CsvOutput, read_csv_files, write_csv_files
from settlebook.sources.folders import Folder
from settlebook.sources.import_files import (
    JOURNAL_HEADER,
    JOURNAL_NAMES,
    WORKLIST_HEADER,
)
from settlebook.sources.tables import PartitionedTable
from settlebook.terms import BATCH

# For each output, the header of the column that is summed to check completeness.
_CONTROL_TOTAL_HEADERS = {
    **dict.fromkeys(JOURNAL_NAMES.values(), JOURNAL_HEADER["debit"]),
    import_files.WORKLIST_NAME: WORKLIST_HEADER["delta"],
    **{report.title: report.control_column for report in REPORTS},
}
_BOOKED_TOTAL_HEADERS = (
    "sale",
    "credit",
    WORKLIST_HEADER["sale"],
    WORKLIST_HEADER["credit"],
)


def export_close(close: Close, folder: Folder) -> DataFrame:
    """Write the journals, return files and reports of a close, and return their manifest.

    Empty outputs produce no file for a batch. Each batch folder is fully overwritten, and folders
    of batches outside the close are preserved. See ``build_manifest`` for the returned columns.
    """

    def materialize_journals() -> None:
        close.keep("payment_journal", "fee_journal").keep("draft_checks").keep(
            "stamped_journals"
        )

    def materialize_returns() -> None:
        close.keep("return_lines").keep("return_candidates")
        close.keep("return_upload", "exception_report")

    close.keep_journal_sources()
    run_concurrently(
        folder.spark,
        [
            materialize_journals,
            materialize_returns,
            partial(close.keep, "unmatched_principals"),
        ],
    )
    outputs = [
        *(
            import_files.journal_file(close.stamped_journals, name)
            for name in JOURNAL_NAMES
        ),
        import_files.worklist_file(close.return_worklist),
        import_files.upload_file(close.return_upload),
        *(_build_report_output(report, close) for report in REPORTS),
    ]
    write_csv_files(
        folder, outputs, PartitionedTable(folder).partitions_of(close.payouts)
    )
    return build_manifest(folder, close.payouts)


def _build_report_output(report: Report, close: Close) -> CsvOutput:
    df = report.rows(close)
    return CsvOutput(
        report.title, df, {name: name for name in df.columns}, report.order
    )


def build_manifest(folder: Folder, batches: DataFrame) -> DataFrame:
    """Read back the files for ``batches`` and return each one's output, name, row count and totals.

    ``control_total`` excludes total rows, and ``booked_total`` is sale plus credit. Each is null
    for files that lack the corresponding columns.
    """
    headers = dict.fromkeys([*_CONTROL_TOTAL_HEADERS.values(), *_BOOKED_TOTAL_HEADERS])
    columns = {f"field{index}": header for index, header in enumerate(headers)}
    amounts = {header: F.col(column).cast(MONEY) for column, header in columns.items()}

    def when_output(name: str, value: Column | str) -> Column:
        return F.when(F.col("file_name").startswith(f"{name} "), value)

    output = F.coalesce(
        *(
            when_output(n, n)
            for n in [*_CONTROL_TOTAL_HEADERS, import_files.UPLOAD_NAME]
        )
    )
    control_amount = F.coalesce(
        *(
            when_output(n, amounts[header])
            for n, header in _CONTROL_TOTAL_HEADERS.items()
        )
    )
    sale, credit, worklist_sale, worklist_credit = (
        amounts[header] for header in _BOOKED_TOTAL_HEADERS
    )
    booked_amount = F.coalesce(sale + credit, worklist_sale + worklist_credit)
    control_total = total("control", where="is_total IS DISTINCT FROM 'true'")
    return (
        read_csv_files(folder, {**columns, "is_total": "is_total"}, batches)
        .withColumns(
            {"output": output, "control": control_amount, "booked": booked_amount}
        )
        .groupBy(*BATCH, "output", "file_name")
        .agg(
            F.count("*").alias("row_count"),
            F.when(F.col("output").isin(*_CONTROL_TOTAL_HEADERS), control_total).alias(
                "control_total"
            ),
            F.sum("booked").cast(MONEY).alias("booked_total"),
        )
    )
