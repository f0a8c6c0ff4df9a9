"""Adjust posted journals after statements are reissued or ERP data changes.

Posted journals are never modified or reversed. The journals are recomputed from the current
data, and only the difference for each account and dimension is posted.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook.functions.money import MONEY, total
from settlebook.operators.controls import require_balanced
from settlebook.operators.journals import JOURNAL_KEY
from settlebook.plans.close import build_close_journals
from settlebook.plans.deliveries import (
    refresh_inputs,
    get_export_table,
    reissued_statement,
)
from settlebook.session import run_concurrently
from settlebook.sources.erp_exports import EXPORTS
from settlebook.sources.folders import Folder
from settlebook.sources.inputs import Inputs
from settlebook.sources.tables import PartitionedTable
from settlebook.sources.versioned import VersionedTable
from settlebook.terms import FEE_JOURNAL, PAYMENT_JOURNAL

POSITION_KEY = (
    *JOURNAL_KEY,
    "account_id",
    "customer_id",
    "product",
    "brand",
    "technology",
)


def compute_adjusting_entries(posted: DataFrame, restated: DataFrame) -> DataFrame:
    """Return one entry per position whose posted and restated balances differ."""
    posted_lines, restated_lines = (
        lines.select(*POSITION_KEY, "debit", "credit", F.lit(is_new).alias("is_new"))
        for lines, is_new in ((posted, False), (restated, True))
    )
    delta = F.col("restated") - F.col("posted")
    return (
        posted_lines.unionByName(restated_lines)
        .groupBy(*POSITION_KEY)
        .agg(
            total("debit - credit", "posted", where="NOT is_new"),
            total("debit - credit", "restated", where="is_new"),
        )
        .where(delta != 0)
        .withColumn("debit", F.greatest(delta, F.lit(0)).cast(MONEY))
        .withColumn("credit", F.greatest(-delta, F.lit(0)).cast(MONEY))
    )


def get_adjustment_history(folder: Folder) -> VersionedTable:
    """Return the table of entries and source export versions for each ``run_adjustments`` call."""
    return VersionedTable(folder / "restated/entries")


def get_entries_since(folder: Folder, version: int) -> DataFrame:
    """Return the incremental entries to post, assuming those of ``version`` are already posted."""
    entries = compute_adjusting_entries(
        *get_adjustment_history(folder).differing(version)
    )
    return entries.drop("posted", "restated")


def run_adjustments(
    inputs: Inputs, statement_records: DataFrame, erp_files: DataFrame, folder: Folder
) -> DataFrame:
    """Write the adjusting entries for the delivered files to ``adjustments/`` and return them.

    The first run saves the journals built from ``inputs`` to ``posted_journals/`` as an immutable
    baseline. Entries are the difference between that baseline and the current state, so each run
    supersedes earlier runs and must receive all files delivered since the posting. The current
    state is derived only from the arguments, never from data loaded by an earlier run.
    """
    restated_dir = folder / "restated"

    def get_or_create_posted_journals() -> DataFrame:
        table = PartitionedTable(folder / "posted_journals")
        if not table.exists():
            table.write(build_close_journals(inputs))
        return table.read()

    def restate_journals() -> DataFrame:
        build_statement = partial(
            reissued_statement, inputs["statement_lines"], statement_records
        )
        current = refresh_inputs(
            inputs, build_statement, erp_files, restated_dir, cumulative=False
        )
        return build_close_journals(current)

    versions = run_concurrently(
        folder.spark, [get_or_create_posted_journals, restate_journals]
    )
    staged = get_adjustment_history(folder).stage(compute_adjusting_entries(*versions))
    require_balanced(entries := staged.rows)
    staged.commit(
        **{
            export.name: get_export_table(export, restated_dir).version()
            for export in EXPORTS
        }
    )

    def write_entries(journal: str) -> None:
        journal_entries = entries.where(F.col("journal") == journal)
        PartitionedTable(folder / "adjustments" / journal).write(journal_entries)

    run_concurrently(
        folder.spark,
        (partial(write_entries, name) for name in (PAYMENT_JOURNAL, FEE_JOURNAL)),
    )
    return entries
