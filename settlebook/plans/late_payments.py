"""Apply late-arriving bookings incrementally, without rerunning the full close."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from settlebook.operators import journals, reconcile
from settlebook.operators.keyed import look_up, union_tables
from settlebook.operators.reconcile import RECONCILIATION_COLUMNS
from settlebook.plans.close import Close
from settlebook.rules import DEFAULT_RULES, Rules
from settlebook.session import run_concurrently
from settlebook.sources import erp_exports
from settlebook.sources.erp_exports import PAYMENTS
from settlebook.sources.folders import Folder
from settlebook.sources.scratch import materialize
from settlebook.sources.tables import PartitionedTable
from settlebook.sources.versioned import VersionedTable
from settlebook.terms import BATCH, BATCH_ORDER

_LATE_BOOKINGS_SCHEMA = (
    "path string, record_no bigint, memo string, doc_type string, amount decimal(18,2)"
)
_APPLIED_FILES_SCHEMA = "path string"


def rematch(
    reconciliation: DataFrame,
    bookings: DataFrame,
    late_bookings: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return orders whose sale or credit ``late_bookings`` change, with old_delta and old_tier.

    Totals are recomputed from all bookings rather than incremented, which makes the operation
    idempotent.
    """
    late_memos = late_bookings.select("memo").distinct()
    affected_bookings = look_up(
        union_tables(bookings, late_bookings), late_memos, ["memo"], "left_semi"
    )
    affected_orders = reconciliation.join(
        late_memos.toDF("order_id"), "order_id", "left_semi"
    )
    old_values = {
        f"old_{name}": F.col(name) for name in ("sale", "credit", "delta", "tier")
    }
    orders = affected_orders.withColumns(old_values).join(
        reconcile.sum_bookings(affected_bookings), "order_id"
    )
    return reconcile.with_variance(reconcile.match_payments(orders), rules).where(
        (F.col("sale") != F.col("old_sale")) | (F.col("credit") != F.col("old_credit"))
    )


class StoredReconciliation:
    """A reconciliation and its payment journal, partitioned by batch and updated incrementally."""

    def __init__(self, folder: Folder, rules: Rules = DEFAULT_RULES):
        self.reconciliation = VersionedTable(folder / "reconciliation")
        self.journal = PartitionedTable(folder / "payment_journal")
        self._folder = folder
        self._rules = rules

    def start_from(self, close: Close) -> StoredReconciliation:
        """Initialize the reconciliation and payment journal from a close, unless both exist."""
        if not (self.reconciliation.exists() and self.journal.exists()):
            close.keep("reconciliation", "payouts")
            orders = close.reconciliation.select(*RECONCILIATION_COLUMNS)
            run_concurrently(
                self._folder.spark,
                [
                    lambda: self.reconciliation.write(orders),
                    lambda: self.journal.write(close.payment_journal),
                ],
            )
        return self

    def _recorded(self, log_name: str, schema: StructType | str) -> DataFrame:
        """Read and deduplicate a log. Retrying an interrupted append can leave duplicate rows."""
        paths = [(self._folder / log_name).path] if self._folder.holds(log_name) else []
        return self._folder.spark.read.schema(schema).parquet(*paths).distinct()

    def _record(self, log_name: str, df: DataFrame) -> None:
        """Append the rows that are not already in the log."""
        new_rows = df.subtract(self._recorded(log_name, df.schema))
        new_rows.write.mode("append").parquet((self._folder / log_name).path)

    def applied_files(self) -> DataFrame:
        """Return the paths of the payment exports that have been applied."""
        return self._recorded("applied_files", _APPLIED_FILES_SCHEMA)

    def apply(self, erp_files: DataFrame, bookings: DataFrame) -> DataFrame:
        """Apply new payment exports and return the orders that changed.

        ``bookings`` are the typed bookings of the original close. Files are marked as applied
        last, and all earlier steps are idempotent, so an interrupted call is safe to retry.
        Every new file is logged, and its overlong records are written to ``quarantine/payments``.
        """
        applied = materialize(self.applied_files(), "applied")
        new_files = PAYMENTS.files_in(erp_files).join(applied, "path", "left_anti")
        records = materialize(PAYMENTS.parse(new_files), "records")
        logged_bookings = self._recorded("late_bookings", _LATE_BOOKINGS_SCHEMA)
        late_bookings = erp_exports.bookings(records, self._rules).select(
            logged_bookings.columns
        )
        existing_bookings = union_tables(
            bookings, look_up(logged_bookings, applied, ["path"], "left_semi")
        )
        changes = materialize(
            rematch(
                self.reconciliation.read(),
                existing_bookings,
                late_bookings,
                self._rules,
            )
        )
        self._store(changes.select(*RECONCILIATION_COLUMNS))

        self._record("late_bookings", late_bookings)
        self._record("quarantine/payments", PAYMENTS.quarantine(records))
        self._record("applied_files", new_files.select("path"))
        return changes

    def _store(self, changes: DataFrame) -> None:
        """Rewrite the changed batch partitions, journal first so that a retry redoes both."""
        partitions = self.reconciliation.partitions_of(changes)
        if not partitions:
            return
        unchanged = self.reconciliation.read(partitions).join(
            changes, list(BATCH_ORDER), "left_anti"
        )
        staged = self.reconciliation.stage(unchanged.unionByName(changes), partitions)
        batches = changes.select(*BATCH).distinct()
        self.journal.write(
            journals.payment_journal(staged.rows, batches, self._rules), partitions
        )
        staged.commit()
