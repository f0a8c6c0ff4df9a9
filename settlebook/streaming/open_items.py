"""Streaming reconciliation that tracks the orders that do not match the books.

Statement lines and bookings arrive independently and arbitrarily far apart, so a stream-stream join
would need unbounded state. Instead, each micro-batch is aggregated into per-order deltas, which are
appended to a change log. The affected orders are looked up in that log and reconciled twice, before
and after applying the micro-batch. The difference is appended to the open items, which are also a
change log. Write volume therefore depends on the orders in the micro-batch, not on the state size.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from settlebook.functions.money import MONEY, total
from settlebook.operators import reconcile
from settlebook.operators.amounts import parse_payment_amounts
from settlebook.operators.keyed import union_tables
from settlebook.operators.statement import parse_statement_lines
from settlebook.rules import DEFAULT_RULES, Rules
from settlebook.sources.folders import Folder
from settlebook.streaming.change_log import BUCKET_BYTES, ChangeLog
from settlebook.streaming.common import (
    AVAILABLE_NOW,
    Trigger,
    needs_commit,
    start_foreach_batch,
)
from settlebook.terms import BATCH_ORDER, EXACT

_STATEMENT_AMOUNT_COLUMNS = ("principal", "facilitator_tax", "grand_total")
_PAID = reconcile.BOOKED_COLUMNS[:2]
_TAXES = reconcile.BOOKED_COLUMNS[2:]
_RESULT_COLUMNS = ("grand_total", *reconcile.OUTCOME_COLUMNS)


class OpenItems:
    """The open items that ``start_reconciliation`` maintains in a folder."""

    def __init__(self, folder: Folder):
        self.log = ChangeLog(folder / "open_items", "order_id", ["copies"])

    def read(self, version: int | None = None) -> DataFrame:
        """Return one row per batch and order with no exact match, optionally as of ``version``."""
        return self.log.read(version).drop("copies")

    def changes(self, version: int) -> DataFrame:
        """Return items 'opened', 'changed' or 'settled' in a version, with old_delta and delta."""
        old, new = (
            F.max(F.when(F.col("copies") == n, F.col("delta"))) for n in (-1, 1)
        )
        change_type = (
            F.when(old.isNull(), "opened")
            .when(new.isNull(), "settled")
            .otherwise("changed")
        )
        agg_exprs = (
            change_type.alias("change"),
            old.alias("old_delta"),
            new.alias("delta"),
        )
        return self.log.appended(version).groupBy(*BATCH_ORDER).agg(*agg_exprs)


def open_items_table(folder: Folder) -> OpenItems:
    """Return the open items table maintained by ``start_reconciliation``."""
    return OpenItems(folder)


def _compute_movements(events_df: DataFrame, rules: Rules) -> DataFrame:
    """Compute per-order deltas: statement components per batch, and bookings, which have no batch.

    The ``movements`` count keeps an order in the log when its amounts net to zero.
    """
    is_booking = F.col("batch_label").isNull()
    return union_tables(
        reconcile.sum_components(events_df.where(~is_booking), rules),
        reconcile.sum_bookings(events_df.where(is_booking)),
    ).selectExpr(*BATCH_ORDER, *_STATEMENT_AMOUNT_COLUMNS, *_PAID, "1L AS movements")


def _compute_item_changes(
    previous_df: DataFrame, movements_df: DataFrame, rules: Rules
) -> DataFrame:
    """Return the orders' open items before (``copies`` = -1) and after (1) the new movements."""
    before_after_df = previous_df.withColumn("copies", F.explode(F.lit([-1, 1])))
    sums_df = (
        union_tables(before_after_df, movements_df.withColumn("copies", F.lit(1)))
        .groupBy(*BATCH_ORDER, "copies")
        .agg(
            F.sum("is_known").alias("is_known"),
            *map(total, (*_STATEMENT_AMOUNT_COLUMNS, *reconcile.BOOKED_COLUMNS)),
        )
    )
    order_window = Window.partitionBy("order_id", "copies")
    booked_totals = {
        name: F.sum(name).over(order_window).cast(MONEY)
        for name in reconcile.BOOKED_COLUMNS
    }
    orders_df = sums_df.withColumns(
        booked_totals | {"is_known": F.sum("is_known").over(order_window)}
    )
    outcomes_df = reconcile.compute_order_outcomes(
        orders_df.where("is_known > 0 AND batch_label IS NOT NULL"), rules
    )
    return outcomes_df.where(F.col("tier") != EXACT).select(
        *BATCH_ORDER, *_RESULT_COLUMNS, "copies"
    )


def start_reconciliation(
    statement_df: DataFrame,
    erp_payments_df: DataFrame,
    order_customers_df: DataFrame,
    booked_tax_df: DataFrame,
    folder: Folder,
    trigger: Trigger = AVAILABLE_NOW,
    rules: Rules = DEFAULT_RULES,
    bucket_bytes: int = BUCKET_BYTES,
) -> list[StreamingQuery]:
    """Keep ``open_items_table`` up to date from streams of raw statement lines and bookings.

    The first start in a folder snapshots ``order_customers_df`` and ``booked_tax_df`` (the result
    of ``sum_booked_tax``); they are not refreshed afterwards.
    """
    events_df = union_tables(
        parse_statement_lines(statement_df).select(
            *BATCH_ORDER, "amount_description", "amount"
        ),
        parse_payment_amounts(erp_payments_df).select("memo", "doc_type", "amount"),
    )
    make_order_log = partial(ChangeLog, key="order_id", bucket_bytes=bucket_bytes)
    erp_log = make_order_log(folder / "state/erp_orders", sums=["is_known", *_TAXES])
    sums_log = make_order_log(
        folder / "state/order_sums",
        sums=["movements", *_STATEMENT_AMOUNT_COLUMNS, *_PAID],
    )
    items_log = OpenItems(folder).log
    if not erp_log.commits.latest().version:
        known_orders_df = order_customers_df.dropna(subset="customer_id").selectExpr(
            "order_id", "1 AS is_known"
        )
        erp_log.append(known_orders_df.join(booked_tax_df, "order_id", "left"))
    erp_log.compact()

    def reconcile_micro_batch(micro_batch_df: DataFrame, micro_batch_id: int) -> None:
        # Commit the sums last, so a replayed micro-batch sees the same prior state.
        if needs_commit(sums_log.commits, micro_batch_id):
            staged = sums_log.stage(_compute_movements(micro_batch_df, rules))
            if needs_commit(items_log.commits, micro_batch_id):
                logs = (
                    [erp_log, sums_log]
                    if sums_log.commits.latest().version
                    else [erp_log]
                )
                previous_df = union_tables(*(log.look_up(staged.rows) for log in logs))
                changes_df = items_log.summed(
                    _compute_item_changes(previous_df, staged.rows, rules)
                )
                items_log.append(changes_df, delivery=micro_batch_id)
            staged.commit(delivery=micro_batch_id)
        sums_log.compact()
        items_log.compact()

    return [
        start_foreach_batch(
            events_df, folder, "open_items", trigger, reconcile_micro_batch
        )
    ]
