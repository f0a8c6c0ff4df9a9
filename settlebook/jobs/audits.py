"""Audit and data quality jobs for the statement, bookings and lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlebook.analytics import (
    audit_trail,
    bookings,
    double_loads,
    ledger,
    master_data,
    products,
    settlements,
    three_way,
    transit,
)
from settlebook.jobs.context import open_close, write_by_batch
from settlebook.operators import statement
from settlebook.operators.reconcile import sum_bookings
from settlebook.session import run_concurrently
from settlebook.sources.inputs import Inputs
from settlebook.sources.scratch import materialize, resolve_output_folder
from settlebook.sources.tables import PartitionedTable, save


def settlement_tie_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each settlement's lines sum to its payout, to detect missing or extra lines."""
    return settlements.settlement_tie_out(open_close(spark, data_dir).statement)


def duplicate_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fully or partially duplicated file loads and the double-counted amounts."""
    return double_loads.duplicate_files(Inputs(spark, data_dir)["statement_lines"])


def reserve_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the reserve withheld in each period is released in the next."""
    return settlements.reserve_rollforward(open_close(spark, data_dir).statement)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a monetary unit sample for audit: one line per 5000.00 of each batch's turnover."""
    return settlements.monetary_unit_sample(open_close(spark, data_dir).statement)


def lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List SKUs, customer codes and orders with conflicting lookup values; the close uses one."""
    inputs = Inputs(spark, data_dir)
    return master_data.lookup_conflicts(
        inputs["products"],
        inputs["customer_ids"],
        inputs["erp_orders"],
        inputs["tax_agencies"],
    )


def sum_check_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each batch's difference between journals and statement before write-off."""
    close = open_close(spark, data_dir).keep_journal_sources()
    lookup_tables = (
        close.inputs[name] for name in ("products", "fee_accounts", "brand_accounts")
    )
    unposted = ledger.unposted_amounts(
        close.statement,
        close.fee_summary,
        close.order_customers,
        *lookup_tables,
        close.rules,
    )
    return ledger.sum_check_bridge(close.checks, unposted)


def miscounted_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the payments and refunds that the close does not count exactly once."""
    close = open_close(spark, data_dir)
    return bookings.miscounted_bookings(
        close.bookings, close.order_components, close.statement, close.rules
    )


def duplicate_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List likely duplicate bookings: those matching another booking within three days."""
    close = open_close(spark, data_dir)
    return bookings.duplicate_bookings(close.bookings, rules=close.rules)


def commission_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sold items charged above their SKU's usual commission rate, for recovery."""
    items = products.sold_items(open_close(spark, data_dir).statement)
    return products.commission_overcharges(items)


def pair_clawbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each clawback matches an earlier reimbursement and does not exceed it."""
    return products.pair_clawbacks(open_close(spark, data_dir).statement)


def refund_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List refunds that exceed their sale or did not reverse its commission, for recovery.

    Lines from files loaded twice are deduplicated, since the marketplace paid them only once.
    """
    lines = statement.deduplicate_lines(Inputs(spark, data_dir)["statement_lines"])
    return products.refund_exceptions(statement.parse_statement_lines(lines))


def three_way_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match sales and refunds across statement, ERP documents and bookings, and flag outliers."""
    close = open_close(spark, data_dir)
    return three_way.find_mismatches(
        close.statement, close.erp_lines, close.bookings, close.rules
    )


def period_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each batch's amounts posted outside its period, for cut-off accruals."""
    return settlements.cutoff_differences(open_close(spark, data_dir).statement)


def unsettled_erp_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List ERP sales orders that the marketplace has not settled on any statement."""
    close = open_close(spark, data_dir)
    return ledger.unsettled_orders(
        close.erp_lines, sum_bookings(close.bookings), close.statement
    )


def trace_statement_postings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the audit trail: each amount's order or journal line, or the reason it is unposted."""
    trail = audit_trail.trace_postings(
        open_close(spark, data_dir).keep_journal_sources()
    )
    return write_by_batch(trail, output_dir, "audit_trail")


def reconcile_transit_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the month-end transit account balances and write the supporting open items.

    Movements with a null month are excluded from the balances and quarantined.
    """
    close = open_close(spark, data_dir).keep("reconciliation", "payouts")
    movements = transit.movements(close.bookings, close.payment_journal, close.rules)
    balances = materialize(
        transit.item_balances(movements, close.statement), "balances"
    )
    folder = resolve_output_folder(spark, output_dir)
    open_items_table = PartitionedTable(
        folder / "transit_open_items", "month_end", lambda: F.col("month")
    )
    undated = movements.where("month IS NULL").drop("month", "booking")
    run_concurrently(
        spark,
        [
            lambda: open_items_table.write(transit.open_items(balances)),
            lambda: save(undated, folder / "quarantine/undated_transit_movements"),
        ],
    )
    return transit.month_end_balances(balances)
