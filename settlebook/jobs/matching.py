"""Jobs that match related records without a reliable join key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlebook.analytics import allocation, bookings, lump_payments, master_data, typos
from settlebook.jobs.context import open_close
from settlebook.sources.inputs import Inputs


def allocate_unreferenced_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each booking without an order id, suggest the red order whose variance it best clears."""
    close = open_close(spark, data_dir)
    return allocation.allocate_bookings(close.exceptions, close.bookings, close.rules)


def recover_booking_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract order ids embedded in free-text memos so the memos can be corrected."""
    close = open_close(spark, data_dir)
    return bookings.recover_references(close.bookings, close.statement)


def match_lump_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match payments without an order id to unpaid orders that sum to the payment amount."""
    close = open_close(spark, data_dir)
    unpaid_df = lump_payments.unpaid_orders(close.reconciliation, close.statement)
    return lump_payments.match_lump_payments(
        unpaid_df, close.bookings, rules=close.rules
    )


def link_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer codes that likely belong to the same customer so they can be merged."""
    inputs = Inputs(spark, data_dir)
    return master_data.linked_accounts(inputs["customer_ids"], inputs["erp_orders"])


def suggest_catalogue_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalogue match for each mistyped SKU still unresolved after cleaning."""
    close = open_close(spark, data_dir).keep_sku_map()
    return typos.suggest_skus(close.sku_map, close.inputs["products"])
