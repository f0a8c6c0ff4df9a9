"""Ledger reports for the close: postings by account and region, and unposted amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlebook.functions.dates import period_name
from settlebook.functions.money import MONEY, total
from settlebook.operators import fees, reconcile, skus
from settlebook.operators.keyed import union_tables
from settlebook.operators.statement import attach_region, with_month
from settlebook.rules import DEFAULT_RULES, Rules
from settlebook.terms import (
    BATCH,
    BATCH_ORDER,
    CREDIT_MEMO,
    INVENTORY_CLAIMS,
    ITEM_FEES,
    SALES_ORDER,
)

REGION_SEPARATOR = " : "


def trial_balance(journals: DataFrame, ledger_accounts: DataFrame) -> DataFrame:
    """Compute the debits, credits and running balance of each account, by country and period."""
    totals = [total("debit"), total("credit")]
    month = F.col("month")
    by_batch = journals.groupBy(*BATCH, "account_id").agg(*totals)
    movements = (
        with_month(by_batch).groupBy("country", month, "account_id").agg(*totals)
    )
    running_window = Window.partitionBy("country", "account_id").orderBy(month)
    return movements.join(ledger_accounts, "account_id", "left").select(
        "country",
        period_name(month).alias("period"),
        "account_id",
        "account_name",
        "debit",
        "credit",
        F.sum(F.col("debit") - F.col("credit"))
        .over(running_window)
        .cast(MONEY)
        .alias("balance"),
    )


def regional_fee_rollup(
    lines: DataFrame,
    payouts: DataFrame,
    fee_accounts: DataFrame,
    market_regions: DataFrame,
) -> DataFrame:
    """Roll up mapped fees by account and currency to each region level and an 'All' total."""
    by_batch = (
        fees.map_fee_accounts(lines, fee_accounts)
        .groupBy(*BATCH, "account_id")
        .agg(F.count("amount").alias("line_count"), total("amount"))
        .where(F.col("line_count") > 0)
        .join(payouts.select(*BATCH, "currency"), list(BATCH))
    )
    levels = F.split("region_path", REGION_SEPARATOR)
    depth = F.col("depth")
    max_depth = F.coalesce(F.array_size(levels), F.lit(0))
    region = F.array_join(F.slice(levels, 1, depth), REGION_SEPARATOR)
    return (
        attach_region(by_batch, market_regions)
        .withColumn("depth", F.explode(F.sequence(F.lit(0), max_depth)))
        .withColumn("region", F.when(depth == 0, "All").otherwise(region))
        .groupBy("depth", "region", "currency", "account_id")
        .agg(F.sum("line_count").alias("line_count"), total("amount"))
    )


def unsettled_orders(
    erp_lines: DataFrame, booking_totals: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return ERP sales orders missing from all statements, with their value and booked amounts.

    The close is driven by the statement, so it excludes these orders. ``booking_totals`` is the
    output of ``sum_bookings``; its payments stay in the transit account until the order is settled.
    """
    erp_orders = (
        erp_lines.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count_if(F.col("doc_type") == SALES_ORDER).alias("line_count"),
            total("amount", "ordered", where=f"doc_type = '{SALES_ORDER}'"),
            total("amount", "credited", where=f"doc_type = '{CREDIT_MEMO}'"),
        )
        .where(F.col("line_count") > 0)
    )
    unsettled = erp_orders.join(
        lines.select("order_id").distinct(), "order_id", "left_anti"
    )
    return unsettled.join(booking_totals, "order_id", "left").fillna(0)


def unposted_amounts(
    lines: DataFrame,
    fee_summary: DataFrame,
    order_customers: DataFrame,
    products: DataFrame,
    fee_accounts: DataFrame,
    brand_accounts: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sum the statement amounts missing from each batch's journals, with one column per cause."""
    valid_lines = lines.dropna(subset=list(fees.FEE_KEY))
    matched_orders = order_customers.where(F.col("customer_id").isNotNull())
    item_fees = skus.attach_product(fees.sum_item_fees_by_sku(valid_lines), products)
    posted_elsewhere = reconcile.is_component(rules) | F.col("amount_description").isin(
        *ITEM_FEES, *INVENTORY_CLAIMS
    )
    causes = {
        "unmatched_orders": valid_lines.where(reconcile.is_component(rules))
        .groupBy(*BATCH_ORDER)
        .agg(total("amount"))
        .join(matched_orders, "order_id", "left_anti"),
        "unlisted_brands": skus.fill_product_defaults(item_fees)
        .withColumnRenamed("grand_total", "amount")
        .join(brand_accounts, "brand", "left_anti"),
        "unmapped_fees": fees.drop_total_rows(fee_summary)
        .where(~posted_elsewhere)
        .join(fee_accounts, "amount_description", "left_anti"),
    }
    combined = union_tables(
        *(
            df.select(*BATCH, (-F.col("amount")).alias(name))
            for name, df in causes.items()
        )
    )
    return combined.groupBy(*BATCH).agg(*map(total, causes))


def sum_check_bridge(checks: DataFrame, unposted: DataFrame) -> DataFrame:
    """Split each batch's difference into the causes from ``unposted_amounts`` and a remainder."""
    cause_cols = [name for name in unposted.columns if name not in BATCH]
    remainder = F.col("difference") - sum(map(F.col, cause_cols))
    return (
        checks.select(*BATCH, "difference")
        .join(unposted, list(BATCH), "left")
        .fillna(0)
        .withColumn("remainder", remainder.cast(MONEY))
    )
