"""Aggregate statement amounts by fee category and by brand."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook.functions.money import total
from settlebook.operators.skus import PRODUCT_DEFAULTS, fill_product_defaults
from settlebook.operators.statement import filter_valid_amounts
from settlebook.terms import BATCH, COMMISSION, FULFILLMENT, INVENTORY_CLAIMS, ITEM_FEES

FEE_KEY = ("amount_type", "transaction_type", "amount_description")
ITEM_FEE_SUM_COLUMNS = ("commission", "fulfillment", "grand_total")


def _with_batch_totals(
    df: DataFrame, keys: Sequence[str], sum_cols: Sequence[str]
) -> DataFrame:
    """Sum by batch and ``keys``, and add a total row per batch, flagged with is_total."""
    detail_keys = [*BATCH, *keys]
    return df.groupingSets([detail_keys, list(BATCH)], *detail_keys).agg(
        (F.grouping(keys[0]) == 1).alias("is_total"), *map(total, sum_cols)
    )


def summed_lines(lines: DataFrame) -> DataFrame:
    """Pre-aggregate lines in one pass for both ``fee_summary`` and ``sum_item_fees_by_sku``.

    Only item fees keep their SKU. ``line_count`` is the number of valid amounts in each group.
    """
    description = F.col("amount_description")
    sku = F.when(description.isin(*ITEM_FEES), F.col("sku")).alias("sku")
    # A SKU nearly always has both item fees, so pack them into one row to reduce shuffle size.
    kind = (
        F.when(description == FULFILLMENT, COMMISSION)
        .otherwise(description)
        .alias("kind")
    )
    is_fulfillment = f"amount_description <=> '{FULFILLMENT}'"
    keys = (*BATCH, "amount_type", "transaction_type")
    stack_expr = f"stack(2, kind, sku, own_lines, own, '{FULFILLMENT}', sku, paired_lines, paired)"
    return (
        lines.groupBy(*keys, kind, sku)
        .agg(
            F.expr(f"count(amount) FILTER (WHERE NOT {is_fulfillment}) AS own_lines"),
            F.expr(f"count(amount) FILTER (WHERE {is_fulfillment}) AS paired_lines"),
            total("amount", "own", where=f"NOT {is_fulfillment}"),
            total("amount", "paired", where=is_fulfillment),
        )
        .selectExpr(
            *keys, f"{stack_expr} AS (amount_description, sku, line_count, amount)"
        )
        .where(F.col("line_count") > 0)
    )


def fee_summary(lines: DataFrame) -> DataFrame:
    """Sum amounts by batch and ``FEE_KEY``, excluding lines with a null ``FEE_KEY`` column."""
    fee_totals = (
        lines.dropna(subset=list(FEE_KEY))
        .groupBy(*BATCH, *FEE_KEY)
        .agg(F.count("amount").alias("line_count"), total("amount"))
        .where(F.col("line_count") > 0)
    )
    return _with_batch_totals(fee_totals, FEE_KEY, ["amount"])


def drop_total_rows(summary: DataFrame) -> DataFrame:
    """Return only the detail rows of a summary."""
    return summary.where(~F.col("is_total"))


def sum_item_fees_by_sku(
    lines: DataFrame, passthrough_cols: Sequence[str] = (), summed: bool = False
) -> DataFrame:
    """Sum commission and fulfillment fees per batch and SKU.

    Aggregating before the catalogue join reduces even a high-volume SKU to one row per batch.
    ``passthrough_cols`` are kept in the output and must be constant within a SKU. Set ``summed``
    when the input was pre-aggregated by ``summed_lines``.
    """
    return (
        lines.where(F.col("amount_description").isin(*ITEM_FEES))
        .groupBy(*BATCH, "sku", *passthrough_cols)
        .agg(
            total("amount", "commission", where=f"amount_description = '{COMMISSION}'"),
            total(
                "amount", "fulfillment", where=f"amount_description = '{FULFILLMENT}'"
            ),
            total("amount", "grand_total"),
            (F.sum("line_count") if summed else F.count("amount")).alias("line_count"),
        )
        .where(F.col("line_count") > 0)
    )


def summarize_fees_by_brand(item_fees: DataFrame) -> DataFrame:
    """Sum product-enriched item fees by brand, with a total row per batch."""
    return _with_batch_totals(
        fill_product_defaults(item_fees), ["brand"], ITEM_FEE_SUM_COLUMNS
    )


def find_missing_skus(item_fees: DataFrame) -> DataFrame:
    """Return SKUs with no brand in the catalogue, whose item fees go to the default brand."""
    return item_fees.where(F.col("sku").isNotNull() & F.col("brand").isNull()).select(
        *BATCH,
        "sku",
        "in_catalogue",
        "line_count",
        F.col("grand_total").alias("amount"),
    )


def clawback_breakdown(enriched: DataFrame) -> DataFrame:
    """Select inventory clawbacks and reimbursements from lines with customer and product data."""
    claims = filter_valid_amounts(
        enriched.where(F.col("amount_description").isin(*INVENTORY_CLAIMS))
    )
    line_cols = ("row_seq", *BATCH, "order_id", "sku", "amount_description", "amount")
    return fill_product_defaults(
        claims.select(*line_cols, "customer_name", "customer_id", *PRODUCT_DEFAULTS)
    )


def map_fee_accounts(df: DataFrame, fee_accounts: DataFrame) -> DataFrame:
    """Add the ledger account_id for each amount_description, dropping unmapped rows."""
    return df.join(
        fee_accounts.select("amount_description", "account_id"), "amount_description"
    )


def find_unmapped_fees(summary: DataFrame, fee_accounts: DataFrame) -> DataFrame:
    """Return per-batch totals for the fee descriptions that have no ledger account."""
    return (
        drop_total_rows(summary)
        .join(fee_accounts, "amount_description", "left_anti")
        .groupBy(*BATCH, "amount_description")
        .agg(total("amount"))
    )
