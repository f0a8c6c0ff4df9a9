"""Allocate fees without a SKU, such as storage and advertising, across brands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlebook.functions.money import MONEY, cents, from_cents, total
from settlebook.operators import skus
from settlebook.operators.keyed import union_tables
from settlebook.rules import DEFAULT_RULES, Rules
from settlebook.sources.scratch import materialize
from settlebook.terms import BATCH, CORPORATE, PRINCIPAL

_ACCOUNT_KEYS = (*BATCH, "account_id")


def split_by_weight(df: DataFrame, keys: Sequence[str], tie_break: str) -> DataFrame:
    """Add ``allocated``, each row's share of its group's ``amount``, pro rata by positive ``weight``.

    Uses the largest remainder method: shares are truncated toward zero to whole cents, and leftover
    cents go to the largest remainders, so the shares sum exactly to the amount.
    """
    group_window = Window.partitionBy(*keys)
    weight = cents("weight").cast("decimal(19)")
    abs_cents = F.abs(cents("amount"))
    sign = F.sign("amount").cast("int")
    remainder_rank = F.row_number().over(
        group_window.orderBy(F.expr("scaled % weights").desc(), tie_break)
    )
    extra_cent = (remainder_rank <= abs_cents - F.sum("whole").over(group_window)).cast(
        "int"
    )
    return (
        df.withColumns(
            {"scaled": weight * abs_cents, "weights": F.sum(weight).over(group_window)}
        )
        .withColumn("whole", F.expr("scaled div weights"))
        .withColumn("allocated", from_cents(sign * (F.col("whole") + extra_cent)))
        .drop("scaled", "weights", "whole")
    )


def brand_costs(
    lines: DataFrame,
    products: DataFrame,
    fee_accounts: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute ``direct``, ``allocated`` and ``total`` fees per batch, cost account and brand.

    Fees without a SKU are allocated by each brand's net principal in the batch, falling back to
    ``CORPORATE`` if no brand has a positive net principal. Lines are pre-aggregated by SKU before
    SKU cleaning and the product lookup, and the allocation runs on one row per brand.
    """
    cost_accounts = fee_accounts.where(
        ~F.col("account_id").isin(*rules.non_cost_accounts)
    )
    is_principal = f"amount_description = '{PRINCIPAL}'"
    by_sku = materialize(
        lines.join(cost_accounts, "amount_description", "left")
        .where(f"account_id IS NOT NULL OR {is_principal}")
        .groupBy(*_ACCOUNT_KEYS, "sku")
        .agg(total("amount"), total("amount", "weight", where=is_principal))
    )
    with_sku = by_sku.where(F.col("sku").isNotNull())
    cleaned = skus.clean_skus(with_sku, skus.resolve_skus(with_sku, products, rules))
    by_brand = materialize(
        skus.fill_product_defaults(skus.attach_product(cleaned, products))
        .groupBy(*_ACCOUNT_KEYS, "brand")
        .agg(total("amount", "direct"), total("weight"))
    )
    weights = by_brand.groupBy(*BATCH, "brand").agg(total("weight")).where("weight > 0")
    shared_fees = (
        by_sku.where(F.col("sku").isNull())
        .drop("weight")
        .join(weights, list(BATCH), "left")
    )
    allocations = split_by_weight(
        shared_fees.fillna({"brand": CORPORATE, "weight": 1}), _ACCOUNT_KEYS, "brand"
    )
    return (
        union_tables(by_brand, allocations)
        .where(F.col("account_id").isNotNull())
        .groupBy(*_ACCOUNT_KEYS, "brand")
        .agg(total("direct"), total("allocated"))
        .where("direct <> 0 OR allocated <> 0")
        .withColumn("total", (F.col("direct") + F.col("allocated")).cast(MONEY))
    )
