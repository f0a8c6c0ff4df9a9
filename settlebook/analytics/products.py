"""Product-level analytics for revenue, costs and marketplace overcharges."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlebook.functions.dates import posted_day
from settlebook.functions.money import MONEY, cents, total
from settlebook.operators import skus
from settlebook.operators.keyed import look_up, look_up_without_broadcast
from settlebook.operators.ordered import with_running_total
from settlebook.operators.statement import filter_valid_amounts
from settlebook.sources.scratch import materialize
from settlebook.terms import (
    BATCH,
    CLAWBACK,
    COMMISSION,
    INVENTORY_CLAIMS,
    IS_REVENUE,
    ITEM_FEES,
    ITEM_PRICE,
    ORDER,
    PRINCIPAL,
    REFUND,
)

ITEM_KEYS = ("country", "order_id", "sku")


def _with_brand(df: DataFrame, products: DataFrame) -> DataFrame:
    enriched = skus.fill_product_defaults(skus.attach_product(df, products))
    return enriched.select(*df.columns, "brand")


def cleaning_impact(
    item_fees: DataFrame, sku_map: DataFrame, products: DataFrame
) -> DataFrame:
    """Compare ``sum_item_fees_by_sku`` totals per brand before and after SKU cleaning."""
    original = _with_brand(item_fees, products).withColumnRenamed("brand", "before")
    cleaned = skus.clean_skus(original, sku_map)
    comparison = _with_brand(cleaned, products).withColumnRenamed("brand", "after")
    reassigned_count = F.when(
        F.col("before") != F.col("after"), F.col("line_count")
    ).otherwise(0)
    is_after = F.col("version") == "after"
    return (
        comparison.withColumn("moved", reassigned_count)
        .unpivot(
            [*BATCH, "grand_total", "moved"], ["before", "after"], "version", "brand"
        )
        .groupBy(*BATCH, "brand")
        .agg(
            total("grand_total", "fees_before", where="version = 'before'"),
            total("grand_total", "fees_after", where="version = 'after'"),
            F.sum(F.when(is_after, F.col("moved")).otherwise(0)).alias("lines_gained"),
            F.sum(F.when(~is_after, F.col("moved")).otherwise(0)).alias("lines_lost"),
        )
    )


def net_proceeds(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Compute each SKU's proceeds net of refunds and charges, and its rank, per country."""
    proceeds = materialize(
        filter_valid_amounts(lines.where(F.col("sku").isNotNull()))
        .groupBy("country", "sku")
        .agg(
            F.count_distinct("order_id").alias("order_count"),
            total(
                "amount", "sold", where=f"{IS_REVENUE} AND transaction_type = '{ORDER}'"
            ),
            total(
                "amount",
                "refunded",
                where=f"{IS_REVENUE} AND transaction_type = '{REFUND}'",
            ),
            total("amount", "net"),
        )
    )
    net_histogram = (
        proceeds.groupBy("country", "net").count().withColumn("place", -cents("net"))
    )
    ranks = with_running_total(
        net_histogram, ["country"], "place", "count", "at_or_above"
    ).select(
        "country", "net", (F.col("at_or_above") - F.col("count") + 1).alias("net_rank")
    )
    charges = (
        (F.col("net") - F.col("sold") - F.col("refunded")).cast(MONEY).alias("charges")
    )
    return look_up_without_broadcast(
        _with_brand(proceeds, products), ranks, ["country", "net"]
    ).select(
        "country",
        "sku",
        "brand",
        "order_count",
        "sold",
        "refunded",
        charges,
        "net",
        "net_rank",
    )


def sold_items(lines: DataFrame) -> DataFrame:
    """Return the commission and total fee for each order and sold SKU with a positive principal."""
    description = F.col("amount_description")
    is_price = f"amount_type = '{ITEM_PRICE}' AND amount_description = '{PRINCIPAL}'"
    return (
        lines.where(
            (F.col("transaction_type") == ORDER)
            & description.isin(PRINCIPAL, *ITEM_FEES)
        )
        .where(F.col("order_id").isNotNull() & F.col("sku").isNotNull())
        .groupBy(*ITEM_KEYS)
        .agg(
            total("amount", "principal", where=is_price),
            total(
                "-amount", "commission", where=f"amount_description = '{COMMISSION}'"
            ),
            total("-amount", "fee", where=f"amount_description <> '{PRINCIPAL}'"),
        )
        .where(F.col("principal") > 0)
    )


def commission_overcharges(
    items: DataFrame, min_items: int = 5, margin_bp: int = 100
) -> DataFrame:
    """Return sold items whose commission rate exceeds the SKU median by more than ``margin_bp``.

    Rates are in basis points. The median is computed from a histogram of rates, which stays small
    regardless of the SKU's sales volume.
    """
    listing_keys = ["country", "sku"]
    rate = F.expr("(commission * 20000 + principal) div (principal * 2)")
    item_rates = materialize(
        items.where(F.col("commission") > 0).select(
            *ITEM_KEYS, "principal", "commission", rate.alias("rate_bp")
        )
    )
    listing_window = Window.partitionBy(*listing_keys)
    medians = (
        item_rates.groupBy(*listing_keys, "rate_bp")
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(listing_window.orderBy("rate_bp")),
                "items": F.sum("count").over(listing_window),
            }
        )
        .where((F.col("items") >= min_items) & (F.col("up_to") * 2 >= F.col("items")))
        .groupBy(*listing_keys)
        .agg(F.min("rate_bp").alias("usual_bp"))
    )
    expected_commission = F.col("principal") * F.col("usual_bp") * Decimal("0.0001")
    overcharge = (F.col("commission") - expected_commission).cast(MONEY)
    return (
        look_up(item_rates, medians, listing_keys, "inner")
        .where(F.col("rate_bp") - F.col("usual_bp") > margin_bp)
        .select(*item_rates.columns, "usual_bp", overcharge.alias("overcharge"))
    )


def refund_exceptions(lines: DataFrame) -> DataFrame:
    """Return items refunded above their sale price, or with too little commission returned.

    Commission should be returned in proportion to the refunded price. Items whose sale is not on
    the statement cannot be validated and are excluded.
    """
    is_price = f"amount_type = '{ITEM_PRICE}' AND amount_description = '{PRINCIPAL}'"
    is_commission = f"amount_description = '{COMMISSION}'"
    is_sale, is_refund = (
        f"transaction_type = '{txn_type}'" for txn_type in (ORDER, REFUND)
    )
    commission_due = (
        "round(greatest(commission, 0) * least(refunded, sold) / nullif(sold, 0), 2)"
    )
    exception_cols = {
        "excess_refund": F.expr("greatest(refunded - sold, 0)").cast(MONEY),
        "commission_owed": F.expr(
            f"greatest({commission_due} - commission_returned, 0)"
        ).cast(MONEY),
    }
    return (
        lines.where(F.col("amount_description").isin(PRINCIPAL, COMMISSION))
        .dropna(subset=list(ITEM_KEYS))
        .groupBy(*ITEM_KEYS)
        .agg(
            total("amount", "sold", where=f"{is_price} AND {is_sale}"),
            total("-amount", "refunded", where=f"{is_price} AND {is_refund}"),
            total("-amount", "commission", where=f"{is_commission} AND {is_sale}"),
            total(
                "amount",
                "commission_returned",
                where=f"{is_commission} AND {is_refund}",
            ),
        )
        .where("sold > 0 AND refunded > 0")
        .withColumns(exception_cols)
        .where("excess_refund > 0 OR commission_owed > 0.01")
    )


def pair_clawbacks(lines: DataFrame) -> DataFrame:
    """Match each clawback to the item's latest reimbursement posted on or before the same day.

    The as-of match runs on one row per item and day, and is then joined back to the clawbacks.
    """
    item_day_keys = [*ITEM_KEYS, "day"]
    is_clawback = F.col("amount_description") == CLAWBACK
    claims = filter_valid_amounts(
        lines.where(F.col("amount_description").isin(*INVENTORY_CLAIMS))
    ).withColumn("day", posted_day())
    as_of_window = Window.partitionBy(*ITEM_KEYS).orderBy("day")
    latest_reimbursements = (
        claims.dropna(subset=item_day_keys)
        .groupBy(*item_day_keys)
        .agg(
            F.max(F.when(~is_clawback, F.struct("day", "row_seq", "amount"))).alias(
                "paid"
            )
        )
        .withColumn("paid", F.max("paid").over(as_of_window))
    )
    status = (
        F.when(F.col("paid").isNull(), "unpaired")
        .when(F.abs("amount") > F.abs("paid.amount"), "excessive")
        .otherwise("covered")
    )
    return look_up(
        claims.where(is_clawback), latest_reimbursements, item_day_keys
    ).select(
        "row_seq",
        "country",
        "order_id",
        "amount",
        F.col("paid.row_seq").alias("reimbursement_row_seq"),
        F.col("paid.amount").alias("reimbursed"),
        F.datediff("day", "paid.day").alias("days_between"),
        status.alias("status"),
    )


def frequent_unknown_skus(
    lines: DataFrame, products: DataFrame, min_share: Decimal = Decimal("0.0015")
) -> DataFrame:
    """Return raw SKUs that account for at least ``min_share`` of the lines with no catalogue match.

    Counts are exact: partial aggregation emits one row per SKU per task, so a sketch would save little.
    """
    unknown_skus = materialize(
        lines.where(F.col("sku").isNotNull())
        .groupBy("sku")
        .agg(F.count("*").alias("line_count"))
        .join(products.select("sku").distinct(), "sku", "left_anti")
    )
    return unknown_skus.withColumn(
        "unknown_lines", unknown_skus.agg(F.sum("line_count")).scalar()
    ).where(F.col("line_count") >= F.col("unknown_lines") * min_share)
