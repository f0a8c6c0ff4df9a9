"""Sales and refund metrics by country and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.functions.dates import month_index_from_date, period_name, posted_day
from settlebook.operators.keyed import union_tables
from settlebook.operators.statement import with_month
from settlebook.terms import BATCH, BATCH_ORDER, ITEM_PRICE, ORDER, PRINCIPAL, REFUND

# Sketches with 2**14 registers have a standard error of 0.8 percent.
_HLL_LG_CONFIG_K = 14


def refund_cohorts(lines: DataFrame) -> DataFrame:
    """Compute the share of orders refunded within 0, 1, 2, ... months per monthly sales cohort."""
    day = F.col("day")
    transaction_type = F.col("transaction_type")
    principal_lines = lines.where(
        (F.col("amount_type") == ITEM_PRICE)
        & (F.col("amount_description") == PRINCIPAL)
        & F.col("order_id").isNotNull()
    )
    last_day = (
        principal_lines.select("posted_date")
        .distinct()
        .agg(F.max(posted_day()))
        .scalar()
    )
    # collect_set is bounded by the number of distinct dates, however many lines an order has.
    orders = (
        principal_lines.withColumn("day", posted_day())
        .groupBy("country", "order_id")
        .agg(
            F.min(F.when(transaction_type == ORDER, day)).alias("sold"),
            F.collect_set(F.when(transaction_type == REFUND, day)).alias("refund_days"),
        )
        .where(F.col("sold").isNotNull())
    )
    first_refund_day = F.array_min(
        F.filter("refund_days", lambda refund: refund >= F.col("sold"))
    )
    delay = month_index_from_date(first_refund_day) - month_index_from_date("sold")
    horizon = month_index_from_date(last_day) - F.col("month")
    refund_count = F.when(
        F.col("delay") <= F.col("months_after"), F.col("count")
    ).otherwise(0)
    return (
        orders.groupBy(
            "country",
            month_index_from_date("sold").alias("month"),
            delay.alias("delay"),
        )
        .count()
        .withColumn("horizon", horizon)
        .withColumn("months_after", F.explode(F.sequence(F.lit(0), "horizon")))
        .groupBy(
            "country", period_name(F.col("month")).alias("sale_month"), "months_after"
        )
        .agg(
            F.sum("count").alias("order_count"),
            F.sum(refund_count).alias("refunded_orders"),
        )
        .withColumn("refund_rate", F.col("refunded_orders") / F.col("order_count"))
    )


def _hll_sketch(name: str) -> Column:
    # Hash first so that the empty string counts as a value; the sketch would otherwise skip it.
    return F.hll_sketch_agg(
        F.when(F.col(name).isNotNull(), F.xxhash64(name)), _HLL_LG_CONFIG_K
    )


def distinct_counts(lines: DataFrame, order_customers: DataFrame) -> DataFrame:
    """Estimate distinct orders, customers and SKUs by country and period, with all subtotals.

    One HyperLogLog sketch is built per batch. Subtotals merge the sketches, which avoids double
    counting and another scan of the lines.
    """
    line_metrics = lines.groupBy(*BATCH).agg(
        F.count("*").alias("line_count"), _hll_sketch("sku").alias("sku_count")
    )
    order_metrics = (
        lines.select(*BATCH_ORDER)
        .distinct()
        .join(order_customers, "order_id", "left")
        .groupBy(*BATCH)
        .agg(
            _hll_sketch("order_id").alias("order_count"),
            _hll_sketch("customer_id").alias("customer_count"),
        )
    )
    grain = F.lit(["country_period", "country", "period", "all"])[
        F.grouping_id().cast("int")
    ]
    sketch_cols = ("order_count", "customer_count", "sku_count")
    return (
        with_month(union_tables(line_metrics, order_metrics))
        .withColumn("period", period_name(F.col("month")))
        .cube("country", "period")
        .agg(
            grain.alias("grain"),
            F.sum("line_count").alias("line_count"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name, True)).alias(name)
                for name in sketch_cols
            ),
        )
        .select("grain", "country", "period", "line_count", *sketch_cols)
    )
