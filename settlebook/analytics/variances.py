"""Cross-period variance analysis: timing differences, aging, size and customer breakdowns."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlebook.functions.dates import period_name, posted_day
from settlebook.functions.money import MONEY, total
from settlebook.operators.reconcile import (
    BOOKED_COLUMNS,
    OUTCOME_COLUMNS,
    compute_order_outcomes,
)
from settlebook.operators.statement import with_month
from settlebook.rules import DEFAULT_RULES, Rules
from settlebook.terms import BATCH, EXACT, RED, WHITE

# Inclusive upper bounds of the aging buckets, in days. An open-ended bucket follows the last.
AGE_LIMITS = (30, 60, 90, 180)
THRESHOLDS = tuple(
    map(Decimal, ("0.05", "1.00", "5.00", "10.00", "20.00", "50.00", "100.00"))
)
PERCENTILES = (25, 50, 75, 90, 95, 99)


def lifetime_reconciliation(
    reconciliation: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile each order per country across all periods combined.

    An order that is red in some period but not over its lifetime is only a timing difference.
    """
    order_totals = reconciliation.groupBy("country", "order_id").agg(
        *(total(name) for name in ("principal", "facilitator_tax", "grand_total")),
        *(F.max(name).alias(name) for name in BOOKED_COLUMNS),
        F.count("*").alias("batch_count"),
        F.count_if(F.col("tier") == RED).alias("red_batches"),
        total("delta", "written_off"),
    )
    timing_only = (F.col("red_batches") > 0) & (F.col("tier") != RED)
    history_columns = ("batch_count", "red_batches", "written_off")
    return compute_order_outcomes(order_totals, rules).select(
        "country",
        "order_id",
        "grand_total",
        *OUTCOME_COLUMNS,
        *history_columns,
        timing_only.alias("timing_only"),
    )


def variance_aging(lifetime_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Bucket lifetime red orders by days from their last posting to the statement's last one."""
    statement_end = (
        lines.select("posted_date").distinct().agg(F.max(posted_day())).scalar()
    )
    last_seen = lines.groupBy("country", "order_id").agg(
        F.max(posted_day()).alias("last_day")
    )
    age = F.col("age")
    bucket = F.when(age.isNull(), "undated")
    min_age = 0
    for max_age in AGE_LIMITS:
        bucket = bucket.when(age <= max_age, f"{min_age}-{max_age}")
        min_age = max_age + 1
    return (
        lifetime_df.where(F.col("tier") == RED)
        .join(last_seen, ["country", "order_id"])
        .withColumn("age", F.datediff(statement_end, "last_day"))
        .groupBy("country", bucket.otherwise(f"{min_age}+").alias("bucket"))
        .agg(
            F.count("*").alias("order_count"),
            total("delta", "underbooked", where="delta > 0"),
            total("delta", "overbooked", where="delta < 0"),
        )
    )


def tolerance_sensitivity(
    reconciliation: DataFrame, thresholds: Sequence[Decimal] = THRESHOLDS
) -> DataFrame:
    """Compute white and red order counts and levies per country for each candidate tolerance."""
    threshold_array = F.lit(sorted(thresholds)).cast(f"array<{MONEY}>")
    # Orders between the same two thresholds always share a tier, so pre-aggregate before exploding.
    band = sum(
        (F.abs("delta") > threshold).cast("int") for threshold in (0, *thresholds)
    )
    band_totals = reconciliation.groupBy("country", band.alias("band")).agg(
        F.max(F.abs("delta")).alias("size"),
        F.count("*").alias("orders"),
        total("delta"),
    )
    is_white = "size > 0 AND size <= threshold"
    is_red = "size > threshold"
    return (
        band_totals.withColumn("threshold", F.explode(threshold_array))
        .groupBy("country", "threshold")
        .agg(
            F.expr(f"sum(if({is_white}, orders, 0))").alias("white_orders"),
            F.expr(f"sum(if({is_red}, orders, 0))").alias("red_orders"),
            total("delta", "white_levy", where=is_white),
            total("delta", "red_levy", where=is_red),
        )
    )


def scorecard(reconciliation: DataFrame) -> DataFrame:
    """Report match rates and write-offs per country and period, with the previous period's rate."""
    tier, month = F.col("tier"), F.col("month")
    count_exprs = {
        "order_count": F.count("*"),
        "exact_orders": F.count_if(tier == EXACT),
        "white_orders": F.count_if(tier == WHITE),
        "red_orders": F.count_if(tier == RED),
    }
    batch_totals = reconciliation.groupBy(*BATCH).agg(
        *(expr.alias(name) for name, expr in count_exprs.items()), total("delta")
    )
    period_totals = (
        with_month(batch_totals)
        .groupBy("country", month)
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            total("delta", "written_off"),
        )
        .withColumn("exact_rate", F.col("exact_orders") / F.col("order_count"))
    )
    country_window = Window.partitionBy("country").orderBy(month)
    return period_totals.select(
        "country",
        period_name(month).alias("period"),
        "order_count",
        "white_orders",
        "red_orders",
        "exact_rate",
        F.max("exact_rate")
        .over(country_window.rangeBetween(-1, -1))
        .alias("previous_exact_rate"),
        "written_off",
        F.sum("written_off")
        .over(country_window)
        .cast(MONEY)
        .alias("written_off_to_date"),
    )


def top_customers(exceptions: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each country's top customers by gross red variance, with their most common reason."""
    by_reason = exceptions.groupBy("country", "customer_id", "reason").agg(
        F.count("*").alias("orders"), total("abs(delta)", "gross_delta")
    )
    by_customer = by_reason.groupBy("country", "customer_id").agg(
        F.sum("orders").alias("red_orders"),
        total("gross_delta"),
        F.min_by("reason", F.struct(-F.col("orders"), "reason")).alias("main_reason"),
    )
    # Spark pushes the rank limit below the shuffle, so each task sends only its top rows per country.
    rank_window = Window.partitionBy("country").orderBy(
        F.desc("gross_delta"), "customer_id"
    )
    return (
        by_customer.withColumn("rank_no", F.row_number().over(rank_window))
        .where(F.col("rank_no") <= top_n)
        .select(
            "country",
            "rank_no",
            "customer_id",
            "red_orders",
            "gross_delta",
            "main_reason",
        )
    )


def delta_quantiles(
    reconciliation: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate percentiles of absolute variances per country, with rank error 1 / ``accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        reconciliation.where(F.col("delta") != 0)
        .groupBy("country")
        .agg(
            F.count("*").alias("variance_count"),
            F.percentile_approx(F.abs("delta"), fractions, accuracy).alias("abs_delta"),
            F.lit(list(percentiles)).alias("percentile"),
        )
        .select(
            "country",
            "variance_count",
            F.inline(F.arrays_zip("percentile", "abs_delta")),
        )
        .select("country", "percentile", "variance_count", "abs_delta")
    )
