"""Settlement statement checks: completeness, reserves, cut-off and audit sampling."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlebook.functions.dates import month_index_from_date, period_name, posted_day
from settlebook.functions.money import MONEY, cents, from_cents, total
from settlebook.operators.keyed import with_column_no_pushdown
from settlebook.operators.ordered import with_running_total
from settlebook.operators.statement import with_month
from settlebook.terms import BATCH, IS_REVENUE, RESERVE_HELD, RESERVE_RELEASED


def settlement_tie_out(lines: DataFrame) -> DataFrame:
    """Reconcile each settlement's declared payout against the sum of its lines."""
    payout_rows = F.col("payout_rows")
    status = (
        F.when(payout_rows == 0, "no_payout")
        .when(payout_rows > 1, "repeated_payout")
        .when(F.col("difference") == 0, "tied")
        .otherwise("differs")
    )
    return (
        lines.where(F.col("settlement_id").isNotNull())
        .groupBy(*BATCH, "settlement_id")
        .agg(
            F.count("total_amount").alias("payout_rows"),
            from_cents(F.sum(cents("total_amount"))).alias("payout"),
            total("amount", "line_total"),
            F.count("rejected_amount").alias("unreadable_lines"),
        )
        .withColumn("difference", (F.col("payout") - F.col("line_total")).cast(MONEY))
        .withColumn("status", status)
    )


def reserve_rollforward(lines: DataFrame) -> DataFrame:
    """Roll forward each country's reserve. Amounts held in one period are due for release in the next."""
    month = F.col("month")
    held = F.col("held")
    released = F.col("released")
    batch_totals = lines.groupBy(*BATCH).agg(
        total("-amount", "held", where=f"amount_description = '{RESERVE_HELD}'"),
        total("amount", "released", where=f"amount_description = '{RESERVE_RELEASED}'"),
    )
    period_totals = (
        with_month(batch_totals)
        .groupBy("country", month)
        .agg(total("held"), total("released"))
    )
    country_window = Window.partitionBy("country").orderBy(month)
    expected_release = F.coalesce(
        F.sum(held).over(country_window.rangeBetween(-1, -1)), F.lit(0)
    )
    return period_totals.select(
        "country",
        period_name(month).alias("period"),
        held,
        released,
        expected_release.cast(MONEY).alias("due"),
        (expected_release - released).cast(MONEY).alias("shortfall"),
        F.sum(held - released).over(country_window).cast(MONEY).alias("outstanding"),
    )


def cutoff_differences(lines: DataFrame) -> DataFrame:
    """Sum each batch's revenue and charges that were posted outside its accounting period."""
    daily_totals = lines.groupBy(*BATCH, "posted_date").agg(
        F.count("amount").alias("line_count"),
        total("amount", "revenue", where=IS_REVENUE),
        total("amount", "charges", where=f"NOT {IS_REVENUE}"),
    )
    posted_month = F.col("posted")
    return (
        with_column_no_pushdown(
            with_month(daily_totals), "posted", month_index_from_date(posted_day())
        )
        .where("month <> posted AND line_count > 0")
        .withColumns(
            {
                "posted_month": period_name(posted_month),
                "months_late": F.col("month") - posted_month,
            }
        )
        .groupBy(*BATCH, "posted_month", "months_late")
        .agg(
            F.sum("line_count").alias("line_count"), total("revenue"), total("charges")
        )
    )


def monetary_unit_sample(
    lines: DataFrame,
    start: Decimal = Decimal("2500.00"),
    interval: Decimal = Decimal("5000.00"),
) -> DataFrame:
    """Sample the lines where a batch's running total of absolute amounts reaches a sampling point.

    Sampling points begin at ``start`` and repeat every ``interval``, so larger amounts are more
    likely to be selected and the sample is deterministic.
    """
    if not 0 < start <= interval:
        raise ValueError("the first sampling point must lie within the first interval")

    def count_sampling_points(total_expr: str) -> Column:
        return F.expr(
            f"({total_expr} + {int((interval - start) * 100)}) div {int(interval * 100)}"
        )

    population = lines.select(
        "row_seq", *BATCH, "order_id", "amount", F.abs(cents("amount")).alias("size")
    )
    return (
        with_running_total(population, BATCH, "row_seq", "size", "through")
        .withColumn(
            "hits",
            count_sampling_points("through") - count_sampling_points("through - size"),
        )
        .where(F.col("hits") > 0)
        .withColumn("running_total", from_cents(F.col("through")))
        .select("row_seq", *BATCH, "order_id", "amount", "running_total", "hits")
    )
