"""Audit ERP bookings for miscounts, duplicates, malformed order references and delays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlebook.functions.dates import posted_day
from settlebook.functions.names import is_unreferenced
from settlebook.operators.keyed import look_up
from settlebook.operators.ordered import with_previous_position
from settlebook.rules import DEFAULT_RULES, Rules
from settlebook.sources.scratch import materialize
from settlebook.terms import CUSTOMER_REFUND, ORDER, PAYMENT, PRINCIPAL, REFUND


def cash_bookings(bookings: DataFrame) -> DataFrame:
    """Return the payments and refunds that have a non-null amount."""
    return bookings.where(
        F.col("doc_type").isin(PAYMENT, CUSTOMER_REFUND) & F.col("amount").isNotNull()
    )


def miscounted_bookings(
    bookings: DataFrame,
    orders: DataFrame,
    lines: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return bookings not counted exactly once when reconciling ``orders``, with the cause."""
    principal = F.col("principal")
    times_counted = F.col("times_counted")
    reconciled = orders.groupBy("order_id").agg(
        F.count_if(principal >= 0).alias("payment_uses"),
        F.count_if(principal <= 0).alias("refund_uses"),
    )
    statement_orders = (
        lines.select("order_id")
        .distinct()
        .join(reconciled, "order_id", "left")
        .withColumnRenamed("order_id", "memo")
        .withColumn("on_statement", F.lit(True))
    )
    is_payment = F.col("doc_type") == PAYMENT
    use_count = F.when(is_payment, F.col("payment_uses")).otherwise(
        F.col("refund_uses")
    )
    cause = (
        F.when(times_counted > 1, "counted_repeatedly")
        .when(use_count.isNotNull(), "wrong_sign")
        .when(is_unreferenced(rules), "unreferenced")
        .when(F.col("on_statement"), "order_not_reconciled")
        .otherwise("not_on_statement")
    )
    return (
        look_up(cash_bookings(bookings), statement_orders, ["memo"])
        .withColumn("times_counted", F.coalesce(use_count, F.lit(0)))
        .where(times_counted != 1)
        .select(
            "row_seq", "memo", "doc_type", "amount", times_counted, cause.alias("cause")
        )
    )


def duplicate_bookings(
    bookings: DataFrame, max_days_apart: int = 3, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return bookings that repeat an earlier memo, type and amount within ``max_days_apart`` days.

    Bookings with the same key are first aggregated to one row per day, and each day is linked to
    the previous one. Only days with multiple such bookings are then compared row by row.
    """
    duplicate_keys = ["memo", "doc_type", "amount"]
    day_keys = [*duplicate_keys, "booked_date"]
    candidates = (
        cash_bookings(bookings)
        .where(
            ~is_unreferenced(rules)
            & (F.col("amount") != 0)
            & F.col("booked_date").isNotNull()
        )
        .select("row_seq", *day_keys)
    )
    date_window = Window.partitionBy(*duplicate_keys).orderBy("booked_date")
    within_max_days = F.col("days_apart") <= max_days_apart
    has_multiple = F.col("last") > F.col("row_seq")
    duplicate_days = materialize(
        candidates.groupBy(*day_keys)
        .agg(F.min("row_seq").alias("row_seq"), F.max("row_seq").alias("last"))
        .withColumns(
            {
                "previous_row_seq": F.lag("last").over(date_window),
                "days_apart": F.datediff(
                    "booked_date", F.lag("booked_date").over(date_window)
                ),
            }
        )
        .where(within_max_days | has_multiple)
    )
    multi_booking_days = duplicate_days.where(has_multiple).select(*day_keys)
    same_day_bookings = with_previous_position(
        materialize(look_up(candidates, multi_booking_days, day_keys, "left_semi")),
        day_keys,
        "row_seq",
        "previous_row_seq",
    ).withColumn("days_apart", F.lit(0))
    columns = ("row_seq", *duplicate_keys, "previous_row_seq", "days_apart")
    return (
        same_day_bookings.where(F.col("previous_row_seq").isNotNull())
        .select(*columns)
        .union(duplicate_days.where(within_max_days).select(*columns))
    )


def recover_references(bookings: DataFrame, lines: DataFrame) -> DataFrame:
    """Return bookings whose memo is not itself a statement order id but contains exactly one.

    Padding or extra text around the id stops the reconciliation from matching a booking. The memo
    is tokenized into runs of letters, digits and inner hyphens, which are looked up as order ids.
    """
    order_ids = lines.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    tokens = F.regexp_extract_all(
        "memo", F.lit(r"[\p{L}\p{N}]++(?:-[\p{L}\p{N}]++)*+"), 0
    )
    booking_cols = ("row_seq", "memo", "doc_type", "amount")
    candidates = (
        cash_bookings(bookings.where(tokens != F.array("memo")))
        .select(*booking_cols)
        .withColumn("order_id", F.explode(F.array_union(tokens, F.array("memo"))))
    )
    return (
        look_up(candidates, order_ids, ["order_id"], "left_semi")
        .groupBy(*booking_cols)
        .agg(F.min("order_id").alias("order_id"), F.count("*").alias("orders"))
        .where((F.col("orders") == 1) & (F.col("order_id") != F.col("memo")))
        .drop("orders")
    )


def booking_delays(
    lines: DataFrame,
    bookings: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Summarize the days from first posting to first booking of sales and refunds, per country.

    ``p90_days`` is the fewest days within which 90 percent of the booked orders were booked, or
    null if none were. Undated lines and bookings are excluded. The percentiles are exact: they are
    computed from a histogram with one row per distinct delay, regardless of the order count.
    """
    group_keys = ["country", "transaction_type"]
    transaction_type = F.col("transaction_type")
    posted = (
        lines.where(
            (F.col("amount_description") == PRINCIPAL)
            & transaction_type.isin(ORDER, REFUND)
        )
        .groupBy(*group_keys, "order_id")
        .agg(F.min(posted_day()).alias("posted"))
        .dropna(subset=["order_id", "posted"])
    )
    settled_type = F.when(F.col("doc_type") == PAYMENT, ORDER).otherwise(REFUND)
    booked = (
        cash_bookings(bookings)
        .where(~is_unreferenced(rules))
        .groupBy(
            F.col("memo").alias("order_id"), settled_type.alias("transaction_type")
        )
        .agg(F.min("booked_date").alias("booked"))
    )
    counts = {
        "posted_orders": F.count("*"),
        "booked_orders": F.count("booked"),
        "booked_in_later_month": F.count_if(F.col("booked") > F.last_day("posted")),
    }

    def percentile(percent: int) -> Column:
        is_reached = 100 * F.col("up_to") >= percent * F.col("in_all")
        return F.min(F.when(is_reached, F.col("days"))).alias(f"p{percent}_days")

    group_window = Window.partitionBy(*group_keys)
    return (
        posted.join(booked, ["order_id", "transaction_type"], "left")
        .groupBy(*group_keys, F.datediff("booked", "posted").alias("days"))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumn("up_to", F.sum("booked_orders").over(group_window.orderBy("days")))
        .withColumn("in_all", F.sum("booked_orders").over(group_window))
        .groupBy(*group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in counts), *map(percentile, percentiles)
        )
    )
