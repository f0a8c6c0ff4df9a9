"""Reconcile the balances of the two transit accounts to their open items.

Bookings post amounts to these accounts, and the payment journal clears them order by order. An
*item* is an (account, reference) pair, or a single booking that has no reference.

Month-end figures are cumulative. Instead of exploding every item across all months, they are
computed as running sums of the deltas from each month in which an item has activity. This bounds
the size of every window partition by the number of months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from settlebook.functions.dates import (
    month_index_from_date,
    month_index_from_label,
    period_name,
)
from settlebook.functions.money import MONEY, total
from settlebook.functions.names import is_unreferenced
from settlebook.operators.keyed import first_per_key, look_up, union_tables
from settlebook.rules import DEFAULT_RULES, Rules

_ITEM_KEYS = ("account_id", "reference", "booking")
_ACCOUNT_KEYS = ("country", "account_id")


def movements(
    bookings: DataFrame, payment_journal: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each ``booked`` or ``cleared`` transit amount with its item key and month index.

    The month may be null. Bookings carry their row_seq, and journal lines their batch_label.
    """
    is_transit_account = F.col("account_id").isin(
        rules.accounts.receipts, rules.accounts.refunds
    )
    booked = bookings.where(is_transit_account & F.col("amount").isNotNull()).select(
        "account_id",
        F.when(~is_unreferenced(rules), F.col("memo")).alias("reference"),
        F.when(is_unreferenced(rules), F.col("row_seq")).alias("booking"),
        month_index_from_date("booked_date").alias("month"),
        F.col("amount").alias("booked"),
        "row_seq",
    )
    cleared = payment_journal.where(is_transit_account).select(
        "account_id",
        F.col("order_id").alias("reference"),
        month_index_from_label().alias("month"),
        (F.col("credit") - F.col("debit")).cast(MONEY).alias("cleared"),
        "batch_label",
    )
    return union_tables(booked, cleared)


def item_balances(movements_df: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each item's running balance per active month, valid ``until`` its next active month.

    An item's country comes from the first statement line matching its reference, or is null.
    """
    order_lines = lines.selectExpr(
        "order_id AS reference", "country", "row_seq"
    ).dropna()
    first_seen = order_lines.groupBy("reference", "country").agg(
        F.min("row_seq").alias("row_seq")
    )
    countries = first_per_key(first_seen, ["reference"]).selectExpr(
        "named_struct('reference', reference, 'booking', bigint(NULL)) AS item",
        "country",
    )
    item_window = Window.partitionBy("item", "account_id").orderBy("month")
    return (
        movements_df.where(F.col("month").isNotNull())
        # Include the booking number in the join key to avoid skew on null references.
        .groupBy(F.struct("reference", "booking").alias("item"), "account_id", "month")
        .agg(total("booked"), total("cleared"))
        .join(countries, "item", "left")
        .withColumn(
            "balance", F.sum(F.expr("booked - cleared")).over(item_window).cast(MONEY)
        )
        .withColumn("until", F.lead("month").over(item_window))
        .select("*", "item.*")
        .drop("item")
    )


def month_end_balances(balances: DataFrame) -> DataFrame:
    """Compute totals and closing balances for each country, account and month with activity.

    ``closing`` is the sum of all item balances, ``gross_open`` the sum of their absolute values,
    and ``open_items`` the number of non-zero balances.
    """
    opening_balance = "(balance - booked + cleared)"

    def running_sum(delta_sql: str) -> Column:
        return F.sum(F.expr(delta_sql)).over(
            Window.partitionBy(*_ACCOUNT_KEYS).orderBy("month")
        )

    monthly_deltas = balances.groupBy(*_ACCOUNT_KEYS, "month").agg(
        total("booked"),
        total("cleared"),
        total(f"abs(balance) - abs({opening_balance})", "growth"),
        F.expr(f"count_if(balance <> 0) - count_if({opening_balance} <> 0) AS opened"),
    )
    running_totals = {
        "closing": running_sum("booked - cleared").cast(MONEY),
        "gross_open": running_sum("growth").cast(MONEY),
        "open_items": running_sum("opened"),
    }
    result = monthly_deltas.withColumns(running_totals).withColumn(
        "month", period_name(F.col("month"))
    )
    return result.drop("growth", "opened")


def open_items(balances: DataFrame) -> DataFrame:
    """List the open items per ``month_end_balances`` row, with balance and last active month."""
    with_account_key = balances.withColumn("account", F.struct(*_ACCOUNT_KEYS))
    account_months = with_account_key.groupBy("account").agg(
        F.collect_set("month").alias("months")
    )
    open_months = F.expr(
        "filter(months, m -> m >= month AND (`until` IS NULL OR m < `until`))"
    )
    return (
        look_up(
            with_account_key.where("balance <> 0"), account_months, ["account"], "inner"
        )
        .withColumn("month_end", F.explode(open_months))
        .select(
            "country",
            *_ITEM_KEYS,
            period_name(F.col("month")).alias("last_moved"),
            period_name(F.col("month_end")).alias("month"),
            "balance",
        )
    )
