"""Aggregate sales tax and VAT for tax returns, by the party responsible for remitting it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook.functions.dates import (
    month_index_from_date,
    month_index_from_label,
    period_name,
    posted_day,
)
from settlebook.functions.money import total
from settlebook.terms import (
    BATCH_ORDER,
    CHARGED_TAXES,
    FACILITATOR_TAX,
    IS_REVENUE,
    ORDER,
    REFUND,
    WITHHELD_TAX,
)


def tax_return(lines: DataFrame) -> DataFrame:
    """Aggregate net sales and tax by country, period, transaction_type and ``remitted_by``.

    A transaction is an order's sale or refund within one batch; lines without an order id are
    grouped as one additional order. Tax is due when first posted, regardless of the settlement
    date, so only undated transactions fall back to the batch period. ``remitted_by`` is
    'marketplace' if any tax was withheld, otherwise 'seller' if any was charged, otherwise
    'nobody'. ``payable`` is tax charged minus tax withheld. Refunds are negative, so a period's
    rows can be summed.
    """
    description = F.col("amount_description")
    is_withheld = (F.col("amount_type") == WITHHELD_TAX) | (
        description == FACILITATOR_TAX
    )
    amount_category = (
        F.when(is_withheld, "withheld")
        .when(F.expr(IS_REVENUE) & description.isin(*CHARGED_TAXES), "charged")
        .when(F.expr(IS_REVENUE), "net")
    )
    transactions = (
        lines.where(F.col("transaction_type").isin(ORDER, REFUND))
        .withColumn("counts_as", amount_category)
        .where(F.col("counts_as").isNotNull())
        .groupBy(*BATCH_ORDER, "transaction_type")
        .agg(
            F.min(posted_day()).alias("posted"),
            F.count("amount").alias("line_count"),
            total("amount", "net_sales", where="counts_as = 'net'"),
            total("amount", "tax_charged", where="counts_as = 'charged'"),
            total("-amount", "tax_withheld", where="counts_as = 'withheld'"),
        )
        .where(F.col("line_count") > 0)
    )
    period = period_name(
        F.coalesce(month_index_from_date("posted"), month_index_from_label())
    )
    remitter = (
        F.when(F.col("tax_withheld") != 0, "marketplace")
        .when(F.col("tax_charged") != 0, "seller")
        .otherwise("nobody")
    )
    return transactions.groupBy(
        "country",
        period.alias("period"),
        "transaction_type",
        remitter.alias("remitted_by"),
    ).agg(
        F.count("*").alias("transactions"),
        *map(total, ("net_sales", "tax_charged", "tax_withheld")),
        total("tax_charged - tax_withheld", "payable"),
    )
