"""Reconcile statement orders against ERP bookings.

The statement, bookings and tax lines are each aggregated to one row per order before they are
joined, so orders with multiple lines or bookings cannot cause join fan-out.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.functions.money import MONEY, total
from settlebook.functions.names import customer_code, is_unreferenced
from settlebook.operators.customers import CUSTOMER_COLUMNS
from settlebook.operators.keyed import look_up
from settlebook.rules import DEFAULT_RULES, Rules
from settlebook.terms import (
    BATCH_ORDER,
    COMPONENTS,
    CREDIT_MEMO,
    CUSTOMER_REFUND,
    EXACT,
    FACILITATOR_TAX,
    PAYMENT,
    RED,
    SALES_ORDER,
    WHITE,
)

ORDER_COLUMNS = (*BATCH_ORDER, *CUSTOMER_COLUMNS, *COMPONENTS, "grand_total")
OUTCOME_COLUMNS = ("sale", "credit", "tax_adjust", "delta", "tier")
RECONCILIATION_COLUMNS = (*ORDER_COLUMNS, *OUTCOME_COLUMNS, "mf_tax")

# Per-order ERP totals. The sign of the order's principal determines which ones are used.
BOOKED_COLUMNS = ("paid", "refunded", "sales_order_tax", "credit_memo_tax", "all_tax")


def is_component(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether a line counts towards its order's total.

    Facilitator tax counts only in withholding countries.
    """
    description = F.col("amount_description")
    is_withheld = F.col("country").isin(*rules.withholding_countries)
    return description.isin(*COMPONENTS.values()) & (
        (description != FACILITATOR_TAX) | is_withheld
    )


def sum_components(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, carried: Sequence[str] = ()
) -> DataFrame:
    """Sum each price component and grand_total per batch and order, defaulting to zero.

    ``carried`` lists pass-through columns, which must be constant across an order's lines.
    """
    component_sums = [
        total("amount", name, where=f"amount_description = '{description}'")
        for name, description in COMPONENTS.items()
    ]
    return (
        lines.where(is_component(rules) & F.col("order_id").isNotNull())
        .groupBy(*BATCH_ORDER, *carried)
        .agg(*component_sums, total("amount", "grand_total"))
    )


def with_known_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer columns. Orders without a customer id cannot be posted and are dropped."""
    return orders.join(customers.where(F.col("customer_id").isNotNull()), "order_id")


def sum_bookings(bookings: DataFrame) -> DataFrame:
    """Sum payments and refunds per order, using the memo as the order id."""
    return (
        bookings.where(
            F.col("doc_type").isin(PAYMENT, CUSTOMER_REFUND) & F.col("memo").isNotNull()
        )
        .groupBy(F.col("memo").alias("order_id"))
        .agg(
            total("amount", "paid", where=f"doc_type = '{PAYMENT}'"),
            total("amount", "refunded", where=f"doc_type = '{CUSTOMER_REFUND}'"),
        )
    )


def sum_booked_tax(erp_lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sum each order's booked sales tax on sales orders, on credit memos and overall."""
    return (
        erp_lines.where(
            (F.col("item") == rules.tax_item) & F.col("order_id").isNotNull()
        )
        .groupBy("order_id")
        .agg(
            total("amount", "sales_order_tax", where=f"doc_type = '{SALES_ORDER}'"),
            total("amount", "credit_memo_tax", where=f"doc_type = '{CREDIT_MEMO}'"),
            total("amount", "all_tax"),
        )
    )


def match_payments(orders: DataFrame) -> DataFrame:
    """Add sale and credit based on the sign of the principal.

    Net sales match payments, net refunds match refunds, and net-zero orders match both.
    """
    return orders.withColumns(
        {
            "sale": F.expr("if(principal >= 0, coalesce(paid, 0), 0)"),
            "credit": F.expr("if(principal <= 0, coalesce(refunded, 0), 0)"),
        }
    )


def match_sales_tax(orders: DataFrame) -> DataFrame:
    """Add tax_adjust (booked tax, if tax was withheld) and mf_tax (the remaining withheld tax)."""
    booked_tax_sql = """
        CASE WHEN facilitator_tax = 0 THEN 0
            WHEN principal > 0 THEN sales_order_tax
            WHEN principal < 0 THEN credit_memo_tax
            ELSE all_tax END"""
    adjusted = orders.withColumn("tax_adjust", F.expr(f"coalesce({booked_tax_sql}, 0)"))
    return adjusted.withColumn(
        "mf_tax", F.expr("-facilitator_tax - tax_adjust").cast(MONEY)
    )


def with_variance(orders: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add delta (statement total minus booked total) and its variance tier."""
    delta = F.expr("grand_total - sale - credit + tax_adjust")
    abs_delta = F.abs("delta")
    tier = (
        F.when(abs_delta == 0, EXACT)
        .when(abs_delta <= rules.tolerance, WHITE)
        .otherwise(RED)
    )
    return orders.withColumn("delta", delta.cast(MONEY)).withColumn("tier", tier)


def compute_order_outcomes(
    orders: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each order's outcome from its price components and ``BOOKED_COLUMNS``."""
    return with_variance(match_sales_tax(match_payments(orders)), rules)


def reconcile(
    orders: DataFrame,
    booked: DataFrame,
    booked_tax: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Reconcile order totals against the output of ``sum_bookings`` and ``sum_booked_tax``."""
    joined = orders.join(booked, "order_id", "left").join(
        booked_tax, "order_id", "left"
    )
    return compute_order_outcomes(joined, rules)


def retry_red_matches(
    reconciliation: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Rematch red orders against both payments and refunds, ignoring the principal's sign."""
    rematched = reconciliation.withColumns(
        {
            "sale": F.expr(f"if(tier = '{RED}', coalesce(paid, 0), sale)"),
            "credit": F.expr(f"if(tier = '{RED}', coalesce(refunded, 0), credit)"),
        }
    )
    return with_variance(rematched, rules)


def is_missing_refund() -> Column:
    """Return whether an order's variance is consistent with a refund booked elsewhere."""
    shortfall = -F.col("delta")
    grand_total = F.col("grand_total")
    is_paid_and_returned = (grand_total == 0) & (shortfall == F.col("sale"))
    return (shortfall > 0) & (is_paid_and_returned | (shortfall == grand_total * 2))


def match_refunds_by_customer(
    reconciliation: DataFrame,
    bookings: DataFrame,
    rules: Rules = DEFAULT_RULES,
    all_orders: DataFrame | None = None,
) -> DataFrame:
    """Match refunds without an order id to the customer's only order with a missing refund.

    Adds refund_status: 'matched', 'ambiguous' if the customer has multiple candidate orders,
    'no_refund' if the customer has no unreferenced refund, and null if no refund is missing.
    ``reconciliation`` is read twice. If it covers only some batches, ``all_orders`` must cover all
    of them, so that separate closes cannot assign the same refund to different orders.
    """
    unreferenced_refunds = (
        bookings.where((F.col("doc_type") == CUSTOMER_REFUND) & is_unreferenced(rules))
        .where(F.col("amount").isNotNull())
        .groupBy(customer_code().alias("customer_code"))
        .agg(total("amount", "loose_refunds"))
    )
    refund_status = (
        F.when(F.col("loose_refunds").isNull(), "no_refund")
        .when(F.col("count") > 1, "ambiguous")
        .otherwise("matched")
    )
    customer_refunds = (
        (reconciliation if all_orders is None else all_orders)
        .where(is_missing_refund())
        .groupBy("customer_code")
        .count()
        .join(unreferenced_refunds, "customer_code", "left")
        .select("customer_code", "loose_refunds", refund_status.alias("refund_status"))
    )
    is_matched = F.col("refund_status") == "matched"
    credited = (
        look_up(reconciliation, customer_refunds, ["customer_code"])
        .withColumn(
            "refund_status", F.when(is_missing_refund(), F.col("refund_status"))
        )
        .withColumn(
            "credit",
            F.when(is_matched, F.col("loose_refunds")).otherwise(F.col("credit")),
        )
        .drop("loose_refunds")
    )
    return with_variance(credited, rules)
