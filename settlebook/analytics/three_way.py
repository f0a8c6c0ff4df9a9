"""Three-way match of each order across the statement, ERP documents and ERP bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.functions.money import MONEY, total
from settlebook.operators.keyed import union_tables
from settlebook.rules import DEFAULT_RULES, Rules
from settlebook.terms import (
    CASH_SALE,
    COMPONENTS,
    CREDIT_MEMO,
    CUSTOMER_REFUND,
    FACILITATOR_TAX,
    ORDER,
    PAYMENT,
    RED,
    REFUND,
    SALES_ORDER,
    WHITE,
)

_SIDES = ("sale", "refund")
_SOURCES = ("statement", "document", "booked")


def _entries(
    df: DataFrame, source: str, is_sale: Column, is_refund: Column
) -> DataFrame:
    """Tag each amount with the ``<side>_<source>`` total it contributes to, or null if none."""
    adds_to = F.when(is_sale, f"sale_{source}").when(is_refund, f"refund_{source}")
    return df.select("order_id", adds_to.alias("adds_to"), "amount")


def _order_sums(
    lines: DataFrame, erp_lines: DataFrame, bookings: DataFrame
) -> DataFrame:
    """Aggregate to one row per statement order, with a total for each side and source."""
    type_col = F.col("transaction_type")
    description = F.col("amount_description")
    in_scope = description.isin(*COMPONENTS.values()) & (description != FACILITATOR_TAX)
    statement_df = _entries(
        lines,
        "statement",
        in_scope & (type_col == ORDER),
        in_scope & (type_col == REFUND),
    )
    type_col = F.col("doc_type")
    order_bookings = bookings.withColumnRenamed("memo", "order_id")
    erp_df = union_tables(
        _entries(
            erp_lines,
            "document",
            type_col.isin(SALES_ORDER, CASH_SALE),
            type_col == CREDIT_MEMO,
        ),
        _entries(
            order_bookings, "booked", type_col == PAYMENT, type_col == CUSTOMER_REFUND
        ),
    )
    total_columns = [f"{side}_{source}" for side in _SIDES for source in _SOURCES]
    agg_exprs = [
        total("amount", name, where=f"adds_to = '{name}'") for name in total_columns
    ]
    return (
        union_tables(
            statement_df.withColumn("stated", F.lit(True)),
            erp_df.dropna(subset=["adds_to"]),
        )
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.bool_or("stated").alias("stated"), *agg_exprs)
        .where("stated")
    )


def find_mismatches(
    lines: DataFrame,
    erp_lines: DataFrame,
    bookings: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the sale and refund totals of statement orders that differ across the three sources.

    ``outlier`` is the source that differs from the other two, or 'all'. The tables are unioned and
    aggregated in a single shuffle, with partial aggregation emitting one row per order per task.
    """

    def build_side_struct(side: str) -> Column:
        fields = (
            F.col(f"{side}_{source}").alias(f"{source}_amount") for source in _SOURCES
        )
        return F.struct(F.lit(side).alias("side"), *fields)

    statement, documents, booked = amounts = [
        F.col(f"{source}_amount") for source in _SOURCES
    ]
    outlier = (
        F.when(documents == booked, "statement")
        .when(statement == booked, "documents")
        .when(statement == documents, "bookings")
        .otherwise("all")
    )
    spread = (F.greatest(*amounts) - F.least(*amounts)).cast(MONEY)
    return (
        _order_sums(lines, erp_lines, bookings)
        .select("order_id", F.inline(F.array(*map(build_side_struct, _SIDES))))
        .withColumns({"outlier": outlier, "spread": spread})
        .where(F.col("spread") > 0)
        .withColumn(
            "tier", F.when(F.col("spread") <= rules.tolerance, WHITE).otherwise(RED)
        )
    )
