"""Resolve the customer for each order and report unmatched orders and amounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook.functions.money import total
from settlebook.functions.names import customer_code
from settlebook.operators.keyed import first_per_key, look_up
from settlebook.terms import BATCH, PRINCIPAL

CUSTOMER_COLUMNS = ("customer_name", "customer_code", "customer_id")


def exclude_tax_agencies(erp_orders: DataFrame, tax_agencies: DataFrame) -> DataFrame:
    """Drop ERP lines booked to a tax agency. Lines with a null customer name are kept."""
    return erp_orders.join(tax_agencies, "customer_name", "left_anti")


def count_name_occurrences(erp_orders: DataFrame, tax_agencies: DataFrame) -> DataFrame:
    """Return the first row_seq and the row count per order and customer name."""
    return (
        exclude_tax_agencies(
            erp_orders.where(F.col("order_id").isNotNull()), tax_agencies
        )
        .groupBy("order_id", "customer_name")
        .agg(F.min("row_seq").alias("first_seen"), F.count("*").alias("row_count"))
    )


def resolve_order_customer_names(
    erp_orders: DataFrame, tax_agencies: DataFrame
) -> DataFrame:
    """Select the name with the latest first occurrence per order, so A, B, A resolves to B."""
    return (
        count_name_occurrences(erp_orders, tax_agencies)
        .groupBy("order_id")
        .agg(F.max_by("customer_name", "first_seen").alias("customer_name"))
    )


def build_customer_lookup(customer_ids: DataFrame) -> DataFrame:
    """Map each customer code to the internal id on its first row."""
    with_code = customer_ids.where(F.col("customer_code").isNotNull())
    return first_per_key(with_code, ["customer_code"]).select(
        "customer_code", "customer_id"
    )


def attach_customer_id(df: DataFrame, customer_ids: DataFrame) -> DataFrame:
    """Add customer_code and customer_id to rows that have a customer_name."""
    with_code = df.withColumn("customer_code", customer_code())
    return look_up(with_code, build_customer_lookup(customer_ids), ["customer_code"])


def order_customers(
    erp_orders: DataFrame, tax_agencies: DataFrame, customer_ids: DataFrame
) -> DataFrame:
    """Return one row per ERP order, with its customer's name, code and internal id."""
    customer_names = resolve_order_customer_names(erp_orders, tax_agencies)
    return attach_customer_id(customer_names, customer_ids).select(
        "order_id", *CUSTOMER_COLUMNS
    )


def attach_customer(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Join customers on order_id and add an in_erp flag for orders that exist in the ERP."""
    joined = look_up(lines, customers.withColumn("in_erp", F.lit(True)), ["order_id"])
    return joined.withColumn("in_erp", F.col("in_erp").isNotNull())


def find_tax_like_names(customer_names: DataFrame) -> DataFrame:
    """Count orders per resolved name containing 'Tax'; these are likely unlisted tax agencies."""
    return (
        customer_names.where(F.col("customer_name").contains("Tax"))
        .groupBy("customer_name")
        .agg(F.count("*").alias("order_count"))
    )


def unmatched_principals(lines_with_customer: DataFrame) -> DataFrame:
    """Return principal lines that lack the customer id needed to reconcile, with the cause."""
    cause = (
        F.when(F.col("order_id").isNull(), "no_order_id")
        .when(F.col("in_erp"), "no_customer_id")
        .otherwise("order_not_in_erp")
    )
    return (
        lines_with_customer.where(F.col("amount_description") == PRINCIPAL)
        .where(F.col("customer_id").isNull())
        .withColumn("cause", cause)
        .select(
            "row_seq",
            *BATCH,
            "order_id",
            "amount",
            "posted_date",
            "customer_name",
            "cause",
        )
    )


def summarize_unmatched_exposure(unmatched: DataFrame) -> DataFrame:
    """Return the unreconciled line count, order count and amount per batch."""
    return unmatched.groupBy(*BATCH).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("order_id").alias("order_count"),
        total("amount"),
    )


def get_unmatched_orders(unmatched: DataFrame) -> DataFrame:
    """Aggregate unmatched principal lines by order, for manual lookup in the ERP."""
    return (
        unmatched.where(F.col("order_id").isNotNull())
        .groupBy(*BATCH, "order_id", "customer_name", "cause")
        .agg(F.count("*").alias("line_count"), total("amount"))
    )
