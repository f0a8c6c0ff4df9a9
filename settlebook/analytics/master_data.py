"""Detect conflicts and duplicates in the ERP lookup tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.functions.names import customer_code
from settlebook.operators.customers import count_name_occurrences
from settlebook.operators.graph import connected_components
from settlebook.operators.keyed import look_up, union_tables


def _count_key_values(df: DataFrame, key: str, value: str) -> DataFrame:
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key, value)
        .agg(F.min("row_seq").alias("first_seen"), F.count("*").alias("row_count"))
    )


def _find_conflicts(
    lookup_name: str, value_counts: DataFrame, agg_fn: Callable[[str, str], Column]
) -> DataFrame:
    key, value = value_counts.columns[:2]
    return (
        value_counts.groupBy(
            F.lit(lookup_name).alias("lookup"), F.col(key).alias("lookup_key")
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count("*").alias("value_count"),
            agg_fn(value, "first_seen").alias("used_value"),
        )
        .where(F.col("value_count") > 1)
    )


def lookup_conflicts(
    products: DataFrame,
    customer_ids: DataFrame,
    erp_orders: DataFrame,
    tax_agencies: DataFrame,
) -> DataFrame:
    """Return lookup keys with conflicting values, along with the value used in the period close."""
    return union_tables(
        _find_conflicts("brand", _count_key_values(products, "sku", "brand"), F.min_by),
        _find_conflicts(
            "customer_id",
            _count_key_values(customer_ids, "customer_code", "customer_id"),
            F.min_by,
        ),
        _find_conflicts(
            "order_customer", count_name_occurrences(erp_orders, tax_agencies), F.max_by
        ),
    )


def _build_star_edges(customers: DataFrame, join_key: str) -> DataFrame:
    """Link customer codes that share a join key to the smallest one, avoiding all-pairs edges."""
    customers = customers.select(
        join_key, F.col("customer_code").alias("node")
    ).dropna()
    hubs = (
        customers.groupBy(join_key)
        .agg(F.min("node").alias("neighbour"), F.max("node").alias("largest"))
        .where(F.col("neighbour") != F.col("largest"))
    )
    return look_up(customers, hubs, [join_key], "inner").select("node", "neighbour")


def linked_accounts(customer_ids: DataFrame, erp_orders: DataFrame) -> DataFrame:
    """Group customer codes that are connected through shared internal ids or shared orders."""
    codes = customer_ids.select("customer_code").dropna().distinct()
    order_customers = erp_orders.select(
        "order_id", customer_code().alias("customer_code")
    )
    edges = _build_star_edges(customer_ids, "customer_id").union(
        _build_star_edges(
            look_up(order_customers, codes, ["customer_code"], "left_semi"), "order_id"
        )
    )
    members = connected_components(edges).withColumnRenamed("node", "customer_code")
    groups = members.groupBy("component").agg(
        F.min("customer_code").alias("group_code"), F.count("*").alias("group_size")
    )
    return codes.join(
        look_up(members, groups, ["component"]), "customer_code", "left"
    ).select(
        "customer_code",
        F.coalesce("group_code", "customer_code").alias("group_code"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
