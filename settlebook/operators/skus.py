"""Match statement SKUs to the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook.functions.sku import hyphen_count, pick_dotted_piece, strip_suffixes
from settlebook.operators.keyed import (
    first_per_key,
    look_up_without_broadcast,
    join_exploded,
    with_column_no_pushdown,
)
from settlebook.rules import DEFAULT_RULES, Rules
from settlebook.terms import CORPORATE, MULTI_BRAND

PRODUCT_DEFAULTS = {
    "product": CORPORATE,
    "brand": MULTI_BRAND,
    "product_type": CORPORATE,
}


def deduplicate_products(products: DataFrame) -> DataFrame:
    """Keep the first row per SKU, so that duplicates cannot inflate amounts in a join."""
    return first_per_key(products.where(F.col("sku").isNotNull()), ["sku"])


def attach_product(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add product, brand, product_type and an in_catalogue flag by exact SKU match."""
    catalogue = deduplicate_products(products).select(
        "sku", *PRODUCT_DEFAULTS, F.lit(True).alias("in_catalogue")
    )
    joined = look_up_without_broadcast(df, catalogue, ["sku"])
    return joined.withColumn("in_catalogue", F.col("in_catalogue").isNotNull())


def fill_product_defaults(df: DataFrame) -> DataFrame:
    """Fill null product dimensions with the ledger defaults."""
    return df.fillna(PRODUCT_DEFAULTS)


def normalize_skus(df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each distinct SKU with its normalized form and the number of steps applied."""
    sku, segment = F.col("sku"), F.col("piece")
    base_sku = F.when(segment != "", segment).otherwise(sku)
    stripped = strip_suffixes(base_sku, rules.protected_endings)
    steps = (
        (segment != "").cast("int")
        + hyphen_count(base_sku)
        - hyphen_count(F.col("normalized"))
    )
    return (
        df.select("sku")
        .where(sku.isNotNull())
        .distinct()
        .withColumn("piece", pick_dotted_piece(sku))
        .withColumn(
            "normalized", F.when(base_sku.contains("."), sku).otherwise(stripped)
        )
        .select("sku", "normalized", steps.alias("step_count"))
    )


def _build_search_codes(products: DataFrame) -> DataFrame:
    """Build a lookup from each SKU or ASIN to its highest-priority catalogue SKU.

    The ``match`` struct sorts longer SKUs first and breaks ties by code point.
    """
    priority = F.struct((-F.length("sku")).alias("shortness"), "sku")
    return (
        products.where((F.col("sku") != "") & (F.col("asin") != ""))
        .select(
            F.explode(F.array("sku", "asin")).alias("code"), priority.alias("match")
        )
        .groupBy("code")
        .agg(F.min("match").alias("match"))
    )


def resolve_skus(
    df: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Map each distinct SKU to the longest catalogue SKU whose code or ASIN it contains.

    Returns raw_sku, sku and resolved.
    """
    return resolve_normalized(normalize_skus(df, rules), products, rules)


def resolve_normalized(
    normalized_skus: DataFrame, products: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Resolve SKUs as in ``resolve_skus``, given the output of ``normalize_skus`` (read twice).

    Substring matching is implemented as an equi-join: each normalized SKU is exploded into
    substrings, limited to the few lengths that occur among catalogue codes. The cost therefore
    scales with the sum of the SKU and catalogue row counts rather than their product.
    """
    lengths = products.select(
        F.explode(F.array(F.length("sku"), F.length("asin"))).alias("width")
    )
    sku, length = F.col("normalized"), F.col("width")
    max_start = F.length(sku) - length + 1
    searchable = (length > 0) & (max_start > 0) & ~sku.endswith(rules.final_ending)
    # Key substrings by a hash of the SKU to avoid repeating a long SKU on every exploded row.
    sku_hash = F.unhex(F.sha2(sku, 256))
    hashed_skus = with_column_no_pushdown(normalized_skus, "value_id", sku_hash)
    substrings = (
        hashed_skus.withColumn("widths", lengths.agg(F.collect_set("width")).scalar())
        .withColumn("width", F.explode_outer("widths"))
        .withColumn(
            "start",
            F.explode_outer(F.when(searchable, F.sequence(F.lit(1), max_start))),
        )
        .select("value_id", sku.substr(F.col("start"), length).alias("code"))
    )
    matches = (
        join_exploded(substrings, _build_search_codes(products), ["code"])
        .groupBy("value_id")
        .agg(F.min("match").alias("match"))
    )
    cleaned = F.coalesce("match.sku", sku)
    return look_up_without_broadcast(hashed_skus, matches, ["value_id"]).select(
        F.col("sku").alias("raw_sku"),
        cleaned.alias("sku"),
        (cleaned != sku).alias("resolved"),
    )


def clean_skus(df: DataFrame, sku_map: DataFrame) -> DataFrame:
    """Apply the mapping from ``resolve_skus``, preserving the original seller SKU as raw_sku."""
    cleaned = look_up_without_broadcast(
        df.withColumnRenamed("sku", "raw_sku"), sku_map, ["raw_sku"]
    )
    return cleaned.fillna({"resolved": False})
