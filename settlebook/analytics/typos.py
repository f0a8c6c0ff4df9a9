"""Fuzzy-match mistyped SKUs to the catalogue using the symmetric delete algorithm.

Two codes within edit distance two share a variant formed by deleting at most two characters from
each, so an equi-join on deletion variants finds candidates with no false negatives. The number of
variants is quadratic in code length and each variant has a bounded join fan-out, so the work
scales linearly with the number of codes, even if they all share a long prefix.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook.operators.keyed import join_exploded
from settlebook.session import get_shuffle_partitions

MAX_DISTANCE = 2


def _with_normalized_code(skus: DataFrame) -> DataFrame:
    """Add ``code``, the SKU with ASCII letters uppercased, and repartition by it."""
    code = F.translate("sku", string.ascii_lowercase, string.ascii_uppercase)
    return skus.withColumn("code", code).repartition(
        get_shuffle_partitions(skus.sparkSession), "code"
    )


def _deletion_variants(codes: DataFrame) -> DataFrame:
    """Explode each code into its deletion variants, hashed in ``form``.

    ``first`` and ``second`` are the deleted positions in ascending order; 0 means no deletion.
    """
    return (
        codes.withColumn("second", F.explode(F.expr("sequence(0, length(code))")))
        .withColumn(
            "rest", F.expr("left(code, second - 1) || substr(code, second + 1)")
        )
        .withColumn("first", F.explode(F.expr("sequence(0, greatest(second - 1, 0))")))
        .withColumn(
            "form", F.expr("xxhash64(left(rest, first - 1) || substr(rest, first + 1))")
        )
    )


def _filter_by_length(skus: DataFrame, other_skus: DataFrame) -> DataFrame:
    """Keep SKUs whose length is within ``MAX_DISTANCE`` of some SKU length in ``other_skus``."""
    length_range = F.sequence(
        F.col("size") - MAX_DISTANCE, F.col("size") + MAX_DISTANCE
    )
    lengths = (
        other_skus.select(F.length("sku").alias("size"))
        .distinct()
        .select(F.explode(length_range))
    )
    return skus.join(
        lengths.toDF("size"), F.length("sku") == F.col("size"), "left_semi"
    )


def generate_candidates(
    unknown_skus: DataFrame, catalogue_skus: DataFrame
) -> DataFrame:
    """Return candidate matches as (sku, code, suggested_sku) rows.

    The candidates include a closest match for every unknown SKU that has one within two edits.
    """
    # Codes that differ only at the deleted positions are equally close under that alignment, so
    # keep one representative. This bounds the join fan-out however dense the catalogue is.
    variant_index = (
        _deletion_variants(
            _with_normalized_code(_filter_by_length(catalogue_skus, unknown_skus))
        )
        .groupBy("form", "first", "second")
        .agg(F.min("sku").alias("suggested_sku"))
        .select("form", "suggested_sku")
    )
    variants = _deletion_variants(
        _with_normalized_code(_filter_by_length(unknown_skus, catalogue_skus))
    )
    probes = variants.select("sku", "code", "form").distinct()
    return join_exploded(probes, variant_index, ["form"]).drop("form")


def suggest_skus(observed_skus: DataFrame, products: DataFrame) -> DataFrame:
    """Suggest the closest catalogue SKU within two edits, if any, for each unknown SKU.

    Matching is case-insensitive for ASCII letters. Returns sku, suggested_sku and distance.
    """
    catalogue_skus = products.select("sku").where(F.col("sku").isNotNull()).distinct()
    distinct_skus = (
        observed_skus.select("sku").where(F.col("sku").isNotNull()).distinct()
    )
    suggested_code = F.translate(
        "suggested_sku", string.ascii_lowercase, string.ascii_uppercase
    )
    return (
        generate_candidates(
            distinct_skus.join(catalogue_skus, "sku", "left_anti"), catalogue_skus
        )
        .withColumn("distance", F.levenshtein("code", suggested_code, MAX_DISTANCE))
        .where(F.col("distance") >= 0)
        .groupBy("sku")
        .agg(F.min(F.struct("distance", "suggested_sku")).alias("best"))
        .select("sku", "best.suggested_sku", "best.distance")
    )
