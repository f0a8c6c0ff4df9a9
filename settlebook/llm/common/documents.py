"""Helpers for document DataFrames, which have at least doc_id and text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def utf8(column: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def document_key() -> Column:
    """Build the composite key used to join results back to their documents.

    Unlike doc_id alone, it is null-safe and distinguishes different texts that share an id. Unlike
    a text hash alone, it avoids skew by spreading a large group of duplicates across tasks.
    """
    # Keep the hash nullable to match the stored key's type. A cast would add a shuffle to joins.
    text_hash = F.when(F.col("text").isNotNull(), F.xxhash64("text"))
    return F.struct(F.col("doc_id"), text_hash.alias("text_hash"))


def join_on_document_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to ``results``, which must be unique on ``key``, a ``document_key``.

    Columns added by the join overwrite document columns with the same names.
    """
    results = results.alias("findings")
    key = F.col("findings.key")
    if how in ("semi", "anti"):
        return docs.join(results.select(key), document_key() == key, how)
    result_columns = [name for name in results.columns if name != "key"]
    return (
        docs.drop(*result_columns).join(results, document_key() == key, how).drop(key)
    )
