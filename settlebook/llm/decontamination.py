"""Benchmark decontamination: detect and drop documents that overlap with test items."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlebook.llm.common.documents import join_on_document_key
from settlebook.llm.phrase_index import PhraseIndex
from settlebook.sources.scratch import materialize


def contamination(
    index: PhraseIndex,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 0,
    percent: int = 5,
) -> DataFrame:
    """Return key, doc_id, n_words, n_hit, item_ids and contaminated for each indexed document.

    A word counts as a hit if it is in a passage matched by ``PhraseIndex.search``. A document is
    contaminated if it has hits and they cover at least ``percent`` percent of its words.
    ``item_ids`` lists the distinct ids of the matched items; items with a null id contribute hits
    but are not listed. An empty benchmark flags no documents.
    """
    passages = index.search(benchmark, window, slop)
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_words = F.col("end") - F.greatest(
        "start", F.max("end").over(preceding_window)
    )
    hits = (
        passages.withColumn("new_words", F.greatest(n_new_words, F.lit(0)))
        .groupBy("key")
        .agg(
            F.sum("new_words").alias("n_hit"),
            F.collect_set("item_id").alias("item_ids"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    n_words = F.col("n_words").cast("long")
    return index.documents.join(hits, "key", "left").select(
        "key",
        "key.doc_id",
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.coalesce(F.sort_array("item_ids"), F.array()).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= percent * n_words)).alias("contaminated"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents flagged by ``contamination``, preserving all columns.

    Rows with null or empty text are kept, and uncontaminated rows are not deduplicated.
    """
    report = contamination(PhraseIndex.build(docs), benchmark, **options)
    contaminated_keys = materialize(
        report.where("contaminated").select("key"), "contaminated"
    )
    return join_on_document_key(docs, contaminated_keys, "anti")
