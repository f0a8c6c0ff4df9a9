"""Five-stage pipeline that converts raw documents to token ids.

Each stage is a function of (spark, docs, sf_dir), where ``sf_dir`` is the input table directory.
Each stage consumes the full output of the previous one, and all but the last preserve the input
schema, including extra columns. Every stage accepts an empty table, texts are never truncated,
and nulls in columns other than text only affect the data available for model training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from settlebook.llm import bpe, decontamination, jobs, language, repeats, simhash
from settlebook.llm.common.vocabulary import tokenizer_file
from settlebook.sources.scratch import ScratchSpace, materialize

# Minimum length of a repeated passage to remove (about 50 words).
PASSAGE_BYTES = 256


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no clearly identifiable language.

    The language model is trained on the labelled documents. If there are none, every text
    containing a letter is kept. Duplicate rows are either all kept or all dropped.
    """
    return language.filter_by_language(
        docs, language.train(docs.where(~jobs.is_held_out()))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Duplicate rows form one cluster, as do all texts that are null or contain no words.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once and update ``n_chars``.

    A document is dropped if only whitespace remains, as happens with long duplicate rows.
    Documents without repeated passages, including null and empty ones, are unchanged.
    """
    return repeats.without_repeats(
        docs, min_bytes=PASSAGE_BYTES, length_column="n_chars"
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are quoted from the benchmark.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's doc_id, token_ids, token count, and digests of the ids and decoded text.

    A null text produces no tokens.
    """
    encoded = bpe.round_trip(
        docs.select("doc_id", "text"), tokenizer_file(jobs.BYTE_RANKS)
    )
    return encoded.select("doc_id", "token_ids", *jobs.encoding_metrics())


STAGES = [
    ("language_id", identify_language),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each output as Parquet in shared storage.

    A stage's output is freed once the next is written, so at most two corpus copies are stored.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (last_name, last_stage) = STAGES
    with ScratchSpace() as scratch:
        for name, stage in cleaning_stages:
            docs = scratch.advance(docs, stage(spark, docs, sf_dir), name)
        return materialize(last_stage(spark, docs, sf_dir), last_name)
