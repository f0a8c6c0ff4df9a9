"""Jobs that run the corpus operators on a directory of tables. Each takes (spark, data_dir).

The operators produce texts, spans and files. These jobs summarize that output as one row of counts
and digests per input row, so that two runs or two implementations can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlebook.llm import (
    bpe,
    language,
    repeats,
    simhash,
    token_counts,
    token_files,
    urls,
    warc,
)
from settlebook.llm.alignment import TokenAlignment
from settlebook.llm.collocations import collocations, top_collocations
from settlebook.llm.common.documents import utf8
from settlebook.llm.common.vocabulary import tokenizer_file
from settlebook.llm.decontamination import contamination
from settlebook.llm.phrase_index import PhraseIndex
from settlebook.llm.url_filter import UrlFilter
from settlebook.llm.vector_search import ApproximationFile, quantize
from settlebook.operators.keyed import look_up
from settlebook.sources.scratch import create_temp_folder

BYTE_RANKS = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"

# Manually curated URL rules as (host, path, verdict).
LISTED_URLS = [
    ("org", "/", urls.ALLOW),
    ("example.org", "/es/", urls.BLOCK),
    ("example.org", "/en/1", urls.BLOCK),
    ("com", "/fr/", urls.ALLOW),
    ("com", "/de/", urls.BLOCK),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table at ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout split. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document all substrings of at least 400 bytes that occur more than once.

    In the remaining ``text``, partial characters left by a removal are replaced with U+FFFD.

    A repeated passage of over 50 words may be too short to remove. ``has_repeated_passage`` flags
    documents with any such passage, removed or not, and ``n_passage_bytes`` counts their bytes.
    """
    docs = _read_texts(spark, data_dir).withColumn(
        "n_bytes", F.length(utf8()).cast("long")
    )
    passage_bytes = F.aggregate(
        "passages", F.lit(0), lambda acc, span: acc + (span.end - span.start)
    )
    return repeats.remove_repeats(docs, min_bytes=400, passage_words=51).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("repeats").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
        (F.size("passages") > 0).alias("has_repeated_passage"),
        passage_bytes.cast("long").alias("n_passage_bytes"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 13-gram overlap with the benchmark: words and items matched."""
    index = PhraseIndex.build(_read_texts(spark, data_dir))
    item_list = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return contamination(index, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_list, 256).alias("items_sha256"),
        "contaminated",
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read them back and summarize each record."""
    output_path = output_dir or create_temp_folder(spark, "archives").path
    warc.write_warc(read_table(spark, data_dir, "pages"), output_path)
    is_revisit = F.col("record_type") == "revisit"
    content_length = F.col("http_headers")["content-length"].cast("long")
    return warc.read_warc(spark, output_path).select(
        F.col("headers")[warc.PAGE_ID.lower()].cast("long").alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.when(is_revisit, F.col("declared_sha1"))
        .otherwise(F.sha1("payload"))
        .alias("payload_digest"),
        "record_type",
        F.col("headers")[warc.REFERS_TO_PAGE_ID.lower()]
        .cast("long")
        .alias("refers_to"),
    )


def section_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's first sentence and in its paragraphs."""
    return token_counts.count_by_section(
        _read_texts(spark, data_dir), tokenizer_file(BYTE_RANKS)
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product of every 50th embedding, excluding itself."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return ApproximationFile.build(vectors).top_k(vectors.where("vec_id % 50 = 0"), k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document with a model trained without the holdout split."""
    docs = read_table(spark, data_dir, "documents")
    model = language.train(docs.where(~is_held_out()))
    predictions = language.identify(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component.

    Documents are connected when their fingerprints are within Hamming distance 2.
    """
    groups = simhash.near_duplicate_groups(
        _read_texts(spark, data_dir), shingle_words=3, max_distance=2
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def encoding_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level token count and digests of its ids and decoded text."""
    encoded = bpe.round_trip(_read_texts(spark, data_dir), tokenizer_file(BYTE_RANKS))
    return encoded.select("doc_id", *encoding_metrics())


def encoding_metrics() -> list[Column]:
    """Return the n_tokens, ids_sha256 and decoded_sha256 columns for ``bpe.round_trip`` output."""
    return [
        F.expr("length(packed_ids) div 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    ]


def export_token_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus to token files, then read them back and summarize each document."""
    output_path = output_dir or create_temp_folder(spark, "tokens").path
    tokenizer = tokenizer_file(WORD_TOKENIZER)
    token_files.write_token_files(
        _read_texts(spark, data_dir), output_path, tokenizer, end_id=1
    )
    return token_files.read_token_files(spark, output_path, packed=True).selectExpr(
        "doc_id",
        "start",
        "length(token_ids) div 4 AS n_tokens",
        "crc32(token_ids) AS ids_crc32",
    )


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens and report how typical that is."""
    tokenizer_files = tokenizer_file(BYTE_TOKENIZER), tokenizer_file(PIECE_MODEL)
    aligned = TokenAlignment.build(
        _read_texts(spark, data_dir), *tokenizer_files
    ).documents()
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.withColumn("groups_sha256", digest).drop("groups")


def strongest_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2000 collocations of 2-4 words with at least 30 occurrences."""
    scored = collocations(
        read_table(spark, data_dir, "documents"), max_words=4, min_count=30
    )
    return top_collocations(scored, 2000).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL, using the curated rules and falling back to mined rules.

    Rules are mined from pages that match a curated rule or have a labelled document. Toxic or
    low-quality documents count as blocked. A page's document id is the last number in its path.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    rules = urls.create_rules_df(spark, LISTED_URLS)
    should_block = F.bool_or(
        F.col("toxic").eqNullSafe(1) | F.col("quality").eqNullSafe(0)
    )
    labels = (
        read_table(spark, data_dir, "labels")
        .dropna(how="all", subset=["toxic", "quality"])
        .groupBy("doc_id")
        .agg(F.when(should_block, urls.BLOCK).otherwise(urls.ALLOW).alias("label"))
    )
    doc_id = F.try_element_at(
        F.regexp_extract_all("path", F.lit("[0-9]+"), 0), F.lit(-1)
    )
    matches = urls.with_matching_rule(pages, rules).withColumn(
        "doc_id", doc_id.try_cast("long")
    )
    examples = look_up(matches, labels, ["doc_id"]).selectExpr(
        "url", "coalesce(verdict, label) AS verdict"
    )
    return UrlFilter.mine(examples).judge(pages, rules).drop("url")


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
