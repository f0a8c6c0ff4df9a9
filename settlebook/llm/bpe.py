"""Byte-level BPE over DataFrames: encoding, decoding and incremental re-encoding.

Every function maps one input row to one output row, so duplicate rows and empty DataFrames need no
special handling. Null text is treated as empty. Output columns overwrite existing columns with the
same names, and all other columns pass through.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.llm.common.arrays import list_array, lengths_to_offsets, packed_array
from settlebook.llm.common.documents import utf8
from settlebook.llm.common.tasks import with_computed
from settlebook.llm.common.vocabulary import SPLIT_PATTERN, broadcast_file, parse_ranks
from settlebook.llm.prefix_table import load_encoder

_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def encode(docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Tokenize the full ``text`` into a ``token_ids`` column, without special-token handling."""
    ranks = broadcast_file(docs.sparkSession, ranks_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [list_array(*load_encoder(ranks.value, pattern).encode(texts))]

    return with_computed(docs, [utf8()], "token_ids array<int>", encode_batch)


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    The result is null if the list is null or contains a null or out-of-vocabulary id.
    """
    ranks = broadcast_file(df.sparkSession, ranks_path)
    return with_computed(
        df,
        [F.col("token_ids")],
        "decoded binary",
        lambda ids: [_decode_token_ids(ids, ranks.value)],
    )


def round_trip(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, replacing ``text`` with their output columns.

    ``packed_ids`` holds the same ids as little-endian uint32 values. Each text, however long, is
    encoded by a single task, with time and memory linear in its length.
    """
    ranks = broadcast_file(docs.sparkSession, ranks_path)

    def round_trip_batch(texts: pa.Array) -> list[pa.Array]:
        encoded = load_encoder(ranks.value, pattern).encode(texts)
        token_ids = list_array(*encoded)
        return [
            token_ids,
            packed_array(*encoded),
            _decode_token_ids(token_ids, ranks.value),
        ]

    added_ddl = "token_ids array<int>, packed_ids binary, decoded binary"
    return with_computed(docs, [utf8()], added_ddl, round_trip_batch, dropping=["text"])


def with_prefix_table(
    docs: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids`` and ``last_tokens``, the prefix table that ``apply_edits`` updates."""
    ranks = broadcast_file(docs.sparkSession, ranks_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        encoder = load_encoder(ranks.value, pattern)
        tables = list(map(encoder.table, _to_strings(texts)))
        return [
            pa.array(list(map(encoder.ids, tables)), _TOKEN_IDS_TYPE),
            pa.array(tables, _TOKEN_IDS_TYPE),
        ]

    added_ddl = "token_ids array<int>, last_tokens array<int>"
    return with_computed(docs, [F.col("text")], added_ddl, encode_batch)


def apply_edits(
    docs: DataFrame, new_text: Column, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Set ``text`` to ``new_text`` and incrementally update ``token_ids`` and ``last_tokens``.

    Pass ``concat(text, more)`` to append or ``overlay(text, ...)`` to replace. The result matches a
    full re-encode, but only the bytes around the edit are processed; ``reencoded_bytes`` reports
    how many. Rows with a null prefix table are encoded from scratch.
    """
    ranks = broadcast_file(docs.sparkSession, ranks_path)

    def update_batch(
        texts: pa.Array, tables: pa.Array, new_texts: pa.Array
    ) -> list[pa.Array]:
        encoder = load_encoder(ranks.value, pattern)
        old_texts = _to_strings(pc.if_else(tables.is_valid(), texts, None))
        old_tables = [table or [] for table in tables.to_pylist()]
        updates = map(encoder.update, old_texts, old_tables, _to_strings(new_texts))
        new_tables, reencoded_bytes = zip(*updates)
        token_ids = pa.array(list(map(encoder.ids, new_tables)), _TOKEN_IDS_TYPE)
        return [
            new_texts,
            token_ids,
            pa.array(new_tables, _TOKEN_IDS_TYPE),
            pa.array(reencoded_bytes, pa.int64()),
        ]

    added_ddl = "text string, token_ids array<int>, last_tokens array<int>, reencoded_bytes long"
    return with_computed(
        docs, [F.col("text"), F.col("last_tokens"), new_text], added_ddl, update_batch
    )


def _decode_token_ids(token_ids: pa.Array, rank_file: bytes) -> pa.Array:
    tokens = _token_table(rank_file)
    ids = token_ids.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
    offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
    token_bytes = list_array(tokens.take(pc.if_else(in_range, ids, None)), offsets)
    return pc.if_else(token_ids.is_valid(), pc.binary_join(token_bytes, b""), None)


def _to_strings(texts: pa.Array) -> list[str]:
    return texts.fill_null("").to_pylist()


@lru_cache(maxsize=1)
def _token_table(rank_file: bytes) -> pa.Array:
    tokens_by_rank = {rank: token for token, rank in parse_ranks(rank_file).items()}
    return pa.array(
        [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
        pa.binary(),
    )
