"""Test the prefix-table implementation of byte-level BPE against tiktoken."""

from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from settlebook.llm import bpe
from settlebook.llm.common.arrays import list_array
from settlebook.llm.common.vocabulary import SPLIT_PATTERN, Memo, tokenizer_file
from settlebook.llm.jobs import BYTE_RANKS
from settlebook.llm.prefix_table import PrefixEncoder, load_encoder
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    library_encoding,
    random_text,
    with_conflicting_columns,
)

TEXTS = st.text(max_size=30) | st.text("ae th'sl1.é😀\n \u00a0\u2003", max_size=40)


def encoder(name: str = BYTE_RANKS) -> PrefixEncoder:
    return load_encoder(Path(tokenizer_file(name)).read_bytes(), SPLIT_PATTERN)


@pytest.mark.parametrize("name", ["byte_bpe_multi_50k.tiktoken", BYTE_RANKS])
@settings(max_examples=400, deadline=None)
@given(text=TEXTS)
def test_token_ids_match_tiktoken(name, text):
    prefix_encoder = encoder(name)
    expected = library_encoding(name).encode_ordinary(text)
    assert prefix_encoder.encode(pa.array([text]))[0].tolist() == expected
    assert prefix_encoder.ids(prefix_encoder.table(text)) == expected


def test_unicode_pretokenization_matches_tiktoken():
    characters = map(
        chr, [*range(0x600), *range(0x2000, 0x2100), *range(0x11D00, 0x11E00)]
    )
    texts = [f"a{c} {c}  {c}1 b.{c}'s{c}" for c in characters]
    encoded = list_array(*encoder().encode(pa.array(texts))).to_pylist()
    assert encoded == list(map(library_encoding().encode_ordinary, texts))


def test_prefix_table_contains_encoding_of_every_prefix():
    word = "unbelievablyantidisestablishmentarianism"
    table = encoder().table(word)
    for end in range(len(word) + 1):
        assert encoder().ids(table[:end]) == library_encoding().encode_ordinary(
            word[:end]
        )


@pytest.mark.parametrize("seed", range(10))
def test_token_ids_match_tiktoken_for_arbitrary_rank_order(seed):
    # Synthetic vocabulary with tokens that rank ahead of their subtokens or have no valid merge.
    rng = Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*map(bytes, zip(range(256))), *tokens])
    }
    reference = tiktoken.Encoding(
        "x", pat_str=r"\w+", mergeable_ranks=ranks, special_tokens={}
    )
    prefix_encoder = PrefixEncoder(ranks, r"\w+")
    for text in ("".join(rng.choices("ab", k=rng.randint(1, 25))) for _ in range(200)):
        assert prefix_encoder.encode(pa.array([text]))[
            0
        ].tolist() == reference.encode_ordinary(text)
        assert prefix_encoder.update(text[:4], prefix_encoder.table(text[:4]), text)[
            0
        ] == prefix_encoder.table(text)


@settings(max_examples=400, deadline=None)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_incremental_table_update_matches_full_rebuild(prefix, old, new, suffix):
    prefix_encoder = encoder()
    text = prefix + old + suffix
    edited = prefix + new + suffix
    assert prefix_encoder.update(text, prefix_encoder.table(text), edited)[
        0
    ] == prefix_encoder.table(edited)


def test_memo_cache_respects_size_limit():
    squares = Memo(lambda n: n * n, max_bytes=150)
    assert [squares[n] for n in range(10)] == [n * n for n in range(10)] and len(
        squares
    ) <= 3


def test_dataframe_encode_decode_round_trip(spark):
    ranks = tokenizer_file(BYTE_RANKS)
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, random_text(Random(1), 250_000)]
    docs_df = documents(spark, texts, [None] * len(texts)).withColumn(
        "token_ids", F.lit("old")
    )
    result_df = bpe.decode(bpe.encode(with_conflicting_columns(docs_df), ranks), ranks)
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "token_ids",
        "decoded",
    ]
    rows = result_df.collect()
    assert Counter(row.text for row in rows) == Counter(texts)
    for row in rows:
        assert row.token_ids == library_encoding().encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()
    assert bpe.decode(bpe.encode(docs_df.limit(0), ranks), ranks).collect() == []


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [[64, 65], [], None, [64, None], [-1], [50256], [127]]
    df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids array<long>"
    ).coalesce(1)
    decoded = [
        row.decoded for row in bpe.decode(df, tokenizer_file(BYTE_RANKS)).collect()
    ]
    assert decoded == [b"ab", b"", None, None, None, None, b"\xc3"]


def test_appends_and_edits_reencode_only_nearby_bytes(spark):
    ranks = tokenizer_file(BYTE_RANKS)
    text = random_text(Random(2), 2000) + " " + "ha" * 500
    original_df = bpe.with_prefix_table(documents(spark, [text, None]), ranks)
    appended_df = bpe.apply_edits(
        original_df, F.concat_ws("", "text", F.lit("h!")), ranks
    )
    edited_df = bpe.apply_edits(
        appended_df, F.overlay("text", F.lit("é's"), 300, 5), ranks
    )
    for result_df, max_bytes in (appended_df, len("ah!")), (edited_df, 20):
        for row in result_df.collect():
            assert row.token_ids == library_encoding().encode_ordinary(row.text)
            assert 0 < row.reencoded_bytes <= max_bytes
