"""Test cross-tokenizer alignment against both tokenizer libraries run on full texts."""

import json
from collections import Counter
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from settlebook.llm import tokenizer_pair
from settlebook.llm.alignment import TokenAlignment, _count_links
from settlebook.llm.tokenizer_pair import TokenizerPair
from tests.llm import plain_alignment as plain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    collect_row_counts,
    with_conflicting_columns,
)

# Synthetic cases: punctuation that only tokenizer B merges, runs that the two tokenizers split at
# different boundaries, and text that B cannot round-trip.
TEXTS = [
    *EDGE_CASE_TEXTS,
    "the cat sat on the mat, and the dog did not.",
    "the cat sat on the mat, and the dog did not.",
    "call();\r\n  return  x;\r\n",
    "<s> </s> <unk> <0x41> \u00e9 \u00e0\u00a0 \u2003 \u3000 x",
    "lower \u2581 block",
    " ",
    "ababababababab xababababab 1111111 ........ ,,,,,,,",
]


@pytest.fixture(scope="module")
def pair() -> TokenizerPair:
    return TokenizerPair(*(Path(path).read_bytes() for path in plain.files()))


@pytest.fixture(scope="module")
def alignment(spark) -> TokenAlignment:
    docs_df = with_conflicting_columns(documents(spark, TEXTS).repartition(3))
    return TokenAlignment.build(docs_df, *plain.files())


def encode_with_pair(
    pair: TokenizerPair, texts: list[str]
) -> list[tuple[list[int], ...]]:
    packed = pair.encode(pa.array([text.encode() for text in texts], pa.binary()))
    encodings = [pair.vocabularies.unpack(packed_ids) for packed_ids in packed]
    return [
        tuple(
            ids.values[ids.offsets[row] : ids.offsets[row + 1]].tolist()
            for ids in encodings
        )
        for row in range(len(texts))
    ]


TEXT_FRAGMENTS = [
    *" \n\r\t.,;:!?'a1s\u00e9\u00a0\u2028\u3000\u2581\x1c\x85\u6f22",
    "the",
    "  ",
    "'ll",
]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")).map(
            "".join
        )
    )
)
def test_per_word_encoding_matches_full_text_encoding(pair, texts):
    assert pair.by_word and encode_with_pair(pair, texts) == list(
        map(plain.encode, texts)
    )


def test_word_cache_eviction_preserves_token_ids(pair, monkeypatch):
    monkeypatch.setattr(tokenizer_pair, "_REMEMBERED_WORDS", 50)
    for seed in range(3):
        texts = [random_text(Random(seed), 3000)]
        assert encode_with_pair(pair, texts) == list(map(plain.encode, texts))


def test_normalizer_disables_per_word_encoding_and_altered_texts_get_no_ids():
    a_bytes, b_bytes = (Path(path).read_bytes() for path in plain.files())
    lowercase_config = json.dumps(
        json.loads(a_bytes) | {"normalizer": {"type": "Lowercase"}}
    ).encode()
    pair = TokenizerPair(lowercase_config, b_bytes)
    assert not pair.by_word
    assert encode_with_pair(pair, ["a small cat", "a Big cat"]) == [
        plain.encode("a small cat"),
        ([], []),
    ]


def test_identity_map_pairs_tokens_with_identical_bytes(pair):
    vocabularies, (a_tokens, b_tokens) = pair.vocabularies, plain.token_bytes()
    identity_map = {
        a_id: b_id
        for a_id, b_id in enumerate(vocabularies.identity.tolist())
        if b_id >= 0
    }
    assert all(a_tokens[a_id] == b_tokens[b_id] for a_id, b_id in identity_map.items())
    assert {a_tokens[a_id] for a_id in identity_map} == {*a_tokens} & {*b_tokens}


def test_one_to_one_groups_are_excluded_from_pair_shuffle(pair):
    ids = pair.encode(pa.array([b"the cat and the dog.", b"the end"]))
    batch = pa.record_batch(ids, ["a_ids", "b_ids"])
    sparse_counts, dense_counts = (
        output.to_pylist()[0] for output in _count_links([batch], pair.vocabularies)
    )
    assert sparse_counts["pair"] == []
    assert len(dense_counts["n_docs"]) == len(pair.vocabularies.a_tokens)
    assert sorted(filter(None, dense_counts["n_docs"])) == [1, 1, 1, 1, 1, 2]


@pytest.mark.parametrize("broadcast_pairs", [0, 20, 1 << 20])
def test_document_scores_are_independent_of_broadcast_limit(alignment, broadcast_pairs):
    assert collect_row_counts(
        alignment.documents(broadcast_pairs)
    ) == plain.score_alignments(list(enumerate(TEXTS)))


def test_groups_include_token_ids_and_byte_offsets(alignment):
    expected = [
        (doc_id, *group)
        for doc_id, text in enumerate(TEXTS)
        for group in plain.groups(text)
    ]
    assert sorted(map(tuple, alignment.groups().collect())) == expected


def test_pair_document_frequencies_and_vocabulary_map_match_reference(alignment):
    counts = plain.pair_counts(TEXTS)
    expected_map = {}
    assert {(a, b): n for a, b, n, _ in alignment.pair_counts().collect()} == counts
    assert alignment.pair_counts().count() == len(counts)
    for (a_id, b_id), count in sorted(
        counts.items(), key=lambda item: (-item[1], item[0])
    ):
        expected_map.setdefault(a_id, (a_id, b_id, count))
    assert collect_row_counts(alignment.vocabulary_map()) == Counter(
        expected_map.values()
    )


def test_scores_each_row_with_null_ids_duplicate_ids_and_long_text(spark):
    rows = [
        (None, "unbelievably so"),
        (1, "unbelievably so"),
        (1, random_text(Random(0), 250_000)),
    ]
    df = documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    assert collect_row_counts(
        TokenAlignment.build(df, *plain.files()).documents(100)
    ) == plain.score_alignments(rows)


def test_empty_input_returns_empty_results(spark):
    alignment = TokenAlignment.build(documents(spark, []), *plain.files())
    assert alignment.documents().isEmpty() and alignment.groups().isEmpty()
    assert alignment.vocabulary_map().isEmpty()
