"""Tests for attributing document token counts to sections and fields."""

from collections import Counter
from random import Random

import pytest

from settlebook.llm.common.vocabulary import tokenizer_file
from settlebook.llm.jobs import BYTE_RANKS
from settlebook.llm.token_counts import (
    ATTRIBUTION_RULES,
    count_by_field,
    count_by_section,
    count_in_spans,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    library_encoding,
    random_text,
    collect_row_counts,
    with_conflicting_columns,
)

SPANS_SCHEMA = (
    "doc_id long, text string, spans array<struct<name: string, start: int, end: int>>"
)


@pytest.fixture
def ranks() -> str:
    return tokenizer_file(BYTE_RANKS)


def reference_token_counts(
    text: str, spans: list[tuple[int, int]], rule: str
) -> list[int]:
    encoding = library_encoding()
    counts = [0] * len(spans)
    char_offsets = iter(
        offset for offset, char in enumerate(text) for _ in char.encode()
    )
    for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(text)):
        token_offsets = {next(char_offsets) for _ in token}
        candidates = []
        for span_index, (start, end) in enumerate(spans):
            if (overlap := token_offsets & set(range(start, end))) == token_offsets:
                counts[span_index] += 1
            elif overlap:
                priority = {
                    "largest": -len(overlap),
                    "first": min(overlap),
                    "last": -max(overlap),
                }
                candidates.append((priority[rule], start, span_index))
        if candidates:
            counts[min(candidates)[2]] += 1
    return counts


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_counts_for_random_spans_match_reference(spark, ranks, rule):
    rng, rows, expected = Random(1), [], []
    for doc_id, text in enumerate(
        [*EDGE_CASE_TEXTS[1:6], "international understanding"] * 15
    ):
        spans = [
            sorted(rng.choices(range(len(text) + 1), k=2))
            for _ in range(rng.randrange(9))
        ]
        rows.append((doc_id, text, [("x", *span) for span in spans]))
        expected += [
            (doc_id, *entry)
            for entry in enumerate(reference_token_counts(text, spans, rule))
        ]
    counts_df = count_in_spans(
        spark.createDataFrame(rows, SPANS_SCHEMA), "spans", ranks, rule
    )
    assert collect_row_counts(
        counts_df.select("doc_id", "part", "n_tokens")
    ) == Counter(expected)


@pytest.mark.parametrize(
    ("rule", "counts"),
    [("largest", [1, 1, 2]), ("first", [2, 1, 1]), ("last", [1, 1, 2])],
)
def test_tokens_crossing_field_boundaries_follow_attribution_rule(
    spark, ranks, rule, counts
):
    fields = ["title", "text", "note"]
    docs_df = spark.createDataFrame(
        [(1, "Hello", "world", "again!")], ["doc_id", *fields]
    )
    rows = count_by_field(docs_df, fields, ranks, " ", rule).orderBy("part").collect()
    assert [(row.name, row.n_tokens) for row in rows] == list(zip(fields, counts))
    assert sum(row.n_crossing for row in rows) == 2


def test_sections_cover_text_and_counts_sum_to_document_total(spark, ranks):
    texts = [
        *EDGE_CASE_TEXTS,
        "One. Two. Three\n\n  Four\n",
        random_text(Random(2), 250_000),
    ]
    rows = count_by_section(
        with_conflicting_columns(documents(spark, texts)), ranks
    ).collect()
    for doc_id, text in enumerate(text or "" for text in texts):
        doc_rows = [row for row in rows if row.doc_id == doc_id]
        assert "".join(text[row.start : row.end] for row in doc_rows) == text
        total_tokens = len(library_encoding().encode_ordinary(text))
        assert (
            sum(row.n_tokens for row in doc_rows)
            == doc_rows[0].doc_tokens
            == total_tokens
        )
    sections = [
        (row.name, row.end) for row in rows if row.doc_id == len(EDGE_CASE_TEXTS)
    ]
    assert sections == [("lead", 5), ("paragraph", 19), ("paragraph", 24)]


def test_counts_tokens_in_long_whitespace_run(spark, ranks):
    assert (
        count_by_section(documents(spark, [" " * 2**21]), ranks).first().n_tokens
        == 2**21
    )


def test_null_and_invalid_spans_are_clamped_to_text_bounds(spark, ranks):
    spans = [(None, None, None), ("far", -5, 99), ("backwards", 2, 1), None]
    docs_df = spark.createDataFrame(
        [(None, "a b", spans)] * 2 + [(1, "c", None)], SPANS_SCHEMA
    )
    counts_df = count_in_spans(docs_df, "spans", ranks).select(
        "part", "start", "end", "n_tokens"
    )
    assert collect_row_counts(counts_df) == {
        (0, 0, 3, 2): 2,
        (1, 0, 3, 2): 2,
        (2, 2, 2, 0): 2,
        (3, 0, 3, 2): 2,
    }
    assert count_by_section(docs_df.limit(0), ranks).collect() == []
