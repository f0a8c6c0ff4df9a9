"""Test collocation mining against a brute-force, in-memory n-gram count."""

import re
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from settlebook.llm import collocations as mining
from settlebook.llm.phrase_counts import frequent_phrases
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    with_conflicting_columns,
)


def make_corpus_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


def count_ngrams(rows, max_words: int) -> Counter:
    counts = Counter()
    for lang, text in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercased):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts["und" if lang is None else lang, words[start:end]] += 1
    return counts


def reference_collocations(rows, max_words: int, min_count: int) -> Counter:
    counts = count_ngrams(rows, max_words)
    result = Counter()
    candidates = {
        key: count
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= min_count
    }
    nested_phrases = {
        (lang, words[start:end])
        for (lang, words), count in candidates.items()
        for start in range(len(words))
        for end in range(start + 2, len(words) + bool(start))
        if 100 * count >= 80 * counts[lang, words[start:end]]
    }
    for lang, words in candidates.keys() - nested_phrases:
        phrase_count = counts[lang, words]
        split_counts = [
            (counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        left, right = min(
            split_counts, key=lambda split: 2_000_000 * phrase_count // sum(split)
        )
        score = 2_000_000 * phrase_count // (left + right)
        result[
            lang, " ".join(words), phrase_count, left, right, counts[lang, ()], score
        ] += 1
    return result


def random_rows(seed: int, n_rows: int = 300) -> list[tuple]:
    """Generate skewed (lang, text) rows with some fixed phrases; one word makes up a third of the draws."""
    rng = Random(seed)
    words = ["the"] * 6 + ["The", "a", "a!b", "ab", "\u00c9", "\u00e9", "\U0001f600"]
    words += ["\uffee", "\x01", "new york", "in new york city", "a\u00a0b"]
    separators = [" "] * 12 + ["\t", "  ", ", ", ".", "\n", "\x0b", "?"]

    def generate_text() -> str:
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(60))
        )

    rows = [
        (rng.choice(["en", "en", "e n", "", "und", None]), generate_text())
        for _ in range(n_rows)
    ]
    return rows + rows[:5] + [("en", edge_case) for edge_case in EDGE_CASE_TEXTS] * 4


@pytest.mark.parametrize("filter_bytes", [8, 1 << 20])
def test_counts_are_exact_regardless_of_filter_size(spark, filter_bytes):
    rows = random_rows(0)
    actual = frequent_phrases(make_corpus_df(spark, rows), 3, 4, filter_bytes).collect()
    expected = [
        (*key, count) for key, count in count_ngrams(rows, 3).items() if count >= 4
    ]
    assert sorted(
        (lang, tuple(words), count) for lang, words, count in actual
    ) == sorted(expected)


@pytest.mark.parametrize(
    "tasks, max_words, min_count", [(1, 2, 1), (8, 5, 6), (70, 4, 4)]
)
def test_scores_and_ranks_match_reference(
    spark, configure, tasks, max_words, min_count
):
    configure({"spark.sql.shuffle.partitions": str(tasks)})
    rows = random_rows(tasks)
    scored_df = mining.collocations(
        with_conflicting_columns(make_corpus_df(spark, rows)), max_words, min_count
    )
    expected = reference_collocations(rows, max_words, min_count)
    expected_ranked = Counter()
    assert collect_row_counts(scored_df) == expected

    for lang in {row[0] for row in expected}:
        lang_rows = (row for row in expected if row[0] == lang)
        top_rows = sorted(
            lang_rows, key=lambda row: (-row[6], -row[2], row[1].encode())
        )[:25]
        expected_ranked.update((*row, rank) for rank, row in enumerate(top_rows, 1))
    assert collect_row_counts(mining.top_collocations(scored_df, 25)) == expected_ranked


def test_counts_all_overlapping_occurrences_in_long_text(spark):
    scored_df = mining.collocations(make_corpus_df(spark, [("en", "Ha " * 600_000)]))
    assert scored_df.collect() == [
        ("en", "ha ha ha ha", 599_997, 600_000, 599_998, 600_000, 999_996)
    ]


def test_products_beyond_64_bits_are_exact(spark):
    total = 9 * 10**18
    left = 5 * 10**18 + 1
    right = 5 * 10**18
    phrase_count = 4 * 10**18
    rows = [
        ("en", [], total),
        ("en", ["x"], left),
        ("en", ["y"], right),
        ("en", ["x", "y"], phrase_count),
    ]
    counts_df = spark.createDataFrame(
        rows, "lang string, words array<string>, count long"
    )
    assert mining.score_phrases(counts_df).collect() == [
        ("en", "x y", phrase_count, left, right, total, 799_999)
    ]


def test_phrases_with_skewed_prefix_are_balanced_across_ranges(spark):
    rows = [
        ("en", [], 9),
        ("en", ["the"], 9),
        *(("en", ["the", f"w{n}"], 1) for n in range(4000)),
    ]
    counts_df = spark.createDataFrame(
        rows, "lang string, words array<string>, count long"
    )
    assigned_batches = mining._assign_ranges(
        counts_df.toArrow().to_batches(), mining._range_bounds(counts_df, 8)
    )
    sizes = Counter(pa.Table.from_batches(assigned_batches)["range"].to_pylist())
    assert (
        len(sizes) == 8 and max(sizes.values()) < 1000 and sizes.total() == 4000 + 2 * 8
    )


def test_neighbour_counts_use_sort_aggregate_without_hashing(spark):
    counts_df = frequent_phrases(
        make_corpus_df(spark, [("en", "a b c")]), max_words=2, min_count=1
    )
    plan = (
        mining.with_neighbour_counts(counts_df)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "SortAggregate" in plan and "hash" not in plan.lower()


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", " . ")]])
def test_input_without_words_returns_no_collocations(spark, rows):
    assert mining.top_collocations(
        mining.collocations(make_corpus_df(spark, rows), 2, 1), 10
    ).isEmpty()
