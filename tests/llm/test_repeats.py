"""Tests for suffix-array deduplication, from the priority queue to the DataFrame API."""

import tracemalloc
from collections import Counter
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from settlebook.llm import jobs, repeats
from settlebook.llm.common.arrays import flatten_binary
from settlebook.llm.suffixes.anchors import stretches
from settlebook.llm.suffixes.external import Workspace
from settlebook.llm.suffixes.induced_sort import sort_suffixes
from settlebook.llm.suffixes.shard import repeated_windows
from settlebook.llm.suffixes.tuples import SuffixTuples
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    remove_spans,
    passage_spans,
    random_text,
    repeated_spans,
    collect_row_counts,
    with_conflicting_columns,
)


def test_priority_queue_is_stable_after_spill():
    queue = Workspace(block=7, resident_bytes=400).queue(SuffixTuples.dtypes(np.int32))
    symbols = np.random.default_rng(0).integers(0, 4, 60)
    for positions in np.split(np.arange(60), 12):
        queue.push(
            SuffixTuples(symbols[positions], positions, -positions, positions << 40)
        )
    popped = []
    for symbol in range(4):
        while (block := SuffixTuples(*queue.pop(symbol + 1))).size:
            assert (block.before >> 40 == block.position).all()
            assert block.size <= 7 and (block.lcp == -block.position).all()
            popped += block.position.tolist()
    assert popped == np.argsort(symbols, kind="stable").tolist()


@settings(max_examples=120, deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(1, 4), max_size=7), st.integers(1, 6)),
        max_size=8,
    ),
    st.sampled_from([1, 3, 8, 30, 1000]),
    st.sampled_from([16, 1 << 20]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(runs, block_size, resident_bytes):
    text = [symbol for symbols, n_repeats in runs for symbol in symbols * n_repeats] + [
        0
    ]
    suffix_array, lcp = sort_suffixes(
        np.array(text, np.uint16), 6, Workspace(block_size, resident_bytes)
    )
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array[:].tolist() == expected
    common_prefixes = (
        commonprefix([text[a:], text[b:]]) for a, b in zip(expected, expected[1:])
    )
    assert lcp[:].tolist() == [0, *map(len, common_prefixes)]


def test_suffix_sort_peak_memory_is_well_below_output_size():
    text = np.append(np.random.default_rng(1).integers(1, 5, 1_000_000), 0).astype(
        np.uint8
    )
    text[600_000:650_000] = text[100_000:150_000]
    tracemalloc.start()
    suffix_array, lcp = sort_suffixes(
        text, 5, Workspace(block=4096, resident_bytes=1 << 16)
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < (suffix_array.nbytes + lcp.nbytes) / 4
    suffix_array, lcp = suffix_array[:], lcp[:]
    assert len(np.unique(suffix_array)) == len(text) and lcp.max() >= 50_000
    assert (text[suffix_array[:-1] + lcp[1:]] < text[suffix_array[1:] + lcp[1:]]).all()
    data = text.tobytes()
    for rank in range(1, len(text), 97):
        assert data.startswith(
            data[suffix_array[rank] : suffix_array[rank] + lcp[rank]],
            suffix_array[rank - 1],
        )


@pytest.mark.parametrize("anchor_bytes", [1, 5, 20])
def test_anchors_cover_all_windows_and_match_for_equal_windows(anchor_bytes):
    rng = Random(2)
    texts = [bytes(rng.choices(b"ab", k=size)) for size in (20, 21, 70_000, 500)] + [
        b"z" * 99
    ]
    anchor_runs = stretches(*flatten_binary(pa.array(texts)), 20, anchor_bytes)
    anchor_by_window, covered = {}, []
    for row, first, count, anchor, may_repeat in zip(
        *(column.tolist() for column in anchor_runs)
    ):
        windows = [
            texts[row][start : start + 20] for start in range(first, first + count)
        ]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert count <= 20 and (may_repeat or len(set(windows)) == count)
        covered += [(row, start) for start in range(first, first + count)]
    assert covered == [
        (row, i) for row, text in enumerate(texts) for i in range(len(text) - 19)
    ]


def test_shard_search_matches_across_batches_without_spanning_excerpts():
    excerpts = [(b"abcd", True), (None, True), (b"xbcy", False), (b"dxyy", False)]
    table = pa.table(dict(zip(["data", "copied"], zip(*excerpts))) | {"key": range(4)})
    table = table.append_column("start", [[10] * 4]).append_column("windows", [[3] * 4])
    result_batches = repeated_windows(table.to_batches(max_chunksize=1), 2, Workspace())
    runs = [
        tuple(row.values()) for batch in result_batches for row in batch.to_pylist()
    ]
    assert runs == [(0, 10, 3), (1, 10, 3), (2, 11, 1)]


def assert_removal_matches_brute_force(
    spark, texts, min_length, doc_ids=None, **options
):
    doc_ids = doc_ids or range(len(texts))
    rows = repeats.remove_repeats(
        documents(spark, texts, doc_ids), min_length, **options
    ).collect()
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.repeats)), bytes(row.kept)) for row in rows
    )
    expected = zip(doc_ids, texts, repeated_spans(texts, min_length))
    assert actual == Counter(
        (doc_id, tuple(spans), remove_spans(text, spans))
        for doc_id, text, spans in expected
    )


def test_repeats_require_400_bytes_and_cannot_span_documents(spark):
    rng = Random(3)
    long_text, short_text, split_text, duplicate = (
        random_text(rng, 150) for _ in range(4)
    )
    texts = [
        f"1{long_text[:400]}2",
        f"3{long_text[:400]}4",
        f"5{short_text[:399]}6",
        f"7{short_text[:399]}8",
    ]
    texts += [
        split_text[:300],
        split_text[300:600],
        split_text,
        "y" * 400,
        "z" * 401,
        "äö" * 5000,
        None,
        "",
    ]
    texts += [
        random_text(rng, 40_000) + long_text[:400],
        duplicate,
        duplicate,
        duplicate[:450],
        random_text(rng, 99),
    ]
    doc_ids = [*range(13), 20, 20, None, None]
    assert_removal_matches_brute_force(spark, texts, 400, doc_ids)


@pytest.mark.parametrize("crowd", [2, 1024])
def test_result_is_independent_of_skew_threshold(spark, crowd):
    rng = Random(4)
    passage = random_text(rng, 12, "ab")
    texts = [
        random_text(rng, 9, "ab") + passage[rng.randrange(9) :] + random_text(rng, 9)
        for _ in range(150)
    ]
    texts += [passage] * 30 + ["abc" * 90, "é" * 21]
    assert_removal_matches_brute_force(
        spark, texts, 40, crowd=crowd, space=Workspace(512, 4096)
    )


def test_passage_in_every_document_does_not_cause_anchor_skew(spark, monkeypatch):
    rng = Random(5)
    max_group_sizes = []
    original_search = repeats._search_shards

    def search_spy(excerpts_df, *args):
        max_group_sizes.append(
            excerpts_df.groupBy("anchor").count().agg({"count": "max"}).first()[0] or 0
        )
        return original_search(excerpts_df, *args)

    monkeypatch.setattr(repeats, "_search_shards", search_spy)
    passage = random_text(rng, 20)
    texts = [random_text(rng, 10) + passage + random_text(rng, 10) for _ in range(600)]
    assert_removal_matches_brute_force(spark, texts, 40, crowd=20)
    assert max(max_group_sizes) <= 20


def test_shard_count_scales_with_input_size(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    partition_counts = []
    original_repartition = dataframe_cls.repartition

    def repartition_spy(df, n_partitions, *keys):
        partition_counts.append(n_partitions)
        return original_repartition(df, n_partitions, *keys)

    monkeypatch.setattr(dataframe_cls, "repartition", repartition_spy)
    monkeypatch.setattr(repeats, "SHARD_BYTES", 1000)
    text = random_text(Random(6), 800)
    assert_removal_matches_brute_force(spark, [text, text[1:]], 40)
    assert partition_counts[0] >= 2 * len(text) / 1000 > 8


def test_finds_single_window_run_in_skewed_group_of_longer_runs(spark):
    texts = [letter * size for letter in "abcdef" for size in (40, 41, 42)]
    assert_removal_matches_brute_force(spark, texts, 40, crowd=2)


def test_reports_51_word_passage_below_removal_threshold(spark, tmp_path):
    rng = Random(7)
    at_threshold = random_text(rng, 51)
    below_threshold = random_text(rng, 50)
    texts = [
        f"1 {at_threshold} 2",
        "3 " + at_threshold.replace(" ", "\n"),
        f"4 {below_threshold} 5",
        f"6 {below_threshold} 7",
        None,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    rows = sorted(jobs.repeated_passages(spark, str(tmp_path)).collect())
    assert [(row.n_removed, row.text) for row in rows] == [
        (0, text or "") for text in texts
    ]
    reported = [(row.has_repeated_passage, row.n_passage_bytes) for row in rows]
    assert reported == [(True, len(at_threshold))] * 2 + [(False, 0)] * 3


@pytest.mark.parametrize(
    ("length", "crowd"), [(12, 2), (12, 1024), (1, 1024), (400, 1024)]
)
def test_word_level_passages_match_brute_force(spark, length, crowd):
    rng = Random(8)
    passage = random_text(rng, 20, "aé").split()
    split_words = random_text(rng, 12).split()
    duplicate = random_text(rng, 30)
    texts = [
        duplicate,
        duplicate,
        duplicate + "s",
        None,
        "",
        " \n" * 300,
        random_text(rng, 90),
    ]
    texts += [2 * f"{random_text(rng, 12)} "]
    texts += [
        " ".join(words) for words in (split_words[:6], split_words[6:], split_words)
    ]
    texts += [
        f"{word} " * n_repeats for word in "uvwxyz" for n_repeats in (11, 12, 13, 14)
    ]
    for separator in rng.choices([" ", "\t", " \r\n"], k=60):
        texts.append(
            random_text(rng, 5)
            + separator.join(passage[rng.randrange(9) :])
            + random_text(rng, 5)
        )
    doc_ids = [0, 0, None, *range(3, len(texts))]
    options = {"crowd": crowd, "space": Workspace(512, 4096)}
    rows = repeats.remove_repeats(
        documents(spark, texts, doc_ids), 1000, length, **options
    ).collect()
    actual = Counter((row.doc_id, tuple(map(tuple, row.passages))) for row in rows)
    assert actual == Counter(zip(doc_ids, map(tuple, passage_spans(texts, length))))


def test_repeat_removal_preserves_valid_utf8_and_schema(spark):
    texts = ["Aé-shared-ü!", "Bĩ-shared-ö?", " copy of it ", " copy of it\n", " ", None]
    docs_df = with_conflicting_columns(
        documents(spark, texts).selectExpr("*", "-1 AS n", "0 AS kept")
    )
    result_df = repeats.without_repeats(docs_df, 8, length_column="n")
    assert result_df.dtypes == docs_df.dtypes
    expected = [(0, "A!", 2), (1, "B?", 2), (4, " ", -1), (5, None, -1)]
    assert collect_row_counts(result_df) == Counter(
        (*row, 0, *CONFLICTING_COLUMNS) for row in expected
    )


def test_overwrites_existing_output_columns_and_handles_empty_input(spark):
    docs_df = with_conflicting_columns(
        documents(spark, ["x"]).selectExpr("*", "1 AS Kept", "2 repeats")
    )
    result_df = repeats.remove_repeats(docs_df)
    assert result_df.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "repeats",
        "kept",
    ]
    assert tuple(result_df.first()) == (0, "x", *CONFLICTING_COLUMNS, [], b"x")
    assert repeats.remove_repeats(docs_df.limit(0)).collect() == []
