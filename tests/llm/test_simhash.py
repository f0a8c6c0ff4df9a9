"""Tests for SimHash fingerprints, the Gray code index and near-duplicate grouping."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from settlebook.llm.gray_index import GrayIndex, gray_rank, spanning_links
from settlebook.llm.simhash import (
    link_similar_fingerprints,
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    close_groups,
    documents,
    connected_components,
    plain_fingerprint,
    random_text,
    collect_row_counts,
    with_conflicting_columns,
)


def clustered_fingerprints(count: int, seed: int = 0) -> list[int]:
    rng = Random(seed)
    fingerprints = [0, 2**64 - 1, 2**63]
    while len(set(fingerprints)) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints.append(
            rng.choice([rng.getrandbits(64), rng.choice(fingerprints) ^ flip_mask])
        )
    return sorted(set(fingerprints))[:count]


def test_fingerprint_matches_reference():
    texts = [
        *EDGE_CASE_TEXTS,
        "One",
        "one  TWO",
        "a b c d",
        "É é\x0bx\x1cy",
        random_text(Random(1), 70_000),
    ]
    for text in texts:
        assert fingerprint((text or "").encode()) % 2**64 == plain_fingerprint(text)


def test_adjacent_gray_codes_differ_by_one_bit():
    codes = np.arange(1024, dtype=np.uint64) << np.uint64(54)
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert (np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1]) == 1).all()


@pytest.mark.parametrize(
    ("count", "distance"), [(1, 2), (2, 2), (5, 0), (17, 1), (700, 3)]
)
def test_index_returns_each_pair_within_hamming_distance_once(count, distance):
    fingerprints = clustered_fingerprints(count)
    queries = clustered_fingerprints(750)
    matches = GrayIndex(np.array(fingerprints, np.uint64)).search(
        np.array(queries, np.uint64), distance
    )
    assert sorted(tuple(pair) for pairs in matches for pair in pairs.T.tolist()) == [
        (a, b) for a in queries for b in fingerprints if (a ^ b).bit_count() <= distance
    ]


def test_query_scans_small_fraction_of_large_index():
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 500_000, np.uint64)
    index = GrayIndex(fingerprints)
    assert sum(pairs.shape[1] for pairs in index.search(fingerprints[:100], 2)) == 100
    assert index.comparisons / 100 < len(fingerprints) / 50


def test_spanning_links_keeps_one_edge_per_non_root_node():
    edges = [(a, b) for a in range(50) for b in range(50)] + [
        (n + 1, n) for n in range(60, 99)
    ]
    spanning_edges = spanning_links(np.array(edges).T).T.tolist()
    assert spanning_edges == [[n, 0] for n in range(1, 50)] + [
        [n, 60] for n in range(61, 100)
    ]


@pytest.mark.parametrize("block_size", [30, 1 << 18])
def test_connected_components_across_blocks_match_brute_force(spark, block_size):
    fingerprints = (
        np.array(clustered_fingerprints(1200), np.uint64).view(np.int64).tolist()
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = link_similar_fingerprints(fingerprints_df, 2, block_size).collect()
    assert connected_components(fingerprints, edges) == close_groups(fingerprints, 2)


def test_component_id_is_min_doc_id(spark):
    rng = Random(2)
    words, texts = random_text(rng, 1500).split(), []
    for _ in range(60):
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [random_text(rng, 30) for _ in range(20)] + ["copy"] * 50 + EDGE_CASE_TEXTS
    doc_ids = rng.sample(range(-99, 999), len(texts))
    fingerprints = list(map(plain_fingerprint, texts))
    groups = close_groups(fingerprints, 2)
    assert any(
        (a ^ b).bit_count() > 2
        for group in groups.values()
        for a in group
        for b in group
    )

    rows = near_duplicate_groups(documents(spark, texts, doc_ids)).collect()
    assert {
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    } == {
        (
            doc_id,
            fp,
            min(
                other_id
                for other_id, other_fp in zip(doc_ids, fingerprints)
                if other_fp in groups[fp]
            ),
        )
        for doc_id, fp in zip(doc_ids, fingerprints)
    }


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    texts = ["a b", "A  B", "a b", "c", "c", None, " ", "d", "e"]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [3, None, 3, None, None, 6, 5, 7, 7])
    )
    deduped_df = drop_near_duplicates(docs_df)
    deduped_df.explain("formatted")
    assert len(re.findall(r"Exchange\nInput.*row#", capsys.readouterr().out)) == 1
    expected = [(3, "a b"), (None, "c"), (5, " "), (7, "d"), (7, "e")]
    assert deduped_df.columns == docs_df.columns
    assert collect_row_counts(deduped_df) == Counter(
        (*row, *CONFLICTING_COLUMNS) for row in expected
    )
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []
