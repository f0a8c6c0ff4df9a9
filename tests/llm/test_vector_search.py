"""Tests for exact top-k search with vector-approximation files."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from settlebook.llm.vector_search import ApproximationFile, Shard, quantize
from settlebook.sources.task_files import open_file
from tests.llm.support import CountingFile, collect_row_counts, with_conflicting_columns

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_score(left: list[int], right: list[int]) -> int:
    return min(max(sum(a * b for a, b in zip(left, right)), -(2**63)), 2**63 - 1)


def reference_top_k(rows: list[tuple], queries: list[tuple], k: int) -> Counter:
    results = Counter()
    for query_id, query in queries:
        scores = [
            (-reference_score(query, vector), n) for n, vector in rows if n != query_id
        ]
        results.update(
            (query_id, i, n, -score)
            for i, (score, n) in enumerate(sorted(scores)[:k], 1)
        )
    return results


@pytest.mark.parametrize(
    ("bits", "largest"), [(1, 2), (3, 300), (6, 2**29), (8, 2**33)]
)
def test_top_k_matches_brute_force(spark, tmp_path, bits, largest):
    rng = np.random.default_rng(bits)
    vectors = rng.integers(-largest, largest, (400, 6)).tolist()
    vectors[100:240] = [vectors[100]] * 140
    vectors += [[], [0] * 6, [largest], [1] * 9]
    rows = list(zip(rng.permutation(len(vectors)).tolist(), vectors))
    rows += rows[:3]
    queries = rows[5:-3:9] + rows[-7:-3]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    ApproximationFile.build(vectors_df, str(tmp_path / "file"), bits, block_size=300)
    index = ApproximationFile.load(spark, str(tmp_path / "file"))
    queries_df = spark.createDataFrame(queries, VECTORS_SCHEMA)
    for lane_shards in (5, 100):
        result_df = index.top_k(queries_df, 5, block_size=150, lane_shards=lane_shards)
        assert collect_row_counts(result_df) == reference_top_k(
            rows, list(dict(queries).items()), 5
        )


@pytest.fixture(scope="module")
def normal_shards(spark) -> tuple[np.ndarray, list[str]]:
    vectors = np.random.default_rng(0).normal(0, 32, (40_000, 32)).astype(np.int64)
    df = spark.createDataFrame(
        pa.table({"vec_id": range(len(vectors)), "vector": [*vectors]})
    )
    return vectors, sorted(
        row.path for row in ApproximationFile.build(df).shards.collect()
    )


def test_score_bounds_prune_most_exact_vector_reads(normal_shards):
    vectors, paths = normal_shards
    with open_file(paths[0]) as file:
        shard = Shard(file)
        for query, (upper, width) in zip(vectors, shard.bounds(vectors[:20])):
            scores = vectors[shard.ids] @ query
            assert (upper - width - 1 <= scores).all() and (scores <= upper).all()
            assert (
                shard.refine(query, upper, width, 5)[1].tolist()
                == sorted(scores)[:-6:-1]
            )
    assert shard.reads < 20 * len(shard.ids) / 30


def test_skips_exact_vector_reads_when_shard_cannot_improve_top_k(normal_shards):
    vectors, paths = normal_shards
    with open_file(paths[0]) as file:
        shard = Shard(counting_file := CountingFile(file))
        upper, width = next(shard.bounds(vectors[:1]))
        top_k = np.arange(-5, 0), np.full(5, int(upper.max()))
        assert shard.refine(vectors[0], upper, width, 5, top_k)[0].tolist() == [
            *range(-5, 0)
        ]
        assert counting_file.fetched == 0
        assert (shard.vectors(np.array([7, 7])) == vectors[shard.ids[7]]).all()
        assert 0 < counting_file.fetched <= 8192


def test_quantization_floors_components_and_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan")],
        [float("-inf"), 0.0],
        [float("inf")],
    ]
    rows = [*enumerate([[1.0, -0.001], [0.5, 0.999], *invalid_vectors]), (None, [9.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    vectors_df = df.select("vec_id", quantize("embedding").alias("vector"))
    index = ApproximationFile.build(vectors_df)
    score = 256 * 128 - 1 * 255
    assert collect_row_counts(index.top_k(vectors_df, 5)) == {
        (0, 1, 1, score): 1,
        (1, 1, 0, score): 1,
    }
    assert index.top_k(vectors_df, 5, skip_own=False).count() == 4
    assert index.top_k(vectors_df.limit(0), 5).collect() == []
    assert (
        ApproximationFile.build(vectors_df.limit(0)).top_k(vectors_df, 5).collect()
        == []
    )


@pytest.mark.parametrize("bits", [1, 6])
def test_supports_finite_vectors_of_any_magnitude(spark, bits):
    values = [0.0, 0.5, -0.5, 128.0, -1e8, 1e8, 2.0**40, -(2.0**40), 1.7e308, -1.7e308]
    embeddings = [[a, b] for a in values for b in values]
    df = spark.createDataFrame(
        [*enumerate(embeddings)], "vec_id long, embedding array<double>"
    )
    vectors_df = df.select("vec_id", quantize("embedding").alias("vector"))
    quantized = {x: reference_score([int(Fraction(x) * 256)], [1]) for x in values}
    rows = [
        (n, [quantized[x] for x in embedding]) for n, embedding in enumerate(embeddings)
    ]
    index = ApproximationFile.build(vectors_df, bits=bits)
    for k in (2, 90):
        assert collect_row_counts(index.top_k(vectors_df, k)) == reference_top_k(
            rows, rows, k
        )
