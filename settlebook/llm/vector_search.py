"""Exact top-k inner product search using vector-approximation files (VA-files).

Each shard stores the exact vectors along with their cells in a coarse quantization grid. A search
scans the cells to get lower and upper bounds on every score. It then reads exact vectors in
descending order of upper bound until no remaining candidate can enter the top k (Weber, Schek and
Blott, "A quantitative analysis and performance study for similarity-search methods in
high-dimensional spaces", 1998). The paper minimizes distance, so its lower bounds correspond to
upper bounds here.

Vectors and queries are both stored in files of bounded size. Each task searches a group of shards
(a "lane") for one file of queries, using results from earlier shards to prune later ones. Only file
paths and results are shuffled and nothing is broadcast, so the query set can be as large as the
index.

File layout (little-endian):

    header      vector count, dimension count, and bytes per component (8 bytes each)
    ids         in ascending order (8 bytes each)
    grid        the origin of each dimension, then the cell width of each dimension (8 bytes each)
    cells       for each vector, its cell index in each dimension (1 byte each)
    vectors     the exact components, loaded lazily by page
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlebook.llm.common.arrays import chunks, flatten_lists
from settlebook.llm.common.files import list_files, write_dataset
from settlebook.sources.scratch import create_temp_folder
from settlebook.sources.task_files import open_file
from settlebook.tasks import Batches, map_batches

SUFFIX = ".vectors"

_HEADER = struct.Struct("<qqq")
_PAGE_BYTES = 1 << 13
_BOUNDS_PER_STEP = 1 << 21
_MAX_TASKS = 100_000
_LONG = np.iinfo(np.int64)

# Result ids and scores for one query, in descending score order.
SearchResults = tuple[np.ndarray, np.ndarray]
_NO_RESULTS = np.zeros(0, np.int64), np.zeros(0, np.int64)


def quantize(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x), clamped to a long; null if x is not finite."""

    def quantize_component(component: Column) -> Column:
        value = component.cast("double")
        return F.when(F.abs(value) < math.inf, F.floor(value * scale))

    return F.transform(vector, quantize_component)


@dataclass(frozen=True)
class ApproximationFile:
    """An index of integer vectors and their approximations, stored as one file per shard.

    Vectors and queries both need vec_id and vector columns; other columns are ignored. Rows with a
    null id, vector or component are dropped. Shorter vectors are zero-padded. Scores are exact,
    but are clamped to the long range on overflow.
    """

    shards: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        path: str | None = None,
        bits: int = 6,
        block_size: int = 1 << 21,
    ) -> ApproximationFile:
        """Build the index at ``path``, or in an application-scoped temp directory by default.

        Each dimension is divided into 2**bits cells. A shard has about ``block_size`` components.
        """
        if not 1 <= bits <= 8:
            raise ValueError("bits must be from 1 to 8")
        spark = vectors.sparkSession
        path = path or create_temp_folder(spark, "vectors").path
        valid_df = _filter_valid_vectors(vectors)
        num_vectors, num_dims = valid_df.agg(
            F.count("*"), F.max(F.size("vector"))
        ).first()
        min_shards = math.ceil(num_vectors * (num_dims or 1) / block_size)
        partitioned_df = valid_df.repartition(
            max(min_shards, spark.sparkContext.defaultParallelism), *valid_df.columns
        )

        def write_partition(file: pa.NativeFile, batches: Batches) -> int:
            _write_shard(file, shard := pa.Table.from_batches(batches), bits)
            return shard.num_rows

        write_dataset(partitioned_df, path, SUFFIX, write_partition)
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ApproximationFile:
        """Load an existing index. Raises ``IncompleteDataset`` if its shards fail validation."""
        shard_id = F.regexp_extract("path", r"(\d+)\D*$", 1).cast("long")
        return cls(
            list_files(spark, path, SUFFIX).select(shard_id.alias("shard"), "path")
        )

    def top_k(
        self,
        queries: DataFrame,
        k: int,
        skip_own: bool = True,
        block_size: int = 1 << 18,
        lane_shards: int = 256,
    ) -> DataFrame:
        """Return up to ``k`` top-scoring matches per query as query_id, rank, vec_id and score.

        Ties are broken by ascending vec_id. ``skip_own`` excludes candidates with the query's id.
        Duplicate candidates are kept, while queries are deduplicated; different queries sharing an
        id are ranked separately. The result is empty if there are no queries or no vectors. Each
        task handles about ``block_size`` query components and at most ``lane_shards`` shards.
        """
        if k < 1:
            raise ValueError("k must be positive")

        def search_partition(batches: Batches) -> Batches:
            for task in chain.from_iterable(batch.to_pylist() for batch in batches):
                yield _search_shards(
                    task["shard"], task["path"], task["lane_paths"], k, skip_own
                )

        query_index = self.build(
            _filter_valid_vectors(queries).distinct(), block_size=block_size
        )
        num_shards = self._count()
        num_blocks = query_index._count()
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_groups = max(
            math.ceil(num_shards / lane_shards),
            min(parallelism // num_blocks, num_shards),
        )
        shard_groups = self.shards.groupBy((F.col("shard") % num_groups).alias("lane"))
        num_tasks = min(num_blocks * num_groups, _MAX_TASKS)
        tasks_df = (
            query_index.shards.withColumn(
                "lane", F.explode(F.expr(f"sequence(0L, {num_groups - 1})"))
            )
            .join(shard_groups.agg(F.collect_list("path").alias("lane_paths")), "lane")
            .repartitionById(
                num_tasks, F.expr(f"int((shard * {num_groups} + lane) % {num_tasks})")
            )
        )
        candidates_df = map_batches(
            tasks_df,
            search_partition,
            "query long, query_id long, vec_id long, score long",
        )
        rank_window = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
        ranked_df = candidates_df.withColumn(
            "rank", F.row_number().over(rank_window)
        ).where(F.col("rank") <= k)
        return ranked_df.select("query_id", "rank", "vec_id", "score")

    def _count(self) -> int:
        return max(len(self.shards.inputFiles()), 1)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return df.where(F.col("vec_id").isNotNull() & F.forall("vector", F.isnotnull))


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    components, offsets = flatten_lists(vectors.combine_chunks())
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = components
    return matrix


def _write_shard(file: pa.NativeFile, table: pa.Table, bits: int) -> None:
    table = table.sort_by("vec_id")
    vectors = _to_matrix(table["vector"])
    origin = vectors.min(axis=0)
    # Use uint64 because the difference between two longs may need all 64 bits.
    distances = (vectors - origin).view(np.uint64)
    step = (distances.max(axis=0) >> bits) + 1
    storage_dtype = np.min_scalar_type(min(int(origin.min()), ~int(vectors.max()), -1))
    file.write(_HEADER.pack(*vectors.shape, storage_dtype.itemsize))
    for values in table["vec_id"].to_numpy(), origin, step:
        file.write(values.astype("<i8").tobytes())
    file.write((distances // step).astype(np.uint8).tobytes())
    file.write(vectors.astype(storage_dtype.newbyteorder("<")).tobytes())


class Shard:
    """Reader for one open shard file, sorted by id. ``reads`` counts exact vector lookups."""

    def __init__(self, file: pa.NativeFile):
        count, self.width, itemsize = _HEADER.unpack(file.read(_HEADER.size))
        self.ids = np.frombuffer(file.read(8 * count), "<i8")
        self.reads = 0
        self._origin = np.frombuffer(file.read(8 * self.width), "<i8").astype(float)
        self._step = np.frombuffer(file.read(8 * self.width), "<u8").astype(float)
        self._largest = np.abs(self._origin) + 256 * self._step
        cells = np.frombuffer(file.read(count * self.width), np.uint8)
        self._cells = cells.reshape(count, self.width).astype(float)
        self._file, self._exact_at = file, file.tell()
        self._exact = np.empty((count, self.width), f"<i{itemsize}")
        self._page_rows = max(_PAGE_BYTES // (itemsize * self.width), 1)
        self._is_unread = np.ones(-(-count // self._page_rows), bool)

    def vectors(self, indices: np.ndarray) -> np.ndarray:
        """Return the exact vectors at ``indices``, loading and caching only the pages needed."""
        self.reads += len(indices)
        pages = indices // self._page_rows
        for page in set(pages[self._is_unread[pages]].tolist()):
            start = page * self._page_rows
            buffer = self._exact[start : start + self._page_rows]
            data = self._file.read_at(
                buffer.nbytes, self._exact_at + start * buffer[0].nbytes
            )
            buffer[:] = np.frombuffer(data, buffer.dtype).reshape(buffer.shape)
            self._is_unread[page] = False
        return self._exact[indices]

    def bounds(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """For each query, yield the score upper bounds and their maximum gap to the true scores."""
        center = self._origin + (self._step - 1) / 2
        radius = (self._step - 1) / 2
        rounding_error = 2.0**-50 * self.width * self._largest
        for chunk in chunks(len(queries), max(_BOUNDS_PER_STEP // len(self.ids), 1)):
            weights = queries[chunk].astype(np.float64)
            error_margin = np.abs(weights) @ (radius + rounding_error)
            upper_bounds = (weights * self._step) @ self._cells.T
            upper_bounds += (weights @ center + error_margin)[:, None]
            np.maximum(upper_bounds, _LONG.min, out=upper_bounds)
            yield from zip(np.floor(upper_bounds, out=upper_bounds), 2 * error_margin)

    def refine(
        self,
        query: np.ndarray,
        upper_bounds: np.ndarray,
        max_gap: float,
        k: int,
        current_top_k: SearchResults = _NO_RESULTS,
    ) -> SearchResults:
        """Merge this shard's matches into the current top ``k``, skipping rows bounded by -inf."""
        ids, scores = current_top_k
        if len(ids) == k:
            threshold = float(scores[-1])
        else:
            kth = min(k, len(upper_bounds))
            threshold = min(
                np.partition(upper_bounds, -kth)[-kth] - max_gap, _LONG.max / 2
            )
        candidates = np.flatnonzero(upper_bounds >= max(threshold, float(_LONG.min)))
        candidates = candidates[np.argsort(-upper_bounds[candidates], kind="stable")]
        batch_size = 2 * k
        while len(candidates):
            next_candidate_key = (
                int(upper_bounds[candidates[0]]),
                -int(self.ids[candidates[0]]),
            )
            if len(ids) == k and next_candidate_key < (int(scores[-1]), -int(ids[-1])):
                break
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = 2 * batch_size
            ids = np.append(ids, self.ids[batch])
            scores = np.append(scores, self._scores(batch, query))
            top_indices = np.lexsort((ids, ~scores))[:k]
            ids = ids[top_indices]
            scores = scores[top_indices]
        return ids, scores

    def _scores(self, indices: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Score the given rows, falling back to Python integers where int64 might overflow."""
        vectors = self.vectors(indices)
        abs_query = np.abs(query.astype(float))
        scores = vectors @ query
        if self._largest @ abs_query > _LONG.max / 2:
            may_overflow = np.abs(vectors.astype(float)) @ abs_query > _LONG.max / 2
            exact_scores = vectors[may_overflow].astype(object) @ query.astype(object)
            scores[may_overflow] = exact_scores.clip(_LONG.min, _LONG.max)
        return scores


def _search_shards(
    block_id: int, block_path: str, shard_paths: Sequence[str], k: int, skip_own: bool
) -> pa.RecordBatch:
    """Search the shards for one query block. The ``query`` key is unique across blocks."""
    with open_file(block_path) as file:
        query_shard = Shard(file)
        query_indices = np.arange(len(query_shard.ids))
        queries = query_shard.vectors(query_indices).astype(np.int64)
    results = [_NO_RESULTS] * len(queries)
    for path in shard_paths:
        with open_file(path) as file:
            shard = Shard(file)
            padding = (0, max(shard.width - query_shard.width, 0))
            resized_queries = np.pad(queries[:, : shard.width], [(0, 0), padding])
            for i, (upper_bounds, max_gap) in enumerate(shard.bounds(resized_queries)):
                if skip_own:
                    upper_bounds[shard.ids == query_shard.ids[i]] = -np.inf
                results[i] = shard.refine(
                    resized_queries[i], upper_bounds, max_gap, k, results[i]
                )
    vec_ids, scores = map(np.concatenate, zip(*results))
    result_query_indices = query_indices.repeat([len(ids) for ids, _ in results])
    columns = {
        "query": (block_id << 32) + result_query_indices,
        "query_id": query_shard.ids[result_query_indices],
    }
    return pa.record_batch(columns | {"vec_id": vec_ids, "score": scores})
