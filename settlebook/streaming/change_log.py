"""Keyed state for streams whose keys never expire, stored as a log of additive deltas.

Each micro-batch appends one *run* containing only its own rows, regardless of the existing state
size. The state of a key is the sum of its rows across all runs. Size-tiered compaction merges runs
of similar size once there are eight, so a row is only rewritten each time the log grows eightfold.
Large runs are bucketed by key, and a lookup reads only the buckets for the requested keys.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.operators.keyed import bloom_filter_by_keys
from settlebook.sources.commits import Commit, CommitLog, StagedWrite
from settlebook.sources.folders import Folder
from settlebook.sources.tables import list_partition_folders

RUNS_PER_MERGE = 8
BUCKET_BYTES = 32 << 20

# Lookups of up to this many keys broadcast the key hashes to avoid shuffling the log.
BROADCAST_KEYS = 4_000_000

# Size in words of the Bloom filter that larger lookups apply to the log before the join.
FILTER_WORDS = 4_000_000


class Run(NamedTuple):
    """A run's size in bytes and its bucket count, which is a power of two."""

    size: int
    buckets: int


class ChangeLog:
    """A log of deltas looked up by ``key``, with ``sums`` aggregated by all other columns.

    Rows whose sums are all zero are dropped. A log whose only sum is a row count therefore acts as
    a plain table, where 1 inserts a row and -1 deletes it.
    """

    def __init__(
        self,
        folder: Folder,
        key: str,
        sums: Sequence[str],
        bucket_bytes: int = BUCKET_BYTES,
    ):
        self.commits = CommitLog(folder)
        self._key = key
        self._sums = sums
        self._bucket_bytes = bucket_bytes

    def summed(self, df: DataFrame) -> DataFrame:
        """Aggregate the sum columns by all other columns and drop all-zero rows."""
        dtypes = dict(df.dtypes)
        totals = (F.sum(name).cast(dtypes[name]).alias(name) for name in self._sums)
        aggregated_df = df.groupBy(
            *(name for name in dtypes if name not in self._sums)
        ).agg(*totals)
        return aggregated_df.where(
            " OR ".join(f"{name} <> 0" for name in self._sums)
        ).select(*dtypes)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the full aggregated state as of ``version`` (latest by default)."""
        commit = self.commits.get(version)
        return self.summed(self.commits.read(commit.schema, commit.data))

    def appended(self, version: int) -> DataFrame:
        """Return the rows appended in ``version``. A compaction commit appends none."""
        commit = self.commits.get(version)
        previous_runs = self.commits.get(version - 1).data if version > 1 else {}
        is_compaction = not previous_runs.keys() <= commit.data.keys()
        return self.commits.read(
            commit.schema, () if is_compaction else commit.data.keys() - previous_runs
        )

    def look_up(self, keys_df: DataFrame) -> DataFrame:
        """Return the unaggregated rows that match the materialized ``keys_df`` by key hash."""
        commit = self.commits.get()
        hashes_df = keys_df.select(F.xxhash64(self._key).alias("_hash"))
        runs = _runs(commit)
        max_buckets = max(run.buckets for run in runs.values())
        keys_per_bucket = dict(
            keys_df.groupBy(self._bucket(max_buckets)).count().collect()
        )
        paths = [name for name, run in runs.items() if run.buckets == 1]
        for name, run in runs.items():
            if run.buckets > 1:
                scope = {str(bucket % run.buckets) for bucket in keys_per_bucket}
                bucket_folders = list_partition_folders(
                    self.commits.folder / name, "bucket", scope
                )
                paths += [f"{name}/{bucket.name}" for bucket in bucket_folders]
        df = self.commits.read(commit.schema, paths)
        if sum(keys_per_bucket.values()) <= BROADCAST_KEYS:
            hashes_df = F.broadcast(hashes_df)
        else:
            df = bloom_filter_by_keys(df, keys_df, self._key, FILTER_WORDS)
        return df.join(hashes_df, F.xxhash64(self._key) == F.col("_hash"), "left_semi")

    def stage(self, df: DataFrame) -> StagedWrite:
        """Stage ``df`` as a run that is appended to the log on commit."""
        return self._stage(df, self.commits.latest(), replaced=(), buckets=1)

    def append(self, df: DataFrame, **metadata: Any) -> Commit:
        """Stage and commit ``df``."""
        return self.stage(df).commit(**metadata)

    def compact(self) -> None:
        """Merge and bucket eligible runs, preserving the state and the commit metadata."""
        base = self.commits.latest()
        while to_compact := self._due(runs := _runs(base)):
            buckets = (
                1
                << (
                    sum(runs[name].size for name in to_compact) // self._bucket_bytes
                ).bit_length()
            )
            merged_df = self.summed(self.commits.read(base.schema, to_compact))
            base = self._stage(merged_df, base, to_compact, buckets).commit(
                **base.facts
            )

    def expired(self) -> list[Folder]:
        """List the runs that only earlier versions reference. They are not deleted."""
        return self.commits.folders_besides(self.commits.latest().data)

    def _due(self, runs: dict[str, Run]) -> list[str]:
        size_tiers = defaultdict(list)
        for name, run in runs.items():
            if run.buckets == 1 and run.size > 2 * self._bucket_bytes:
                return [name]
            size_tiers[int(math.log(run.size + 1, RUNS_PER_MERGE))].append(name)
        return next(
            (names for names in size_tiers.values() if len(names) >= RUNS_PER_MERGE), []
        )

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self._key), F.lit(buckets)).cast("int")

    def _stage(
        self, df: DataFrame, base: Commit, replaced: Sequence[str], buckets: int
    ) -> StagedWrite:
        target = self.commits.data_folder(base)
        schema = df.schema.jsonValue()
        if buckets > 1:
            bucketed_df = df.withColumn("bucket", self._bucket(buckets))
            partitioned_df = bucketed_df.repartitionById(buckets, "bucket")
            partitioned_df.write.partitionBy("bucket").parquet(target.path)
        else:
            df.hint("rebalance").write.parquet(target.path)
        runs = {name: run for name, run in base.data.items() if name not in replaced}
        runs[target.name] = Run(target.total_bytes(), buckets)
        commit = partial(self.commits.add, base, schema, runs)
        return StagedWrite(self.commits.read(schema, [target.name]), commit)


def _runs(commit: Commit) -> dict[str, Run]:
    return {name: Run(*run) for name, run in commit.data.items()}
