"""SimHash near-duplicate detection: texts that share most shingles get similar fingerprints.

Distinct fingerprints are range-partitioned by Gray code rank into equal-sized blocks, so large
groups of near-duplicates do not cause skew. Each block is a subtree of one hierarchical index. The
upper levels are DataFrames, traversed with joins to find blocks that may contain similar
fingerprints; the lower levels are searched within tasks.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from settlebook.llm.common.arrays import chunks
from settlebook.llm.common.documents import document_key, utf8
from settlebook.llm.common.tasks import with_computed
from settlebook.llm.gray_index import GRAY_SHIFTS, GrayIndex, spanning_links
from settlebook.operators.graph import connected_components
from settlebook.operators.keyed import look_up
from settlebook.sources.scratch import materialize
from settlebook.tasks import Batches, map_batches

HASH_SEED = 42

_LEVEL_BITS = 4
_MAX_BUFFERED_LINKS = 1 << 20


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute a text's SimHash: the bits set in more than half of its shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle counts.
    A text shorter than ``shingle_words`` forms a single shingle, and one with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for chunk in chunks(len(hashes), 1 << 15):
        bit_counts += (
            np.unpackbits(hashes[chunk].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each document's ``key`` and full-text ``fingerprint``, treating null text as empty."""

    def hash_texts(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                map(fingerprint, texts.to_pylist(), repeat(shingle_words)), pa.int64()
            )
        ]

    keyed = docs.select(document_key().alias("key"), "text")
    return with_computed(
        keyed, [utf8()], "fingerprint long", hash_texts, dropping=["text"]
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group near-duplicates, returning doc_id, fingerprint, component_id and first per document.

    Documents are linked if the Hamming distance between their fingerprints is at most
    ``max_distance``, and each connected component is a group. ``component_id`` is the group's
    smallest id (null only if all ids are null), and ``first`` is that document's key. Texts with no
    words are linked like any others. Duplicate rows are preserved, and other columns are ignored.
    Empty input gives empty output.
    """
    hashed = materialize(fingerprints(docs, shingle_words), "fingerprints")
    components = connected_components(link_similar_fingerprints(hashed, max_distance))
    grouped = look_up(
        hashed, components.toDF("fingerprint", "component"), ["fingerprint"]
    )
    grouped = grouped.withColumn("component", F.coalesce("component", "fingerprint"))
    min_key = F.min(F.struct(F.col("key.doc_id").isNull(), "key"))["key"]
    representatives = grouped.groupBy("component").agg(min_key.alias("first"))
    return look_up(grouped, representatives, ["component"]).select(
        "key.doc_id",
        "fingerprint",
        F.col("first.doc_id").alias("component_id"),
        "first",
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Ties between rows with the same id and text are broken by a hash of all columns.
    """
    keys_to_keep = (
        near_duplicate_groups(docs, **options)
        .select(F.col("first").alias("key"))
        .distinct()
    )
    keyed = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    dedup_window = Window.partitionBy("key").orderBy(
        F.xxhash64(F.col("row").cast("string"))
    )
    deduped = keyed.withColumn("place", F.row_number().over(dedup_window)).where(
        "place = 1"
    )
    return deduped.join(keys_to_keep, "key", "semi").select("row.*")


def link_similar_fingerprints(
    df: DataFrame, max_distance: int, block_size: int = 1 << 18
) -> DataFrame:
    """Return edges (node, neighbour) with the same connected components as all similar pairs.

    Each task emits fewer edges than it has fingerprints, regardless of how many pairs it finds.
    """
    blocks = materialize(_gray_blocks(df, block_size), "blocks")
    num_blocks = (blocks.agg(F.max("node")).first()[0] or 0) + 1
    pairs = _candidate_block_pairs(
        blocks.drop("fingerprints"), num_blocks, max_distance
    )
    probes = F.filter(
        "fingerprints",
        lambda fp: _hamming_lower_bound(fp, fp, F.col("home")) <= max_distance,
    )
    probes_df = pairs.join(blocks, F.col("guest") == F.col("node")).select(
        F.col("home.node").alias("block"),
        (F.col("guest") == F.col("home.node")).alias("is_home"),
        probes.alias("probes"),
    )
    by_block = probes_df.repartitionById(num_blocks, "block").sortWithinPartitions(
        "block", F.desc("is_home")
    )
    search = partial(_search_blocks, max_distance=max_distance)
    return map_batches(by_block, search, "node long, neighbour long")


def _gray_blocks(df: DataFrame, block_size: int) -> DataFrame:
    """Range-partition by Gray rank into blocks: node, fingerprints, and their bitwise AND and OR."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(math.ceil(df.count() / block_size), parallelism)
    ranked = (
        df.select("fingerprint").distinct().withColumn("rank", F.col("fingerprint"))
    )
    for shift in GRAY_SHIFTS:
        ranked = ranked.withColumn(
            "rank", F.expr(f"rank ^ shiftrightunsigned(rank, {shift})")
        )
    # Flip the sign bit so that signed longs sort in unsigned order.
    partitioned = ranked.repartitionByRange(
        num_blocks, F.expr("rank ^ shiftleft(1L, 63)")
    )
    return (
        partitioned.withColumn("node", F.spark_partition_id())
        .groupBy("node")
        .agg(
            F.collect_list("fingerprint").alias("fingerprints"),
            F.bit_and("fingerprint").alias("in_all"),
            F.bit_or("fingerprint").alias("in_any"),
        )
    )


def _hamming_lower_bound(and_mask: Column, or_mask: Column, node: Column) -> Column:
    """Return a Hamming distance lower bound between fingerprints with these masks and a subtree."""
    left_only = and_mask.bitwiseAND(F.bitwise_not(node["in_any"]))
    return F.bit_count(
        left_only.bitwiseOR(node["in_all"].bitwiseAND(F.bitwise_not(or_mask)))
    )


def _candidate_block_pairs(
    blocks: DataFrame, num_blocks: int, max_distance: int
) -> DataFrame:
    """Traverse the upper index levels for candidate block pairs, pruning by Hamming lower bound.

    Each pair appears once: ``home`` is the build-side block and ``guest`` the probe-side block id.
    """
    shifts = range(0, max((num_blocks - 1).bit_length(), 1), _LEVEL_BITS)
    root = blocks.select(
        F.shiftright("node", shifts.stop).alias("low_parent")
    ).distinct()
    pairs = root.withColumn("high_parent", root.low_parent)
    low = F.col("low")
    high = F.col("high")
    for shift in reversed(shifts):
        nodes = (
            blocks.groupBy(F.shiftright("node", shift).alias("node"))
            .agg(
                F.bit_and("in_all").alias("in_all"), F.bit_or("in_any").alias("in_any")
            )
            .select(
                F.shiftright("node", _LEVEL_BITS), F.struct("node", "in_all", "in_any")
            )
        )
        pairs = (
            pairs.select("low_parent", "high_parent")
            .join(nodes.toDF("low_parent", "low"), "low_parent")
            .join(nodes.toDF("high_parent", "high"), "high_parent")
            .where(low["node"] <= high["node"])
            .where(
                _hamming_lower_bound(low["in_all"], low["in_any"], high) <= max_distance
            )
            .withColumns({"low_parent": low["node"], "high_parent": high["node"]})
        )
    # Choose the build side by hash to balance the probe load across blocks.
    is_low_build_side = F.hash(low["node"], high["node"]) < 0
    return pairs.select(
        F.when(is_low_build_side, low).otherwise(high).alias("home"),
        F.when(is_low_build_side, high["node"]).otherwise(low["node"]).alias("guest"),
    )


def _search_blocks(batches: Batches, max_distance: int) -> Batches:
    """Index each build-side block, then query it with itself and the probe blocks that follow."""
    buffer = [np.zeros((2, 0), np.uint64)]
    num_buffered = 0
    for batch in batches:
        for is_build_side, probes in zip(batch["is_home"].to_pylist(), batch["probes"]):
            probes = probes.values.to_numpy().view(np.uint64)
            if is_build_side:
                index = GrayIndex(probes)
            for pairs in index.search(probes, max_distance):
                buffer.append(pairs[:, pairs[0] != pairs[1]])
                num_buffered += buffer[-1].shape[1]
                if num_buffered > _MAX_BUFFERED_LINKS:
                    buffer = [spanning_links(np.hstack(buffer))]
                    num_buffered = 0
    node, neighbour = spanning_links(np.hstack(buffer)).astype(np.int64)
    yield pa.record_batch({"node": node, "neighbour": neighbour})
