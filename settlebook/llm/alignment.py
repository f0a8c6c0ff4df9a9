"""Cross-tokenizer alignment: match the tokens of two vocabularies by overlapping byte spans.

Used for distillation between models with different tokenizers and for initializing the embeddings
of a new vocabulary. Each text is encoded by a byte-level BPE (A) and a SentencePiece model (B).
Token boundaries shared by both encodings split the text into *groups*. A *link* is an A token and
a B token whose byte spans overlap.

Most groups consist of one token on each side with identical bytes. The identity map, an array from
each A id to its identical B id, detects these, and each task counts them in a vocabulary-sized
vector. Only links in irregular groups are shuffled as id pairs, after per-task pre-aggregation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.llm.common.arrays import (
    binary_array,
    flatten_binary,
    list_array,
    lengths_to_offsets,
    run_starts,
)
from settlebook.llm.common.documents import utf8
from settlebook.llm.common.tasks import schema_with, slice_batches, with_computed
from settlebook.llm.common.vocabulary import broadcast_file
from settlebook.llm.tokenizer_pair import Vocabularies, load_pair
from settlebook.operators.keyed import look_up
from settlebook.sources.scratch import materialize
from settlebook.tasks import Batches, map_batches

_SLICE_BYTES = 1 << 19
_PAIRS_PER_AGGREGATION = 1 << 22


class Links:
    """Token links for a batch of encoded documents, in byte order.

    Each span between consecutive token boundaries, from either tokenizer, is exactly one link.
    """

    def __init__(self, vocabs: Vocabularies, documents: pa.RecordBatch):
        self.known, self.documents = vocabs, documents
        self.a = vocabs.unpack(documents["a_ids"])
        self.b = vocabs.unpack(documents["b_ids"])
        self.a_bounds = lengths_to_offsets(
            pc.binary_length(vocabs.a_tokens).to_numpy().take(self.a.values)
        )
        b_bounds = lengths_to_offsets(
            pc.binary_length(vocabs.b_tokens).to_numpy().take(self.b.values)
        )
        end_flags = np.zeros(self.a_bounds[-1] + 1, np.uint8)
        end_flags[self.a_bounds[1:]] = 1
        end_flags[b_bounds[1:]] += 2
        end_flags = end_flags.take(np.flatnonzero(end_flags > 0))

        # Token index of each link, followed by the total token count.
        self.a_place = lengths_to_offsets(end_flags & 1)
        self.b_place = lengths_to_offsets(end_flags >> 1)
        self.a_id = self.a.values.take(self.a_place[:-1]).astype(np.intp)
        self.b_id = self.b.values.take(self.b_place[:-1])
        self.is_identical = vocabs.identity.take(self.a_id) == self.b_id
        # Index of the first link in each document and group, followed by the total link count.
        self.offsets = np.searchsorted(self.a_place, self.a.offsets)
        self.groups = np.append(0, np.flatnonzero(end_flags == 3) + 1)

    def irregular(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and packed id pairs of links between non-identical tokens."""
        link_idx = np.flatnonzero(~self.is_identical)
        return link_idx, self.a_id.take(link_idx) * len(
            self.known.b_tokens
        ) + self.b_id.take(link_idx)

    def owners(self, link_idx: np.ndarray) -> np.ndarray:
        """Return the document index of each link. ``link_idx`` must be sorted."""
        counts = np.diff(np.searchsorted(link_idx, self.offsets))
        return np.repeat(np.arange(len(counts)), counts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum per-link values by document."""
        return np.diff(lengths_to_offsets(values)[self.offsets])

    def notation(self) -> pa.Array:
        """Serialize each document's groups as a string such as ``a1,a2|b1;a3|b2,b3``."""
        a_size = len(self.known.a_tokens)
        b_size = len(self.known.b_tokens)
        a_starts = self.a_place.take(self.groups)
        b_starts = self.b_place.take(self.groups)
        a_codes = self.a.values.astype(np.int32)
        b_codes = self.b.values + np.int32(2 * a_size)
        a_codes[a_starts[1:] - 1] += a_size
        b_codes[b_starts[1:] - 1] += b_size
        b_codes[self.b.offsets[self.b.offsets > 0] - 1] += b_size
        codes = np.empty(len(a_codes) + len(b_codes), np.int32)
        codes[np.arange(len(a_codes)) + np.repeat(b_starts[:-1], np.diff(a_starts))] = (
            a_codes
        )
        codes[np.arange(len(b_codes)) + np.repeat(a_starts[1:], np.diff(b_starts))] = (
            b_codes
        )
        data, byte_offsets = flatten_binary(
            _build_id_strings(a_size, b_size).take(codes)
        )
        return binary_array(data, byte_offsets[self.a.offsets + self.b.offsets]).view(
            pa.string()
        )


@cache
def _build_id_strings(a_size: int, b_size: int) -> pa.Array:
    """Build a lookup array of every decimal token id with each delimiter that can follow it."""
    suffixes = [
        (a_size, ","),
        (a_size, "|"),
        (b_size, ","),
        (b_size, ";"),
        (b_size, ""),
    ]
    return pa.array(
        [f"{token_id}{sep}" for size, sep in suffixes for token_id in range(size)]
    )


@dataclass(frozen=True)
class TokenAlignment:
    """A corpus encoded by both tokenizers and materialized for the current Spark application.

    A's input is prefixed with a space; B adds that space itself. Special-token strings are treated
    as plain text. A text has no tokens if it is null or empty, or if either encoding fails to
    round-trip, as with text containing U+2581. Every row is a document, even if its id is null or
    duplicated, and other columns are ignored. Empty input produces empty results. A task needs
    about 100 bytes of memory per byte of its longest text.
    """

    encoded: DataFrame
    vocabularies: Broadcast[Vocabularies]

    @classmethod
    def build(cls, docs_df: DataFrame, a_path: str, b_path: str) -> TokenAlignment:
        """Encode each full text with a ``tokenizers`` file (A) and a SentencePiece model (B)."""
        spark = docs_df.sparkSession
        a_file = broadcast_file(spark, a_path)
        b_file = broadcast_file(spark, b_path)
        vocabs_bc = spark.sparkContext.broadcast(
            load_pair(a_file.value, b_file.value).vocabularies
        )

        def encode(texts: pa.Array) -> list[pa.Array]:
            return load_pair(a_file.value, b_file.value).encode(texts)

        texts_df = docs_df.select("doc_id", "text")
        ids_df = with_computed(
            texts_df, [utf8()], "a_ids binary, b_ids binary", encode, ["text"]
        )
        indexed_df = ids_df.withColumn("row", F.monotonically_increasing_id())
        return cls(materialize(indexed_df, "ids"), vocabs_bc)

    def groups(self) -> DataFrame:
        """Return one row per group with doc_id, start, end, a_ids and b_ids.

        ``start`` and ``end`` are byte offsets into the space-prefixed text.
        """

        def build_group_columns(links: Links) -> dict:
            a_starts = links.a_place[links.groups]
            b_starts = links.b_place[links.groups]
            doc_idx = links.owners(links.groups[:-1])
            bounds = links.a_bounds[a_starts]
            doc_starts = links.a_bounds[links.a.offsets[doc_idx]]
            return {
                "doc_id": links.documents["doc_id"].take(doc_idx),
                "start": bounds[:-1] - doc_starts,
                "end": bounds[1:] - doc_starts,
                "a_ids": list_array(links.a.values.astype(np.int32), a_starts),
                "b_ids": list_array(links.b.values.astype(np.int32), b_starts),
            }

        added_schema = "start long, end long, a_ids array<int>, b_ids array<int>"
        return self._from_links(
            self.encoded, build_group_columns, ["doc_id"], added_schema
        )

    def pair_counts(self) -> DataFrame:
        """Return the document frequency (n_docs) of each linked (a_id, b_id) pair.

        ``is_identical`` marks the pairs in the identity map.
        """
        return self._counts.select("a_id", "b_id", "n_docs", "is_identical")

    def vocabulary_map(self) -> DataFrame:
        """Map each observed a_id to the linked b_id with the highest document frequency (n_docs).

        Ties are broken by the smallest b_id.
        """
        best = F.min(
            F.struct((-F.col("n_docs")).alias("order"), "b_id", "n_docs")
        ).alias("best")
        return (
            self._counts.groupBy("a_id")
            .agg(best)
            .select("a_id", "best.b_id", "best.n_docs")
        )

    def documents(self, broadcast_pairs: int = 1 << 21) -> DataFrame:
        """Return each document's alignment and corpus frequency statistics for its links.

        Columns are doc_id, token counts n_a and n_b, n_groups, n_links, n_best (links with the
        highest count for their A id, including ties), count_sum (summed over its links), and
        ``groups`` formatted as ``a1,a2|b1;a3|b2,b3``. Documents without tokens get zeros and ''.

        Counts are broadcast for the identity map and up to ``broadcast_pairs`` of the most frequent
        other pairs. Counts for the remaining pairs are looked up with a join.
        """
        min_count, has_rare_pairs = self._least_count_among(broadcast_pairs)
        is_frequent = ~F.col("is_identical") & (F.col("n_docs") >= min_count)
        frequent_table = (
            self._counts.where(is_frequent).select("pair", "n_docs").toArrow()
        )
        pairs, counts = (
            np.append(-1, col.to_numpy()) for col in frequent_table.sort_by("pair")
        )
        identity_count = F.max(
            F.when(F.col("is_identical"), F.col("n_docs")).otherwise(0)
        )
        vectors = self._by_a_id(identity_count, F.max("n_docs"))
        counts_bc = self.encoded.sparkSession.sparkContext.broadcast(
            (pairs, counts, *vectors)
        )

        def score_documents(links: Links) -> dict:
            pairs, counts, identity_counts, max_counts = counts_bc.value
            doc_freqs, (irregular_idx, pair_keys) = (
                identity_counts.take(links.a_id),
                links.irregular(),
            )
            positions = np.searchsorted(pairs, pair_keys, "right") - 1
            doc_freqs[irregular_idx] = counts.take(positions) * (
                pairs.take(positions) == pair_keys
            )
            is_best = doc_freqs == max_counts.take(links.a_id)
            rare_sums = links.documents
            return {
                "doc_id": links.documents["doc_id"],
                "n_a": np.diff(links.a.offsets),
                "n_b": np.diff(links.b.offsets),
                "n_groups": np.diff(np.searchsorted(links.groups, links.offsets)),
                "n_links": np.diff(links.offsets),
                "n_best": links.sums(is_best)
                + rare_sums["n_best"].fill_null(0).to_numpy(),
                "count_sum": links.sums(doc_freqs)
                + rare_sums["count_sum"].fill_null(0).to_numpy(),
                "groups": links.notation(),
            }

        if has_rare_pairs:
            docs_df = self.encoded.join(
                self._rare_link_sums(counts_bc, min_count), "row", "left"
            )
        else:
            docs_df = self.encoded.withColumns(
                {"n_best": F.lit(0), "count_sum": F.lit(0)}
            )
        size_fields = "n_a long, n_b long, n_groups long, n_links long"
        added_schema = f"{size_fields}, n_best long, count_sum long, groups string"
        return self._from_links(docs_df, score_documents, ["doc_id"], added_schema)

    def _from_links(
        self,
        df: DataFrame,
        build_columns: Callable[[Links], dict],
        passthrough_cols: list[str],
        added_schema: str,
    ) -> DataFrame:
        vocabs_bc = self.vocabularies

        def process_partition(batches: Batches) -> Batches:
            return (
                pa.record_batch(build_columns(links))
                for links in _iter_links(batches, vocabs_bc.value)
            )

        return map_batches(
            df, process_partition, schema_with(df, passthrough_cols, added_schema)
        )

    @cached_property
    def _counts(self) -> DataFrame:
        vocabs_bc = self.vocabularies
        b_size = len(self.vocabularies.value.b_tokens)
        ids_df = self.encoded.select("a_ids", "b_ids")
        schema = "is_identical boolean, pair array<long>, n_docs array<long>"
        task_counts_df = map_batches(
            ids_df, lambda batches: _count_links(batches, vocabs_bc.value), schema
        )
        task_counts_df = materialize(task_counts_df, "link-counts")
        entries = F.arrays_zip("pair", "n_docs")
        identity_df = (
            task_counts_df.where("is_identical")
            .select(F.posexplode(entries))
            .where("col.n_docs > 0")
            .groupBy("pos")
            .agg(F.max("col.pair").alias("pair"), F.sum("col.n_docs").alias("n_docs"))
            .selectExpr("pair", "n_docs", "true AS is_identical")
        )
        irregular_df = (
            task_counts_df.where("NOT is_identical")
            .select(F.inline(entries))
            .groupBy("pair")
            .agg(F.sum("n_docs").alias("n_docs"), F.lit(False).alias("is_identical"))
        )
        counts_df = identity_df.unionByName(irregular_df).selectExpr(
            "*", f"int(pair div {b_size}) AS a_id", f"int(pair % {b_size}) AS b_id"
        )
        return materialize(counts_df, "pair-counts")

    def _by_a_id(self, *aggregates: Column) -> np.ndarray:
        """Group pair counts by A id and collect each aggregate as a dense vector indexed by it."""
        a_id, *values = self._counts.groupBy("a_id").agg(*aggregates).toArrow().columns
        vectors = np.zeros(
            (len(values), len(self.vocabularies.value.a_tokens)), np.int64
        )
        vectors[:, a_id.to_numpy()] = [column.to_numpy() for column in values]
        return vectors

    def _least_count_among(self, pair_budget: int) -> tuple[int, bool]:
        """Find a count threshold met by at most ``pair_budget`` irregular pairs.

        Returns the threshold and whether any irregular pair falls below it.
        """
        bits = F.length(F.bin("n_docs")).alias("bits")
        histogram = (
            self._counts.where("NOT is_identical").groupBy(bits).count().collect()
        )
        for bit_length, n_pairs in sorted(histogram, reverse=True):
            if (pair_budget := pair_budget - n_pairs) < 0:
                return 1 << bit_length, True
        return 1, False

    def _rare_link_sums(self, counts_bc: Broadcast, min_count: int) -> DataFrame:
        """Compute n_best and count_sum per ``row`` for links whose counts were not broadcast."""

        def extract_rare_links(links: Links) -> dict:
            frequent_pairs, (irregular_idx, pair_keys) = (
                counts_bc.value[0],
                links.irregular(),
            )
            is_rare = (
                frequent_pairs.take(
                    np.searchsorted(frequent_pairs, pair_keys, "right") - 1
                )
                != pair_keys
            )
            doc_idx = links.owners(irregular_idx[is_rare])
            return {
                "row": links.documents["row"].take(doc_idx),
                "pair": pair_keys[is_rare],
            }

        max_counts_df = self._counts.groupBy("a_id").agg(
            F.max("n_docs").alias("highest")
        )
        rare_pairs_df = self._counts.where(
            ~F.col("is_identical") & (F.col("n_docs") < min_count)
        )
        links_df = self._from_links(
            self.encoded, extract_rare_links, ["row"], "pair long"
        )
        sums_df = (
            look_up(
                links_df,
                look_up(rare_pairs_df, max_counts_df, ["a_id"]),
                ["pair"],
                "inner",
            )
            .groupBy("row")
            .agg(
                F.expr("count_if(n_docs = highest) AS n_best"),
                F.sum("n_docs").alias("count_sum"),
            )
        )
        return materialize(sums_df, "rare-links")


def _iter_links(batches: Batches, vocabs: Vocabularies) -> Iterator[Links]:
    return (
        Links(vocabs, documents) for documents in slice_batches(batches, _SLICE_BYTES)
    )


def _count_links(batches: Batches, vocabs: Vocabularies) -> Batches:
    """Compute the document frequency of each linked pair within a task.

    An identity-map pair can also be linked by chance inside an irregular group. Such links are
    added to the identity vector too, so the document is counted only once.
    """
    a_size = len(vocabs.a_tokens)
    b_size = len(vocabs.b_tokens)
    identity_counts = np.zeros(a_size, np.int64)
    pair_buffer = []
    for links in _iter_links(batches, vocabs):
        identity_idx = np.flatnonzero(links.is_identical)
        for a_ids in np.split(
            links.a_id.take(identity_idx), np.searchsorted(identity_idx, links.offsets)
        ):
            # NumPy fancy indexing increments a repeated id only once.
            identity_counts[a_ids] += 1
        irregular_idx, pair_keys = links.irregular()
        doc_pair_keys = np.sort(
            links.owners(irregular_idx) * (a_size * b_size) + pair_keys
        )
        pair_buffer.append(doc_pair_keys[run_starts(doc_pair_keys)] % (a_size * b_size))
        if sum(map(len, pair_buffer)) >= _PAIRS_PER_AGGREGATION:
            yield _build_count_batch(
                False, *np.unique_counts(np.concatenate(pair_buffer))
            )
            pair_buffer = []
    if pair_buffer:
        yield _build_count_batch(False, *np.unique_counts(np.concatenate(pair_buffer)))
    yield _build_count_batch(
        True, np.arange(a_size) * b_size + vocabs.identity, identity_counts
    )


def _build_count_batch(
    is_identical: bool, pairs: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {"is_identical": [is_identical], "pair": [pairs], "n_docs": [counts]}
    )
