"""Binary token files: a corpus as one id stream in patched frame-of-reference (PFOR) blocks.

The files in a directory form one stream in filename order. Each has this little-endian layout:

    blocks          see ``patched_blocks``
    block index     start offset of each block, then the end offset of the last (8 bytes each)
    document index  per document: its id and end token offset within the file (8 bytes each),
                    and a validity flag for the id (1 byte)
    footer          document count and token count (8 bytes each), then "TOKPFOR1"

The two indexes allow random access to any document or token range.
"""

from __future__ import annotations

import struct
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from settlebook.llm.common.arrays import (
    binary_array,
    flatten_binary,
    list_array,
    packed_array,
    weighted_chunks,
)
from settlebook.llm.common.documents import utf8
from settlebook.llm.common.files import list_files, write_dataset
from settlebook.llm.common.tasks import slice_batches, with_computed
from settlebook.llm.common.vocabulary import broadcast_file
from settlebook.llm.patched_blocks import BLOCK_SIZE, pack, unpack
from settlebook.llm.word_encoder import load_word_encoder
from settlebook.session import get_shuffle_partitions
from settlebook.sources.task_files import open_file
from settlebook.tasks import Batches, map_batches

SUFFIX = ".tokens"

_MAGIC_BYTES = b"TOKPFOR1"
_FOOTER = struct.Struct("<qq8s")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("end", "<i8"), ("has_id", "?")])
_TOKENS_PER_BATCH = 1 << 17
_BYTES_PER_BATCH = 1 << 22

# (document ids, concatenated token ids, token count per document)
_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, percentile: float = 90
) -> int:
    """Encode each text in full, append ``end_id``, and write the token ids sorted by doc_id.

    ``path`` is the output directory for ``write_dataset``, and ``tokenizer_path`` is a Hugging Face
    tokenizers file. Returns the number of tokens written. Null text is treated as empty and yields
    only ``end_id``. A null doc_id sorts as the minimum long. Rows with duplicate ids are all kept
    and sorted by text hash. Other columns are ignored. Empty input gives a directory with no files.

    Texts are read once and encoded before the shuffle, so only their token ids are shuffled. Each
    text is encoded whole regardless of length, using a small multiple of its size in memory.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    spark = docs.sparkSession
    tokenizer_bc = broadcast_file(spark, tokenizer_path)
    id_type = load_word_encoder(tokenizer_bc.value).id_type
    n_files = get_shuffle_partitions(spark)
    bounds = _compute_file_bounds(docs, n_files)

    def encode_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches, _BYTES_PER_BATCH):
            ids, offsets = load_word_encoder(tokenizer_bc.value).encode(batch["data"])
            data = binary_array(
                ids.astype(id_type).view(np.uint8), offsets * id_type.itemsize
            )
            file = _assign_file_numbers(
                bounds, batch["place"].to_numpy(), batch["lot"].to_numpy()
            )
            passthrough = {name: batch[name] for name in ("doc_id", "lot")}
            yield pa.record_batch(passthrough | {"data": data, "file": file})

    def append_end_ids(batches: Batches) -> Iterator[_EncodedBatch]:
        for batch in batches:
            data, offsets = flatten_binary(batch["data"])
            ids = data.view(id_type).astype(np.int32)
            offsets = offsets // id_type.itemsize
            yield batch["doc_id"], np.insert(ids, offsets[1:], end_id), np.diff(
                offsets
            ) + 1

    texts = docs.select(F.col("doc_id").cast("long"), utf8().alias("data"))
    texts = texts.withColumns({"place": _place(), "lot": F.xxhash64("data")})
    sorted_df = (
        map_batches(
            texts, encode_batches, "doc_id long, lot long, data binary, file int"
        )
        .repartitionById(n_files, "file")
        .sortWithinPartitions(_place(), "lot")
    )

    def write_partition(file: pa.NativeFile, batches: Batches) -> int:
        return _write_file(
            file, append_end_ids(slice_batches(batches, _BYTES_PER_BATCH)), percentile
        )

    return write_dataset(sorted_df, path, SUFFIX, write_partition)


def read_token_files(
    spark: SparkSession, path: str, packed: bool = False, split_tokens: int = 1 << 23
) -> DataFrame:
    """Read one row per document: doc_id, start (global token offset) and token_ids.

    The ids are an array or, if ``packed``, a binary value of little-endian uint32s. Each input
    split covers the documents that start within a range of ``split_tokens`` tokens in one file.
    Raises ``IncompleteDataset`` if the directory has a missing or extra file.
    """

    def count_tokens(paths: pa.Array) -> list[pa.Array]:
        return [pa.array(map(_read_token_count, paths.to_pylist()), pa.int64())]

    def read_splits(batches: Batches) -> Batches:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(split["path"]) as file:
                stop = split["first"] + split_tokens
                yield from TokenFile(file).batches(
                    split["first"], stop, split["base"], packed
                )

    files = list_files(spark, path, SUFFIX)
    counts_df = with_computed(files, [F.col("path")], "tokens long", count_tokens)
    # The unpartitioned window is small: one row per file.
    base_offset = F.sum("tokens").over(Window.orderBy("path")) - F.col("tokens")
    split_starts = F.sequence(F.lit(0), F.col("tokens") - 1, F.lit(split_tokens))
    splits = counts_df.withColumn("base", base_offset).withColumn(
        "first", F.explode(split_starts)
    )
    schema = (
        f"doc_id long, start long, token_ids {'binary' if packed else 'array<int>'}"
    )
    return map_batches(
        splits.repartition(get_shuffle_partitions(spark)), read_splits, schema
    )


class TokenFile:
    """Random-access reader for an open token file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_offset = file.size() - _FOOTER.size
        footer = file.read_at(_FOOTER.size, max(footer_offset, 0))
        if footer_offset < 0 or not footer.endswith(_MAGIC_BYTES):
            raise ValueError("not a complete token file")
        self.n_documents, self.n_tokens, _ = _FOOTER.unpack(footer)
        self._documents_at = footer_offset - self.n_documents * _DOCUMENT_DTYPE.itemsize
        self._block_index_at = self._documents_at - 8 * (
            -(-self.n_tokens // BLOCK_SIZE) + 1
        )

    def documents(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the index entries and token bounds of documents starting in ``[start, stop)``.

        Uses binary search, so the cost of a lookup barely depends on file size.
        """
        indices = range(self.n_documents)
        low, high = (
            bisect_left(indices, bound, key=self._start_of) for bound in (start, stop)
        )
        entries = self._entries(low, high - low)
        return entries, np.append(self._start_of(low), entries["end"])

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, decoding only the blocks that contain them."""
        if not 0 <= start < stop <= self.n_tokens:
            raise IndexError(
                f"no tokens from {start} to {stop} in a file of {self.n_tokens}"
            )
        first = start // BLOCK_SIZE
        end = -(-stop // BLOCK_SIZE)
        offsets = self._read(
            self._block_index_at + 8 * first, end - first + 1, np.dtype("<i8")
        )
        data = self._read(offsets[0], offsets[-1] - offsets[0], np.dtype(np.uint8))
        return unpack(data, offsets[:-1] - offsets[0])[
            start - first * BLOCK_SIZE : stop - first * BLOCK_SIZE
        ]

    def batches(self, start: int, stop: int, base_offset: int, packed: bool) -> Batches:
        """Yield batches of the documents starting in ``[start, stop)``.

        ``base_offset`` is the total number of tokens in preceding files.
        """
        documents, bounds = self.documents(start, stop)
        for chunk in weighted_chunks(np.diff(bounds), _TOKENS_PER_BATCH):
            entries = documents[chunk]
            offsets = bounds[chunk.start : chunk.stop + 1]
            ids = self.tokens(offsets[0], offsets[-1]).view(np.int32)
            columns = {
                "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
                "start": base_offset + offsets[:-1],
                "token_ids": (packed_array if packed else list_array)(
                    ids, offsets - offsets[0]
                ),
            }
            yield pa.record_batch(columns)

    def _start_of(self, doc_idx: int) -> int:
        return self._entries(doc_idx - 1, 1)["end"][0] if doc_idx else 0

    def _entries(self, first: int, count: int) -> np.ndarray:
        return self._read(
            self._documents_at + first * _DOCUMENT_DTYPE.itemsize,
            count,
            _DOCUMENT_DTYPE,
        )

    def _read(self, offset: int, count: int, dtype: np.dtype) -> np.ndarray:
        return np.frombuffer(self._file.read_at(count * dtype.itemsize, offset), dtype)


def _place() -> Column:
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))


def _compute_file_bounds(docs: DataFrame, n_files: int) -> np.ndarray:
    """Compute doc_id bounds that range-partition documents about evenly, without reading text."""
    quantiles = [i / n_files for i in range(1, n_files + 1)]
    ids = docs.agg(
        F.percentile_approx(_place(), quantiles, max(10 * n_files, 1000))
    ).first()[0]
    return np.array(ids or [], np.int64)[:-1]


def _assign_file_numbers(
    bounds: np.ndarray, keys: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return each document's file number. Rows whose id spans several files are split by hash."""
    first, last = (np.searchsorted(bounds, keys, side) for side in ("left", "right"))
    fraction = (hashes >> 32) + (1 << 31)
    return (first + (fraction * (last - first + 1) >> 32)).astype(np.int32)


def _read_token_count(path: str) -> int:
    with open_file(path) as file:
        return TokenFile(file).n_tokens


def _write_file(
    file: pa.NativeFile, batches: Iterable[_EncodedBatch], percentile: float
) -> int:
    """Stream encoded documents to a file, accumulating only the indexes in memory."""
    block_starts = []
    documents = []
    n_tokens = 0
    buffer = np.zeros(0, np.int32)

    def write_blocks(ids: np.ndarray) -> None:
        data, starts = pack(ids, percentile)
        block_starts.append(starts + file.tell())
        file.write(data)

    for doc_ids, token_ids, counts in batches:
        entries = np.zeros(len(doc_ids), _DOCUMENT_DTYPE)
        entries["doc_id"], entries["has_id"] = doc_ids.fill_null(0), doc_ids.is_valid()
        entries["end"] = n_tokens + np.cumsum(counts)
        documents.append(entries)
        n_tokens = n_tokens + len(token_ids)
        buffer = np.append(buffer, token_ids)
        while len(buffer) > _TOKENS_PER_BATCH:
            write_blocks(buffer[:_TOKENS_PER_BATCH])
            buffer = buffer[_TOKENS_PER_BATCH:]
    write_blocks(buffer)
    file.write(np.concatenate([*block_starts, [file.tell()]]).astype("<i8").tobytes())
    file.write(np.concatenate(documents).tobytes())
    file.write(_FOOTER.pack(sum(map(len, documents)), n_tokens, _MAGIC_BYTES))
    return n_tokens
