"""Synthetic documents and reference implementations for testing the operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from functools import cache
from pathlib import Path
from random import Random

import duckdb
import pyarrow.parquet as pq
import tiktoken
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook.llm.common.vocabulary import SPLIT_PATTERN, parse_ranks, tokenizer_file
from settlebook.llm.jobs import BYTE_RANKS

# Column names that collide with the operators' internal columns or need special handling.
CONFLICTING_COLUMNS = [
    "key",
    "row",
    "data",
    "start",
    "Place",
    "is_cut",
    "_0",
    "_2",
    "a.b",
    "with `tick`",
]

# Synthetic edge cases that tokenizers and splitters often mishandle.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "I'll've  it's   1234567\n\n\nend  ",
    "ΟΔΟΣ İstanbul ǅ ß e\u0301 \u0301 naïve 漢字かな 😀👩‍👩‍👧 \u00a0\u2028\x1c\x85\x00",
    "<|endoftext|> <|ENDOFTEXT|>, a<|startoftext|>b",
    "a" * 3001,
    "=" * 700 + " " * 300 + "x",
]


class CountingFile:
    """File wrapper that tracks the bytes requested by random-access reads in ``fetched``."""

    def __init__(self, file):
        self._file, self.fetched = file, 0

    def __getattr__(self, name: str):
        return getattr(self._file, name)

    def read_at(self, size: int, offset: int) -> bytes:
        self.fetched += size
        return self._file.read_at(size, offset)


def documents(
    spark, texts: Iterable[str | None], ids: Iterable | None = None
) -> DataFrame:
    rows = list(enumerate(texts) if ids is None else zip(ids, texts, strict=True))
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def random_text(rng: Random, n_words: int, alphabet: str = "etaoinshrdlu") -> str:
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, statement: str) -> Counter:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return Counter(connection.execute(statement).fetchall())


@cache
def library_encoding(name: str = BYTE_RANKS) -> tiktoken.Encoding:
    ranks = parse_ranks(Path(tokenizer_file(name)).read_bytes())
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def repeated_spans(
    texts: list[str | None], window_size: int
) -> list[list[tuple[int, int]]]:
    encoded_texts = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + window_size] for i in range(len(data) - window_size + 1)]
        for data in encoded_texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    spans = []
    for data, doc_windows in zip(encoded_texts, windows):
        mask = bytearray(len(data))
        for start in (
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ):
            mask[start : start + window_size] = b"x" * window_size
        spans.append([run.span() for run in re.finditer(b"x+", mask)])
    return spans


def passage_spans(
    texts: list[str | None], window_size: int
) -> list[list[tuple[int, int]]]:
    encoded_texts = [(text or "").encode() for text in texts]
    doc_words = [data.split() for data in encoded_texts]
    windows = [
        [tuple(words[i : i + window_size]) for i in range(len(words) - window_size + 1)]
        for words in doc_words
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    spans = []
    for data, doc_windows in zip(encoded_texts, windows):
        word_matches, mask = list(re.finditer(rb"\S+", data)), bytearray(len(data))
        for word_index in (
            word_index
            for word_index, window in enumerate(doc_windows)
            if counts[window] > 1
        ):
            start = word_matches[word_index].start()
            end = word_matches[word_index + window_size - 1].end()
            mask[start:end] = b"x" * (end - start)
        spans.append([run.span() for run in re.finditer(b"x+", mask)])
    return spans


def remove_spans(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def plain_fingerprint(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = defaultdict(frozenset, {node: frozenset([node]) for node in nodes})
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return dict(components)


def close_groups(fingerprints: Iterable[int], max_distance: int) -> dict:
    fingerprints = set(fingerprints)
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return connected_components(fingerprints, pairs)
