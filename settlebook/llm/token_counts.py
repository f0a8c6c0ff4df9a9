"""Token counts by section or field that sum to the document's total token count.

Encoding each part separately gives wrong counts because tokens can cross part boundaries. Instead,
each document is encoded once, each token is mapped to its character span, and the spans are joined
to the parts. A token contained in a part counts toward that part. A token that crosses a boundary
is assigned to one part by an attribution rule:

* ``largest``: the part with the largest character overlap, with ties going to the earliest;
* ``first``: the part whose overlap with the token starts first;
* ``last``: the part whose overlap with the token ends last.

Each function returns one row per part: doc_id, part (zero-based index), name, start and end
(character offsets), n_tokens, n_crossing (how many of those the rule assigned) and doc_tokens. Rows
are processed independently of their ids. Null text is treated as empty; other columns are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.llm.common.arrays import (
    flatten_binary,
    lengths_to_offsets,
    expand_ranges,
    run_starts,
)
from settlebook.llm.common.tasks import schema_with, slice_batches
from settlebook.llm.common.vocabulary import SPLIT_PATTERN, broadcast_file, parse_ranks
from settlebook.llm.prefix_table import load_encoder
from settlebook.tasks import Batches, map_batches

# Each rule scores a part from the start and end of its overlap with a token; the highest wins.
ATTRIBUTION_RULES = {
    "largest": lambda start, end: end - start,
    "first": lambda start, end: -start,
    "last": lambda start, end: end,
}

_SPANS_TYPE = pa.list_(
    pa.struct({"name": pa.string(), "start": pa.int64(), "end": pa.int64()})
)
_COUNTS_SCHEMA = "part int, name string, start long, end long, n_tokens long, n_crossing long, doc_tokens long"
_SECTION_END = re.compile(r"\A[^\n]*?[.!?]\s+|\n\s*")


def count_by_section(
    docs: DataFrame, ranks_path: str, rule: str = "largest"
) -> DataFrame:
    """Count the tokens in each text's ``lead`` (first sentence) and in each ``paragraph``.

    Sections cover the whole text and include their trailing whitespace. An empty text yields an
    empty lead, and an empty DataFrame yields no rows. Each text is encoded in full by one task.
    """

    def get_sections(batch: pa.RecordBatch) -> pa.Array:
        return pa.array(
            list(map(_split_sections, batch["text"].to_pylist())), _SPANS_TYPE
        )

    return _attribute_tokens(
        docs.select("doc_id", _text("text")), get_sections, ranks_path, rule
    )


def count_by_field(
    df: DataFrame,
    fields: Sequence[str],
    ranks_path: str,
    separator: str = "\n",
    rule: str = "largest",
) -> DataFrame:
    """Count tokens per field in the concatenated text. Fields include their trailing separator."""
    texts = [F.concat(_text(name), F.lit(separator)) for name in fields[:-1]] + [
        _text(fields[-1])
    ]
    start, spans = F.lit(0), []
    for name, text in zip(fields, texts):
        end = start + F.length(text)
        spans.append(
            F.struct(F.lit(name).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end
    docs = df.select(
        "doc_id", F.concat(*texts).alias("text"), F.array(*spans).alias("spans")
    )
    return count_in_spans(docs, "spans", ranks_path, rule)


def count_in_spans(
    docs: DataFrame, spans_col: str, ranks_path: str, rule: str = "largest"
) -> DataFrame:
    """Count the tokens in each (name, start, end) span listed in ``spans_col``.

    Spans may overlap or leave gaps. They are clipped to the text, and a null bound defaults to the
    start or end of the text. A document without spans yields no rows.
    """
    parts = F.col(spans_col).cast("array<struct<name: string, start: long, end: long>>")
    df = docs.select("doc_id", _text("text"), parts.alias("parts"))
    return _attribute_tokens(df, lambda batch: batch["parts"], ranks_path, rule)


def _text(column: str) -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit("")).alias("text")


def _split_sections(text: str) -> list[tuple[str, int, int]]:
    ends = sorted({len(text), *(match.end() for match in _SECTION_END.finditer(text))})
    return [
        ("paragraph" if start else "lead", start, end)
        for start, end in zip([0, *ends], ends)
    ]


def _attribute_tokens(
    df: DataFrame,
    get_parts: Callable[[pa.RecordBatch], pa.Array],
    ranks_path: str,
    rule: str,
) -> DataFrame:
    if rule not in ATTRIBUTION_RULES:
        raise ValueError(f"rule must be one of {', '.join(ATTRIBUTION_RULES)}")
    ranks_bc = broadcast_file(df.sparkSession, ranks_path)

    def count_tokens(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            yield _count_batch(batch, get_parts(batch), ranks_bc.value, rule)

    return map_batches(df, count_tokens, schema_with(df, ["doc_id"], _COUNTS_SCHEMA))


@lru_cache(maxsize=1)
def _load_encoding(rank_file: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    ranks = parse_ranks(rank_file)
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    sizes[list(ranks.values())] = list(map(len, ranks))
    settings = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("ranks", **settings), sizes


def _token_sizes(text: str, rank_file: bytes) -> np.ndarray:
    """Return the byte length of each token in a text."""
    encoding, sizes = _load_encoding(rank_file)
    try:
        return sizes[encoding.encode_to_numpy(text, disallowed_special=())]
    except ValueError:
        # tiktoken's regex engine fails on runs of about a million spaces.
        return sizes[load_encoder(rank_file, SPLIT_PATTERN).encode(pa.array([text]))[0]]


def _count_batch(
    batch: pa.RecordBatch, parts: pa.Array, rank_file: bytes, rule: str
) -> pa.RecordBatch:
    """Count tokens per part with one interval join over the batch's concatenated texts."""
    sizes = [_token_sizes(text, rank_file) for text in batch["text"].to_pylist()]
    data, text_offsets = flatten_binary(batch["text"])
    char_offsets = lengths_to_offsets((data & 0xC0) != 0x80)
    token_offsets = lengths_to_offsets(np.concatenate(sizes))
    # A token that starts inside a multibyte character also covers that character.
    tokens = char_offsets[token_offsets[:-1] + 1] - 1, char_offsets[token_offsets[1:]]

    part_counts = parts.value_lengths().fill_null(0).to_numpy()
    doc, part = expand_ranges(np.zeros_like(part_counts), part_counts)
    bounds = char_offsets[text_offsets]
    names, starts, ends = parts.flatten().flatten()
    starts = np.clip(starts.fill_null(0).to_numpy(), 0, np.diff(bounds)[doc])
    ends = np.clip(ends.fill_null(len(data)).to_numpy(), starts, np.diff(bounds)[doc])
    contained, crossing = _interval_join(
        tokens, bounds[doc] + starts, bounds[doc] + ends, rule
    )
    metadata = {
        "doc_id": batch["doc_id"].take(doc),
        "part": part.astype(np.int32),
        "name": names,
    }
    counts = {"n_tokens": contained + crossing, "n_crossing": crossing}
    totals = {"doc_tokens": np.array(list(map(len, sizes)))[doc]}
    return pa.record_batch(metadata | {"start": starts, "end": ends} | counts | totals)


def _interval_join(
    tokens: tuple[np.ndarray, np.ndarray],
    starts: np.ndarray,
    ends: np.ndarray,
    rule: str,
) -> tuple[np.ndarray, np.ndarray]:
    """Count each part's contained tokens and assigned crossing tokens. Tokens must be sorted."""
    token_starts, token_ends = tokens
    low = np.searchsorted(token_ends, starts, "right")
    high = np.where(ends > starts, np.searchsorted(token_starts, ends), low)
    inner_low = np.clip(np.searchsorted(token_starts, starts), low, high)
    inner_high = np.clip(np.searchsorted(token_ends, ends, "right"), inner_low, high)

    edges = expand_ranges(low, inner_low - low), expand_ranges(
        inner_high, high - inner_high
    )
    part, token = map(np.concatenate, zip(*edges))
    overlap = np.maximum(starts[part], token_starts[token]), np.minimum(
        ends[part], token_ends[token]
    )
    order = np.lexsort((part, starts[part], -ATTRIBUTION_RULES[rule](*overlap), token))
    assigned_parts = part[order][run_starts(token[order])]
    return inner_high - inner_low, np.bincount(assigned_parts, minlength=len(starts))
