"""Parse the lines of a file split into records before its initial quote state is known.

A split may start outside or inside a quoted field. Both cases are tracked together, as the two rows
of each state array. They almost always converge at the first quoted field, because its opening
quote also closes a field that was wrongly assumed to be open.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A quote opens a field only as its first character. Inside a quoted field, "" is an escaped quote.
_QUOTED = '(?:[^"]|"")*'
_UNQUOTED = '(?:[^",][^,]*)?'
_UNCLOSED_FIELD_PREFIX = f'(?:(?:"{_QUOTED}")?{_UNQUOTED},)*"{_QUOTED}'
_OPENS_QUOTED_FIELD = f"^{_UNCLOSED_FIELD_PREFIX}$"
_CONTINUES_QUOTED_FIELD = f'^{_QUOTED}(?:"{_UNQUOTED},{_UNCLOSED_FIELD_PREFIX})?$'


class RecordFragments(NamedTuple):
    """Segments formed by joining lines wherever a record continues under both initial states.

    Attributes:
        texts: The bytes of each segment.
        number: Running count of records started in the split, including this segment.
        is_record: Whether the segment is a complete record.
        is_fragment: Whether it is a partial record. A segment that is neither is an empty line.
        ends_inside: Whether a quoted field is still open after the last segment.
    """

    texts: pa.Array
    number: np.ndarray
    is_record: np.ndarray
    is_fragment: np.ndarray
    ends_inside: np.ndarray


def parse_split_fragments(
    chunks: Iterable[pa.Array], has_quotes: bool, starts_file: bool
) -> Iterator[RecordFragments]:
    """Yield a split's segments, given chunks of its lines with the line feeds removed."""
    state = np.array([False, has_quotes and not starts_file])
    record_count = np.zeros((2, 1), np.int64)
    for lines, in_quotes in _align_to_fragments(chunks, state, has_quotes):
        end_indices = np.append(
            np.flatnonzero(~in_quotes[:, :-1].all(axis=0)), len(lines) - 1
        )
        line_groups = pa.ListArray.from_arrays(
            np.append(0, end_indices + 1).astype(np.int32), lines
        )
        texts = pc.binary_join(line_groups, b"\n")
        ends_inside = in_quotes[:, end_indices]
        starts_inside = np.column_stack([state, ends_inside[:, :-1]])
        is_empty = _to_numpy_mask(pc.equal(texts, b"")) | _to_numpy_mask(
            pc.equal(texts, b"\r")
        )
        starts_record = ~starts_inside & ~is_empty
        record_numbers = record_count + np.cumsum(starts_record, axis=1)
        state = ends_inside[:, -1]
        yield RecordFragments(
            texts,
            record_numbers,
            starts_record & ~ends_inside,
            starts_inside | ends_inside,
            state,
        )
        record_count = record_numbers[:, -1:]


def _align_to_fragments(
    chunks: Iterable[pa.Array], state: np.ndarray, has_quotes: bool
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield lines and the quote state after each, in chunks aligned to segment boundaries."""
    buffered_lines, buffered_states = [], []
    for lines in chunks:
        in_quotes = (
            _ends_inside_quotes(lines, state)
            if has_quotes
            else np.zeros((2, len(lines)), bool)
        )
        state = in_quotes[:, -1]
        boundary = np.flatnonzero(~in_quotes.all(axis=0)).max(initial=-1) + 1
        if boundary:
            states = np.hstack([*buffered_states, in_quotes[:, :boundary]])
            yield pa.concat_arrays([*buffered_lines, lines[:boundary]]), states
            buffered_lines, buffered_states = [], []
        if boundary < len(lines):
            buffered_lines.append(lines[boundary:])
            buffered_states.append(in_quotes[:, boundary:])
    if buffered_lines:
        yield pa.concat_arrays(buffered_lines), np.hstack(buffered_states)


def _ends_inside_quotes(lines: pa.Array, state: np.ndarray) -> np.ndarray:
    """Return whether each line ends inside a quoted field, for both initial states.

    A line either preserves the quote state, inverts it, or resets it regardless of its prior value.
    """
    opens_field, continues_field = (
        _to_numpy_mask(pc.match_substring_regex(lines, pattern))
        for pattern in (_OPENS_QUOTED_FIELD, _CONTINUES_QUOTED_FIELD)
    )
    inversions = np.cumsum(opens_field & ~continues_field)
    last_reset_index = np.maximum.accumulate(
        np.where(opens_field == continues_field, np.arange(len(lines)), -1)
    )
    base_state = np.where(
        last_reset_index >= 0,
        (opens_field - inversions)[last_reset_index],
        state[:, None],
    )
    return (base_state + inversions) % 2 == 1


def _to_numpy_mask(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
