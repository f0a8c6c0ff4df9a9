"""Pre-tokenization patterns whose Unicode character classes match the tokenizer libraries."""

from __future__ import annotations

import sys
from functools import cache
from itertools import groupby

import numpy as np
import regex
import tiktoken

_ALPHANUMERIC = r"[\p{L}\p{N}]"


def compile_split_pattern(pattern: str) -> regex.Pattern:
    """Compile a pattern, restricting letters and digits to those that tiktoken recognizes.

    The regex package may use a newer Unicode version and would split differently on new characters.
    """
    if excluded := _newer_alphanumerics():
        pattern = regex.sub(
            r"\\p\{[LN]\w?\}", lambda match: f"[{match[0]}--[{excluded}]]", pattern
        )
    return regex.compile(pattern, regex.VERSION1)


@cache
def _newer_alphanumerics() -> str:
    """Return character class ranges for letters and digits recognized by regex but not tiktoken."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    regex_chars = "".join(regex.findall(f"{_ALPHANUMERIC}+", all_chars))
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "", pat_str=_ALPHANUMERIC, mergeable_ranks=ranks, special_tokens={}
    )
    new_chars = sorted(
        set(regex_chars) - set(encoding.decode(encoding.encode_ordinary(regex_chars)))
    )
    runs = (
        list(run)
        for _, run in groupby(enumerate(new_chars), lambda item: ord(item[1]) - item[0])
    )
    return "".join(f"{run[0][1]}-{run[-1][1]}" for run in runs)
