"""Normalize SKUs by stripping seller-added prefixes and suffixes.

Normalization is defined in steps. If the SKU has dots, the first step selects one dot-separated
segment. Each later step truncates at the last hyphen, until the value has a protected suffix or no
hyphen after its first character. The stopping point follows from the value, so no loop is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def pick_dotted_piece(sku: Column) -> Column:
    """Extract the first hyphenated segment minus its last suffix, falling back to the last segment.

    Returns an empty string if the SKU has no dot or no segment matches.
    """
    segment = F.regexp_extract(sku, r"(?:\A|\.)([^.]+(?=-)|[^.]++\z)", 1)
    return F.when(sku.contains("."), segment).otherwise("")


def strip_suffixes(value: Column, protected_suffixes: Sequence[str]) -> Column:
    """Truncate a dot-free value after its last protected suffix, or else strip all suffixes."""
    protected_pattern = (
        "|".join(rf"\Q{suffix}\E" for suffix in protected_suffixes) or "(?!)"
    )
    return F.regexp_extract(
        value, rf"(?s)\A(?:.*(?:{protected_pattern})(?=-|\z)|.[^-]*)", 0
    )


def hyphen_count(value: Column) -> Column:
    """Count the hyphens in a value."""
    return F.length(value) - F.length(F.replace(value, F.lit("-")))
