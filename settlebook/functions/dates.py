"""Column expressions for posting dates and accounting periods."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PERIOD_IN_LABEL = r"(?:0[1-9]|1[0-2])\.[0-9]{4}"


def posted_day(text: Column | str = "posted_date") -> Column:
    """Parse a date in strict YYYY-MM-DD or DD.MM.YYYY format; return null for anything else."""
    iso = F.regexp_replace(text, r"\A([0-9]{2})\.([0-9]{2})\.([0-9]{4})\z", "$3-$2-$1")
    return F.regexp_extract(iso, r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z", 0).try_cast(
        "date"
    )


def month_index_from_date(date_col: Column | str) -> Column:
    """Convert a date to a month index: the number of months since January of year 0."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_index_from_label(label: Column | str = "batch_label") -> Column:
    """Parse the MM.YYYY period in a batch label as a month index; see ``month_index_from_date``."""
    period = F.regexp_extract(label, _PERIOD_IN_LABEL, 0)
    return (
        period.substr(4, 4).try_cast("int") * 12
        + period.substr(1, 2).try_cast("int")
        - 1
    )


def period_name(month_index: Column) -> Column:
    """Format a month index as YYYY-MM."""
    formatted = F.format_string(
        "%04d-%02d", F.floor(month_index / 12), month_index % 12 + 1
    )
    return F.when(month_index.isNotNull(), formatted)
