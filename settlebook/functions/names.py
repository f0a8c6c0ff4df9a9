"""Column expressions for file paths, folder names, customer names and memos."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from settlebook.functions.dates import month_index_from_label, period_name
from settlebook.rules import DEFAULT_RULES, Rules


def customer_code(name: Column | str = "customer_name") -> Column:
    """Extract the code from an ERP customer name: the text before the first space."""
    return F.substring_index(name, " ", 1)


def is_unreferenced(rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a booking has no order reference: its memo is null or the placeholder."""
    return F.col("memo").isNull() | (F.col("memo") == rules.placeholder_memo)


def file_name(path: Column | str = "path") -> Column:
    """Extract the file name from a path."""
    return F.substring_index(path, "/", -1)


def batch_of_path(
    path: Column | str, rules: Rules = DEFAULT_RULES
) -> dict[str, Column]:
    """Derive the batch columns from a statement file's path; both are null outside a batch folder.

    For example, ``finance/Marketplace 04 - 2024/DE/Data/1.txt`` yields the batch label
    ``Marketplace 04.2024DE`` and the country ``DE``.
    """
    folder = F.regexp_extract(
        path, rf"(?s)(\Q{rules.marketplace} \E.*)/Data/[^/]+\z", 1
    )
    label = F.replace(F.replace(folder, F.lit("/")), F.lit(" - "), F.lit("."))
    return {
        "batch_label": F.when(folder != "", label),
        "country": F.when(folder != "", F.split_part(path, F.lit("/"), F.lit(-3))),
    }


def batch_folder() -> Column:
    """Build the output folder name for a row's batch.

    The name is normally ``<label>_<country>``. If either value is empty, too long or not path-safe,
    a SHA-1 hash is used instead. Rows without a batch go to ``unassigned``.
    """
    raw_name = F.concat("batch_label", F.lit("_"), "country")
    return (
        F.when(raw_name.rlike(r"\A[A-Za-z0-9 .-]{1,100}_[A-Z0-9]{1,20}\z"), raw_name)
        .when(raw_name.isNull(), "unassigned")
        .otherwise(F.sha1(F.concat(F.sha1("batch_label"), "country")))
    )


def period_folder() -> Column:
    """Build the YYYY-MM folder name for a row's batch period, or ``none`` if it has no period."""
    return F.coalesce(period_name(month_index_from_label()), F.lit("none"))
