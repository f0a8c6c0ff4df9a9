"""Parse the monetary columns of a DataFrame from strings to decimals."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from settlebook.functions import money
from settlebook.operators.keyed import union_tables

AmountParser = Callable[[Column], Column]

STATEMENT_AMOUNT_COLUMNS = ("amount", "total_amount")


def parse_amounts(
    df: DataFrame, columns: Sequence[str], parser: AmountParser
) -> DataFrame:
    """Parse string columns as amounts, keeping unparseable values in ``rejected_<column>``.

    Numeric columns are only cast to the money type, so input already typed by a loader is accepted.
    """
    dtypes = dict(df.dtypes)
    updates = {}
    for name in columns:
        value = F.col(name)
        rejected_col = f"rejected_{name}"
        if dtypes[name] == "string":
            updates[name] = parser(value)
            updates[rejected_col] = F.when(updates[name].isNull(), value)
        else:
            updates[name] = value.cast(money.MONEY)
            if rejected_col not in dtypes:
                updates[rejected_col] = F.lit(None).cast("string")
    return df.withColumns(updates)


def parse_statement_amounts(statement: DataFrame) -> DataFrame:
    """Parse statement amounts, which may use a decimal comma."""
    return parse_amounts(statement, STATEMENT_AMOUNT_COLUMNS, money.statement_amount)


def parse_payment_amounts(erp_payments: DataFrame) -> DataFrame:
    """Parse ERP payment amounts, which use commas as thousands separators."""
    return parse_amounts(erp_payments, ["amount"], money.payment_amount)


def parse_ledger_amounts(erp_orders: DataFrame) -> DataFrame:
    """Parse ERP order line amounts, which contain currency symbols and parentheses."""
    return parse_amounts(erp_orders, ["amount"], money.ledger_amount)


def get_rejected_fields(parsed: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Return one row per unparseable field, with ``id_cols``, source_column and raw_value."""
    rejected_cols = [name for name in parsed.columns if name.startswith("rejected_")]
    value_cols = [
        F.col(name).alias(name.removeprefix("rejected_")) for name in rejected_cols
    ]
    return (
        parsed.where(F.coalesce(*rejected_cols).isNotNull())
        .unpivot(list(id_cols), value_cols, "source_column", "raw_value")
        .where(F.col("raw_value").isNotNull())
    )


def list_rejected_amounts(**parsed_tables: DataFrame) -> DataFrame:
    """Union the rejected fields of the parsed tables, using each keyword as source_table."""
    return union_tables(
        *(
            get_rejected_fields(df, ["row_seq"]).select(
                F.lit(name).alias("source_table"),
                "source_column",
                "row_seq",
                "raw_value",
            )
            for name, df in parsed_tables.items()
        )
    )
