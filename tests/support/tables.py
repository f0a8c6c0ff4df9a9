"""Helpers for writing small input tables and comparing results."""

import os
from collections import Counter
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from settlebook.jobs.sql import plain_sql
from settlebook.sources.inputs import SCHEMAS

Tables = dict[str, list[dict]]

_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(folder: Path, tables: Tables) -> str:
    """Write all input tables as Parquet.

    Missing values are null, and row_seq defaults to the row's 1-based position.
    """
    folder.mkdir(parents=True, exist_ok=True)
    for name, ddl in SCHEMAS.items():
        schema = pa.schema(
            (c, _TYPES[dtype]) for c, dtype in map(str.split, ddl.split(", "))
        )
        rows = [
            {"row_seq": row_seq, **row}
            for row_seq, row in enumerate(tables.get(name, []), 1)
        ]
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)


def read_tables(data_dir: str) -> Tables:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in SCHEMAS
    }


def make_statement_line(
    order_id, description, amount, country="DE", period="04.2024", **fields
) -> dict:
    """Build a raw statement line, defaulting to the item price of a sale."""
    return {
        "batch_label": f"Marketplace {period}{country}",
        "country": country,
        "file_name": "1.txt",
        "line_no": 1,
        "settlement_id": "1",
        "transaction_type": "Order",
        "amount_type": "ItemPrice",
        "order_id": order_id,
        "amount_description": description,
        "amount": amount,
        **fields,
    }


def make_booking(memo, amount: str, **fields) -> dict:
    """Build a payment booking, or a refund booking if the amount is negative."""
    doc_type = "Customer Refund" if amount.startswith("-") else "Payment"
    return {"memo": memo, "amount": amount, "doc_type": doc_type, **fields}


def make_customer_tables(*order_ids: str, code: str = "C1") -> Tables:
    """Build ERP tables with one product line per order, all for the same customer."""
    document = {
        "customer_name": f"{code} Buyer",
        "doc_type": "Sales Order",
        "item": "PRD1",
    }
    return {
        "erp_orders": [
            {"doc_id": n, "order_id": o, **document} for n, o in enumerate(order_ids)
        ],
        "customer_ids": [{"customer_code": code, "customer_id": "901"}],
    }


def run_sql(data_dir: str, query: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        result = connection.execute(query)
        columns = [column[0] for column in result.description]
        return [dict(zip(columns, row, strict=True)) for row in result.fetchall()]


def sql_rows(data_dir: str, name: str) -> list[dict]:
    return run_sql(data_dir, plain_sql(name))


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect columns of a small DataFrame as sorted tuples, with decimals as strings ('1.50')."""
    rows = (df.select(*columns) if columns else df).collect()
    tuples = (
        tuple(str(v) if isinstance(v, Decimal) else v for v in row) for row in rows
    )
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def _round_floats(row: Iterable) -> tuple:
    return tuple(
        round(value, 7) if isinstance(value, float) else value for value in row
    )


def assert_same_rows(actual: DataFrame, expected: list[dict] | DataFrame) -> None:
    """Assert rows match on the columns of ``actual``, ignoring order but counting duplicates."""
    rows = expected.collect() if isinstance(expected, DataFrame) else expected
    columns = actual.columns
    expected_counts = Counter(
        _round_floats(row[name] for name in columns) for row in rows
    )
    actual_counts = Counter(map(_round_floats, actual.collect()))
    missing = list(expected_counts - actual_counts)
    extra = list(actual_counts - expected_counts)
    assert (
        not missing and not extra
    ), f"{columns}\nmissing {missing[:3]}\nextra {extra[:3]}"


def unpack_files(files: list[dict], folder: Path) -> None:
    """Write each row of a delivered-files table to disk, preserving its modification time."""
    for file in files:
        path = folder / file["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"])
        os.utime(path, (0, file["modified_at"].timestamp()))
