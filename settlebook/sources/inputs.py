"""Input tables for the accounting close and their declared schemas."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from settlebook.operators.keyed import union_tables
from settlebook.rules import DEFAULT_RULES, Rules
from settlebook.session import run_concurrently
from settlebook.sources.folders import Folder
from settlebook.terms import STATEMENT_FIELDS

_FILES_SCHEMA = "path string, modified_at timestamp, content binary"

# row_seq is the load-order sequence number, unique within each table. Amounts arrive as strings.
SCHEMAS = {
    "statement_lines": (
        "row_seq bigint, batch_label string, country string, file_name string, line_no bigint, "
        + ", ".join(f"{name} string" for name in STATEMENT_FIELDS)
    ),
    "erp_orders": (
        "row_seq bigint, doc_id bigint, order_id string, customer_name string, doc_type string, "
        "item string, amount string"
    ),
    "erp_payments": (
        "row_seq bigint, booked_date date, customer_name string, memo string, doc_type string, "
        "amount string, account_id string"
    ),
    "customer_ids": "row_seq bigint, customer_code string, customer_id string",
    "products": (
        "row_seq bigint, sku string, product_name string, asin string, product string, "
        "brand string, product_type string"
    ),
    "statement_files": _FILES_SCHEMA,
    "erp_files": _FILES_SCHEMA,
    "fee_accounts": "amount_description string, account_id string",
    "brand_accounts": "brand string, account_id string",
    "ledger_accounts": "account_id string, account_name string",
    "market_regions": "country string, region_path string",
    "tax_agencies": "customer_name string",
}


def _get_scan_paths(df: DataFrame) -> list[str]:
    """Return the root paths of a plain file scan, or an empty list for any other plan."""
    plan = df._jdf.queryExecution().analyzed()
    is_scan = plan.nodeName() == "LogicalRelation"
    if not is_scan or plan.relation().getClass().getSimpleName() != "HadoopFsRelation":
        return []
    return plan.relation().location().rootPaths().mkString("\n").splitlines()


class InputError(ValueError):
    """Raised when an input table is unknown, missing or lacks required columns."""


class Inputs:
    """Provides the input tables by name, as in ``inputs["products"]``.

    Each table is the DataFrame passed under its name, or else ``<data_dir>/<name>.parquet``. Tables
    are loaded lazily, so a job needs only the ones it reads. Rules come from the ``rules``
    argument, falling back to ``<data_dir>/rules.json`` and then to the defaults.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str | None = None,
        rules: Rules | None = None,
        **tables: DataFrame,
    ):
        unknown = sorted(tables.keys() - SCHEMAS.keys())
        if unknown:
            raise InputError(f"unknown input tables: {', '.join(unknown)}")
        self.spark = spark
        self.data_dir = data_dir
        self.rules = rules or self._stored_rules()
        self._given = tables
        self._opened = dict(tables)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.spark.read.schema(SCHEMAS[name]).parquet(
                self._path(name)
            )
        return self._opened[name]

    def _stored_rules(self) -> Rules:
        text = self.data_dir and Folder(self.spark, self.data_dir).read_text(
            "rules.json"
        )
        return Rules.from_dict(json.loads(text)) if text else DEFAULT_RULES

    def _path(self, name: str) -> str:
        if self.data_dir is None:
            raise InputError(f"the input table {name} was not given")
        return f"{self.data_dir}/{name}.parquet"

    def replacing(self, **tables: DataFrame) -> Inputs:
        """Return a copy of these inputs with the given tables overridden."""
        return Inputs(
            self.spark, self.data_dir, self.rules, **{**self._given, **tables}
        )

    def has(self, name: str) -> bool:
        """Return whether a table was passed in or exists in ``data_dir``."""
        return name in self._given or (
            self.data_dir is not None
            and Folder(self.spark, self.data_dir).holds(f"{name}.parquet")
        )

    def marks(self, *names: str) -> dict[str, int]:
        """Return a change-detection fingerprint for each of the named tables that exists.

        A plain file scan is fingerprinted by file paths, sizes and modification times, without
        opening the files. Any other DataFrame is fingerprinted by hashing its rows.
        """

        def hash_rows(name: str) -> DataFrame:
            df = self[name]
            if paths := _get_scan_paths(df):
                reader = self.spark.read.format("binaryFile").option(
                    "recursiveFileLookup", True
                )
                df = reader.load(paths).drop("content")
            digest = F.xxhash64(F.to_json(F.struct("*"), {"timeZone": "UTC"})).cast(
                "decimal(20)"
            )
            return df.select(F.lit(name).alias("name"), digest.alias("digest"))

        fingerprints = dict.fromkeys(filter(self.has, names), 0)
        hash_sums = (
            union_tables(*map(hash_rows, fingerprints)).groupBy("name").sum().collect()
            if fingerprints
            else []
        )
        return fingerprints | {name: int(total) for name, total in hash_sums}

    def _missing_columns(self, name: str) -> list[str]:
        if not self.has(name):
            return [f"{name}.*"]
        df = self._given.get(name) or self.spark.read.parquet(self._path(name))
        expected_columns = StructType.fromDDL(SCHEMAS[name]).names
        return [
            f"{name}.{column}"
            for column in expected_columns
            if column not in df.columns
        ]

    def validate(self, *names: str) -> None:
        """Raise ``InputError`` if tables lack declared columns, which would be read as nulls."""
        checks = (lambda name=name: self._missing_columns(name) for name in names)
        missing = [
            column
            for columns in run_concurrently(self.spark, checks)
            for column in columns
        ]
        if missing:
            raise InputError(f"missing input columns: {', '.join(missing)}")
