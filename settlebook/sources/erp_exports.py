"""Read the ERP's CSV exports: orders, payments, products and customers."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook.functions.names import customer_code, file_name
from settlebook.operators.amounts import parse_ledger_amounts, parse_payment_amounts
from settlebook.rules import DEFAULT_RULES, Rules
from settlebook.sources import delimited


@dataclass(frozen=True)
class ExportSpec:
    """The file naming and column layout of one ERP export type.

    Attributes:
        name: File name prefix, as in ``<name>_*.csv``.
        columns: Maps each output column to its header name or 1-based position.
        required: Columns that must be non-null for a record to be valid.
        title_records: Number of records before the header.
    """

    name: str
    columns: Mapping[str, str | int]
    required: tuple[str, ...] = ()
    title_records: int = 0

    def files_in(self, files: DataFrame) -> DataFrame:
        """Filter the input files to this export type."""
        return files.where(
            file_name().startswith(f"{self.name}_") & F.col("path").endswith(".csv")
        )

    def parse(self, files: DataFrame) -> DataFrame:
        """Parse the files of this export type with ``delimited.parse_files``."""
        return delimited.parse_files(
            self.files_in(files),
            delimited.COMMA_SEPARATED,
            self.columns,
            self.title_records,
        )

    def usable(self, records: DataFrame) -> DataFrame:
        """Return the valid records with path, modified_at, record_no and the mapped columns."""
        return delimited.filter_well_formed(records).dropna(subset=list(self.required))

    def quarantine(self, records: DataFrame) -> DataFrame:
        """Return the records that ``usable`` excludes, each with its rejection reason."""
        reject_conditions = {
            f"no_{name}": F.col(name).isNull() for name in self.required
        }
        return delimited.get_rejected_records(records, **reject_conditions)


# The header names as the ERP writes them.
ORDERS = ExportSpec(
    "orders",
    {
        "doc_id": 1,
        "order_id": "ChannelAdvisor Order ID",
        "customer_name": "Name",
        "doc_type": "Type",
        "item": "Item",
        "amount": "Amount (Foreign Currency)",
    },
)
PAYMENTS = ExportSpec(
    "payments",
    {
        "customer_name": "Name",
        "memo": "Memo",
        "doc_type": "Type",
        "amount": "Amount (Foreign Currency)",
        "account_id": "Account (Line): Internal ID",
    },
    title_records=6,
)
PRODUCTS = ExportSpec(
    "products",
    {
        "sku": "Feed Name",
        "product_name": "Name",
        "asin": "AMZ ASIN",
        "product": "PRODUCT",
        "brand": "BRAND",
        "product_type": "PRODUCT TYPE",
    },
    required=("sku",),
)
CUSTOMERS = ExportSpec(
    "customers",
    {"customer_code": "ID", "customer_id": "Internal ID"},
    required=("customer_code", "customer_id"),
)
EXPORTS = (ORDERS, PAYMENTS, PRODUCTS, CUSTOMERS)


def order_lines(records: DataFrame) -> DataFrame:
    """Extract typed document lines from parsed order export records."""
    doc_id = F.regexp_extract("doc_id", r"\A[0-9]{1,18}\z", 0).try_cast("bigint")
    return parse_ledger_amounts(ORDERS.usable(records).withColumn("doc_id", doc_id))


def bookings(records: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Extract typed payments and refunds from parsed payment export records."""
    valid_records = PAYMENTS.usable(records).fillna({"memo": rules.placeholder_memo})
    return parse_payment_amounts(valid_records).withColumn(
        "customer_code", customer_code()
    )
