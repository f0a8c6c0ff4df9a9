"""Jobs that ingest incoming files and merge them into the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlebook.jobs.context import open_close, statement_records
from settlebook.operators import amounts
from settlebook.operators.keyed import union_tables
from settlebook.operators.merges import CATALOGUE_VALUE_COLUMNS
from settlebook.plans import deliveries
from settlebook.sources import delimited, erp_exports
from settlebook.sources.inputs import Inputs
from settlebook.sources.scratch import resolve_output_folder
from settlebook.sources.statement_files import CONSOLIDATED_COLUMNS
from settlebook.sources.tables import save
from settlebook.terms import BATCH


def _amount_rejected() -> Column:
    return F.col("rejected_amount").isNotNull().alias("amount_rejected")


def consolidate_statements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the incoming statement files into one typed table, partitioned by batch.

    Columns are matched by header name. Period and country are derived from each file's folder.
    """
    records_df = statement_records(Inputs(spark, data_dir))
    lines_df = deliveries.load_statements(
        records_df, resolve_output_folder(spark, output_dir)
    )
    return lines_df.select(*CONSOLIDATED_COLUMNS)


def load_erp_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ERP order exports into a table of document lines with parsed amounts."""
    files_df = Inputs(spark, data_dir)["erp_files"]
    columns = ("doc_id", "order_id", "customer_name", "doc_type", "item", "amount")
    return deliveries.load_orders(
        files_df, resolve_output_folder(spark, output_dir)
    ).select("path", "record_no", *columns, _amount_rejected())


def load_erp_payments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load ERP payment reports into a bookings table, skipping their leading title rows."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    columns = ("customer_name", "customer_code", "memo", "doc_type", "amount")
    return deliveries.load_payments(inputs["erp_files"], folder, inputs.rules).select(
        "path", "record_no", *columns, _amount_rejected(), "account_id"
    )


def refresh_product_catalogue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert product exports into the catalogue and return each SKU with its previous brand.

    The first run in an output folder is seeded from the input table; later runs update the result.
    """
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return deliveries.load_products(
        inputs["products"], inputs["erp_files"], folder
    ).select(
        "sku",
        *CATALOGUE_VALUE_COLUMNS,
        "action",
        F.col("previous.brand").alias("previous_brand"),
    )


def refresh_customer_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the internal id of each customer code from the customer exports."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    previous_id = F.col("previous.customer_id").alias("previous_id")
    return deliveries.load_customers(
        inputs["customer_ids"], inputs["erp_files"], folder
    ).select("customer_code", "customer_id", previous_id, "action")


def merge_statement_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge incoming files into the stored statement, overwriting any reissued settlements."""
    inputs = Inputs(spark, data_dir)
    stored_statement = deliveries.StoredStatement(
        resolve_output_folder(spark, output_dir)
    )
    return (
        stored_statement.start_from(inputs["statement_lines"])
        .merge(statement_records(inputs))
        .select(
            *BATCH,
            "settlement_id",
            "action",
            "source_path",
            "line_count",
            "amount",
            "payout",
        )
    )


def statement_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge incoming files and return the order-level changes in reissued settlements.

    The baseline is the stored statement's first version, so earlier merges are included.
    """
    inputs = Inputs(spark, data_dir)
    stored_statement = deliveries.StoredStatement(
        resolve_output_folder(spark, output_dir)
    )
    stored_statement.start_from(inputs["statement_lines"]).merge(
        statement_records(inputs)
    )
    return stored_statement.revisions()


def merge_erp_order_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge overlapping order exports into the stored lines, keeping one version per document."""
    inputs = Inputs(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir)
    return (
        deliveries.StoredOrders(folder)
        .start_from(inputs["erp_orders"])
        .merge(deliveries.load_orders(inputs["erp_files"], folder))
        .select(
            "doc_id", "action", "source_path", "export_count", "line_count", "amount"
        )
    )


def unreadable_amounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine amounts that cannot be parsed, since they are excluded from the close totals."""
    close = open_close(spark, data_dir)
    rejected_df = amounts.list_rejected_amounts(
        statement_lines=close.statement,
        erp_orders=close.erp_lines,
        erp_payments=close.bookings,
    )
    return save(
        rejected_df, resolve_output_folder(spark, output_dir) / "quarantine/amounts"
    )


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the records in all incoming files that a load would reject, with the reason."""
    inputs = Inputs(spark, data_dir)
    rejected_by_kind = {
        "statements": delimited.get_rejected_records(statement_records(inputs))
    }
    for export in erp_exports.EXPORTS:
        rejected_by_kind[export.name] = export.quarantine(
            export.parse(inputs["erp_files"])
        )
    return union_tables(
        *(
            df.select(F.lit(kind).alias("file_kind"), "*")
            for kind, df in rejected_by_kind.items()
        )
    )
