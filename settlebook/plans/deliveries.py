"""Load delivered statements and ERP exports, and merge them into the stored tables."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook.functions.money import total
from settlebook.functions.names import file_name
from settlebook.operators import amounts, merges
from settlebook.operators.keyed import look_up, union_tables
from settlebook.operators.statement import parse_statement_lines
from settlebook.plans.close import DEFAULT_OPTIONS, CloseOptions
from settlebook.plans.run import run_close
from settlebook.rules import DEFAULT_RULES, Rules
from settlebook.session import run_concurrently
from settlebook.sources import delimited, erp_exports, statement_files
from settlebook.sources.erp_exports import ExportSpec
from settlebook.sources.folders import Folder
from settlebook.sources.inputs import Inputs
from settlebook.sources.scratch import materialize
from settlebook.sources.tables import CsvTable, PartitionedTable, save
from settlebook.sources.versioned import VersionedTable
from settlebook.terms import BATCH

# ERP document ids are sequential, so an export touches only a few id ranges of this size.
DOCUMENTS_PER_PARTITION = 10_000_000
DOCUMENT_PARTITIONS = 1024


def _with_baseline_version(df: DataFrame) -> DataFrame:
    """Add null file metadata to baseline lines so that any delivered file ranks as newer."""
    return df.selectExpr("*", "string(NULL) AS path", "timestamp(NULL) AS modified_at")


def load_statements(
    records: DataFrame, folder: Folder, keep_others: bool = False
) -> DataFrame:
    """Write parsed statement records as the consolidated statement, and return their lines.

    Overwrites the whole table, or only the batches in ``records`` if ``keep_others`` is set.
    Overlong records, unparseable amounts and files without a batch are reported under
    ``quarantine/``. Only the overlong records are excluded from the statement.
    """
    records = materialize(delimited.clear_well_formed_text(records), "records")
    lines = statement_files.consolidate(records)
    table = PartitionedTable(folder / "consolidated_statement")
    quarantine = folder / "quarantine"
    quarantine_dfs = {
        "statements": delimited.get_rejected_records(records),
        "statement_amounts": amounts.get_rejected_fields(lines, ["path", "line_no"]),
        "statements_without_batch": lines.where("batch_label IS NULL")
        .groupBy("path")
        .count(),
    }
    writes = [
        partial(save, df, quarantine / name) for name, df in quarantine_dfs.items()
    ]
    writes.append(
        lambda: table.write(lines, table.partitions_of(lines) if keep_others else None)
    )
    run_concurrently(folder.spark, writes)
    return lines


def save_statement_as_csv(records: DataFrame, folder: Folder) -> None:
    """Write the lines that have a batch to CSV, overwriting only those batch partitions."""
    lines = statement_files.consolidate(records).where("batch_label IS NOT NULL")
    lines = materialize(lines.drop("modified_at"), "lines")
    table = CsvTable(folder)
    table.write(lines, table.partitions_of(lines))


def read_saved_statement(folder: Folder) -> DataFrame:
    """Read the lines written by ``save_statement_as_csv`` or ``load_statements``."""
    if not CsvTable(folder).exists():
        return PartitionedTable(folder).read()
    # CSV does not distinguish empty strings from nulls. Only the country column can be empty.
    return materialize(CsvTable(folder).read().fillna({"country": ""}), "lines")


def get_export_table(export: ExportSpec, folder: Folder) -> VersionedTable:
    """Return the target table for an export type. Each load writes a new full snapshot."""
    return VersionedTable(folder / "erp" / export.name, "part", lambda: F.lit("all"))


def _load_export(
    export: ExportSpec,
    build: Callable[[DataFrame], DataFrame],
    files: DataFrame,
    folder: Folder,
) -> DataFrame:
    """Parse one export type once, write its table, and quarantine the rejected records."""
    records = materialize(export.parse(files), "records")
    table = get_export_table(export, folder)
    run_concurrently(
        folder.spark,
        [
            lambda: table.write(build(records)),
            lambda: save(
                export.quarantine(records), folder / "quarantine" / export.name
            ),
        ],
    )
    return table.read()


def load_orders(files: DataFrame, folder: Folder) -> DataFrame:
    """Load the order exports without deduplicating overlapping files."""
    return _load_export(erp_exports.ORDERS, erp_exports.order_lines, files, folder)


def load_payments(
    files: DataFrame, folder: Folder, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Load the payment exports."""
    build_bookings = partial(erp_exports.bookings, rules=rules)
    return _load_export(erp_exports.PAYMENTS, build_bookings, files, folder)


def _upsert_export(
    export: ExportSpec,
    upsert: Callable,
    seed: DataFrame,
    files: DataFrame,
    folder: Folder,
    cumulative: bool,
) -> DataFrame:
    table = get_export_table(export, folder)
    stored = table.read() if cumulative and table.exists() else seed
    return _load_export(
        export, lambda df: upsert(stored, export.usable(df)), files, folder
    )


def load_products(
    products: DataFrame, files: DataFrame, folder: Folder, cumulative: bool = True
) -> DataFrame:
    """Upsert the product exports into the stored catalogue, which is seeded from ``products``.

    If ``cumulative`` is false, ignore the stored catalogue and rebuild it from ``products``.
    """
    export = erp_exports.PRODUCTS
    upsert = merges.refresh_catalogue
    return _upsert_export(export, upsert, products, files, folder, cumulative)


def load_customers(
    customer_ids: DataFrame, files: DataFrame, folder: Folder, cumulative: bool = True
) -> DataFrame:
    """Upsert the customer exports into the internal id lookup table. See ``load_products``."""
    export = erp_exports.CUSTOMERS
    upsert = merges.refresh_customer_ids
    return _upsert_export(export, upsert, customer_ids, files, folder, cumulative)


def merge_groups(
    table: VersionedTable, updates: DataFrame, key: str, seq_col: str
) -> DataFrame:
    """Upsert whole groups of lines by ``key``, and return the merge outcome for each group.

    Only partitions that lose or gain lines are rewritten. ``seq_col`` is the column holding each
    incoming line's position in its source file.
    """
    stored = table.read()
    replacements = materialize(
        merges.plan_replacements(stored, updates, key), "replacements"
    )
    incoming = materialize(
        merges.get_incoming_lines(updates, replacements, key), "incoming"
    )
    superseded = merges.get_superseded_lines(stored, replacements, key)
    partitions, numbered = run_concurrently(
        table.folder.spark,
        [
            lambda: table.partitions_of(union_tables(incoming, superseded)),
            lambda: merges.with_row_seq(incoming, seq_col, after=stored).select(
                stored.columns
            ),
        ],
    )
    retained = merges.get_retained_lines(table.read(partitions), replacements, key)
    if partitions:
        table.write(numbered.unionByName(retained), partitions)
    return replacements


class StoredStatement:
    """The consolidated statement, partitioned by batch and versioned on each change."""

    def __init__(self, folder: Folder):
        self.table = VersionedTable(folder / "statement")
        self._set_aside = folder / "quarantine/unmerged_statement_lines"

    def start_from(self, statement_lines: DataFrame) -> StoredStatement:
        """Create the table from raw statement lines if it does not exist."""
        if not self.table.exists():
            self.table.write(
                _with_baseline_version(parse_statement_lines(statement_lines))
            )
        return self

    def merge(self, records: DataFrame) -> DataFrame:
        """Replace each settlement's lines, across all batches, with those from its latest file.

        Returns one row per batch and settlement of the merged statement.
        """
        lines = statement_files.consolidate(records).withColumn(
            "file_name", file_name()
        )
        updates = materialize(lines, "delivered")
        has_keys = F.col("batch_label").isNotNull() & F.col("settlement_id").isNotNull()
        save(updates.where(~has_keys), self._set_aside)
        outcomes = merge_groups(
            self.table, updates.where(has_keys), "settlement_id", "line_no"
        )
        settlements = (
            self.table.read()
            .groupBy(*BATCH, "settlement_id")
            .agg(
                F.count("*").alias("line_count"),
                total("amount"),
                total("total_amount", "payout"),
            )
        )
        return merges.with_merge_outcome(settlements, outcomes, "settlement_id")

    def revisions(self, since: int = 1, until: int | None = None) -> DataFrame:
        """Return the changes to reissued settlements between two table versions.

        The result has one row per batch, settlement, order and description whose line count or
        total amount changed. New settlements are excluded.
        """
        old, new = self.table.differing(since, until)
        reissued = look_up(
            new, old.select("settlement_id").distinct(), ["settlement_id"], "semi"
        )
        tagged_dfs = (
            df.withColumn("is_new", F.lit(df is reissued)) for df in (old, reissued)
        )
        return (
            union_tables(*tagged_dfs)
            .dropna(subset=["settlement_id"])
            .groupBy(*BATCH, "settlement_id", "order_id", "amount_description")
            .agg(
                F.count_if(~F.col("is_new")).alias("old_lines"),
                F.count_if("is_new").alias("new_lines"),
                total("amount", "old_amount", where="NOT is_new"),
                total("amount", "new_amount", where="is_new"),
            )
            .where("old_lines <> new_lines OR old_amount <> new_amount")
        )


class StoredOrders:
    """The snapshot of ERP document lines, into which overlapping exports are merged."""

    def __init__(self, folder: Folder):
        self.table = VersionedTable(
            folder / "erp/order_snapshot",
            column="id_range",
            value=lambda: F.expr(
                f"coalesce(string(pmod(doc_id div {DOCUMENTS_PER_PARTITION}, "
                f"{DOCUMENT_PARTITIONS})), 'none')"
            ),
        )
        self._set_aside = folder / "quarantine/orders_without_document"

    def start_from(self, erp_orders: DataFrame) -> StoredOrders:
        """Create the table from raw ERP lines if it does not exist."""
        if not self.table.exists():
            self.table.write(
                _with_baseline_version(amounts.parse_ledger_amounts(erp_orders))
            )
        return self

    def merge(self, updates: DataFrame) -> DataFrame:
        """Replace each document's lines with those from its latest export.

        ``updates`` is the result of ``load_orders``. Returns one row per merged document.
        """
        has_id = F.col("doc_id").isNotNull()
        save(updates.where(~has_id), self._set_aside)
        outcomes = merge_groups(
            self.table, updates.where(has_id), "doc_id", "record_no"
        )
        documents = (
            self.table.read()
            .where(has_id)
            .groupBy("doc_id")
            .agg(F.count("*").alias("line_count"), total("amount"))
        )
        return merges.with_merge_outcome(documents, outcomes, "doc_id")


def _apply_replacements(
    stored: DataFrame, updates: DataFrame, key: str, seq_col: str
) -> DataFrame:
    """Apply the ``merge_groups`` upsert to typed input lines without copying them to a table."""
    stored = _with_baseline_version(stored)
    updates = updates.dropna(subset=[key])
    latest_files = merges.get_latest_file_per_key(updates, key).withColumn(
        "applies", F.lit(True)
    )
    replacements = materialize(latest_files, "replacements")
    incoming = merges.get_incoming_lines(updates, replacements, key)
    numbered = merges.with_row_seq(incoming, seq_col, after=stored).select(
        stored.columns
    )
    return numbered.unionByName(merges.get_retained_lines(stored, replacements, key))


def reissued_statement(statement_lines: DataFrame, records: DataFrame) -> DataFrame:
    """Return the statement with each delivered settlement upserted from its latest file."""
    lines = statement_files.consolidate(records).where("batch_label IS NOT NULL")
    updates = materialize(lines.withColumn("file_name", file_name()), "delivered")
    return _apply_replacements(
        parse_statement_lines(statement_lines), updates, "settlement_id", "line_no"
    )


def _refresh_orders(
    erp_orders: DataFrame, files: DataFrame, folder: Folder
) -> DataFrame:
    stored = amounts.parse_ledger_amounts(erp_orders)
    return _apply_replacements(
        stored, load_orders(files, folder), "doc_id", "record_no"
    )


def _refresh_bookings(inputs: Inputs, files: DataFrame, folder: Folder) -> DataFrame:
    stored = amounts.parse_payment_amounts(inputs["erp_payments"])
    incoming = load_payments(files, folder, inputs.rules)
    numbered = merges.with_row_seq(incoming, "record_no", after=stored)
    return union_tables(stored, numbered).select(stored.columns)


def as_statement_lines(consolidated: DataFrame) -> DataFrame:
    """Prepare a consolidated statement for the close by numbering the lines that have a batch."""
    batched_lines = consolidated.where(F.col("batch_label").isNotNull())
    numbered = merges.with_row_seq(batched_lines, "line_no")
    return numbered.withColumn("file_name", file_name()).drop("path", "modified_at")


def refresh_inputs(
    inputs: Inputs,
    load_statement: Callable[[], DataFrame],
    erp_files: DataFrame,
    folder: Folder,
    cumulative: bool = True,
) -> Inputs:
    """Return the inputs with the statement replaced and the ERP tables updated from exports.

    If ``cumulative`` is set, the product and customer lookups also retain rows that earlier runs
    loaded into the folder.
    """
    load_args = erp_files, folder, cumulative
    loaders = {
        "statement_lines": load_statement,
        "erp_orders": lambda: _refresh_orders(inputs["erp_orders"], erp_files, folder),
        "erp_payments": lambda: _refresh_bookings(inputs, erp_files, folder),
        "products": lambda: load_products(inputs["products"], *load_args),
        "customer_ids": lambda: load_customers(inputs["customer_ids"], *load_args),
    }
    inputs.validate("erp_orders", "erp_payments", "products", "customer_ids")
    refreshed = dict(
        zip(loaders, run_concurrently(inputs.spark, loaders.values()), strict=True)
    )
    return inputs.replacing(**refreshed)


def close_delivery(
    inputs: Inputs,
    statement_records: DataFrame,
    erp_files: DataFrame,
    output_dir: str,
    options: CloseOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Close parsed statement files against the stored ERP tables, updated from ``erp_files``.

    Existing outputs for other batches are preserved.
    """
    folder = Folder(inputs.spark, output_dir)

    def load_statement() -> DataFrame:
        return as_statement_lines(
            load_statements(statement_records, folder, keep_others=True)
        )

    return run_close(
        refresh_inputs(inputs, load_statement, erp_files, folder), output_dir, options
    )


def close_saved_statement(
    inputs: Inputs,
    statement_dir: str,
    output_dir: str,
    options: CloseOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Close a consolidated statement that an earlier run saved as Parquet or CSV.

    The saved statement is not modified, and the source statement files are not read. The ERP
    tables are first updated from the ``erp_files`` input table, if present.
    """

    def load_statement() -> DataFrame:
        return as_statement_lines(
            read_saved_statement(Folder(inputs.spark, statement_dir))
        )

    if inputs.has("erp_files"):
        folder = Folder(inputs.spark, output_dir)
        refreshed = refresh_inputs(inputs, load_statement, inputs["erp_files"], folder)
    else:
        refreshed = inputs.replacing(statement_lines=load_statement())
    return run_close(refreshed, output_dir, options)


def close_delivery_folder(
    inputs: Inputs,
    delivery_dir: str,
    output_dir: str,
    options: CloseOptions = DEFAULT_OPTIONS,
    fallback_batch: tuple[str, str] | None = None,
    consolidated_csv: str | None = None,
) -> DataFrame:
    """Close the statements under ``delivery_dir``, using the ERP exports found there.

    Statements outside a batch folder are assigned to ``fallback_batch``, if provided. If
    ``consolidated_csv`` (a file name or glob pattern) is set, the statement is read from matching
    previously consolidated files instead of the raw marketplace files.
    """
    spark, rules = inputs.spark, inputs.rules
    if consolidated_csv:
        files = delimited.read_files(spark, delivery_dir, consolidated_csv)
        records = statement_files.parse_consolidated_files(files, rules, fallback_batch)
    else:
        records = statement_files.read_statement_folder(
            spark, delivery_dir, rules, fallback_batch
        )
    erp_files = delimited.read_files(spark, delivery_dir, "*.csv")
    return close_delivery(inputs, records, erp_files, output_dir, options)
