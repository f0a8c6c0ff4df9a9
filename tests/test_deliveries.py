"""Test file ingestion and the merging of repeated or out-of-order deliveries."""

from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from settlebook import Inputs, close_saved_statement
from settlebook.jobs import closing, loading
from settlebook.jobs.context import statement_records
from settlebook.operators.merges import CATALOGUE_VALUE_COLUMNS
from settlebook.plans import deliveries
from settlebook.sources import delimited, statement_files
from settlebook.sources.statement_files import CONSOLIDATED_COLUMNS, consolidate
from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    read_tables,
    unpack_files,
    values,
)


def test_splitting_files_across_partitions_preserves_lines(
    spark, awkward_dir, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    tables = read_tables(awkward_dir)
    unpack_files(tables["statement_files"], tmp_path)
    lines = consolidate(statement_files.read_statement_folder(spark, str(tmp_path)))
    actual = lines.withColumn("path", F.substring_index("path", f"{tmp_path}/", -1))
    expected = brute_force.consolidate_statements(tables)
    assert_same_rows(actual.select(*CONSOLIDATED_COLUMNS), expected)


def make_delivered_file(path: str, day: int, *lines: str) -> dict:
    content = "\n".join(lines).encode("iso-8859-15")
    modified_at = datetime(2024, 5, day, tzinfo=timezone.utc)
    return {"path": path, "modified_at": modified_at, "content": content}


def test_previously_consolidated_csv_uses_fallback_batch(spark, tmp_path):
    text = 'settlement-id,sku,amount,note\n7,"€, Œ",-1.5,x\nsettlement-id,sku,amount,note\n'
    (tmp_path / "all.csv").write_bytes(text.encode("iso-8859-15"))
    files = delimited.read_files(spark, str(tmp_path), "*.csv")
    lines = consolidate(
        statement_files.parse_consolidated_files(files, fallback_batch=("L", "DE"))
    )
    assert values(lines, "batch_label", "country", "sku", "amount") == [
        ("L", "DE", "€, Œ", "-1.50")
    ]


def test_load_quarantines_bad_records_and_rerun_overwrites_statement(
    spark, awkward_dir, folder
):
    tables = read_tables(awkward_dir)
    records = statement_records(Inputs(spark, awkward_dir))
    deliveries.load_statements(records, folder)

    def read_quarantine(name: str):
        return spark.read.parquet((folder / "quarantine" / name).path)

    overlong = [row for row in brute_force.statement_records(tables) if row["overlong"]]
    assert_same_rows(
        read_quarantine("statements").select("path", "record_no"), overlong
    )
    lines = brute_force.consolidate_statements(tables)
    paths_without_batch = sorted(
        {(row["path"],) for row in lines if not row["batch_label"]}
    )
    assert (
        values(read_quarantine("statements_without_batch"), "path")
        == paths_without_batch
    )
    assert ("1.234,56",) in values(read_quarantine("statement_amounts"), "raw_value")

    reloaded = deliveries.load_statements(records.where("country = 'US'"), folder)
    us_lines = [row for row in lines if row["country"] == "US"]
    assert_same_rows(reloaded.select(*CONSOLIDATED_COLUMNS), us_lines)


def test_statement_merge_is_order_independent_and_idempotent(
    spark, awkward_dir, folder
):
    inputs = Inputs(spark, awkward_dir)
    stored = deliveries.StoredStatement(folder).start_from(inputs["statement_lines"])
    for delivery_filter in ("day(modified_at) = 2", "day(modified_at) <> 2", "true"):
        merged = stored.merge(statement_records(inputs).where(delivery_filter))
    expected = brute_force.merge_statement_deliveries(read_tables(awkward_dir))
    assert_same_rows(merged.drop("action", "export_count"), expected)
    assert stored.table.read().groupBy("row_seq").count().where("count > 1").isEmpty()


def test_order_export_merge_handles_out_of_order_deliveries(spark, awkward_dir, folder):
    inputs = Inputs(spark, awkward_dir)
    stored = deliveries.StoredOrders(folder).start_from(inputs["erp_orders"])
    exports = deliveries.load_orders(inputs["erp_files"], folder)
    for path_pattern in ("[13]", "[023]"):
        merged = stored.merge(exports.where(F.col("path").rlike(path_pattern)))
    expected = brute_force.merge_erp_order_exports(read_tables(awkward_dir))
    assert_same_rows(merged.select("doc_id", "line_count", "amount"), expected)


def test_loading_product_exports_is_idempotent(spark, awkward_dir, folder):
    inputs = Inputs(spark, awkward_dir)
    first = deliveries.load_products(inputs["products"], inputs["erp_files"], folder)
    before = values(first, "sku", *CATALOGUE_VALUE_COLUMNS)
    second = deliveries.load_products(inputs["products"], inputs["erp_files"], folder)
    assert values(second, "sku", *CATALOGUE_VALUE_COLUMNS) == before
    assert set(values(second, "action")) == {("unchanged",)}


@pytest.mark.parametrize("days", [(1, 2), (2, 1)])
def test_lookup_upserts_retain_both_deliveries_in_either_order(
    spark, inputs_of, folder, days
):
    initial_tables = {
        "products": [{"sku": "S0"}],
        "customer_ids": [{"customer_code": "S0"}],
    }
    for day in days:
        records = (f"S{day},own", f"shared,of day {day}", *["S0,changed"] * (day == 1))
        files = [
            make_delivered_file(
                f"products_{day}.csv", day, "Feed Name,BRAND", *records
            ),
            make_delivered_file(
                f"customers_{day}.csv", day, "ID,Internal ID", *records
            ),
        ]
        data_dir = inputs_of(erp_files=files, **initial_tables).data_dir
        products = loading.refresh_product_catalogue(spark, data_dir, folder.path)
        customers = loading.refresh_customer_ids(spark, data_dir, folder.path)
    expected = [("S0", "changed"), ("S1", "own"), ("S2", "own"), ("shared", "of day 2")]
    assert values(products, "sku", "brand") == expected
    assert values(customers, "customer_code", "customer_id") == expected


def make_statement_file(month: str, *lines: str, name: str = "1.txt") -> dict:
    header = "settlement-id\ttotal-amount\tcurrency\tsku"
    return make_delivered_file(
        f"Marketplace {month} - 2024/DE/Data/{name}", 1, header, *lines
    )


def test_second_delivery_preserves_first_and_both_can_be_reclosed(
    spark, inputs_of, folder
):
    for month in ("04", "05"):
        inputs = inputs_of(
            statement_files=[make_statement_file(month, f"7\t{month},50\tEUR")]
        )
        closed = closing.close_from_files(spark, inputs.data_dir, folder.path)
        assert values(closed, "batch_label") == [(f"Marketplace {month}.2024DE",)]

    Path(inputs.data_dir, "statement_files.parquet").unlink()
    statement_dir = folder / "consolidated_statement"
    files_before = sorted(Path(statement_dir.path).rglob("*"))
    closed = close_saved_statement(
        Inputs(spark, inputs.data_dir), statement_dir.path, folder.path
    )
    assert values(closed, "payout", "currency") == [("4.50", "EUR"), ("5.50", "EUR")]
    assert sorted(Path(statement_dir.path).rglob("*")) == files_before


def test_statement_round_trips_through_csv(inputs_of, folder):
    texts = [" a ", 'x,"y"', '"', '""', "€Œ", "", "\\", "a\rb", "#", "\x00", "null"]
    april = make_statement_file(
        "04", *(f"{text}\t-0,01\t{text}\t{text}" for text in texts)
    )
    may = make_statement_file("05", "7\tnone")
    draft = make_statement_file("05", "8", name="draft.txt")

    def parse_records(*files: dict):
        return statement_records(inputs_of(statement_files=list(files)))

    for file in (draft, april, may):
        deliveries.save_statement_as_csv(parse_records(file), folder)
    assert_same_rows(
        deliveries.read_saved_statement(folder), consolidate(parse_records(april, may))
    )


def make_payment_export(number: int, *records: str) -> dict:
    text = "\n".join([*["title"] * 6, "Memo,Type,Amount (Foreign Currency)", *records])
    return {"path": f"payments_{number}.csv", "content": text.encode()}
