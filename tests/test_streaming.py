"""Tests for the streaming jobs, stopped and restarted between micro-batches of synthetic rows."""

from contextlib import contextmanager
from datetime import date, datetime, timezone
from hashlib import sha1
from itertools import count
from pathlib import Path
from shutil import copyfile

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from settlebook import Close, Inputs
from settlebook.streaming import intake, open_items, totals
from settlebook.streaming.common import (
    read_file_stream,
    needs_commit,
    read_table_stream,
    await_queries,
)
from tests.support.tables import (
    make_booking,
    make_customer_tables,
    make_statement_line,
    unpack_files,
    values,
    write_tables,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that adds rows to a table's input directory and returns its stream."""
    file_counter = count()

    def append_rows(table_name: str, *rows: dict):
        file_index = next(file_counter)
        input_dir = tmp_path / table_name
        input_dir.mkdir(exist_ok=True)
        staging_dir = write_tables(
            tmp_path / f"delivery-{file_index}", {table_name: list(rows)}
        )
        copyfile(
            Path(staging_dir, f"{table_name}.parquet"),
            input_dir / f"{file_index}.parquet",
        )
        return read_table_stream(spark, table_name, str(input_dir))

    return append_rows


@pytest.fixture
def failing_once_written(monkeypatch):
    """Return a context manager that fails a micro-batch after writing, so a restart replays it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, process_batch):
        def write_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise InterruptedError

        return original_foreach_batch(writer, write_and_fail)

    @contextmanager
    def inject_failure():
        with monkeypatch.context() as patch:
            patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                yield

    return inject_failure


def test_ingests_each_file_once_regardless_of_age(spark, folder, tmp_path):
    def ingest_file(file_name: str, modified_year: int, text: str) -> None:
        file = {
            "path": f"Marketplace 04 - 2024/DE/Data/{file_name}",
            "modified_at": datetime(modified_year, 1, 1, tzinfo=timezone.utc),
            "content": text.encode(),
        }
        unpack_files([file], tmp_path / "inbox")
        await_queries(
            intake.start_ingestion(
                read_file_stream(spark, str(tmp_path / "inbox")), folder
            )
        )

    ingest_file("empty.txt", 2024, "")
    assert intake.summarize_received_files(folder).isEmpty()
    ingest_file("new.txt", 2024, "amount\tsku\n1,50\tA\n2\tB\ttoo many\n")
    ingest_file("old.txt", 2001, "sku\tamount\nA\t3\nA\t3\n")
    summary_df = intake.summarize_received_files(folder)
    assert values(summary_df, "country", "line_count", "amount") == [
        ("DE", 1, "1.50"),
        ("DE", 2, "6.00"),
    ]
    assert values(
        spark.read.parquet((folder / intake.QUARANTINE).path), "record_no"
    ) == [(2,)]


def test_deduplicates_across_files_but_keeps_repeated_charges(
    deliver, folder, failing_once_written
):
    charges = [
        make_statement_line("A", "Commission", "-2.00", line_no=line_no)
        for line_no in (1, 2)
    ]
    duplicate_charges = [charge | {"file_name": "1 (2).txt"} for charge in charges]

    def run_deduplication(rows: list[dict]) -> None:
        await_queries(
            intake.start_deduplication(deliver("statement_lines", *rows), folder)
        )

    run_deduplication(charges[:1])
    with failing_once_written():
        run_deduplication(duplicate_charges)
    run_deduplication(charges)
    assert values(
        intake.summarize_distinct_settlements(folder), "line_count", "amount"
    ) == [(2, "-4.00")]


def corrupt_files(files) -> int:
    """Overwrite Parquet files with invalid bytes so any read fails, and return the file count."""
    return len([file.write_bytes(b"not Parquet") for file in files])


def test_late_data_reads_only_its_partition_and_output_is_valid_for_close(
    inputs_of, deliver, folder
):
    def run_deduplication(*rows: dict) -> None:
        await_queries(
            intake.start_deduplication(deliver("statement_lines", *rows), folder)
        )

    sale = make_statement_line("A", "Principal", "50")
    run_deduplication(sale, make_statement_line("B", "Principal", "9", "US"))
    assert corrupt_files(Path(folder.path).glob("distinct_lines/*_US/*/part-*"))
    run_deduplication(
        sale | {"file_name": "2.txt"},
        make_statement_line("A", "Tax", "4", file_name="2.txt", line_no=2),
    )

    deduplicated_df = intake.read_distinct_lines(folder, {"Marketplace 04.2024DE_DE"})
    assert values(deduplicated_df, "file_name", "amount") == [
        ("1.txt", "50"),
        ("2.txt", "4"),
    ]
    inputs = inputs_of(**make_customer_tables("A")).replacing(
        statement_lines=deduplicated_df
    )
    inputs.validate("statement_lines")
    assert values(Close(inputs).reconciliation, "order_id", "delta") == [("A", "54.00")]


def test_fee_accruals_update_incrementally(
    spark, golden_dir, deliver, folder, failing_once_written
):
    inputs = Inputs(spark, golden_dir)

    def run_fee_accruals(*rows: dict) -> list[tuple]:
        lines_stream = deliver("statement_lines", *rows)
        await_queries(
            totals.start_fee_accruals(
                lines_stream, inputs["fee_accounts"], inputs["products"], folder
            )
        )
        return values(
            totals.accruals_table(folder).read(), "brand", "line_count", "amount"
        )

    commission = make_statement_line("A", "Commission", "-2.00", sku="AB123")
    storage_accrual = ("Corporate", 1, "-9.00")
    assert run_fee_accruals(
        commission, make_statement_line(None, "Storage Fee", "-9")
    ) == [("Alder", 1, "-2.00"), storage_accrual]
    with failing_once_written():
        run_fee_accruals(commission)
    assert run_fee_accruals(
        commission | {"sku": "?"}, make_statement_line("A", "Unmapped", "1")
    ) == [
        ("Alder", 2, "-4.00"),
        storage_accrual,
        ("Multi-Brand", 1, "-2.00"),
    ]


def test_accruals_rewrite_only_affected_periods_and_preserve_history(
    spark, golden_dir, deliver, folder
):
    inputs = Inputs(spark, golden_dir)
    table = totals.accruals_table(folder)

    def run_fee_accruals(*rows: dict) -> None:
        lookups = inputs["fee_accounts"], inputs["products"]
        await_queries(
            totals.start_fee_accruals(
                deliver("statement_lines", *rows), *lookups, folder
            )
        )

    april_fee = make_statement_line(None, "Storage Fee", "-9")
    run_fee_accruals(
        april_fee, make_statement_line(None, "Storage Fee", "-4", period="05.2024")
    )
    assert corrupt_files(Path(table.folder.path).glob("*/period=2024-05/part-*")) == 1
    run_fee_accruals(april_fee)
    assert len(list(Path(table.folder.path).glob("*/period=*/part-*"))) == 3
    history = [values(table.read({"2024-04"}, version), "amount") for version in (1, 2)]
    assert history == [[("-9.00",)], [("-18.00",)]]


def test_rejects_out_of_sequence_batch_ids(spark, deliver, folder):
    commits = totals.proceeds_table(folder).commits
    with pytest.raises(ValueError, match="expects delivery 0, not 3"):
        needs_commit(commits, 3)
    commits.add(commits.latest(), {}, {}, delivery=4)
    assert [needs_commit(commits, batch_id) for batch_id in (4, 5)] == [False, True]

    lines_stream = deliver(
        "statement_lines",
        make_statement_line("A", "Principal", "10", posted_date="30.04.2024"),
    )
    with pytest.raises(StreamingQueryException, match="expects delivery 5, not 0"):
        await_queries(totals.start_daily_proceeds(lines_stream, folder))


def test_revised_days_are_reported_once(deliver, folder, failing_once_written):
    def run_daily_proceeds(*sales: tuple[str, str]) -> None:
        rows = (
            make_statement_line("A", "Principal", amount, posted_date=day)
            for day, amount in sales
        )
        await_queries(
            totals.start_daily_proceeds(deliver("statement_lines", *rows), folder)
        )

    run_daily_proceeds(("2024-03-31", "1"), ("2024-04-29", "5"), ("2024-04-30", "10"))
    table = totals.proceeds_table(folder)
    assert corrupt_files(Path(table.folder.path).glob("*/month=2024-03/part-*")) == 1
    with failing_once_written():
        run_daily_proceeds(("2024-04-30", "-3"))
    run_daily_proceeds(("2024-04-30", "1"), ("2024-05-01", "7"))
    assert table.version() == 3
    revised_days = values(totals.find_revised_days(folder, since=1))
    assert revised_days == [("DE", date(2024, 4, 30), 2, "10.00", "8.00", "-2.00")]


def test_late_line_updates_daily_total_and_undated_line_is_quarantined(
    spark, deliver, folder
):
    on_time_line = make_statement_line("A", "Principal", "10", posted_date="30.04.2024")
    late_line = make_statement_line(
        "A", "Fee", "-1", period="09.2024", posted_date="2024-04-30", amount_type=None
    )
    for rows in (
        [on_time_line],
        [late_line, make_statement_line("B", "Principal", "7", posted_date="pending")],
    ):
        await_queries(
            totals.start_daily_proceeds(deliver("statement_lines", *rows), folder)
        )
    expected = [("DE", date(2024, 4, 30), 2, "10.00", "-1.00", "9.00", 1)]
    assert values(totals.proceeds_table(folder).read()) == expected
    assert values(spark.read.parquet((folder / totals.UNDATED).path), "order_id") == [
        ("B",)
    ]


def test_open_items_update_on_new_lines_and_bookings(
    inputs_of, deliver, folder, failing_once_written
):
    erp = Close(inputs_of(**make_customer_tables("A", "B"))).keep(
        "order_customers", "booked_tax"
    )

    def run_reconciliation(lines: list[dict], bookings: list[dict]) -> list[tuple]:
        streams = deliver("statement_lines", *lines), deliver("erp_payments", *bookings)
        await_queries(
            open_items.start_reconciliation(
                *streams, erp.order_customers, erp.booked_tax, folder
            )
        )
        return values(open_items.open_items_table(folder).read(), "order_id", "delta")

    assert run_reconciliation(
        [make_statement_line("A", "Principal", "50")], [make_booking("B", "30")]
    ) == [("A", "50.00")]
    assert (
        run_reconciliation(
            [make_statement_line("B", "Principal", "30")], [make_booking("A", "50")]
        )
        == []
    )

    with failing_once_written():
        run_reconciliation([make_statement_line("B", "Principal", "-70")], [])
    assert run_reconciliation([], [make_booking("B", "-35")]) == [("B", "-5.00")]

    table = open_items.open_items_table(folder)
    assert [
        values(table.changes(version), "order_id", "change") for version in range(1, 5)
    ] == [
        [("A", "opened")],
        [("A", "settled")],
        [("B", "opened")],
        [("B", "changed")],
    ]


def test_late_booking_reads_only_its_order_bucket(inputs_of, deliver, folder):
    other_order_ids = [f"O{i}" for i in range(30)]
    erp = Close(inputs_of(**make_customer_tables("A", *other_order_ids)))

    def run_reconciliation(lines: list[dict], bookings: list[dict]) -> None:
        streams = deliver("statement_lines", *lines), deliver("erp_payments", *bookings)
        lookups = erp.order_customers, erp.booked_tax
        await_queries(
            open_items.start_reconciliation(
                *streams, *lookups, folder, bucket_bytes=700
            )
        )

    run_reconciliation(
        [
            make_statement_line(order_id, "Principal", "50")
            for order_id in ["A", *other_order_ids]
        ],
        [],
    )
    state_dir = Path(folder.path, "state")
    bucket_files = state_dir.glob("*/*/bucket=*/part-*")
    matching_files = {
        file
        for file in bucket_files
        if "A" in pq.ParquetFile(file).read()["order_id"].to_pylist()
    }
    assert (
        len(matching_files) == 2
        and corrupt_files(set(state_dir.glob("**/part-*")) - matching_files) >= 6
    )
    run_reconciliation([], [make_booking("A", "20")])
    table = open_items.open_items_table(folder)
    assert values(table.read().where("order_id = 'A'"), "delta") == [("30.00",)]


def test_bytes_written_per_micro_batch_do_not_grow_with_history(
    inputs_of, deliver, folder
):
    order_ids = [sha1(bytes(i)).hexdigest() for i in range(6000)]
    erp = Close(inputs_of(**make_customer_tables(*order_ids)))

    def run_and_measure_bytes(sold_ids: list[str], paid_ids: list[str]) -> int:
        files_before = set(Path(folder.path).glob("**/part-*"))
        lines_stream = deliver(
            "statement_lines",
            *(
                make_statement_line(order_id, "Principal", "50")
                for order_id in sold_ids
            ),
        )
        payments_stream = deliver(
            "erp_payments", *(make_booking(order_id, "20") for order_id in paid_ids)
        )
        lookups = erp.order_customers, erp.booked_tax
        await_queries(
            open_items.start_reconciliation(
                lines_stream, payments_stream, *lookups, folder
            )
        )
        new_files = set(Path(folder.path).glob("**/part-*")) - files_before
        return sum(file.stat().st_size for file in new_files)

    run_and_measure_bytes(order_ids[:500], [])
    baseline_bytes = run_and_measure_bytes([], order_ids[:200])
    assert run_and_measure_bytes(order_ids[500:], []) > 10 * baseline_bytes
    assert run_and_measure_bytes([], order_ids[200:400]) < 1.1 * baseline_bytes
