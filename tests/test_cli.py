"""Test the command-line interface."""

import pytest

from settlebook.cli import main
from tests.support import brute_force
from tests.support.tables import (
    assert_same_rows,
    read_tables,
    sql_rows,
    unpack_files,
)


def test_jobs_command_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    assert (
        "payout_totals                   Give each batch's payout"
        in capsys.readouterr().out
    )


def test_run_command_saves_job_result(spark, golden_dir, folder, capsys):
    main(["run", "payout_totals", "--data", golden_dir, "--output", folder.path])
    assert "328.50" in capsys.readouterr().out
    saved = spark.read.parquet((folder / "results/payout_totals").path)
    assert_same_rows(saved, sql_rows(golden_dir, "payout_totals"))


def test_stream_command_ingests_inbox_files(spark, awkward_dir, folder, tmp_path):
    tables = read_tables(awkward_dir)
    inbox = tmp_path / "inbox"
    unpack_files(tables["statement_files"], inbox)
    main(
        [
            "stream",
            "intake",
            "--data",
            awkward_dir,
            "--inbox",
            str(inbox),
            "--output",
            folder.path,
        ]
    )
    ingested = spark.read.parquet((folder / "consolidated_statement").path)
    expected = brute_force.consolidate_statements(tables)
    assert_same_rows(
        ingested.select("batch_label", "line_no", "sku", "amount"), expected
    )


def test_close_command_reports_missing_tables(spark, folder, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["close", "--data", str(tmp_path), "--output", folder.path])
    assert "statement_lines" in capsys.readouterr().err
