"""End-to-end tests for close runs: outputs, reruns and resuming."""

from pathlib import Path

import pytest

from settlebook import CloseOptions, Inputs, run_close
from settlebook.plans.reports import build_report_manifest
from settlebook.plans.run import CloseRun, ProgressTracker
from settlebook.sources.inputs import InputError
from tests.support.tables import read_tables, values, write_tables


def files_in(folder, pattern: str = "**/*") -> dict[Path, int]:
    files = (
        f for f in Path(folder.path).glob(pattern) if f.suffix in (".csv", ".parquet")
    )
    return {file: file.stat().st_mtime_ns for file in files}


def read_output_lines(folder, subfolder: str) -> list[str]:
    files = sorted(files_in(folder, f"{subfolder}/*/*.csv"))
    return [line for file in files for line in file.read_text().splitlines()]


def test_empty_inputs_produce_empty_outputs(inputs_of, folder):
    options = CloseOptions(clean_skus=True, correct=True)
    assert run_close(inputs_of(), folder.path, options).isEmpty()
    assert build_report_manifest(folder / "reports").isEmpty()


def test_skips_only_steps_completed_by_same_run(folder):
    def fail():
        raise InterruptedError

    tracker = ProgressTracker(folder, "settings", resume=False)
    tracker.once("a", lambda: 1)
    with pytest.raises(InterruptedError):
        tracker.once("b", fail)
    # Simulate a completion marker truncated by an interrupted write.
    Path(folder.path, "c.json").write_text('{"run": "')

    resumed = ProgressTracker(folder, "settings", resume=True)
    assert [resumed.once(step, lambda: 2) for step in "abc"] == [1, 2, 2]
    assert ProgressTracker(folder, "settings", resume=False).once("a", lambda: 3) == 3


def test_resume_rejects_changed_options(spark, golden_dir, folder):
    CloseRun(Inputs(spark, golden_dir), folder.path)
    with pytest.raises(ValueError, match="cannot resume"):
        CloseRun(
            Inputs(spark, golden_dir),
            folder.path,
            CloseOptions(correct=True),
            resume=True,
        )


def test_resume_rejects_changed_inputs(spark, golden_dir, folder, tmp_path):
    tables = read_tables(golden_dir)
    inputs = Inputs(spark, write_tables(tmp_path / "tables", tables))
    CloseRun(inputs.replacing(products=inputs["products"]), folder.path).compute()

    tables["statement_lines"][1]["amount"] = "999.00"
    amended_file = Path(
        write_tables(tmp_path / "amended", tables), "statement_lines.parquet"
    )
    Path(inputs.data_dir, amended_file.name).write_bytes(amended_file.read_bytes())
    changed_inputs = inputs.replacing(products=inputs["products"].limit(1))
    with pytest.raises(InputError, match="have changed: statement_lines, products$"):
        run_close(changed_inputs, folder.path, resume=True)


def test_close_fails_on_missing_input_columns(spark, golden_dir, folder):
    inputs = Inputs(spark, golden_dir)
    with pytest.raises(InputError, match="products.brand, products.product_type"):
        run_close(
            inputs.replacing(products=inputs["products"].drop("brand", "product_type")),
            folder.path,
        )
    assert not files_in(folder)
