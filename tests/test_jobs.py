"""Test deterministic jobs against their SQL or brute-force Python reference implementations."""

from importlib.resources import files

import pytest

from settlebook.jobs.catalog import JOBS
from settlebook.sources import erp_exports
from settlebook.terms import BATCH
from tests.support import brute_force
from tests.support.tables import assert_same_rows, read_tables, sql_rows, write_tables

JOBS_WITH_SQL_REFERENCE = [
    name for name in JOBS if (files("settlebook.jobs.sql") / f"{name}.sql").is_file()
]
JOBS_WITH_PYTHON_REFERENCE = [name for name in JOBS if hasattr(brute_force, name)]


@pytest.mark.parametrize("name", JOBS_WITH_PYTHON_REFERENCE)
def test_file_job_matches_python_reference(spark, data_dir, name):
    expected = getattr(brute_force, name)(read_tables(data_dir))
    assert expected
    assert_same_rows(JOBS[name](spark, data_dir), expected)


def test_rejects_only_overlong_and_incomplete_records(spark, data_dir):
    tables = read_tables(data_dir)
    sources = [("statements", brute_force.statement_records(tables), ())]
    for export in erp_exports.EXPORTS:
        sources.append(
            (export.name, brute_force.export_records(tables, export), export.required)
        )
    expected = []
    for file_kind, records, required in sources:
        for row in records:
            reasons = ["overlong"] * row["overlong"] + [
                f"no_{c}" for c in required if not row[c]
            ]
            expected += [
                row | {"file_kind": file_kind, "reason": reason}
                for reason in reasons[:1]
            ]
    assert expected
    assert_same_rows(JOBS["rejected_records"](spark, data_dir).drop("record"), expected)


def test_reclose_after_late_payments_matches_full_reconciliation(
    spark, data_dir, tmp_path
):
    updated_dir = write_tables(
        tmp_path, brute_force.with_late_payments(read_tables(data_dir))
    )
    combined = sql_rows(data_dir, "reconcile_orders") + sql_rows(
        updated_dir, "reconcile_orders"
    )
    expected = [
        new | {"old_delta": old["delta"], "old_tier": old["tier"]}
        for old, new in brute_force.group(combined, *BATCH, "order_id").values()
        if (old["sale"], old["credit"]) != (new["sale"], new["credit"])
    ]
    assert expected
    assert_same_rows(JOBS["reclose_after_late_payments"](spark, data_dir), expected)
