"""Tests that parsing synthetic files matches Python's CSV reader for any split boundaries."""

import csv
import io
import re
from collections import defaultdict
from itertools import pairwise
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from settlebook.sources import delimited, file_splits, statement_files
from settlebook.sources.erp_exports import PAYMENTS
from settlebook.sources.split_records import parse_split_fragments
from tests.support import brute_force
from tests.support.tables import assert_same_rows, unpack_files, values
from tests.test_deliveries import make_delivered_file


def parse_csv_records(text: str) -> list[list[str]]:
    return [record for record in csv.reader(io.StringIO(text, newline="")) if record]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.tuples(st.text('a,""', max_size=6), st.sampled_from(["", "\r"])).map("".join)
    ),
    st.sets(st.integers(1, 12)),
    st.integers(1, 4),
)
def test_fragments_reassemble_into_records_for_any_splits(
    lines, boundaries, chunk_size
):
    records, offset, state = defaultdict(str), 0, 0
    for low, high in pairwise(
        sorted({0, len(lines), *(b for b in boundaries if b < len(lines))})
    ):
        split = pa.array(lines[low:high], pa.binary())
        chunks = (
            split[start : start + chunk_size]
            for start in range(0, len(split), chunk_size)
        )
        for parsed in parse_split_fragments(
            chunks, has_quotes=True, starts_file=not low
        ):
            metadata = (
                parsed.number[state],
                parsed.is_record[state],
                parsed.is_fragment[state],
            )
            for text, number, is_record, is_fragment in zip(
                parsed.texts.to_pylist(), *metadata
            ):
                assert not (is_record and offset + number in records)
                if is_record or is_fragment:
                    records[offset + number] += f"{text.decode()}\n"
        offset = offset + parsed.number[state][-1]
        state = int(parsed.ends_inside[state])
    expected = parse_csv_records("".join(f"{line}\n" for line in lines))
    assert {n: parse_csv_records(text) for n, text in records.items()} == {
        number: [record] for number, record in enumerate(expected, 1)
    }


@pytest.fixture
def export() -> list[dict]:
    rng, buffer = Random(1), io.StringIO()
    fields = [
        "",
        "€5",
        "a,b",
        '"',
        'say "\n"',
        "\n\n",
        "one\r\ntwo\nthree",
        '"\n,"',
        "x" * 90,
    ]
    headers = [
        ["Report\nof May"],
        [],
        *[["", ""]] * 4,
        ["long\n" * 400],
        ["Memo", "Type", "Name"],
    ]
    csv.writer(buffer).writerows(
        headers + [rng.choices(fields, k=n % 5) for n in range(300)]
    )
    edge_case_lines = '5" disk,a,b', "\r", "last,,"
    return [
        make_delivered_file(
            "payments_1+%[2].csv", 1, buffer.getvalue(), *edge_case_lines
        )
    ]


def assert_parsed_like_python(parsed, export: list[dict]) -> None:
    expected = brute_force.export_records({"erp_files": export}, PAYMENTS)
    assert_same_rows(parsed.drop("path", "modified_at", "record"), expected)


def test_file_stored_as_row_parses_correctly_across_blocks(
    inputs_of, export, monkeypatch
):
    monkeypatch.setattr(delimited, "BLOCK_RECORDS", 3)
    assert_parsed_like_python(
        PAYMENTS.parse(inputs_of(erp_files=export)["erp_files"]), export
    )


@pytest.mark.parametrize("limits", [{}, {"SUMMARY_BYTES": 100, "BROADCAST_BYTES": 0}])
def test_file_parses_correctly_across_splits(
    spark, export, tmp_path, configure, monkeypatch, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(file_splits, name, limit)
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    small_files = [
        make_delivered_file("payments_2.csv", 1),
        make_delivered_file("payments_3.csv", 1, "a"),
    ]
    unpack_files([*export, *small_files, export[0] | {"path": "other.csv"}], tmp_path)
    records = PAYMENTS.parse(delimited.read_files(spark, str(tmp_path), "*.csv"))
    # Change the split size to simulate executors being added or removed between the two scans.
    configure({"spark.sql.files.maxPartitionBytes": "900"})
    assert_parsed_like_python(records, export)


def test_folder_without_matching_files_returns_no_records(spark, tmp_path):
    assert (
        values(PAYMENTS.parse(delimited.read_files(spark, str(tmp_path), "*.csv")))
        == []
    )


def shuffled_columns(df, capsys) -> list[set[str]]:
    df.explain("formatted")
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def test_files_stored_as_rows_are_scanned_and_shuffled_once(
    inputs_of, configure, capsys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    inputs = inputs_of()
    statements = statement_files.parse_statement_files(inputs["statement_files"])
    for records in (PAYMENTS.parse(inputs["erp_files"]), statements):
        (columns,) = shuffled_columns(records, capsys)
        assert "block" in columns and not columns & {"content", "records"}
        assert records._jdf.queryExecution().sparkPlan().collectLeaves().size() == 1


@pytest.mark.parametrize(
    "dialect", [delimited.COMMA_SEPARATED, delimited.TAB_SEPARATED]
)
def test_lines_read_from_folder_are_not_shuffled(spark, tmp_path, configure, dialect):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    (tmp_path / "a.csv").write_text("n\n\n1\n2\n")
    files = delimited.read_files(spark, str(tmp_path), "*.csv")
    records = delimited.parse_files(files, dialect, {"n": "n"})
    assert values(records, "record_no", "n") == [(1, "1"), (2, "2")]

    def get_leaf_paths(node) -> list[list[str]]:
        children = (node.children().apply(n) for n in range(node.children().size()))
        child_paths = [
            path for child in children for path in get_leaf_paths(child)
        ] or [[]]
        return [[node.nodeName(), *path] for path in child_paths]

    plan = records._jdf.queryExecution().executedPlan()
    (line_scan_path,) = (path for path in get_leaf_paths(plan) if "MapInArrow" in path)
    assert (
        "Exchange" not in " ".join(line_scan_path)
        and "collect_list" not in plan.toString()
    )
