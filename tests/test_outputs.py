"""Tests for writing tables and import files: overwrites, partial writes and failure recovery."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from settlebook import Close, Inputs
from settlebook.sources import scratch, tables
from settlebook.sources.folders import Folder, StagingArea
from settlebook.sources.tables import PartitionedTable
from settlebook.sources.task_files import create_file
from tests.support.awkward import BATCHES
from tests.support.tables import assert_same_rows, values


def make_numbers_df(spark, **per_country: list[int]):
    rows = [
        ("M 04.2024", country, n)
        for country, numbers in per_country.items()
        for n in numbers
    ]
    return spark.createDataFrame(rows, "batch_label string, country string, n bigint")


def data_files(folder, pattern: str = "**") -> list[Path]:
    return sorted(Path(folder.path).glob(f"{pattern}/part-*"))


def csv_files(folder, pattern: str = "**") -> list[Path]:
    return sorted(Path(folder.path).glob(f"{pattern}/*.csv"))


def records(file: Path) -> list[list[str]]:
    with file.open(newline="") as stream:
        return list(csv.reader(stream))


def test_edge_case_batch_keys_round_trip(spark, folder):
    keys = [
        *BATCHES,
        (None, None),
        ("x" * 500, "DE"),
        ("a_B", "C"),
        ("a", "B_C"),
        ("007", "1"),
    ]
    df = spark.createDataFrame(keys, "batch_label string, country string")
    table = PartitionedTable(folder).write(df)
    assert_same_rows(table.read(), df)
    assert len(table.partitions_of(df)) == len(keys)


@pytest.mark.parametrize("small_input_bytes", [0, 2**64])
def test_write_overwrites_only_partitions_in_scope(
    spark, folder, monkeypatch, small_input_bytes
):
    monkeypatch.setattr(tables, "SMALL_INPUT_BYTES", small_input_bytes)
    table = PartitionedTable(folder).write(
        make_numbers_df(spark, DE=[1], FR=[2], US=[3])
    )
    original_us_files = data_files(folder, "*_US")
    table.write(make_numbers_df(spark, DE=[4]), {"M 04.2024_DE", "M 04.2024_FR"})
    assert values(table.read(), "country", "n") == [("DE", 4), ("US", 3)]
    assert values(spark.read.parquet(folder.path), "n") == [(3,), (4,)]
    assert data_files(folder, "*_US") == original_us_files and not data_files(
        folder, "*_FR"
    )


def test_unmanaged_file_in_output_folder_is_not_overwritten(spark, folder):
    table = PartitionedTable(folder).write(make_numbers_df(spark, DE=[1]))
    partition_folder = folder / "batch=M 04.2024_DE"
    remarks = Path(partition_folder.path, "remarks.txt")
    remarks.write_text("checked")
    with pytest.raises(FileExistsError, match="remarks.txt"):
        table.write(make_numbers_df(spark, DE=[2]))
    with pytest.raises(FileExistsError, match="remarks.txt"):
        tables.save(make_numbers_df(spark), partition_folder)
    assert remarks.read_text() == "checked"


def test_empty_table_preserves_schema(spark, folder):
    table = PartitionedTable(folder).write(make_numbers_df(spark))
    assert table.read().columns == ["batch_label", "country", "n"]
    assert (
        table.write(make_numbers_df(spark, DE=[1]))
        .write(make_numbers_df(spark))
        .read()
        .isEmpty()
    )


def test_interrupted_rewrite_is_completed_on_next_read(spark, folder, monkeypatch):
    table = PartitionedTable(folder).write(make_numbers_df(spark, DE=[1], US=[2]))
    original_publish = StagingArea.publish

    def fail_on_us_partition(staging, draft, name):
        if "_US" in name:
            raise InterruptedError
        original_publish(staging, draft, name)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StagingArea, "publish", fail_on_us_partition)
        existing = table.read()
        table.rewrite(
            existing.withColumn("n", F.col("n") * 10), table.partitions_of(existing)
        )
    assert values(table.read(), "country", "n") == [("DE", 10), ("US", 20)]


def test_rewrite_writes_rows_once_and_leaves_plain_parquet(spark, folder):
    table = PartitionedTable(folder).write(
        make_numbers_df(spark, DE=[1], FR=[2], US=[3])
    )
    updated = table.read().where("country = 'DE'").withColumn("n", F.col("n") * 10)
    table.rewrite(updated, {"M 04.2024_DE", "M 04.2024_FR"})
    assert values(spark.read.parquet(folder.path), "country", "n") == [
        ("DE", 10),
        ("US", 3),
    ]
    assert len(data_files(folder)) == 2 and not list(
        Path(folder.path).glob("_staging-*")
    )


def test_large_batch_is_written_by_multiple_tasks(spark, folder, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k"})
    PartitionedTable(folder).write(make_numbers_df(spark, DE=[1], US=list(range(2000))))
    assert len(data_files(folder, "*_DE")) == 1
    assert len(data_files(folder, "*_US")) > 4


def test_failed_task_does_not_publish_partial_file(tmp_path):
    path = tmp_path / "50% done.csv"
    with pytest.raises(InterruptedError), create_file(f"file:{path}") as stream:
        stream.write(b"half")
        raise InterruptedError
    assert not path.exists()
    with create_file(f"file:{path}") as stream:
        stream.write(b"whole")
    assert path.read_text() == "whole"


BEFORE_CLEARING = (tables, "write_nothing")
WHILE_CLEARING = (Folder, "discard")


def test_publish_uses_hadoop_overwrite_semantics_when_path_is_not_local_uri(folder):
    folder.write_bytes("a.csv", b"old")
    staging = StagingArea(folder)
    staging.folder.write_bytes("draft", b"new")
    with pytest.raises(FileExistsError):
        staging.publish("draft", "a.csv", replace=False)
    staging.publish("draft", "a.csv")
    assert Path(folder.path, "a.csv").read_text() == "new"


@pytest.fixture(scope="module")
def close(spark, golden_dir) -> Close:
    return (
        Close(Inputs(spark, golden_dir)).keep_journal_sources().keep("stamped_journals")
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://localhost:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
