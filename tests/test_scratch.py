"""Tests for materializing and cleaning up intermediate tables in the shared scratch folder."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from settlebook.operators.graph import connected_components
from settlebook.sources import scratch
from settlebook.sources.folders import Folder
from settlebook.sources.scratch import ScratchSpace, materialize


@pytest.fixture
def shared(spark, tmp_path, monkeypatch) -> Path:
    monkeypatch.setattr(
        scratch, "shared_folder", lambda _: Folder(spark, str(tmp_path))
    )
    return tmp_path


def list_folder_prefixes(scratch_dir: Path) -> list[str]:
    return sorted(path.name.rpartition("-")[0] for path in scratch_dir.iterdir())


def test_advance_keeps_only_latest_iteration_and_preserves_unowned_tables(
    spark, shared
):
    df = source = materialize(spark.range(3), "given")
    with ScratchSpace() as scratch_space:
        for _ in range(3):
            df = scratch_space.advance(df, df.selectExpr("id + 1 AS id"), "step")
            assert list_folder_prefixes(shared) == ["given", "step"]
        result = materialize(df, "result")
    assert list_folder_prefixes(shared) == ["given", "result"]
    assert source.count() == 3 and sorted(row.id for row in result.collect()) == [
        3,
        4,
        5,
    ]


def test_scratch_space_is_cleaned_up_on_failure(spark, shared):
    with pytest.raises(PySparkException), ScratchSpace() as scratch_space:
        df = scratch_space.materialize(spark.range(1))
        scratch_space.materialize(
            df.selectExpr("string(raise_error(string(id))) AS failure")
        )
    assert list_folder_prefixes(shared) == []


def test_connected_components_cleans_up_intermediate_tables(spark, shared):
    edges = spark.range(12).selectExpr("id AS node", "id + 2 AS neighbour")
    components = dict(connected_components(edges).collect())
    assert list_folder_prefixes(shared) == ["components"]
    assert components == {node: components[node % 2] for node in range(14)}
    assert components[0] != components[1]
