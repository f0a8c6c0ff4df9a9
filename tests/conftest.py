import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import SparkSession

from settlebook import Inputs, build_session
from settlebook.sources.folders import Folder
from tests.support.awkward import edge_case_tables
from tests.support.golden import golden_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def lose_first_attempts(spark, monkeypatch, tmp_path_factory):
    """Return a function that makes each Python task's first attempt crash without cleanup.

    Workers exit after reading their input on even partitions, and after finishing all work on odd ones.
    The function returns a directory that receives one marker file per failed attempt.
    """
    dataframe_cls = type(spark.range(0))
    failures_dir = tmp_path_factory.mktemp("losses")
    map_in_arrow = dataframe_cls.mapInArrow

    def crash_first_attempt(parity: int) -> None:
        context = TaskContext.get()
        if context.attemptNumber() == 0 and context.partitionId() % 2 == parity:
            (failures_dir / str(context.taskAttemptId())).touch()
            os._exit(1)

    def crash_after(batches, parity: int):
        yield from batches
        crash_first_attempt(parity)

    def map_with_failures(df, func, schema):
        return map_in_arrow(
            df, lambda batches: crash_after(func(crash_after(batches, 0)), 1), schema
        )

    def inject_failures() -> Path:
        monkeypatch.setattr(dataframe_cls, "mapInArrow", map_with_failures)
        return failures_dir

    return inject_failures


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), edge_case_tables(seed=1))


@pytest.fixture(scope="session")
def golden_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("golden"), golden_tables())


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def inputs_of(spark, tmp_path_factory):
    """Return a factory that builds Inputs from lists of rows. Omitted tables are empty."""
    return lambda **tables: Inputs(
        spark, write_tables(tmp_path_factory.mktemp("inputs"), tables)
    )
