"""Tests for versioned tables and change logs: commits, time travel, failed writes, compaction."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from settlebook.cli import main
from settlebook.operators.keyed import bloom_filter_by_keys, union_tables
from settlebook.sources.commits import CommitLog, ConcurrentWriteError
from settlebook.sources.versioned import VersionedTable
from settlebook.streaming import change_log
from settlebook.streaming.change_log import ChangeLog
from tests.support.tables import values
from tests.test_outputs import make_numbers_df

GERMANY, FRANCE = "M 04.2024_DE", "M 04.2024_FR"


@pytest.fixture
def table(spark, folder) -> VersionedTable:
    table = VersionedTable(folder)
    table.write(make_numbers_df(spark, DE=[1], FR=[2], US=[3]))
    return table


def stored_files(table: VersionedTable) -> set[Path]:
    return set(Path(table.folder.path).glob("**/part-*"))


def test_finds_latest_commit_at_every_version(folder):
    commits = CommitLog(folder)
    for version in range(10):
        assert commits.latest().version == version
        commits.add(commits.latest(), {}, {}, delivery=version)
    assert [commit.facts["delivery"] for commit in commits.history()] == list(range(10))
    with pytest.raises(FileNotFoundError):
        commits.get(11)


def test_self_overwrite_writes_rows_once_and_preserves_history(table):
    files_before = stored_files(table)
    original_df = table.read()
    table.write(
        table.read({GERMANY}).withColumn("n", F.col("n") * 10), {GERMANY, FRANCE}
    )
    assert len(stored_files(table) ^ files_before) == 1
    assert values(table.read(), "n") == [(3,), (10,)]
    assert (
        values(original_df, "n")
        == values(table.read(version=1), "n")
        == [(1,), (2,), (3,)]
    )
    assert [values(df, "n") for df in table.differing(1)] == [[(1,), (2,)], [(10,)]]


def test_conflicting_merge_does_not_overwrite_concurrent_write(spark, table):
    def append_after_concurrent_write(existing_df, changes_df):
        table.merge(make_numbers_df(spark, DE=[4]), union_tables)
        return union_tables(existing_df, changes_df)

    with pytest.raises(ConcurrentWriteError):
        table.merge(make_numbers_df(spark, DE=[5]), append_after_concurrent_write)
    assert values(table.read(), "n") == [(1,), (2,), (3,), (4,)]


def test_failed_or_conflicting_write_leaves_table_unchanged(spark, table):
    staged_write = table.stage(make_numbers_df(spark, DE=[4]))
    assert table.version() == 1 and not table.expired(keep=1)
    table.write(make_numbers_df(spark, DE=[5]))
    with pytest.raises(ConcurrentWriteError):
        staged_write.commit()
    with pytest.raises(ValueError, match="US"):
        table.write(make_numbers_df(spark, US=[6]), {GERMANY})
    assert values(table.read(), "n") == [(5,)]
    assert [len(table.expired(versions_to_keep)) for versions_to_keep in (1, 2)] == [
        2,
        1,
    ]


def test_restores_earlier_version_without_copying_files(spark, table, capsys):
    table.write(make_numbers_df(spark))
    assert (
        table.read().columns == ["batch_label", "country", "n"]
        and table.read().isEmpty()
    )
    files_before = stored_files(table)
    main(["restore", table.folder.path, "1"])
    main(["history", table.folder.path])
    assert capsys.readouterr().out.endswith("restored 1\n")
    assert table.read().count() == 3 and stored_files(table) == files_before


@pytest.mark.parametrize("broadcast_keys", [0, 1000])
def test_compaction_preserves_sums(spark, folder, monkeypatch, broadcast_keys):
    monkeypatch.setattr(change_log, "RUNS_PER_MERGE", 2)
    monkeypatch.setattr(change_log, "BROADCAST_KEYS", broadcast_keys)
    log = ChangeLog(folder, "key", ["n"], bucket_bytes=600)
    expected = Counter()
    for batch_id, (keys, n) in enumerate(
        [(range(20), 1), (range(10, 30), -1), (range(5), 2)]
    ):
        batch_df = spark.range(keys.start, keys.stop).selectExpr(
            "id AS key", f"{n} AS n"
        )
        log.append(batch_df, delivery=batch_id)
        log.compact()
        expected.update(dict.fromkeys(keys, n))

    latest_commit = log.commits.latest()
    assert (
        len(latest_commit.data) < 3
        and latest_commit.facts == {"delivery": 2}
        and log.expired()
    )
    assert values(log.read()) == sorted((key, n) for key, n in expected.items() if n)
    assert values(log.read(version=1)) == [(key, 1) for key in range(20)]
    matched_df = log.look_up(spark.range(3, 40, 11).toDF("key"))
    assert values(log.summed(matched_df)) == [(3, 3), (25, -1)]


@pytest.mark.parametrize("words, share", [(200, 0.02), (50, 0.3)])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, words, share
):
    df = spark.range(51_000).selectExpr("nullif(id, 0) AS key")
    keys_df = df.where("key IS NULL OR key < 1000")
    matched_keys = {
        key for (key,) in bloom_filter_by_keys(df, keys_df, "key", words).collect()
    }
    assert (
        matched_keys >= {None, *range(1, 1000)}
        and len(matched_keys) - 1000 < share * 50_000
    )
    assert bloom_filter_by_keys(df, keys_df.limit(0), "key", words).isEmpty()


def test_lookup_filters_log_before_shuffle_when_keys_exceed_broadcast_limit(
    spark, folder, monkeypatch, configure
):
    monkeypatch.setattr(change_log, "BROADCAST_KEYS", 20)
    monkeypatch.setattr(change_log, "FILTER_WORDS", 20)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    log = ChangeLog(folder, "id", ["copies"])
    log.append(spark.range(20_000).withColumn("copies", F.lit(1)))
    matched_df = log.look_up(spark.range(100))
    plan = matched_df._jdf.queryExecution().executedPlan().toString()
    expected_operators = ["Exchange hashpartitioning", "BroadcastHashJoin", "FileScan"]
    assert sorted(expected_operators, key=plan.index) == expected_operators
    assert sorted(row.id for row in matched_df.collect()) == list(range(100))
