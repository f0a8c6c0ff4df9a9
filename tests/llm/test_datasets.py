"""Test that incomplete part-file datasets are rejected on read and can be rewritten."""

from pathlib import Path

import pytest
from pyspark.errors import PythonException

from settlebook.llm import token_files, vector_search, warc
from settlebook.llm.common.files import IncompleteDataset, list_files, write_dataset
from settlebook.llm.phrase_index import PhraseIndex

READERS = {
    token_files.SUFFIX: token_files.read_token_files,
    vector_search.SUFFIX: vector_search.ApproximationFile.load,
    warc.SUFFIX: warc.read_warc,
    ".parquet": PhraseIndex.load,
}


def write_dummy_files(
    spark, path, n_partitions: int, suffix: str = ".bytes", failing: int = -1
) -> int:
    """Write dummy part files with one byte per row, regardless of the file suffix."""

    def write_partition(file, batches) -> int:
        ids = [row_id for batch in batches for row_id in batch["id"].to_pylist()]
        assert failing not in ids
        return file.write(bytes(ids))

    return write_dataset(
        spark.range(0, 12, 1, n_partitions), str(path), suffix, write_partition
    )


def listed(spark, path) -> list[tuple[str, int]]:
    files = list_files(spark, str(path), ".bytes").collect()
    return sorted((Path(file.path).stem, file.length) for file in files)


@pytest.mark.parametrize("suffix", READERS)
def test_readers_reject_extra_truncated_or_missing_files(spark, tmp_path, suffix):
    def assert_rejected(error_pattern: str) -> None:
        with pytest.raises(IncompleteDataset, match=error_pattern):
            READERS[suffix](spark, str(tmp_path))

    assert write_dummy_files(spark, tmp_path, 2, suffix) == 12
    (tmp_path / f"stray{suffix}").write_bytes(b"x")
    assert_rejected("stray")
    (tmp_path / f"part-00000001{suffix}").write_bytes(b"x")
    assert_rejected("part-00000001")
    (tmp_path / f"part-00000000{suffix}").unlink()
    assert_rejected("part-00000000")
    (tmp_path / "_manifest.json").unlink()
    assert_rejected("finished")


def test_failed_write_can_be_retried_but_committed_write_cannot(spark, tmp_path):
    with pytest.raises(PythonException):
        write_dummy_files(spark, tmp_path, 1, failing=11)
    (tmp_path / "part-00000007.bytes").write_bytes(b"left by the stopped write")
    with pytest.raises(IncompleteDataset):
        listed(spark, tmp_path)
    with pytest.raises(FileExistsError):
        write_dummy_files(spark, tmp_path, 2, suffix=".other")

    write_dummy_files(spark, tmp_path, 2)
    assert listed(spark, tmp_path) == [("part-00000000", 6), ("part-00000001", 6)]
    with pytest.raises(FileExistsError):
        write_dummy_files(spark, tmp_path, 2)


def test_tasks_resolve_paths_through_viewfs_mount_table(spark, tmp_path):
    spark.conf.set("fs.viewfs.mounttable.corpus.link./data", tmp_path.as_uri())
    write_dummy_files(spark, "viewfs://corpus/data/numbers", 1)
    assert listed(spark, "viewfs://corpus/data/numbers") == [("part-00000000", 12)]
