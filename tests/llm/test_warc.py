"""Tests for writing WARC files and reading them in byte-range splits."""

import gzip
import hashlib
import io
from collections import Counter
from datetime import datetime, timezone
from random import Random

import pytest
from pyspark.errors import PythonException

from settlebook.llm.warc import read_warc, write_warc
from settlebook.llm.warc_records import (
    GZIP_MAGIC,
    CorruptArchiveError,
    encode_record,
    read_range,
)
from tests.llm.support import random_text, with_conflicting_columns


def resource(block: bytes, level: int = 6) -> bytes:
    return encode_record({"WARC-Type": "resource"}, block, level)


def read_in_ranges(archive: bytes, split_bytes: int) -> list[bytes]:
    file, size = io.BytesIO(archive), len(archive)
    splits = (
        read_range(file, start, min(start + split_bytes, size), size)
        for start in range(0, size, split_bytes)
    )
    return [record.block for records in splits for record in records]


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


@pytest.mark.parametrize("split", [1, 2, 77, 5000])
def test_reads_each_record_exactly_once_for_any_split_size(split):
    blocks = [
        b"",
        b"\r\n\r\n",
        *(Random(size).randbytes(size) for size in range(0, 400, 50)),
    ]
    assert read_in_ranges(b"".join(map(resource, blocks)), split) == blocks


@pytest.mark.parametrize("split", [997, 16384, 100_000])
def test_gzip_members_inside_payload_are_not_parsed_as_records(split):
    # Synthetic test data: payloads that look like gzip data, and nested archives.
    nested = b"".join(resource(Random(n).randbytes(3000)) for n in range(60))
    blocks = [
        GZIP_MAGIC * 400,
        gzip.compress(b"no record" * 300),
        nested,
        resource(b"x"),
        nested,
    ]
    assert (
        read_in_ranges(b"".join(resource(block, level=0) for block in blocks), split)
        == blocks
    )


@pytest.mark.parametrize("split", [100, 1111, 10**6])
def test_corrupt_or_truncated_archive_raises(split):
    archive = b"".join(resource(Random(n).randbytes(500)) for n in range(12))
    # Synthetic test data: archives with overwritten bytes, and a truncated archive.
    for offset in range(25, len(archive), 1500):
        with pytest.raises(CorruptArchiveError):
            read_in_ranges(archive[:offset] + b"??" + archive[offset + 2 :], split)
    with pytest.raises(CorruptArchiveError):
        read_in_ranges(archive[:-3], split)


def test_large_duplicate_payloads_become_revisits_of_max_page_id(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    multi_split_html = random_text(Random(1), 300_000)
    rows = [(n, f"http://example.org/{n}", large_html) for n in (3, 40, 40, 5, None)]
    # Synthetic test data: a URL that attempts header injection.
    rows += [
        (6, "http://example.org/a b\r\nWARC-Type: x", small_html),
        (7, None, small_html),
    ]
    rows += [
        (8, "", None),
        (9, "http://example.org/ü", ""),
        (10, "u", multi_split_html),
    ]
    output_dir = str(tmp_path / "some archives")
    assert write_warc(
        with_conflicting_columns(make_pages_df(spark, rows)), output_dir
    ) == len(rows)

    records = read_warc(spark, output_dir, split_bytes=30_000).collect()
    id_headers = ("warc-page-id", "warc-refers-to-page-id")
    actual = [
        (*map(r.headers.get, id_headers), r.record_type, r.payload.decode())
        for r in records
    ]
    assert Counter(actual) == Counter(
        [(page_id, "40", "revisit", "") for page_id in ("3", "5", None)]
        + [(str(n), None, "response", html or "") for n, _, html in rows if n and n > 5]
    )
    by_id = {record.headers.get("warc-page-id"): record for record in records}
    assert by_id["3"].headers["warc-refers-to"] == by_id["40"].headers["warc-record-id"]
    assert by_id["3"].declared_sha1 == hashlib.sha1(large_html.encode()).hexdigest()
    assert by_id["3"].http_headers["content-length"] == "1000"
    assert by_id["6"].url == "http://example.org/a%20b%0D%0AWARC-Type:%20x"
    assert by_id["7"].url == "about:blank"


def test_revisit_records_match_brute_force_on_random_pages(spark, tmp_path):
    rng = Random(3)
    payloads = [
        None,
        "",
        *(letter * size for letter in "aé" for size in (499, 500, 999, 1000)),
    ]
    rows = [
        (n, "http://example.org/", rng.choice(payloads))
        for n in rng.sample(range(999), 60)
    ]
    expected = {}
    for page_id, _, html in rows:
        max_id = max(other_id for other_id, _, other_html in rows if other_html == html)
        is_revisit = len((html or "").encode()) >= 1000 and page_id != max_id
        expected[page_id] = (
            ("revisit", str(max_id)) if is_revisit else ("response", None)
        )
    write_warc(make_pages_df(spark, rows), str(tmp_path))
    assert expected == {
        int(r.headers["warc-page-id"]): (
            r.record_type,
            r.headers.get("warc-refers-to-page-id"),
        )
        for r in read_warc(spark, str(tmp_path)).collect()
    }


def test_writes_standard_gzipped_warc_format(spark, tmp_path):
    captured_at = datetime(2024, 4, 1, 12, tzinfo=timezone.utc)
    write_warc(
        make_pages_df(spark, [(1, "http://example.org/", "<p>")]),
        str(tmp_path),
        captured=captured_at,
    )
    (file,) = tmp_path.glob("*.warc.gz")
    header, block = gzip.decompress(file.read_bytes()).split(b"\r\n\r\n", 1)
    assert header.startswith(
        b"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert b"\r\nWARC-Date: 2024-04-01T12:00:00Z\r\n" in header
    assert header.endswith(b"\r\nContent-Length: %d" % (len(block) - 4))
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        b"\r\n\r\n<p>\r\n\r\n"
    )
    with pytest.raises(FileExistsError):
        write_warc(make_pages_df(spark, []), str(tmp_path))


def test_empty_input_yields_no_records_and_corruption_error_includes_file_name(
    spark, tmp_path
):
    assert write_warc(make_pages_df(spark, []), str(tmp_path / "own")) == 0
    assert read_warc(spark, str(tmp_path / "own")).collect() == []
    # Synthetic test data: a truncated archive.
    (tmp_path / "cut.warc.gz").write_bytes(resource(b"abc")[:-1])
    with pytest.raises(PythonException, match="cut.warc.gz: no valid record"):
        read_warc(spark, str(tmp_path)).collect()
