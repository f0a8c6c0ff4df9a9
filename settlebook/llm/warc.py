"""Write WARC archives with payloads deduplicated as revisit records, and read them in splits."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from settlebook.llm import warc_records
from settlebook.llm.common.documents import utf8
from settlebook.llm.common.files import list_files, write_dataset
from settlebook.llm.common.tasks import SLICE_BYTES, slice_batches
from settlebook.operators.keyed import look_up
from settlebook.sources.scratch import materialize
from settlebook.sources.task_files import open_file
from settlebook.tasks import Batches, map_batches

SUFFIX = ".warc.gz"

# Extension headers for the page id and, on revisit records, the id of the original page.
PAGE_ID = "WARC-Page-ID"
REFERS_TO_PAGE_ID = "WARC-Refers-To-Page-ID"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORDS_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "url": pa.string(),
        "declared_sha1": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured: datetime | None = None,
) -> int:
    """Write one record per (page_id, url, html) row to a new directory and return the count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    id is written as a response, and the rest as revisits that refer to it. Null ids sort lowest.
    Rows tied for the largest id are all responses, and exact duplicate rows share a record id.

    Null html becomes an empty payload, and a null url becomes about:blank. Other columns are
    ignored. Empty input produces a directory with no archives. Pages are never split across
    records, regardless of size.
    """
    date = (
        (captured or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(file: pa.NativeFile, batches: Batches) -> int:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_batches(batches)
        )
        for count, page in enumerate(rows, 1):
            file.write(_encode_page_record(date=date, **page))
        return count

    return write_dataset(
        _with_originals(pages, min_revisit_bytes), path, SUFFIX, write_partition
    )


def read_warc(spark: SparkSession, path: str, split_bytes: int = 8 << 20) -> DataFrame:
    """Recursively read archives of any size under ``path``, in splits of ``split_bytes``.

    Returns one row per record: path, offset, length (compressed), record_type, url, declared_sha1
    (hex), headers and http_headers (with lowercase names), and payload. For HTTP messages, the
    payload is the raw body. A corrupt archive fails the read with its file name and offset. The
    read also fails if a directory written by ``write_warc`` has a missing or extra archive.
    """
    files = list_files(spark, path, SUFFIX, foreign=True).where("length > 0")
    start_offsets = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    splits = files.withColumn("start", F.explode(start_offsets))

    def read_splits(batches: Batches) -> Batches:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_path = split["path"]
            start = split["start"]
            size = split["length"]
            with io.BufferedReader(open_file(file_path), SLICE_BYTES) as file:
                records = warc_records.read_range(
                    file, start, min(start + split_bytes, size), size
                )
                try:
                    yield from _to_record_batches(file_path, records)
                except warc_records.CorruptArchiveError as error:
                    raise warc_records.CorruptArchiveError(
                        f"{file_path}: {error}"
                    ) from None

    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // split_bytes
    )
    return map_batches(
        splits.repartition(num_partitions),
        read_splits,
        from_arrow_schema(_RECORDS_SCHEMA),
    )


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add each page's payload and, for revisits, the id and url of the ``original`` page."""
    df = pages.select("page_id", "url", utf8("html").alias("payload"))
    df = df.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    originals = (
        df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    joined_df = look_up(
        df, materialize(originals.drop("copies"), "originals"), ["digest"]
    )
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    original = F.when(is_revisit, F.col("original")).alias("original")
    return joined_df.select("page_id", "url", "payload", original)


def _encode_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _record_id(digest: bytes, page_id: int | None, url: str | None) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {digest.hex()}').urn}>"


def _encode_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
    date: str,
) -> bytes:
    digest = hashlib.sha1(payload).digest()
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(digest, page_id, url),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        PAGE_ID: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(digest, **original),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
            REFERS_TO_PAGE_ID: original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = warc_records.build_message(
        "HTTP/1.1 200 OK", http_headers, b"" if original else payload
    )
    return warc_records.encode_record(headers, block)


def _parse_sha1_digest(value: str) -> str | None:
    if match := re.fullmatch(r"SHA1:(?:([A-Z2-7]{32})|([0-9A-F]{40}))", value.upper()):
        return base64.b32decode(match[1]).hex() if match[1] else match[2].lower()
    return None


def _to_record_batches(
    path: str, records: Iterable[warc_records.Record]
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for offset, end, headers, block in records:
        is_http = headers.get("content-type", "").startswith("application/http")
        http_headers, payload = (
            warc_records.parse_message(block) if is_http else (None, block)
        )
        url = headers.get("warc-target-uri")
        digest = headers.get("warc-payload-digest", "")
        metadata = (
            path,
            offset,
            end - offset,
            headers["warc-type"],
            url,
            _parse_sha1_digest(digest),
        )
        rows.append((*metadata, headers, http_headers, payload))
        batch_bytes += len(block) + end - offset
        if batch_bytes >= SLICE_BYTES:
            yield pa.record_batch(list(zip(*rows)), _RECORDS_SCHEMA)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _RECORDS_SCHEMA)
