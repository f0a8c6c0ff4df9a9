"""Number the records of files in a folder, split by split, without shuffling them.

A task reading a split knows neither how many records precede it nor whether it starts inside a
quoted field, so the splits are read in two passes.

The first pass reduces each split to a summary. For both possible initial quote states, the summary
holds the final state, the number of records that start in the split, and the text that other tasks
need. This inlined text consists of the leading records, which may include the header, and the
record fragments at the split boundaries. A window over each file's summaries then resolves the
actual initial state of each split.

The second pass parses the records within each task and joins them to their split's record offset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from settlebook.operators.keyed import union_tables
from settlebook.sources.scratch import materialize
from settlebook.sources.split_records import RecordFragments, parse_split_fragments
from settlebook.tasks import Batches, map_batches

# Initial size limit for a summary's inlined text. Longer records cause a retry with a higher limit.
SUMMARY_BYTES = 1 << 16

# Broadcast threshold for the split offsets, equivalent to about 400,000 splits.
BROADCAST_BYTES = 128 << 20

_PLACE_BYTES = 200
_LINES_SCHEMA = "uri string, start long, line binary"
_INLINE_RECORDS_TYPE = pa.list_(pa.struct({"number": pa.int64(), "text": pa.binary()}))
_OUTCOME_TYPE = pa.struct(
    {"ends_inside": pa.int32(), "records": pa.int64(), "sent": _INLINE_RECORDS_TYPE}
)
_SPLIT_SUMMARY_SCHEMA = pa.schema(
    {
        "split": pa.int64(),
        "uri": pa.string(),
        "start": pa.int64(),
        "outcomes": pa.list_(_OUTCOME_TYPE),
    }
)


def list_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list the files whose names match a glob pattern, without reading their content.

    Each row has path, modified_at and ``source``, which ``read_numbered_records`` uses to locate
    the file.
    """
    files = spark.read.load(folder, "binaryFile", **_search(pattern))
    uri = F.col("_metadata.file_path").alias("uri")
    source = F.struct(
        F.lit(folder).alias("folder"), F.lit(pattern).alias("pattern"), uri
    )
    return files.select("path", "modificationTime", source).toDF(
        "path", "modified_at", "source"
    )


def _search(pattern: str) -> dict:
    return {"recursiveFileLookup": True, "pathGlobFilter": pattern}


def read_numbered_records(
    files: DataFrame,
    has_quotes: bool,
    skip_rows: int,
    parse_headers: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read each ``record`` after a file's first ``skip_rows`` as bytes, with a 1-based record_no.

    The last skipped record is the header. ``parse_headers`` maps each file's path, modified_at and
    ``header`` to the metadata columns that are added to its records.
    """
    reader = _SplitReader(has_quotes, skip_rows)
    lines = _read_lines(files)
    splits, estimated_bytes = _resolve_split_offsets(lines, reader)
    inline_records = _extract_inline_records(splits, has_quotes)
    headers = inline_records.where(F.col("number") == skip_rows).select(
        "uri", F.col("record").alias("header")
    )
    file_metadata = parse_headers(
        files.select("source.uri", "path", "modified_at").join(headers, "uri")
    )

    split_offsets = (
        splits.select("split", "uri", "state", "before")
        .join(file_metadata, "uri")
        .drop("uri")
    )
    if estimated_bytes <= BROADCAST_BYTES:
        split_offsets = F.broadcast(split_offsets)
    local_records = (
        map_batches(
            lines,
            reader.records,
            "split long, outside long, inside long, record binary",
        )
        .join(split_offsets, "split")
        .withColumn("number", F.expr("before + if(state = 0, outside, inside)"))
        .drop("split", "state", "before", "outside", "inside")
    )
    return (
        local_records.unionByName(inline_records.join(file_metadata, "uri").drop("uri"))
        .withColumn("record_no", F.col("number") - skip_rows)
        .where("record_no > 0")
        .drop("number")
    )


def _read_lines(files: DataFrame) -> DataFrame:
    """Read the files' lines in order, each with its file URI and its split's ``start`` offset."""
    spark, scans = files.sparkSession, []
    sources = sorted(files.select("source.*").collect())
    for (folder, pattern), source_group in groupby(sources, itemgetter(0, 1)):
        scan = spark.read.text(folder, lineSep="\n", **_search(pattern)).selectExpr(
            "_metadata.file_path uri",
            "_metadata.file_block_start start",
            "binary(value) line",
        )
        scans.append(
            scan.where(F.col("uri").isin([source.uri for source in source_group]))
        )
    return (
        _with_fixed_splits(union_tables(*scans))
        if scans
        else spark.createDataFrame([], _LINES_SCHEMA)
    )


def _with_fixed_splits(scan: DataFrame) -> DataFrame:
    """Plan a scan once so that its splits stay the same if the number of executors changes."""
    spark, jdf = scan.sparkSession, scan._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def _resolve_split_offsets(
    lines: DataFrame, reader: _SplitReader
) -> tuple[DataFrame, int]:
    """Resolve each split's initial quote state, record offset and inlined text.

    Return a DataFrame holding these as ``state``, ``before`` and ``sent``, along with the estimated
    broadcast size of the offsets in bytes.
    """
    file_window = Window.partitionBy("uri").orderBy("start")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    end_if_outside, end_if_inside = (
        F.col("outcomes")[case]["ends_inside"] for case in (0, 1)
    )
    inversions = F.col("inversions")
    base_state = F.last(
        F.when(end_if_outside == end_if_inside, end_if_outside + inversions),
        ignorenulls=True,
    )
    state = F.coalesce(base_state.over(preceding_window), F.lit(0)) + F.lag(
        inversions, 1, 0
    ).over(file_window)
    aggregates = F.bool_or(F.col("sent").isNull()), F.sum(
        F.octet_length("uri") + _PLACE_BYTES
    )

    limit = SUMMARY_BYTES
    while True:
        splits = materialize(
            map_batches(
                lines,
                partial(reader.summaries, limit=limit),
                from_arrow_schema(_SPLIT_SUMMARY_SCHEMA),
            )
            .withColumn(
                "inversions",
                F.count_if(end_if_outside > end_if_inside).over(file_window),
            )
            .withColumn("state", (state % 2).cast("int"))
            .withColumn("outcome", F.expr("outcomes[state]"))
            .withColumn(
                "before",
                F.coalesce(F.sum("outcome.records").over(preceding_window), F.lit(0)),
            )
            .select("split", "uri", "start", "state", "before", "outcome.sent"),
            "splits",
        )
        limit_exceeded, estimated_bytes = splits.agg(*aggregates).first()
        if not limit_exceeded:
            return splits, estimated_bytes or 0
        limit *= 64


def _extract_inline_records(splits: DataFrame, has_quotes: bool) -> DataFrame:
    """Reassemble the records inlined in the summaries, returning uri, number and record."""
    fragments = splits.select("*", F.posexplode("sent")).selectExpr(
        "uri", "before + col.number AS number", "col.text AS record", "start", "pos"
    )
    if not has_quotes:
        return fragments.drop("start", "pos")
    merged_record = F.expr(
        "listagg(record, X'0A') WITHIN GROUP (ORDER BY start, pos) AS record"
    )
    return fragments.groupBy("uri", "number").agg(merged_record)


@dataclass(frozen=True)
class _SplitReader:
    """Per-task processing for the first pass (``summaries``) and the second (``records``)."""

    has_quotes: bool
    lead: int

    def summaries(self, batches: Batches, limit: int) -> Batches:
        for split_id, uri, start, chunks in self._splits(batches):
            outcomes = [{"sent": []}, {"sent": []}]
            remaining_bytes = [limit, limit]
            for segments in chunks:
                inline_mask = segments.is_fragment | segments.is_record & (
                    segments.number <= self.lead
                )
                for case, outcome in enumerate(outcomes):
                    texts = segments.texts.filter(inline_mask[case])
                    numbers = segments.number[case]
                    remaining_bytes[case] -= texts.nbytes
                    # With the wrong initial state, a split without quotes is one long fragment.
                    if remaining_bytes[case] < 0:
                        outcome["sent"] = None
                    else:
                        outcome["sent"] += zip(
                            numbers[inline_mask[case]].tolist(), texts.to_pylist()
                        )
                    outcome.update(
                        ends_inside=int(segments.ends_inside[case]), records=numbers[-1]
                    )
            summary = {
                "split": split_id,
                "uri": uri,
                "start": start,
                "outcomes": outcomes,
            }
            yield pa.RecordBatch.from_pylist([summary], _SPLIT_SUMMARY_SCHEMA)

    def records(self, batches: Batches) -> Batches:
        """Yield each segment with its record number under both initial quote states.

        The number is null unless the segment is a complete record not inlined in the summary.
        """
        for split_id, _, _, chunks in self._splits(batches):
            for segments in chunks:
                local_mask = segments.is_record & (segments.number > self.lead)
                numbers = (
                    pa.array(segments.number[case], mask=~local_mask[case])
                    for case in (0, 1)
                )
                columns = [
                    pa.repeat(split_id, len(segments.texts)),
                    *numbers,
                    segments.texts,
                ]
                yield pa.record_batch(columns, ["split", "outside", "inside", "record"])

    def _splits(
        self, batches: Batches
    ) -> Iterator[tuple[int, str, int, Iterator[RecordFragments]]]:
        lines_by_split = groupby(_group_lines_by_split(batches), itemgetter(0))
        first_split_id = TaskContext.get().partitionId() << 32
        for split_id, ((uri, start), line_groups) in enumerate(
            lines_by_split, first_split_id
        ):
            yield split_id, uri, start, parse_split_fragments(
                map(itemgetter(1), line_groups), self.has_quotes, not start
            )


def _group_lines_by_split(
    batches: Batches,
) -> Iterator[tuple[tuple[str, int], pa.Array]]:
    for batch in batches:
        uri, start, lines = batch.columns
        is_new_split = pc.or_(
            pc.not_equal(uri[1:], uri[:-1]), pc.not_equal(start[1:], start[:-1])
        )
        boundaries = np.flatnonzero(is_new_split.to_numpy(zero_copy_only=False)) + 1
        for low, high in pairwise([0, *boundaries.tolist(), len(lines)]):
            yield (uri[low].as_py(), start[low].as_py()), lines[low:high]
