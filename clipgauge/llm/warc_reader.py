"""Read WARC archives in parallel, with verified record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload. The first pass therefore
emits every candidate in each byte range along with its successor's offset. A candidate is valid if it is reachable
from offset 0 through the successor chain. Reachability is computed by pointer jumping: first within each task up to
its range boundary, then across ranges in a logarithmic number of joins. A second pass reads each range from its
first valid record, so payloads are never shuffled.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from clipgauge.llm.warc_ranges import BLANK_LINE, GzippedRange, PlainRange
from clipgauge.llm.warc_writer import PAGE_ID_FIELD, sha1_base32
from clipgauge.operators.parallel import repartition_by_hash
from clipgauge.operators.skew import salted_join
from clipgauge.sources.folders import resolve_arrow_path, require_inputs
from clipgauge.sources.reuse import materialise

RANGE_BYTES = 32 * 2**20
UNREADABLE = "unreadable"

_BATCH_BYTES = 4 * 2**20
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_header": pa.binary(),
        "payload": pa.binary(),
    }
)


def _open_ranges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, int, int, PlainRange]]:
    for batch in batches:
        for uri, start, end in zip(*(column.to_pylist() for column in batch.columns)):
            file_system, path = resolve_arrow_path(uri)
            with file_system.open_input_file(path) as file:
                yield uri, start, end, (
                    GzippedRange if uri.endswith(".gz") else PlainRange
                )(file, start, end)


def _find_candidates(ranges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each candidate's offset, successor and ``jump``, the offset where its chain exits the range or breaks."""
    for uri, _, _, reader in _open_ranges(ranges):
        records = (
            (offset, reader.record_at(offset)) for offset in reader.magic_offsets()
        )
        if links := [
            (offset, record.successor) for offset, record in records if record
        ]:
            offsets, successors = np.array(links).T
            next_idx = np.minimum(
                np.searchsorted(offsets, successors), len(offsets) - 1
            )
            tail_idx = np.where(
                offsets[next_idx] == successors, next_idx, np.arange(len(offsets))
            )
            while ((jump_idx := tail_idx[tail_idx]) != tail_idx).any():
                tail_idx = jump_idx
            columns = {
                "offset": offsets,
                "successor": successors,
                "jump": successors[tail_idx],
            }
            yield pa.record_batch({"file": [uri] * len(offsets), **columns})


def _find_reachable_offsets(
    start_offsets: DataFrame, candidates: DataFrame, max_jumps: int
) -> DataFrame:
    """Return the offsets reachable by jumps from ``start_offsets``. Each iteration doubles the jump length."""
    join_keys = ["file", "offset"]

    def get_jump_targets(jumps: DataFrame) -> DataFrame:
        return jumps.select("file", col("jump").alias("offset"))

    jumps = candidates.select(*join_keys, "jump").join(
        start_offsets.union(get_jump_targets(candidates)).distinct(), join_keys
    )
    reachable = start_offsets
    for _ in range(max_jumps.bit_length()):
        jumps = materialise(jumps)
        reachable = materialise(
            reachable.union(get_jump_targets(jumps.join(reachable, join_keys)))
        )
        next_jumps = jumps.selectExpr("file", "offset AS jump", "jump AS double_jump")
        jumps = jumps.join(next_jumps, ["file", "jump"]).selectExpr(
            *join_keys, "double_jump AS jump"
        )
    return reachable


def _read_records(ranges: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for uri, offset, end, reader in _open_ranges(ranges):
        while offset < end:
            rows = []
            batch_end = min(end, offset + _BATCH_BYTES)
            while offset < batch_end and (record := reader.record_at(offset)):
                http_header, payload = None, record.read_block()
                if record.fields.get("content-type", "").startswith("application/http"):
                    http_header, _, payload = payload.partition(BLANK_LINE)
                rows.append(
                    (
                        uri,
                        offset,
                        record.fields.get("warc-type"),
                        record.fields,
                        http_header,
                        payload,
                    )
                )
                offset = record.successor
            if offset < batch_end:
                rows.append((uri, offset, UNREADABLE, None, None, None))
                offset = end
            yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read all records from the WARC archives at a path or glob. Tasks open files through Arrow file systems.

    In ``.gz`` files, each record must be compressed separately.

    Returns ``file``, ``offset``, ``record_type``, the header ``fields`` keyed by lowercase name, ``http_header`` if
    present, and ``payload``. If a file is corrupt, a single ``unreadable`` row marks the offset where its chain breaks
    and the rest of the file is skipped. Empty files produce no rows. ``range_bytes`` does not affect the result.
    """
    require_inputs(spark, path)
    file_listing = (
        spark.read.format("binaryFile").load(str(path)).where(col("length") > 0)
    )
    files = materialise(
        file_listing.select(col("_metadata.file_path").alias("file"), "length")
    )
    max_ranges = math.ceil((files.agg(F.max("length")).first()[0] or 0) / range_bytes)

    def build_ranges(offsets: DataFrame) -> DataFrame:
        end = least(col("offset") - col("offset") % range_bytes + range_bytes, "length")
        bounds = offsets.groupBy("file", end.alias("end")).agg(
            F.min("offset").alias("start")
        )
        return repartition_by_hash(
            bounds.select("file", "start", "end"), "file", "start"
        )

    range_starts = explode(sequence(lit(0), col("length") - 1, lit(range_bytes)))
    candidates = materialise(
        build_ranges(files.withColumn("offset", range_starts)).mapInArrow(
            _find_candidates, "file string, offset long, successor long, jump long"
        )
    )
    reachable = _find_reachable_offsets(
        files.selectExpr("file", "0L AS offset"), candidates, max(max_ranges - 1, 1)
    )
    verified_ranges = build_ranges(
        reachable.join(files, "file").where(col("offset") < col("length"))
    )
    return verified_ranges.mapInArrow(_read_records, from_arrow_schema(_RECORD_SCHEMA))


def _get_header_field(name: str) -> Column:
    return try_element_at("fields", lit(name.lower()))


def resolve_archived_pages(records: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Return one row per response or revisit, resolving each revisit's payload from the response it references.

    Returns ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest`` (computed from the bytes read),
    ``refers_to`` (the referenced response's page id) and, if ``with_payloads`` is set, ``payload``. The resolved
    columns are null if a revisit's response is missing. Unreadable rows are kept with only ``record_type`` set.
    """
    is_response = col("record_type") == "response"
    is_revisit = col("record_type") == "revisit"
    payload_cols = {
        "payload_bytes": octet_length("payload").cast("long"),
        "payload_digest": sha1_base32("payload"),
    }
    payload_cols |= {"payload": col("payload")} if with_payloads else {}
    pages = materialise(
        records.where(
            col("record_type").isin("response", "revisit", UNREADABLE)
        ).select(
            _get_header_field(PAGE_ID_FIELD).try_cast("long").alias("page_id"),
            _get_header_field("WARC-Target-URI").alias("url"),
            "record_type",
            *(value.alias(name) for name, value in payload_cols.items()),
            when(is_revisit, _get_header_field("WARC-Refers-To"))
            .otherwise(_get_header_field("WARC-Record-ID"))
            .alias("response_id"),
        )
    )
    responses = pages.where(is_response).select(
        "response_id", *payload_cols, col("page_id").alias("refers_to")
    )
    revisits = salted_join(
        pages.where(is_revisit).drop(*payload_cols),
        responses.dropDuplicates(["response_id"]),
        "response_id",
        "left",
    )
    return (
        pages.where(~is_revisit)
        .unionByName(revisits, allowMissingColumns=True)
        .drop("response_id")
    )
