"""Read WARC archives in parallel by byte range, without an index and without shuffling payloads.

A scan reports the location of each record, so its metadata columns can be saved as an index for fetching selected
records later. This avoids copying a crawl or scanning it twice.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator
from contextlib import suppress
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from polewright.llm.raw_files import (
    list_files,
    read_delimited_chunks,
    iter_split_contents,
)
from polewright.llm.selection import prefilter_by_key
from polewright.llm.warc_members import (
    BLANK_LINE,
    GZIP_MAGIC,
    Member,
    read_member_at,
    read_split_members,
)
from polewright.relational.salting import salted_lookup
from polewright.runtime.scratch import materialize

log = logging.getLogger(__name__)

ARCHIVE_GLOB = "*.gz"
DAMAGED = "damaged"
READ_BYTES, BATCH_BYTES = 1 << 20, 1 << 22
# One read of this size covers most compressed pages. Reads per task are limited to allow for remote storage latency.
FETCH_BYTES, FETCHES_PER_TASK = 1 << 16, 2_000

_RECORDS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "fields": pa.map_(pa.string(), pa.string()),
        "http_head": pa.string(),
        "payload": pa.binary(),
    }
)
_WARC_HEADER_FIELDS = {
    "record_id": "warc-record-id",
    "url": "warc-target-uri",
    "stated_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    range_bytes: int = 32 << 20,
    keep_going: bool = False,
    filesystem: FileSystem | None = None,
) -> DataFrame:
    """Read the ``*.gz`` files at or under ``path``, one row per record. No files, or empty ones, yield no rows.

    Each row has the ``file``, ``offset`` and ``length`` of its gzip member, all header ``fields`` keyed by lowercase
    name, and the derived ``record_type``, ``record_id``, ``url``, ``stated_digest``, ``refers_to`` and ``date``.
    An HTTP message is split into ``http_head`` (with its ``http_status``) and ``payload``; any other block goes
    entirely into ``payload``. A task buffers one full record at a time, of any size, plus a few megabytes of others.

    Corrupt data raises an error. With ``keep_going``, it yields a row of type ``damaged`` and reading resumes after it.

    Spark cannot split these files, so tasks read ranges of ``range_bytes`` through PyArrow, using ``filesystem`` if
    provided. If PyArrow cannot open the archives, Spark streams each one to a single task, which produces the same
    rows.
    """
    files = materialize(list_files(spark, path, ARCHIVE_GLOB))
    if filesystem or _executors_can_open(files):
        total_bytes = files.agg(F.zeroifnull(F.sum("size"))).first()[0]
        start_offsets = F.explode(
            F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))
        )
        # Set the partition count explicitly: AQE would coalesce these tiny rows, although each triggers a long read.
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            total_bytes // max(range_bytes, BATCH_BYTES),
        )
        ranges = files.withColumn("start", start_offsets).repartition(num_partitions)
        scan = partial(
            _scan_ranges,
            range_bytes=range_bytes,
            keep_going=keep_going,
            filesystem=filesystem,
        )
        return _with_header_columns(
            ranges.mapInArrow(scan, from_arrow_schema(_RECORDS_SCHEMA))
        )
    return _with_header_columns(_read_records_sequentially(spark, path, keep_going))


def fetch_records(
    locations: DataFrame, path: str, *, filesystem: FileSystem | None = None
) -> DataFrame:
    """Fetch the ``read_warc`` row for each distinct ``file`` and ``offset`` in ``locations`` from ``path``.

    A location where no record starts, including one that is null or outside these archives, yields a row of type
    ``damaged``. Other columns are ignored, and empty input yields no rows.

    Only the requested records are read. Locations are range-partitioned, which handles skew across archives.
    If PyArrow cannot open the archives, Spark scans them all and shuffles the selected records, with the same result.
    """
    spark = locations.sparkSession
    key_columns = ["file", "offset"]
    files = materialize(list_files(spark, path, ARCHIVE_GLOB))
    locations = materialize(
        locations.select("file", F.col("offset").cast("bigint")).distinct()
    )
    if filesystem or _executors_can_open(files):
        with_size = salted_lookup(locations, files, ["file"])
        in_bounds = F.coalesce(
            F.col("offset").between(0, F.col("size") - 1), F.lit(False)
        )
        num_partitions = max(
            spark.sparkContext.defaultParallelism, locations.count() // FETCHES_PER_TASK
        )
        ordered = (
            with_size.where(in_bounds)
            .repartitionByRange(num_partitions, *key_columns)
            .sortWithinPartitions(*key_columns)
        )
        fetched = ordered.mapInArrow(
            partial(_fetch_record_batches, filesystem=filesystem),
            from_arrow_schema(_RECORDS_SCHEMA),
        )
        records = fetched.unionByName(
            with_size.where(~in_bounds).select(*key_columns), allowMissingColumns=True
        )
    else:
        key_hash = F.xxhash64(*key_columns).alias("hash")
        scanned = _read_records_sequentially(spark, path, keep_going=True).select(
            "*", key_hash
        )
        records = locations.join(
            prefilter_by_key(scanned, locations.select(key_hash), "hash").drop("hash"),
            key_columns,
            "left",
        )
    return _with_header_columns(records.fillna(0, ["length"]))


def resolve_revisits(
    records: DataFrame, columns: Iterable[str] = ("payload",)
) -> DataFrame:
    """Add an ``original`` struct of the given columns, taken from the referenced record for each revisit.

    A revisit without ``refers_to`` resolves to the response with the lowest id and the same declared payload digest.
    Non-revisit records are their own original, and ``original`` is null if the referenced record is missing.

    ``records`` is read several times and should be materialized. A bitmap filter on the revisits' join keys keeps
    most other records out of the shuffle, and hot keys are salted across several tasks.
    """
    original = F.struct(*columns).alias("original")
    is_revisit = F.col("record_type") == "revisit"
    non_revisits = records.where(~is_revisit).withColumn("original", original)
    revisits = (
        records.where(is_revisit)
        .drop("original")
        .withColumn("_name", F.coalesce("refers_to", "stated_digest"))
    )

    join_keys = F.array_compact(
        F.array(
            "record_id",
            F.when(F.col("record_type") == "response", F.col("stated_digest")),
        )
    )
    candidates = non_revisits.select(
        F.explode(join_keys).alias("_name"), "record_id", "original"
    )
    key_hash = F.xxhash64("_name")
    prefiltered = prefilter_by_key(
        candidates.withColumn("hash", key_hash),
        revisits.select(key_hash.alias("hash")),
        "hash",
    )
    originals = prefiltered.groupBy("_name").agg(
        F.min_by("original", F.struct("record_id")).alias("original")
    )
    return non_revisits.unionByName(
        salted_lookup(revisits, originals, ["_name"]).drop("_name")
    )


def _open_input_file(file: str, filesystem: FileSystem | None = None) -> pa.NativeFile:
    if filesystem is None:
        filesystem, path = FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
    else:
        uri = urlsplit(file)
        path = unquote(
            uri.path if filesystem.type_name == "hdfs" else uri.netloc + uri.path
        )
    return filesystem.open_input_file(path)


def _executors_can_open(files: DataFrame) -> bool:
    """Check PyArrow file access on an executor, which may lack libraries or credentials that the driver has."""
    file = files.agg(F.min("file")).first()[0]

    def try_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with suppress(OSError, pa.ArrowException), _open_input_file(file):
                yield batch

    return (
        file is None
        or not files.sparkSession.range(1, numPartitions=1)
        .mapInArrow(try_open, "id bigint")
        .isEmpty()
    )


def _read_records_sequentially(
    spark: SparkSession, path: str, keep_going: bool
) -> DataFrame:
    log.warning(
        "PyArrow cannot open the archives at %s, so each is read whole by one task",
        path,
    )
    chunks = read_delimited_chunks(spark, path, GZIP_MAGIC[0], ARCHIVE_GLOB)
    return chunks.mapInArrow(
        partial(_scan_streams, keep_going=keep_going),
        from_arrow_schema(_RECORDS_SCHEMA),
    )


def _fetch_record_batches(
    batches: Iterator[pa.RecordBatch], filesystem: FileSystem | None
) -> Iterator[pa.RecordBatch]:
    def fetch_member(file: pa.NativeFile, offset: int, size: int) -> Member:
        file.seek(offset)
        return read_member_at(iter(partial(file.read, FETCH_BYTES), b""), offset, size)

    locations = (row for batch in batches for row in batch.to_pylist())
    for (path, size), group in groupby(locations, itemgetter("file", "size")):
        with _open_input_file(path, filesystem) as file:
            yield from _to_record_batches(
                path,
                (fetch_member(file, location["offset"], size) for location in group),
                keep_going=True,
            )


def _scan_ranges(
    batches: Iterator[pa.RecordBatch],
    range_bytes: int,
    keep_going: bool,
    filesystem: FileSystem | None,
) -> Iterator[pa.RecordBatch]:
    for split in (row for batch in batches for row in batch.to_pylist()):
        start, size = split["start"], split["size"]
        with _open_input_file(split["file"], filesystem) as file:
            file.seek(start)
            blocks = iter(partial(file.read, READ_BYTES), b"")
            members = read_split_members(
                blocks, start, min(start + range_bytes, size), size
            )
            yield from _to_record_batches(split["file"], members, keep_going)


def _scan_streams(
    batches: Iterator[pa.RecordBatch], keep_going: bool
) -> Iterator[pa.RecordBatch]:
    for split, blocks in iter_split_contents(batches, GZIP_MAGIC[0]):
        yield from _to_record_batches(
            split.file,
            read_split_members(blocks, 0, split.size, split.size),
            keep_going,
        )


def _to_record_batches(
    file: str, members: Iterator[Member], keep_going: bool
) -> Iterator[pa.RecordBatch]:
    rows, buffered_size = [], 0
    for offset, end, fields, block in members:
        if fields is None and not keep_going:
            raise ValueError(f"{file} holds no valid WARC record at byte {offset}")
        http_head = None
        payload = block if fields else None
        if fields and fields.get("content-type", "").startswith("application/http"):
            http_head, _, payload = block.partition(BLANK_LINE)
            http_head = http_head.decode(errors="replace")
        rows.append((file, offset, end - offset, fields, http_head, payload))
        buffered_size += len(block) + end - offset
        if buffered_size >= BATCH_BYTES:
            yield pa.record_batch(list(zip(*rows)), _RECORDS_SCHEMA)
            rows, buffered_size = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), _RECORDS_SCHEMA)


def _with_header_columns(records: DataFrame) -> DataFrame:
    fields = F.col("fields")
    return records.withColumns(
        {
            "record_type": F.coalesce(fields["warc-type"], F.lit(DAMAGED)),
            **{column: fields[name] for column, name in _WARC_HEADER_FIELDS.items()},
            "date": F.try_to_timestamp(fields["warc-date"]),
            "http_status": F.regexp_extract(
                "http_head", r"^HTTP/\S+ (\d{3})", 1
            ).try_cast("int"),
        }
    )
