"""Tests for WARC round trips, byte-range splitting and corrupt records. All pages and archives are synthetic."""

import gzip
import io
import random
import tracemalloc
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1
from itertools import accumulate

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from polewright.llm import queries, queries_sql
from polewright.llm.warc_members import GZIP_MAGIC, read_member_at, read_split_members
from polewright.llm.warc_reader import fetch_records, read_warc, resolve_revisits
from polewright.llm.warc_writer import write_warc
from polewright.runtime.files import SharedPath
from polewright.runtime.scratch import materialize
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    mount_folder,
    generate_text,
)
from tests.support import (
    SimulatedShutdown,
    assert_rows_equal,
    make_dataframe,
    session_conf,
    stop_at_call,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"


def member(block, level=6):
    header = f"WARC/1.0\r\nwarc-type: resource\r\nNote: one\r\n two\r\nNote: 3\r\nContent-Length: {len(block)}\r\n\r\n"
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level)


def in_ranges(archive, range_bytes):
    for start in range(0, len(archive), range_bytes):
        chunks = (
            archive[offset : offset + 5_000]
            for offset in range(start, len(archive), 5_000)
        )
        yield from read_split_members(
            chunks, start, min(start + range_bytes, len(archive)), len(archive)
        )


def read_reference_records(folder):
    """Yield each record's header fields and payload, reading sequentially with only the standard library."""
    for path in sorted(folder.glob("*.warc.gz")):
        with gzip.open(path) as archive:
            while version := archive.readline():
                assert version == b"WARC/1.1\r\n"
                fields = dict(
                    line.decode()[:-2].split(": ", 1)
                    for line in iter(archive.readline, b"\r\n")
                )
                block = archive.read(int(fields["Content-Length"]))
                assert archive.read(4) == b"\r\n\r\n"
                yield fields, block.partition(b"\r\n\r\n")[2]


@pytest.mark.parametrize("range_bytes", [1, 2, 3, 50, 10_000])
def test_each_record_is_read_by_the_split_containing_its_offset(range_bytes):
    blocks = [
        b"",
        b"one",
        GZIP_MAGIC * 20,
        gzip.compress(b"no record"),
        member(b"inner"),
        b"\r\n\r\nWARC/1.0\r\n",
    ]
    members = [member(block, level=0) for block in blocks]
    records = list(in_ranges(b"".join(members), range_bytes))
    assert [record.block for record in records] == blocks
    assert [record.end for record in records] == list(accumulate(map(len, members)))
    assert records[0].fields == {
        "warc-type": "resource",
        "note": "one two, 3",
        "content-length": "0",
    }


@pytest.mark.parametrize("range_bytes", [7_001, 70_001, 10**6])
def test_nested_archive_is_read_as_one_record(range_bytes):
    rng = random.Random(0)
    nested_archive = b"".join(member(rng.randbytes(900)) for _ in range(300))
    blocks = [rng.randbytes(3_000) for _ in range(60)]
    blocks[30] = blocks[-1] = nested_archive
    archive = b"".join(member(block, level=0) for block in blocks)
    assert archive.count(GZIP_MAGIC) > 400
    assert [record.block for record in in_ranges(archive, range_bytes)] == blocks


@pytest.mark.parametrize("range_bytes", [3_000, 50_000, 10**6])
def test_corrupt_records_do_not_affect_valid_records(range_bytes):
    rng = random.Random(1)
    members = [member(rng.randbytes(2_000)) for _ in range(150)]
    members[0], members[-1] = b"junk", members[-1][:-9]
    members[70] = members[70][:500] + b"flipped" + members[70][507:]
    records = list(in_ranges(b"".join(members), range_bytes))
    assert [record.offset for record in records] == [
        0,
        *accumulate(map(len, members[:-1])),
    ]
    assert [index for index, record in enumerate(records) if record.fields is None] == [
        0,
        70,
        149,
    ]


def test_whole_file_gzip_is_rejected_after_first_record():
    raw_records = [
        gzip.decompress(member(random.Random(seed).randbytes(1_000)))
        for seed in range(500)
    ]
    archive = io.BytesIO(gzip.compress(b"".join(raw_records)))
    records = read_split_members(
        iter(lambda: archive.read(1_000), b""), 0, 10, len(archive.getvalue())
    )
    assert [record.fields for record in records] == [None] and archive.tell() < 10_000


def test_decompression_stops_near_declared_content_length():
    record = gzip.decompress(member(random.Random(2).randbytes(300_000)))
    archive = gzip.compress(record + bytes(100 << 20), 1) + member(b"next")
    tracemalloc.start()
    try:
        blocks = [record.block for record in in_ranges(archive, len(archive))]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert blocks == [b"", b"next"] and peak_bytes < 8 << 20


def test_content_length_with_thousands_of_digits_marks_record_corrupt():
    malformed = gzip.compress(
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: "
        + b"9" * 5_000
        + b"\r\n\r\n"
    )
    assert [
        record.fields is None
        for record in in_ranges(malformed + member(b"next"), 1_000)
    ] == [True, False]


def test_all_filesystems_return_the_same_rows(spark, tmp_path):
    blocks = [generate_text(seed, 400).encode() for seed in range(90)]
    (tmp_path / "a b%20").mkdir()
    (tmp_path / "a b%20/one.warc.gz").write_bytes(b"".join(map(member, blocks[:80])))
    (tmp_path / "two.warc.gz").write_bytes(
        b"".join(map(member, blocks[80:])) + GZIP_MAGIC[:1]
    )
    (tmp_path / "empty.warc.gz").touch()
    (tmp_path / "notes.txt").write_text("not an archive")
    expected = [("resource", block) for block in blocks] + [("damaged", None)]
    sources = [
        (str(tmp_path), None),
        (str(tmp_path), LocalFileSystem()),
        (mount_folder(spark, tmp_path), None),
    ]
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        for path, filesystem in sources:
            records = read_warc(
                spark, path, range_bytes=9_000, keep_going=True, filesystem=filesystem
            )
            assert_rows_equal(records.select("record_type", "payload"), expected)
    with pytest.raises(PythonException, match="two.warc.gz holds no valid WARC record"):
        read_warc(spark, str(tmp_path)).collect()


def test_read_member_at_does_not_scan_rest_of_archive():
    blocks = [random.Random(seed).randbytes(3_000) for seed in range(100)]
    archive = io.BytesIO(b"".join(map(member, blocks)))
    offset = sum(len(member(block)) for block in blocks[:40])
    archive.seek(offset)
    record = read_member_at(
        iter(lambda: archive.read(1_000), b""), offset, len(archive.getvalue())
    )
    assert record.block == blocks[40] and archive.tell() < offset + 6_000


@pytest.mark.parametrize("seekable", [True, False])
def test_fetches_records_by_file_and_offset(spark, tmp_path, seekable):
    blocks = [generate_text(seed, 50).encode() for seed in range(200)] + [
        b"",
        random.Random(3).randbytes(300_000),
    ]
    (tmp_path / "one %20.warc.gz").write_bytes(b"".join(map(member, blocks[10:])))
    (tmp_path / "two.warc.gz").write_bytes(b"junk" + b"".join(map(member, blocks[:10])))
    path = str(tmp_path) if seekable else mount_folder(spark, tmp_path)
    selected = materialize(
        read_warc(spark, path, keep_going=True).where(
            "coalesce(length(payload) % 3, 0) = 0"
        )
    )
    file = selected.agg(F.min("file")).first()[0]
    invalid = [
        (file, 1),
        (file, -1),
        (file, 10**9),
        (file, None),
        (None, 0),
        (f"{file}.absent", 0),
    ]
    invalid = make_dataframe(spark, invalid, "file string, offset bigint")

    locations = (
        selected.union(selected)
        .unionByName(invalid, allowMissingColumns=True)
        .withColumn("size", F.lit("x"))
    )
    fetched = fetch_records(locations, path)
    damaged = invalid.withColumns({"length": F.lit(0), "record_type": F.lit("damaged")})
    assert fetched.dtypes == selected.dtypes and 40 < selected.count() < 100
    assert_rows_equal(fetched, selected.unionByName(damaged, allowMissingColumns=True))
    assert fetch_records(locations.limit(0), path).isEmpty()


@pytest.mark.parametrize(
    "min_revisit_bytes, revisits", [(0, {1: 2, 3: 5, 4: 5, None: 5}), (7, {})]
)
def test_edge_case_pages_round_trip(spark, tmp_path, min_revisit_bytes, revisits):
    rows = [
        (1, None, None),
        (2, "", ""),
        (6, generate_text(6, 9_000), "\0\r\n\r\n"),
        (-7, "e", "long " * 3_500_000),
    ]
    rows += [
        (3, "http://a.example/\r\nWARC-Type: x", "日本"),
        (4, "http://é.example", "日本"),
    ]
    rows += [(5, "b", "日本"), (5, "b", "日本"), (None, "c", "日本")]
    pages = make_dataframe(spark, rows, PAGE_SCHEMA).withColumns(
        {name: F.lit(0) for name in ("payload", "original", "page")}
    )
    captured_at = datetime(2025, 3, 4, 5, 6, 7, tzinfo=UTC)
    folder = tmp_path / "archives"
    write_warc(
        pages,
        f"{mount_folder(spark, tmp_path)}/archives",
        min_revisit_bytes=min_revisit_bytes,
        captured_at=captured_at,
    )

    payloads = {page_id: (html or "").encode() for page_id, _, html in rows}
    written = list(read_reference_records(folder))
    assert len(written) == len(rows) and len(
        {fields["WARC-Record-ID"] for fields, _ in written}
    ) == len(payloads)
    for fields, payload in written:
        page_id = int(fields["Page-ID"]) if "Page-ID" in fields else None
        expected = (
            ("revisit", b"") if page_id in revisits else ("response", payloads[page_id])
        )
        assert (fields["WARC-Type"], payload) == expected
        assert (
            fields["WARC-Payload-Digest"]
            == f"sha1:{b32encode(sha1(payloads[page_id]).digest()).decode()}"
        )

    records = read_warc(spark, str(folder), range_bytes=1_000).withColumn(
        "id", F.expr("bigint(fields['page-id'])")
    )
    records = resolve_revisits(materialize(records), ["id", "payload"])
    expected = [
        (n, revisits.get(n, n), sha1(payloads[n]).hexdigest(), 200, captured_at)
        for n, _, _ in rows
    ]
    actual = records.selectExpr(
        "id", "original.id AS of", "sha1(original.payload)", "http_status", "date"
    )
    assert_rows_equal(actual, expected)
    expected_urls = [
        (1, "about:blank"),
        (2, ""),
        (3, "http://a.example/%0D%0AWARC-Type: x"),
        (4, "http://é.example"),
    ]
    assert_rows_equal(
        records.where("id BETWEEN 1 AND 4").select("id", "url"), expected_urls
    )


def test_duplicate_payloads_do_not_skew_output_files(spark, tmp_path):
    pages = spark.range(6_000).selectExpr(
        "id AS page_id", "'u' AS url", "string(if(id % 3 = 0, -1, id)) AS html"
    )
    with session_conf(
        spark, NO_BROADCAST_CONF | {"spark.sql.adaptive.enabled": "false"}
    ):
        write_warc(pages, str(tmp_path / "archives"))
    revisits = (
        read_warc(spark, str(tmp_path))
        .where("record_type = 'revisit'")
        .groupBy("file")
        .count()
        .toPandas()
    )
    assert revisits["count"].sum() == 1_999 and revisits["count"].max() < 600


def test_write_is_atomic_and_does_not_overwrite(spark, tmp_path):
    pages = make_dataframe(spark, [], PAGE_SCHEMA)
    path = str(tmp_path / "archives")
    with stop_at_call(SharedPath, "move_to"), pytest.raises(SimulatedShutdown):
        write_warc(pages, path)
    assert not list(tmp_path.iterdir())
    write_warc(pages, path)
    assert resolve_revisits(read_warc(spark, path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_warc(pages, path)


def test_archived_pages_matches_reference_sql(spark, data_dir, tmp_path):
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").toPandas()
    pages.loc[::3, "html"], pages.loc[::7, "html"], pages.loc[::11, "html"] = (
        pages.html[1],
        None,
        "",
    )
    pages.to_parquet(tmp_path / "pages.parquet")
    for folder in (data_dir, str(tmp_path)):
        assert_matches_sql(
            queries.archived_pages(spark, folder),
            folder,
            "pages",
            queries_sql.ARCHIVED_PAGES,
        )
