"""Write web pages as WARC 1.1 archives, storing each payload once and its duplicates as revisit records.

Duplicates are detected from digests alone. Pages are then joined to the table of duplicate payloads, which Spark
broadcasts if it is small. Otherwise each page is shuffled once, and salting spreads a payload's duplicates across
tasks. Records are built with Spark built-in functions; Python is used only for compression.
"""

from __future__ import annotations

import string
import zlib
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polewright.llm.raw_files import write_parts
from polewright.llm.warc_members import EMPTY_MEMBER, GZIP_WBITS
from polewright.relational.salting import salted_lookup
from polewright.runtime.files import OwnedFolder, SharedPath
from polewright.runtime.scratch import materialize
from polewright.runtime.session import run_concurrently

# The extension header that holds a record's page id, and the standard WARC profile for identical-payload revisits.
PAGE_ID_HEADER = "Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DEFAULT_URL = "about:blank"

_BASE32_ALPHABET = string.ascii_uppercase + "234567"
_CRLF = "\r\n"
_HTTP_HEADER_PREFIX = f"HTTP/1.1 200 OK{_CRLF}Content-Type: text/html; charset=utf-8{_CRLF}Content-Length: "


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 6,
) -> None:
    """Atomically write one record per row of ``page_id``, ``url`` and ``html`` to the new directory ``path``.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the highest id is a response
    and the rest are revisits. Smaller payloads are always responses. Each task writes one ``.warc.gz`` file.

    The payload is the full ``html`` in UTF-8, or empty if ``html`` is null. A null URL is written as
    ``about:blank``, and line breaks in URLs are percent-encoded. A null id sorts lowest, and its record has no
    page id header. Duplicate rows produce duplicate records, and other columns are ignored. Empty input produces
    a directory with no records.
    """
    spark = pages.sparkSession
    target = SharedPath(pages.sparkSession, path)
    if target.exists():
        raise FileExistsError(f"{path} exists already")
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    members = _with_revisit_originals(pages, min_revisit_bytes).select(
        _gzip_record(_record(date), level).alias("member")
    )

    staging_dir = OwnedFolder(spark, target.split()[0], "_draft")
    try:
        folder = staging_dir / "archives"
        write_parts(members, b"\0", str(folder))
        parts = [
            name.removesuffix(".txt")
            for name in folder.names()
            if name.endswith(".txt")
        ]
        run_concurrently(
            spark,
            lambda part: (folder / f"{part}.txt").move_to(folder / f"{part}.warc.gz"),
            parts,
        )
        folder.move_to(target)
    finally:
        staging_dir.remove()


def payload_digest(sha1: Column | str) -> Column:
    """Convert a hex SHA-1 to the Base32 form used by WARC. Every ten hex digits become eight Base32 characters."""
    groups = [
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return F.translate(
        F.concat(*groups),
        (string.digits + string.ascii_uppercase)[:32],
        _BASE32_ALPHABET,
    )


def _with_revisit_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` with its ``payload`` and ``sha1``, plus the ``original`` page if it is a revisit."""
    url = F.coalesce("url", F.lit(DEFAULT_URL))
    for character in _CRLF:
        url = F.replace(url, F.lit(character), F.lit(f"%{ord(character):02X}"))
    page = F.struct(F.col("page_id").cast("bigint").alias("id"), url.alias("url"))
    df = pages.select(
        page.alias("page"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    )
    # SHA-1 collisions can be crafted, so deduplicate on SHA-256 instead.
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))

    digests = materialize(
        df.select("page", "content", F.length("payload").alias("bytes"))
    )
    groups = digests.where(F.col("bytes") >= min_revisit_bytes).groupBy("content")
    duplicates = groups.agg(
        F.max("page").alias("original"), F.count("*").alias("pages")
    ).where(F.col("pages") > 1)
    df = salted_lookup(
        df, materialize(duplicates.drop("pages")), ["content"], counted_in=digests
    )
    original = F.when(~F.col("original").eqNullSafe(F.col("page")), F.col("original"))
    return df.withColumns({"original": original, "sha1": F.sha1("payload")})


def _build_record_id(page_column: str, date: str) -> Column:
    """Build a deterministic UUID from the page, payload and date, so a revisit can derive its original's id."""
    digest = F.md5(F.concat_ws(" ", F.lit(date), "sha1", F.to_json(page_column)))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _record(date: str) -> Column:
    is_revisit = F.isnotnull("original")
    size = F.length("payload")
    http_head = F.concat(
        F.lit(_HTTP_HEADER_PREFIX), size.cast("string"), F.lit(2 * _CRLF)
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _build_record_id("page", date),
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.col("page.url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), payload_digest("sha1")),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _build_record_id("original", date)),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        PAGE_ID_HEADER: F.col("page.id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_head) + F.when(is_revisit, 0).otherwise(size),
    }
    # A null value makes its whole line null, which concat_ws skips.
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    headers = F.concat_ws(_CRLF, F.lit("WARC/1.1"), *lines, F.lit(""), http_head).cast(
        "binary"
    )
    return F.concat(
        headers,
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        F.lit(2 * _CRLF.encode()),
    )


def _gzip_record(record: Column, level: int) -> Column:
    """Compress each record into a gzip member that ends with a zero byte, as the file writer requires.

    A member ends with the most significant byte of its uncompressed length, which is zero below 16 MiB. Larger
    records are padded with an empty member.
    """

    def compress(records: pa.Array) -> pa.Array:
        members = (
            zlib.compress(content, level, GZIP_WBITS) for content in records.to_pylist()
        )
        return pa.array(
            [member + EMPTY_MEMBER if member[-1] else member for member in members],
            pa.binary(),
        )

    return F.arrow_udf(compress, "binary")(record)
