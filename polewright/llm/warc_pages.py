"""Extract web pages from WARC records by resolving revisits to their original payload and decoding HTTP bodies.

Crawlers store a body as the server sent it: possibly chunked, possibly compressed, and in any charset. Some dechunk
and decompress it but keep the encoding headers, so each step is applied only if the body itself looks encoded.
"""

from __future__ import annotations

import codecs
import re
import zlib
from collections.abc import Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polewright.llm.warc_members import GZIP_MAGIC, GZIP_WBITS, parse_header_fields
from polewright.llm.warc_reader import BATCH_BYTES, resolve_revisits
from polewright.llm.warc_writer import PAGE_ID_HEADER

MAX_INFLATED_BYTES = 1 << 28

# How many bytes browsers scan for a charset declaration, and the byte order marks that override any declaration.
_PRESCAN_BYTES = 1_024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8",
    codecs.BOM_UTF16_LE: "utf-16-le",
    codecs.BOM_UTF16_BE: "utf-16-be",
}
# Charsets that browsers decode as a superset, and the charset families used on the web, by Python codec name.
_CHARSET_OVERRIDES = {
    "ascii": "cp1252",
    "euc_kr": "cp949",
    "gb2312": "gb18030",
    "gbk": "gb18030",
    "iso8859-1": "cp1252",
    "iso8859-9": "cp1254",
    "shift_jis": "cp932",
    "tis-620": "cp874",
}
_WEB_CHARSET = re.compile(
    r"utf-8|big5\w*|cp\d+|euc_jp|gb18030|iso2022_jp|iso8859-\d+|koi8-\w|mac-\w+"
)

_CHARSET_PATTERN = r"charset\s*=\s*[\"']?([A-Za-z0-9_.:-]+)"
_CHUNK_HEADER = re.compile(rb"([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\r\n]*)?\r\n")
_NON_HTML_CONTENT_TYPE = r"(?im)^content-type:(?![ \t]*(text/html|application/xhtml))"
_PAGES_SCHEMA = "page_id bigint, record_id string, url string, date timestamp, html string, charset string, problem string"


class UnreadableBodyError(ValueError):
    """Raised when an HTTP body cannot be decoded to text."""


def extract_web_pages(
    records: DataFrame, max_inflated_bytes: int = MAX_INFLATED_BYTES
) -> DataFrame:
    """Return one row per ``read_warc`` response or revisit with status 200 and an HTML or missing content type.

    Each row has ``page_id`` (null unless set by ``write_warc``), ``record_id``, ``url``, ``date``, the full ``html``
    and the ``charset`` used to decode it. Invalid bytes become U+FFFD. If decoding fails, ``html`` and ``charset``
    are null and ``problem`` gives the reason: the original is missing, or the body is corrupt, uses an unknown
    coding, or decompresses to more than ``max_inflated_bytes``.

    An empty body yields empty text, duplicates are preserved, and empty input yields no rows. ``records`` is read
    several times and should be materialized. Few payloads other than the revisited ones are shuffled.
    """
    resolved = resolve_revisits(records, ["http_head", "payload"])
    # A revisit may omit its own HTTP headers.
    headers = F.coalesce("original.http_head", "http_head")
    is_html = headers.rlike(r"^HTTP/\S+ 200") & ~headers.rlike(_NON_HTML_CONTENT_TYPE)
    is_page = F.col("record_type").isin("response", "revisit") & is_html
    page_id = (
        F.col("fields")[PAGE_ID_HEADER.lower()].try_cast("bigint").alias("page_id")
    )
    messages = resolved.where(is_page).select(
        page_id, "record_id", "url", "date", "original"
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _decode_page_batches(batch, max_inflated_bytes)

    return messages.mapInArrow(decode, _PAGES_SCHEMA)


def decode_http_body(
    http_head: str, body: bytes, max_inflated_bytes: int = MAX_INFLATED_BYTES
) -> tuple[str, str]:
    """Decode an HTTP body and return its text and charset.

    The charset comes from a byte order mark, the headers or a ``meta`` tag, in that order of precedence. It falls
    back to UTF-8 if the body is valid UTF-8, and to Windows-1252 otherwise.
    """
    fields = parse_header_fields(http_head.encode())
    codings = ",".join(
        fields.get(name, "") for name in ("content-encoding", "transfer-encoding")
    )
    for coding in reversed(re.findall(r"[^\s,]+", codings.lower())):
        body = _decode_http_coding(coding, body, max_inflated_bytes)
    charset = next(_iter_candidate_charsets(fields.get("content-type", ""), body))
    return body.decode(charset, errors="replace"), charset


def _decode_page_batches(
    batch: pa.RecordBatch, max_inflated_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Decode a batch of messages into pages, flushing every few megabytes because the text can be much larger."""
    keys, rows, buffered_size = batch.drop_columns("original"), [], 0
    for stop, original in enumerate(batch["original"].to_pylist(), 1):
        try:
            if original is None:
                raise UnreadableBodyError("original absent")
            rows.append(
                (
                    *decode_http_body(
                        original["http_head"] or "",
                        original["payload"],
                        max_inflated_bytes,
                    ),
                    None,
                )
            )
            buffered_size += len(rows[-1][0])
        except UnreadableBodyError as error:
            rows.append((None, None, str(error)))
        if buffered_size >= BATCH_BYTES or stop == len(batch):
            columns = [
                *keys[stop - len(rows) : stop].columns,
                *(pa.array(values, pa.string()) for values in zip(*rows)),
            ]
            yield pa.record_batch(
                columns, [*keys.schema.names, "html", "charset", "problem"]
            )
            rows, buffered_size = [], 0


def _decode_http_coding(coding: str, body: bytes, max_bytes: int) -> bytes:
    if not body or coding in ("identity", "none"):
        return body
    if coding == "chunked":
        return _decode_chunked_body(body) if _CHUNK_HEADER.match(body) else body
    if coding in ("gzip", "x-gzip"):
        return (
            _inflate(body, GZIP_WBITS, max_bytes)
            if body.startswith(GZIP_MAGIC)
            else body
        )
    if coding == "deflate":
        # Servers send deflate with or without the zlib header, which specifies method 8 and is a multiple of 31.
        has_zlib_header = body[0] & 0x0F == 8 and int.from_bytes(body[:2]) % 31 == 0
        return _inflate(
            body, zlib.MAX_WBITS if has_zlib_header else -zlib.MAX_WBITS, max_bytes
        )
    raise UnreadableBodyError(f"unknown coding {coding}")


def _decode_chunked_body(body: bytes) -> bytes:
    chunks, position = [], 0
    while header := _CHUNK_HEADER.match(body, position):
        stop = header.end() + int(header[1], 16)
        if stop == header.end():
            return b"".join(chunks)
        if body[stop : stop + 2] != b"\r\n":
            break
        chunks.append(body[header.end() : stop])
        position = stop + 2
    raise UnreadableBodyError("broken chunks")


def _inflate(body: bytes, window_bits: int, max_bytes: int) -> bytes:
    """Decompress a stream and any gzip members concatenated after it."""
    content = bytearray()
    while True:
        stream = zlib.decompressobj(window_bits)
        with suppress(zlib.error):
            content += stream.decompress(body, max_bytes + 1 - len(content))
        if len(content) > max_bytes:
            raise UnreadableBodyError("too large when inflated")
        if not stream.eof:
            raise UnreadableBodyError("broken compression")
        if not (body := stream.unused_data).startswith(GZIP_MAGIC):
            return bytes(content)


def _iter_candidate_charsets(content_type: str, body: bytes) -> Iterator[str]:
    """Yield candidate charsets for the body in order of precedence."""
    yield from (
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    )
    prefix = body[:_PRESCAN_BYTES].decode("latin-1")
    for label in re.findall(f"(?i){_CHARSET_PATTERN}", content_type) + re.findall(
        rf"(?i)<meta\s[^>]*?{_CHARSET_PATTERN}", prefix
    ):
        with suppress(LookupError):
            name = codecs.lookup(label).name
            if _WEB_CHARSET.fullmatch(charset := _CHARSET_OVERRIDES.get(name, name)):
                yield charset
    with suppress(UnicodeDecodeError):
        body.decode()
        yield "utf-8"
    yield "cp1252"
