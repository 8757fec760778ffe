"""Tests for extracting pages from WARC records. All responses, including malformed or malicious ones, are synthetic."""

import gzip
import zlib
from hashlib import sha1

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from polewright.llm.warc_pages import (
    UnreadableBodyError,
    decode_http_body,
    extract_web_pages,
)
from polewright.llm.warc_reader import read_warc, resolve_revisits
from polewright.llm.warc_writer import write_warc
from polewright.runtime.scratch import materialize
from tests.llm.corpus import NO_BROADCAST_CONF, get_shuffle_metrics
from tests.support import assert_rows_equal, make_dataframe, session_conf


def head(*headers, status="200 OK"):
    return "\r\n".join([f"HTTP/1.1 {status}", *headers])


def encode_chunked(body, chunk_bytes):
    chunks = [
        body[start : start + chunk_bytes] for start in range(0, len(body), chunk_bytes)
    ]
    return (
        b"".join(b"%X;note=1\r\n%s\r\n" % (len(chunk), chunk) for chunk in chunks)
        + b"0\r\nExpires: 0\r\n\r\n"
    )


def make_warc_record(record_type, name, http_head, body=b"", **extra_fields):
    block = f"{http_head}\r\n\r\n".encode() + body if http_head else b""
    fields = {
        "Type": record_type,
        "Record-ID": f"<{name}>",
        "Target-URI": name,
    } | extra_fields
    lines = [
        f"WARC-{field.replace('_', '-')}: {value}" for field, value in fields.items()
    ]
    lines += [
        f"Content-Length: {len(block)}",
        *(["Content-Type: application/http"] if block else []),
    ]
    return gzip.compress(
        "\r\n".join(["WARC/1.1", *lines, "", ""]).encode() + block + b"\r\n\r\n"
    )


CODINGS = [
    ("identity", bytes),
    ("gzip", gzip.compress),
    ("X-Gzip", lambda body: gzip.compress(body[:3]) + gzip.compress(body[3:])),
    ("deflate", zlib.compress),
    ("deflate", lambda body: zlib.compress(body, wbits=-15)),
    ("deflate, gzip", lambda body: gzip.compress(zlib.compress(body))),
]


@settings(deadline=None, database=None, derandomize=True)
@given(st.text(), st.sampled_from(CODINGS), st.integers(1, 40))
def test_text_round_trips_through_content_and_transfer_encodings(
    text, coding, chunk_bytes
):
    name, compress = coding
    headers = (
        "Content-Type: text/html; charset=UTF-8",
        f"Content-Encoding: {name}",
        "Transfer-Encoding: chunked",
    )
    assert decode_http_body(
        head(*headers), encode_chunked(compress(text.encode()), chunk_bytes)
    ) == (text, "utf-8")


def test_body_already_decoded_by_crawler_is_not_decoded_again():
    assert (
        decode_http_body(
            head("Content-Encoding: gzip", "Transfer-Encoding: chunked"), b"<p>a"
        )[0]
        == "<p>a"
    )


@pytest.mark.parametrize(
    ("stated", "text", "charset"),
    [
        ("; charset=Shift_JIS", "①日本", "cp932"),
        ('; charset="iso-8859-1"', "“é” €", "cp1252"),
        ("; charset=koi8-r", "<meta charset=utf-8>да", "koi8-r"),
        ("; charset=koi8-r", "\ufeffда", "utf-16-be"),
        (
            "; charset=nonsense",
            "<META content='text/html; charset=windows-1251'>да",
            "cp1251",
        ),
        ("; charset=unicode_escape", "<meta charset=zlib>\\ud800é", "utf-8"),
        ("", "<p>charset=gbk é", "cp1252"),
        ("", "", "utf-8"),
    ],
)
def test_charset_detection_precedence(stated, text, charset):
    assert decode_http_body(
        head(f"Content-Type: text/html{stated}"), text.encode(charset)
    ) == (text, charset)


@pytest.mark.parametrize(
    ("field", "body", "problem"),
    [
        ("Content-Encoding: br", b"x", "unknown coding br"),
        ("Content-Encoding: gzip", gzip.compress(b"text")[:-3], "broken compression"),
        (
            "Content-Encoding: gzip",
            gzip.compress(bytes(600)) * 2,
            "too large when inflated",
        ),
        ("Transfer-Encoding: chunked", b"FFFFFFFFFFFFFFF\r\ntext", "broken chunks"),
    ],
    ids=["unknown", "cut_off", "too_large", "short_chunk"],
)
def test_unreadable_body_raises_instead_of_returning_partial_content(
    field, body, problem
):
    with pytest.raises(UnreadableBodyError, match=problem):
        decode_http_body(head(field), body, max_inflated_bytes=1_000)


def test_extracts_pages_from_third_party_archive(spark, tmp_path):
    gzip_head = head(
        "Content-Type: text/html; charset=latin1", "Content-Encoding: gzip"
    )
    records = [
        make_warc_record("request", "asked", "GET / HTTP/1.1"),
        make_warc_record(
            "response",
            "first",
            gzip_head,
            gzip.compress(b"caf\xe9"),
            Payload_Digest="sha1:A",
        ),
        make_warc_record(
            "revisit", "by id", head(status="304 Not Modified"), Refers_To="<first>"
        ),
        make_warc_record("revisit", "by digest", None, Payload_Digest="sha1:A"),
        make_warc_record("revisit", "orphan", head(), Refers_To="<lost>"),
        make_warc_record("response", "untyped", head(), b"<p>"),
        make_warc_record("response", "odd", head("Content-Encoding: br"), b"x"),
        make_warc_record(
            "response", "image", head("content-type: image/png"), b"\x89PNG"
        ),
        make_warc_record("response", "missing", head(status="404 Not Found"), b"no"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(records) + b"damage")
    pages = extract_web_pages(
        materialize(read_warc(spark, str(tmp_path), keep_going=True))
    )
    expected = [
        (None, url, "café", None) for url in ("first", "by id", "by digest")
    ] + [(None, "untyped", "<p>", None)]
    expected += [
        (None, "orphan", None, "original absent"),
        (None, "odd", None, "unknown coding br"),
    ]
    assert_rows_equal(pages.select("page_id", "url", "html", "problem"), expected)


def test_pages_round_trip_through_write_and_extract(spark, tmp_path):
    texts = [
        None,
        "",
        "\ufeff日本",
        "\ufeff日本",
        "<meta charset=gbk>é",
        "long " * 1_000_000,
        "5\r\nchunk\r\n0\r\n",
    ]
    rows = [(page_id, f"u{page_id}", text) for page_id, text in enumerate(texts)] + [
        (1, "u1", ""),
        (None, "u", "a"),
    ]
    write_warc(
        make_dataframe(spark, rows, "page_id bigint, url string, html string").coalesce(
            1
        ),
        f"{tmp_path}/archives",
    )
    records = materialize(read_warc(spark, f"{tmp_path}/archives")).withColumn(
        "html", F.lit(0)
    )
    expected = [
        (page_id, url, sha1((text or "").encode()).hexdigest())
        for page_id, url, text in rows
    ]
    assert_rows_equal(
        extract_web_pages(records).select("page_id", "url", F.sha1("html")), expected
    )
    assert extract_web_pages(records.limit(0)).isEmpty()


def test_only_revisited_payloads_are_shuffled(spark):
    records = spark.range(3_000).selectExpr(
        "string(id) AS record_id",
        "if(id < 10, 'revisit', 'response') AS record_type",
        "if(id < 10, string(id + 100), NULL) AS refers_to",
        "concat('sha1:', id) AS stated_digest",
        "-id AS payload",
    )
    with session_conf(spark, NO_BROADCAST_CONF):
        resolved = resolve_revisits(materialize(records))
        assert max(row_count for row_count, _ in get_shuffle_metrics(resolved)) < 400
    revisited = resolved.where("record_type = 'revisit'").select("original.payload")
    assert_rows_equal(revisited, [(-record_id,) for record_id in range(100, 110)])
