"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic or published examples."""

import hashlib
import re
import time

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from polewright.llm import queries
from polewright.llm.personal_data import find_spans, detect_pii, redact_pii
from tests.llm.corpus import make_documents, stored
from tests.support import assert_rows_equal


def luhn(span):
    digits = [int(digit) for digit in reversed(span) if digit.isdigit()]
    checksum = sum(
        digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
        for i, digit in enumerate(digits)
    )
    return 12 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda span: max(map(int, span.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 9 <= sum(map(str.isdigit, span)) <= 15,
    ),
}
FRAGMENTS = [
    *"a@.-+ ()01é😀",
    "255",
    "256",
    "1.2",
    "b.org",
    "4111 1111 1111 1111",
    "+49 30",
    "123456",
]


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def extract_pii(text):
    return [(kind, text[start:end]) for kind, start, end, _ in find_spans(text)]


@settings(max_examples=2_000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
@example("a@b.c@d.e @f.g@h.i x@y.z_w@v.u")
@example(
    "999.1.2.3.4.5.6.7 0000255.1.1.1 version 1.2.3.4 example order 4111111111111111"
)
def test_core_pii_types_match_reference_regexes(text):
    assert [
        span[:3] for span in find_spans(text) if span[0] in REFERENCE_RULES
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("to GB82 WEST 1234 5698 7654 32.", [("iban", "GB82 WEST 1234 5698 7654 32")]),
        ("to BE68 5390 0754 7034 BIC", [("iban", "BE68 5390 0754 7034")]),
        ("to DE89370400440532013000", [("iban", "DE89370400440532013000")]),
        ("to DE88370400440532013000", []),
        ("4111 1111 1111 1112", []),
        ("SSN: 123-45-6789", [("ssn", "123-45-6789")]),
        ("SSN: 666-45-6789", []),
        ("part 123-45-6789", []),
        ("call (202) 555-0143", [("local_phone", "(202) 555-0143")]),
        ("call +1 (202) 555-0143", [("phone", "+1 (202) 555-0143")]),
        ("from 2001:db8::8a2e:370 at 12:30:45", [("ipv6", "2001:db8::8a2e:370")]),
        ('api_key = "0123456789abcdef0123"', [("secret", "0123456789abcdef0123")]),
        ('digest = "0123456789abcdef0123"', []),
    ],
)
def test_filters_matches_by_validators_and_context(text, expected):
    assert extract_pii(text) == expected


def test_context_keywords_adjust_confidence_score():
    scores = [
        find_spans(f"{word} 192.0.2.1")[0][3] for word in ("version", "at", "server")
    ]
    assert scores == sorted(set(scores))


@pytest.mark.parametrize(
    "unit", ["a", "1", "1.", "1 ", "@a", "@a.b", "+1(", "a:", "AB12 ", "=a1"]
)
def test_repetitive_input_avoids_quadratic_runtime(unit):
    start = time.process_time()
    assert extract_pii(unit * 50_000 + " 7 ann@example.org")[-1] == (
        "email",
        "ann@example.org",
    )
    assert time.process_time() - start < 5


def test_detects_and_redacts_pii_in_text_column(spark):
    texts = [
        None,
        "",
        "😀 ann@example.org",
        "😀 ann@example.org",
        "root@192.0.2.1 or 192.0.2.7!",
    ]
    documents = make_documents(spark, texts).withColumn("spans", F.lit(0))
    spans = detect_pii("text")
    assert_rows_equal(
        documents.select("doc_id", spans["kind"], spans["start"], redact_pii("text")),
        [
            (0, [], [], ""),
            (1, [], [], ""),
            (2, ["email"], [2], "😀 <EMAIL>"),
            (3, ["email"], [2], "😀 <EMAIL>"),
            (4, ["email", "ip", "ip"], [0, 5, 18], "<EMAIL> or <IP>!"),
        ],
    )
    assert documents.limit(0).select(spans).collect() == []


def test_query_matches_reference_regexes(spark, data_dir):
    expected = []
    for document in stored(data_dir, "documents").itertuples():
        spans = reference_spans(document.text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES)
        expected.append(
            (
                document.doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    result = queries.personal_data_spans(spark, data_dir)
    assert_rows_equal(result.drop("spans", "n_spans", "span_scores"), expected)
    texts = stored(data_dir, "documents").set_index("doc_id").text
    scores_by_doc = {
        doc_id: [span[3] for span in find_spans(text)] for doc_id, text in texts.items()
    }
    assert_rows_equal(
        result.select("doc_id", "n_spans", "span_scores"),
        [(doc_id, len(scores), scores) for doc_id, scores in scores_by_doc.items()],
    )
    assert not result.where("spans LIKE '%secret:%'").isEmpty()
