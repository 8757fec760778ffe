"""Tests for line deduplication: a line shared across documents is kept only in the last one."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from polewright.llm import queries, queries_sql
from polewright.llm.line_dedup import dedup_lines
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    assert_matches_sql,
    assert_native_plan,
    make_documents,
)
from tests.support import assert_rows_equal, make_dataframe

BOILERPLATE = "All rights are reserved"


def collect_deduplicated_texts(spark, texts):
    return [
        row.text
        for row in dedup_lines(make_documents(spark, texts)).orderBy("doc_id").collect()
    ]


def test_random_lines_match_reference_implementation(spark):
    rng = random.Random(0)
    doc_ids_by_line = defaultdict(set)

    def generate_line():
        content = (
            rng.choice(["é", "É", "a", "A"]) * rng.randint(17, 19)
            + f"{rng.randrange(40):02}"
        )
        return (
            rng.choice(["", "", " ", "\t\r", "\xa0"])
            + content
            + rng.choice(["", "", "\x0b\x0c "])
        )

    def normalize(text):
        return text.encode().strip().lower().decode()

    documents = [
        [generate_line() for _ in range(rng.randint(1, 15))] for _ in range(150)
    ]
    for doc_id, lines in enumerate(documents):
        for line in lines:
            doc_ids_by_line[normalize(line)].add(doc_id)
    last_doc_ids = {
        text: max(ids)
        for text, ids in doc_ids_by_line.items()
        if len(text) >= 20 and len(ids) >= 3
    }
    expected = [
        [line for line in lines if last_doc_ids.get(normalize(line), i) == i]
        for i, lines in enumerate(documents)
    ]
    assert len(last_doc_ids) > 50
    assert collect_deduplicated_texts(spark, list(map("\n".join, documents))) == list(
        map("\n".join, expected)
    )


def test_keeps_all_occurrences_in_last_document_and_preserves_order(spark):
    texts = [
        f"a\n{BOILERPLATE}\nb\n\n{BOILERPLATE}",
        f" \t{BOILERPLATE.upper()}\r\x0b\x0c",
        f"{BOILERPLATE}\nc\n{BOILERPLATE.lower()}\n",
    ]
    expected = [(0, "a\nb\n", 5, 2), (1, "", 1, 1), (2, texts[2], 4, 0)]
    assert_rows_equal(dedup_lines(make_documents(spark, texts)), expected)


def test_keeps_short_and_infrequent_lines(spark):
    short_line = "😀" * 19
    min_length_line = "😀" * 20
    texts = [
        f"  {short_line}  \n{min_length_line}\n{BOILERPLATE}\n{BOILERPLATE}"
    ] * 2 + [f"{short_line}\n{min_length_line}"]
    assert (
        collect_deduplicated_texts(spark, texts)
        == [f"  {short_line}  \n{BOILERPLATE}\n{BOILERPLATE}"] * 2 + texts[2:]
    )


def test_normalizes_only_ascii_characters(spark):
    texts = [
        f"é {BOILERPLATE}",
        f"É {BOILERPLATE}",
        f"é {BOILERPLATE.upper()}",
        f"é {BOILERPLATE}\xa0",
        f"é {BOILERPLATE} ",
    ]
    assert collect_deduplicated_texts(spark, texts) == [
        "",
        texts[1],
        "",
        texts[3],
        texts[4],
    ]


def test_handles_nulls_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, BOILERPLATE),
        (3, BOILERPLATE),
        (4, BOILERPLATE),
        (None, BOILERPLATE),
    ]
    extra_columns = {
        name: F.lit(name) for name in ("lines", "lost", "row", "hash", "n_lines")
    }
    documents = make_dataframe(spark, rows, DOCUMENT_SCHEMA).withColumns(extra_columns)
    expected_extras = ("lines", "lost", "row", "hash", 1)
    assert_rows_equal(
        dedup_lines(documents),
        [(doc_id, text or "", *expected_extras, 0) for doc_id, text in rows],
    )

    result = dedup_lines(
        make_dataframe(spark, [*rows[2:], (5, BOILERPLATE)], DOCUMENT_SCHEMA)
    ).select("doc_id", "n_dropped")
    assert_rows_equal(result, [(3, 1), (3, 1), (4, 1), (5, 0), (None, 0)])
    assert dedup_lines(documents.limit(0)).isEmpty()


def test_handles_very_long_texts(spark):
    shared_lines = [f"{BOILERPLATE} {i}" for i in range(40_000)]
    texts = [
        "\n".join(f"{line}\n{doc_id}" for line in shared_lines) for doc_id in range(3)
    ]
    assert collect_deduplicated_texts(spark, texts) == [
        "\n".join("0" * 40_000),
        "\n".join("1" * 40_000),
        texts[2],
    ]


def test_query_matches_sql_and_uses_no_python_udfs(spark, data_dir):
    result = queries.deduplicated_lines(spark, data_dir)
    assert_native_plan(result)
    assert_matches_sql(result, data_dir, "documents", queries_sql.DEDUPLICATED_LINES)
