"""Tests for the corpus pipeline: per-stage filtering and packing of clean documents into sequences."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from polewright.llm.tables import SCHEMAS, read_table
from polewright.runtime.scratch import materialize
from tests.llm.corpus import generate_text
from tests.support import assert_rows_equal, make_dataframe

# A synthetic toxic term and a synthetic benchmark item.
INSULT = "quixwhych"
ITEM = generate_text("item", 30)
BOILERPLATE = generate_text("notice", 60)

CLEAN = {doc_id: generate_text(doc_id, 60) for doc_id in range(100)} | {
    100: generate_text(100, 20_000)
}
TOXIC = {doc_id: f"{generate_text(doc_id, 60)} {INSULT}" for doc_id in range(200, 230)}
WITH_BOILERPLATE = {
    doc_id: f"{generate_text(doc_id, 60)}\n{BOILERPLATE}" for doc_id in (300, 301, 302)
}
DUPLICATES = {400: f"{CLEAN[0]} more", 401: CLEAN[1].upper()}
CONTAMINATED = {500: f"{generate_text(500, 60)} {ITEM}"}
BLANK = {600: None, 601: ""}
TEXTS = CLEAN | TOXIC | WITH_BOILERPLATE | DUPLICATES | CONTAMINATED | BLANK
EXPECTED_RETAINED_IDS = {*CLEAN, *WITH_BOILERPLATE, 600}


def write_tables(spark, folder, **tables):
    for name, rows in tables.items():
        make_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            f"{folder}/{name}.parquet"
        )
    return str(folder)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    documents = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in TEXTS.items()
    ]
    labels = [(doc_id, None, int(doc_id in TOXIC)) for doc_id in CLEAN | TOXIC]
    tables = {
        "documents": documents + documents[5:7],
        "labels": labels,
        "benchmark": [(1, ITEM)],
    }
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), **tables)


def test_each_stage_drops_only_expected_documents(spark, folder):
    result = documents = read_table(spark, folder, "documents")
    remaining_ids = set(TEXTS)
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, [TOXIC, [], [*DUPLICATES, 601], CONTAMINATED]
    ):
        result = materialize(
            stage(
                spark,
                result.withColumns({"score": F.lit(1), "n_dropped": F.lit(1)}),
                folder,
            )
        )
        remaining_ids -= set(dropped_ids)
        assert result.dtypes == documents.dtypes, name
        assert {row.doc_id for row in result.collect()} == remaining_ids, name

    unchanged_filter = "doc_id <= 100 OR doc_id = 302"
    assert_rows_equal(
        result.where(unchanged_filter), documents.where(unchanged_filter).distinct()
    )
    assert_rows_equal(
        result.where("doc_id = 300"),
        [(300, generate_text(300, 60), None, "web", len(generate_text(300, 60)))],
    )


def test_run_packs_retained_documents(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert_rows_equal(
        packed.where("piece = 0").select("doc_id"),
        [(doc_id,) for doc_id in EXPECTED_RETAINED_IDS],
    )


def test_empty_tables_produce_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    ).isEmpty()
