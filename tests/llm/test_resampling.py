"""Tests for importance resampling against a pure-Python reference, and for CRC-32 checksums against zlib."""

import math
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from polewright.llm import queries
from polewright.llm.crc import BLOCK_BYTES, PositionTable
from polewright.llm.resampling import (
    HashedNgrams,
    select_sampled_documents,
    fit_importance,
    resample,
    resample_to_word_budget,
)
from polewright.relational import ranking
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    make_documents,
    generate_text,
    stored,
)
from tests.support import assert_rows_equal, make_dataframe, session_conf


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def hash_ngrams(text, num_buckets=10_000, max_n=2):
    words = tokenize_words(text)
    ngrams = (
        words[start : start + n]
        for n in range(1, max_n + 1)
        for start in range(len(words) - n + 1)
    )
    return [zlib.crc32(" ".join(ngram).encode()) % num_buckets for ngram in ngrams]


def reference_resample(documents, targets, percent, seed):
    features = [hash_ngrams(text) for _, text in documents]
    corpus_counts = Counter(
        bucket for doc_features in features for bucket in doc_features
    )
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    corpus_total = corpus_counts.total() + 10_000
    target_total = target_counts.total() + 10_000
    ratios = {
        bucket: (target_counts[bucket] + 1)
        * corpus_total
        / ((count + 1) * target_total)
        for bucket, count in corpus_counts.items()
    }
    log_ratios = {
        bucket: math.floor(1000 * math.log(ratio)) for bucket, ratio in ratios.items()
    }
    rows, eligible_rows = [], []
    for (doc_id, text), doc_features in zip(documents, features):
        weight = sum(log_ratios[bucket] for bucket in doc_features) // max(
            len(doc_features), 1
        )
        uniform = (
            int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        score = (
            None
            if doc_id is None
            else weight + math.floor(-1000 * math.log(-math.log(uniform)))
        )
        rows.append([doc_id, len(doc_features), weight, score, None])
        if doc_id is not None and len(tokenize_words(text)) >= 20:
            eligible_rows.append(rows[-1])
    eligible_rows.sort(key=lambda row: (-row[3], row[0]))
    for rank, row in enumerate(eligible_rows[: percent * len(eligible_rows) // 100], 1):
        row[4] = rank
    return rows


def test_crc32_matches_zlib_for_overlapping_spans_of_varying_length():
    rng = np.random.default_rng(0)
    content = rng.integers(0, 256, 3_000_000, np.uint8)
    lengths = np.array(
        [*range(1, 5 * BLOCK_BYTES + 2), 2_999_000, *rng.integers(1, 100, 20_000)]
    )
    starts = rng.integers(0, 1_000, len(lengths))
    expected = [
        zlib.crc32(content[start : start + length])
        for start, length in zip(starts, lengths)
    ]
    assert PositionTable().crc32(content, starts, starts + lengths).tolist() == expected


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("aZ09/:@[`{ \n\0\x7f\x80É\u00a0語😀") | st.text(),
        min_size=1,
    ),
    st.integers(1, 4),
)
def test_hashed_ngrams_match_reference_for_each_text(texts, max_n):
    chunks = list(
        HashedNgrams(997, max_n).of(pa.array(["before", *texts], pa.string())[1:])
    )
    actual = [
        [int(bucket) for chunk in chunks for bucket in chunk.values[chunk.owners == i]]
        for i in range(len(texts))
    ]
    assert actual == [hash_ngrams(text, 997, max_n) for text in texts]


def test_sampling_favors_documents_similar_to_target(spark):
    target_syllables = SYLLABLES[:5]
    other_syllables = SYLLABLES[5:10]
    documents = make_documents(
        spark,
        [
            generate_text(i, 40, other_syllables if i % 4 else target_syllables)
            for i in range(400)
        ],
    )
    importance = fit_importance(
        documents, make_documents(spark, [generate_text(-1, 20_000, target_syllables)])
    )
    sampled = select_sampled_documents(documents, resample(documents, importance, 20))
    assert sampled.columns == documents.columns and sampled.count() == 80
    assert sampled.where("doc_id % 4 = 0").count() > 70


def test_handles_edge_case_rows_and_ties_across_range_partitions(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, generate_text(4, 19)),
        (5, generate_text(5, 20)),
        (None, generate_text(6, 30)),
    ]
    rows += [
        (-7, generate_text(7, 200_000)),
        (8, "é" * 700_000),
        *[(9, generate_text(9, 30))] * 300,
    ]
    rows += [(doc_id, generate_text(0, 25)) for doc_id in range(10, 600)]
    documents = make_dataframe(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {name: F.lit("x") for name in ("score", "rank", "row")}
    )
    targets = [generate_text(0, 500), None, ""]
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        importance = fit_importance(documents, make_documents(spark, targets))
        assert_rows_equal(
            resample(documents, importance, 90, seed=3).drop("n_words"),
            reference_resample(rows, targets, 90, 3),
        )


@pytest.mark.parametrize(
    "window_rows, spare_words, drawn", [(10**6, 0, 90), (10, 0, 90), (10, -1, 89)]
)
def test_selects_top_ranked_rows_within_word_budget(
    spark, monkeypatch, window_rows, spare_words, drawn
):
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", window_rows)
    rows = [
        (doc_id, generate_text(doc_id, 10 + doc_id % 70)) for doc_id in range(100)
    ] * 2 + [(None, generate_text(0, 30)), (-1, None)]
    documents = make_dataframe(spark, rows, DOCUMENT_SCHEMA).withColumn(
        "words", F.lit("x")
    )
    targets = [generate_text(0, 500)]
    reference_rows = reference_resample(rows, targets, 100, 0)
    budget = sum(
        len(tokenize_words(text))
        for (_, text), (*_, rank) in zip(rows, reference_rows)
        if rank and rank <= 90
    )

    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = resample_to_word_budget(
            documents,
            fit_importance(documents, make_documents(spark, targets)),
            budget + spare_words,
        )
    assert_rows_equal(
        result.drop("n_words"),
        [
            (*row, rank if rank and rank <= drawn else None)
            for *row, rank in reference_rows
        ],
    )


def test_handles_empty_tables_and_rejects_invalid_config(spark):
    rows = [(doc_id, generate_text(doc_id, 30)) for doc_id in range(7)]
    documents = make_dataframe(spark, rows, DOCUMENT_SCHEMA)
    empty_df = documents.limit(0)
    result = resample(documents, fit_importance(documents, empty_df), 50)
    assert_rows_equal(result.drop("n_words"), reference_resample(rows, [], 50, 0))
    assert resample(empty_df, fit_importance(empty_df, documents), 50).isEmpty()
    assert resample_to_word_budget(
        empty_df, fit_importance(empty_df, empty_df), 50
    ).isEmpty()
    with pytest.raises(ValueError, match="buckets"):
        HashedNgrams(buckets=1 << 30)


def test_query_matches_reference_implementation(spark, data_dir):
    documents = stored(data_dir, "documents")
    expected = reference_resample(
        list(zip(documents.doc_id, documents.text)),
        stored(data_dir, "benchmark").text,
        25,
        7,
    )
    result = queries.resampled_documents(spark, data_dir)
    assert result.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert_rows_equal(result, expected)
