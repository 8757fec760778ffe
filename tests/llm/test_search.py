"""Tests for MaxScore top-k search: results match brute force exactly while scoring fewer rows."""

import random
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from polewright.llm import queries, queries_sql, search
from polewright.llm.batches import flatten_lists
from polewright.llm.search import quantize_to_term_vectors, top_k
from polewright.llm.vectors import pack
from tests.llm.corpus import assert_matches_sql, get_shuffle_metrics
from tests.support import assert_rows_equal, make_dataframe

VECTOR_SCHEMA = "id bigint, terms array<bigint>, weights array<bigint>"


def brute_force_search(query_vectors, corpus, k, skip_own_id=False):
    rows = []
    for query_id, *query in query_vectors:
        scores = [
            (
                -sum(
                    a * b
                    for query_term, a in zip(*query)
                    for term, b in zip(terms, weights)
                    if query_term == term
                ),
                row_id,
            )
            for row_id, terms, weights in corpus
            if not (skip_own_id and row_id == query_id)
        ]
        rows += [
            (query_id, rank, row_id, -score)
            for rank, (score, row_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return rows


def random_vectors(count, vocab_size, length_range, weight_range):
    rng = random.Random(count)
    frequencies = [1 / (term + 1) for term in range(vocab_size)]
    term_lists = [
        rng.choices(range(vocab_size), frequencies, k=rng.randint(*length_range))
        for _ in range(count)
    ]
    return [
        (i - 20, terms, [rng.randint(*weight_range) for _ in terms])
        for i, terms in enumerate(term_lists)
    ]


def to_arrow_table(vectors):
    ids, terms, weights = map(pa.array, zip(*vectors))
    return pa.table(
        {
            "id": ids,
            "terms": pack(*flatten_lists(terms)),
            "weights": pack(*flatten_lists(weights)),
        }
    )


@pytest.mark.parametrize(
    ("vocabulary", "lengths", "weights"),
    [(300, (0, 12), (1, 50)), (12, (8, 20), (-9, 9)), (5, (0, 3), (-1, 1))],
    ids=["sparse", "dense_and_signed", "full_of_ties"],
)
@pytest.mark.parametrize("skip_own_id", [False, True])
def test_matches_brute_force_across_shards_and_blocks(
    spark, vocabulary, lengths, weights, skip_own_id
):
    corpus = random_vectors(400, vocabulary, lengths, weights)
    query_df, corpus_df = (
        make_dataframe(spark, vectors, VECTOR_SCHEMA)
        for vectors in (corpus[::10], corpus)
    )
    result = top_k(
        query_df,
        corpus_df,
        4,
        skip_own_id=skip_own_id,
        part_bytes=2_500,
        shard_bytes=100,
    )
    assert_rows_equal(result, brute_force_search(corpus[::10], corpus, 4, skip_own_id))


def test_frequent_low_weight_term_is_probed_for_few_rows():
    corpus = [(i, [0, 1 + i % 100], [1, 50 + i // 100]) for i in range(1_000)]
    query = (-1, [0, 7], [1, 10])
    probe_sizes = []
    original_probe = search._Postings.probe

    def probe_spy(postings, rows):
        probe_sizes.append(len(rows))
        return original_probe(postings, rows)

    with mock.patch.object(search._Postings, "probe", probe_spy):
        result = search._search(
            to_arrow_table([query]),
            to_arrow_table(corpus),
            3,
            False,
            shard_bytes=1 << 20,
        )
    assert result["id"].to_pylist() == [
        row[2] for row in brute_force_search([query], corpus, 3)
    ]
    assert 0 < max(probe_sizes) <= 10


def test_dense_vectors_are_shuffled_once_at_about_one_byte_per_weight(spark):
    matrix = np.random.default_rng(0).integers(-128, 128, (20_000, 64))
    corpus_df = spark.createDataFrame(
        pa.table({"id": range(len(matrix)), "weights": list(matrix)})
    )
    result = top_k(corpus_df.where("id < 50"), corpus_df, 3, shard_bytes=100_000)
    scores = matrix[:50] @ matrix.T
    top_ids = np.argsort(-scores, kind="stable")[:, :3].tolist()
    assert_rows_equal(
        result,
        [
            (i, rank, row_id, int(scores[i, row_id]))
            for i in range(50)
            for rank, row_id in enumerate(top_ids[i], 1)
        ],
    )
    shuffle_rows, shuffle_bytes = max(get_shuffle_metrics(result))
    assert shuffle_rows == len(matrix) and shuffle_bytes < shuffle_rows * (64 + 64)


def test_sparse_queries_on_dense_corpus_skip_vectors_with_nulls(spark):
    corpus_df = make_dataframe(
        spark,
        [(1, [5, 0, 1]), (2, [1, 1, 70_000]), (3, [9, None, 9])],
        "id bigint, weights array<int>",
    )
    query_df = make_dataframe(
        spark, [(7, [2, 9], [3, 1]), (8, [None], [1]), (9, None, [1])], VECTOR_SCHEMA
    )
    assert_rows_equal(top_k(query_df, corpus_df, 5), [(7, 1, 2, 210_000), (7, 2, 1, 3)])


def test_handles_edge_case_vectors(spark):
    rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (2, []),
        (3, [-1.0, 1.0, 9.0]),
        (3, [-1.0, 1.0, 9.0]),
        (4, None),
        (5, [1.0, None]),
        (6, [float("nan"), 1.0]),
        (7, [1.0, float("-inf")]),
        (None, [1.0, 1.0]),
    ]
    embeddings = make_dataframe(spark, rows, "vec_id bigint, embedding array<float>")
    vectors = quantize_to_term_vectors(
        embeddings.withColumns({"id": F.lit("x"), "vector": F.lit(1)}),
        "vec_id",
        "embedding",
    )
    result = top_k(
        vectors.where("id = 0").withColumn("shard", F.lit("x")),
        vectors,
        5,
        skip_own_id=True,
    )
    assert_rows_equal(
        result, [(0, 1, 1, 256 * 128), (0, 2, 2, 0), (0, 3, 3, -256 * 256 - 256)]
    )
    assert (
        top_k(vectors, vectors.limit(0), 5).isEmpty()
        and top_k(vectors.limit(0), vectors, 5).isEmpty()
    )


def test_raises_on_score_overflow():
    large_weight_vectors = to_arrow_table([(0, [0], [2**40])])
    with pytest.raises(OverflowError):
        search._search(
            large_weight_vectors, large_weight_vectors, 1, False, shard_bytes=1 << 20
        )


def test_query_matches_sql(spark, data_dir):
    result = queries.nearest_embeddings(spark, data_dir)
    assert_matches_sql(result, data_dir, "embeddings", queries_sql.NEAREST_EMBEDDINGS)
