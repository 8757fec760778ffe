"""Tests for clustering against a brute-force k-means reference that compares every vector with every centroid."""

from hashlib import sha256
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from polewright.llm import queries
from polewright.llm.clustering import (
    continue_k_means,
    quantize_embeddings,
    k_means,
    assign_nearest_centroids,
    collect_centroids,
)
from polewright.llm.shallot import Bounds, Centroids
from polewright.llm.vectors import pack, unpack
from tests.llm.corpus import stored
from tests.support import assert_rows_equal, make_dataframe

VECTOR_SCHEMA = "id bigint, vector array<bigint>"


def pairwise_squared_distances(vectors, centroids):
    return ((vectors[:, None] - centroids[None]) ** 2).sum(axis=2)


def compute_centroids(vectors, assignments, centroids):
    clusters = [
        vectors[assignments == cluster_id] for cluster_id in range(len(centroids))
    ]
    return np.array(
        [
            members.sum(axis=0) // len(members) if len(members) else centroid
            for members, centroid in zip(clusters, centroids)
        ]
    )


def reference_k_means(ids, vectors, num_clusters, num_iterations, seed):
    hashes = [sha256(f"{seed}:{vec_id}".encode()).hexdigest() for vec_id in ids]
    centroids = vectors[np.argsort(hashes, kind="stable")[:num_clusters]]
    for _ in range(num_iterations):
        centroids = compute_centroids(
            vectors,
            pairwise_squared_distances(vectors, centroids).argmin(axis=1),
            centroids,
        )
    distances = pairwise_squared_distances(vectors, centroids)
    return distances.argmin(axis=1), distances.min(axis=1), centroids


@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(-130, 130), max_size=5),
        max_size=8,
    )
)
def test_packed_vectors_round_trip_and_use_minimal_width(vectors):
    values = np.array(sum(vectors, []), np.int64)
    lengths = np.array([len(vector) for vector in vectors], np.int64)
    packed = pack(values, lengths)
    assert [part.tolist() for part in unpack(packed[1:])] == [
        sum(vectors[1:], []),
        lengths[1:].tolist(),
    ]
    fits_int8 = [all(-128 <= value < 128 for value in vector) for vector in vectors]
    assert [row["width"] == 1 for row in packed.to_pylist()] == fits_int8


@settings(deadline=None, max_examples=300)
@given(
    st.integers(0, 10**6),
    st.integers(1, 12),
    st.integers(1, 4),
    st.sampled_from([1, 2, 5, 100, 2**28]),
)
def test_assign_finds_nearest_centroid_with_ties_and_keeps_bounds_valid(
    seed, num_clusters, dimensions, max_value
):
    vectors = np.random.default_rng(seed).integers(
        -max_value, max_value + 1, (80, dimensions)
    )
    centroids = vectors[:num_clusters]
    previous = vectors[:num_clusters]
    bounds = Bounds.unknown(len(vectors))
    for _ in range(6):
        bounds = Centroids.at(centroids, previous).assign(vectors, bounds)
        distances = pairwise_squared_distances(vectors, centroids)
        assert bounds.cluster.tolist() == distances.argmin(axis=1).tolist()
        sorted_distances = np.sqrt(np.sort(distances, axis=1))
        assert (bounds.upper >= sorted_distances[:, 0]).all() and (
            bounds.lower[:, None] <= sorted_distances[:, 1:]
        ).all()
        centroids, previous = (
            compute_centroids(vectors, bounds.cluster, centroids),
            centroids,
        )


def test_assign_prunes_distance_computations_on_clustered_data():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-1_000, 1_000, (50, 3))[
        rng.integers(0, 50, 4_000)
    ] + rng.integers(-30, 30, (4_000, 3))
    centroids = vectors[:50]
    previous = vectors[:50]
    bounds = Bounds.unknown(len(vectors))
    computed_fractions = []
    for _ in range(8):
        with mock.patch.object(
            Centroids, "distances", autospec=True, side_effect=Centroids.distances
        ) as distances_spy:
            bounds = Centroids.at(centroids, previous).assign(vectors, bounds)
        computed_fractions.append(
            sum(len(call.args[1]) for call in distances_spy.call_args_list)
            / (50 * len(vectors))
        )
        centroids, previous = (
            compute_centroids(vectors, bounds.cluster, centroids),
            centroids,
        )
    assert (
        computed_fractions[0] < 0.7
        and computed_fractions[1] < 0.15
        and computed_fractions[-1] < 0.03
    )


@pytest.mark.parametrize("rounds", [0, 3, 40])
def test_k_means_handles_duplicates_ties_and_skewed_clusters(spark, rounds):
    vectors = np.vstack(
        [np.random.default_rng(1).integers(-9, 3, (200, 2)), np.full((100, 2), -300)]
    )
    ids = [*range(290), *[289] * 10]
    df = (
        make_dataframe(spark, list(zip(ids, vectors.tolist())), VECTOR_SCHEMA)
        .repartition(5)
        .withColumn("cluster", F.lit("x"))
    )
    assignments, distances, centroids = reference_k_means(
        ids, vectors, 9, rounds, seed=4
    )
    clustering = k_means(df, 9, rounds, seed=4)
    assert_rows_equal(
        clustering.assignments, list(zip(ids, assignments.tolist(), distances.tolist()))
    )
    totals = [
        (
            int((assignments == cluster_id).sum()),
            int(distances[assignments == cluster_id].sum()),
        )
        for cluster_id in range(9)
    ]
    assert (0, 0) in totals
    assert_rows_equal(
        clustering.clusters(),
        [(n, centroid, *totals[n]) for n, centroid in enumerate(centroids.tolist())],
    )


def test_k_means_handles_invalid_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, 2.0, 3.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [1.0, float("-inf")],
    ]
    rows = [*enumerate(invalid_vectors), (10, [-0.001, 0.5]), (None, [4.0, 4.0])]
    embeddings = make_dataframe(
        spark, rows, "key bigint, embedding array<float>"
    ).withColumn("vector", F.lit(0))
    vectors = quantize_embeddings(embeddings, "key", "embedding", 2)
    clustering = k_means(
        vectors.union(
            make_dataframe(spark, [(11, None), (12, [1, None])], VECTOR_SCHEMA)
        ),
        5,
        2,
    )
    assert clustering.centroids.tolist() == [[-1, 128], [1_024, 1_024]]
    assert_rows_equal(clustering.assignments, [(10, 0, 0), (None, 1, 0)])

    empty_clustering = k_means(vectors.limit(0), 5, 2)
    assert (
        empty_clustering.assignments.isEmpty() and empty_clustering.clusters().isEmpty()
    )
    with pytest.raises(PythonException, match="too long"):
        k_means(make_dataframe(spark, [(1, [2**31, 0])], VECTOR_SCHEMA), 1, 1)
    with pytest.raises(ValueError, match="clusters"):
        k_means(vectors, 100_000, 1)


def test_resuming_from_saved_centroids_matches_uninterrupted_run(spark, tmp_path):
    vectors = np.random.default_rng(2).integers(-50, 50, (400, 3))
    ids = range(400)
    df = make_dataframe(spark, list(zip(ids, vectors.tolist())), VECTOR_SCHEMA)
    k_means(df, 7, 1).clusters().repartition(3).write.parquet(
        str(tmp_path / "clusters")
    )
    saved_centroids = collect_centroids(spark.read.parquet(str(tmp_path / "clusters")))

    resumed = continue_k_means(df, saved_centroids, 2)
    assignments, distances, centroids = reference_k_means(ids, vectors, 7, 3, seed=0)
    assert resumed.centroids.tolist() == centroids.tolist() != saved_centroids.tolist()
    assert_rows_equal(
        resumed.assignments, list(zip(ids, assignments.tolist(), distances.tolist()))
    )
    with pytest.raises(ValueError, match="numbered from 0"):
        collect_centroids(resumed.clusters().where("cluster != 3"))


def test_assigns_streaming_vectors_to_nearest_centroids(spark, tmp_path):
    vectors = np.random.default_rng(3).integers(-4, 5, (300, 2))
    centroids = np.array([[2, 0], [-2, 0], [2, 0], [0, 3]])
    make_dataframe(
        spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA
    ).write.parquet(str(tmp_path / "new"))
    make_dataframe(spark, [(-1, None), (-2, [1, None])], VECTOR_SCHEMA).write.parquet(
        str(tmp_path / "new"), mode="append"
    )

    assignments = assign_nearest_centroids(
        spark.readStream.schema(VECTOR_SCHEMA).parquet(str(tmp_path / "new")), centroids
    )
    writer = assignments.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "progress")
    )
    writer.start(str(tmp_path / "placed")).awaitTermination()
    distances = pairwise_squared_distances(vectors, centroids)
    expected = zip(
        range(300), distances.argmin(axis=1).tolist(), distances.min(axis=1).tolist()
    )
    assert_rows_equal(spark.read.parquet(str(tmp_path / "placed")), list(expected))


def test_rejects_incompatible_centroids(spark):
    df = make_dataframe(spark, [(1, [5])], VECTOR_SCHEMA)
    with pytest.raises(PythonException, match="number of components"):
        assign_nearest_centroids(df, np.array([[0, 0], [5, 5]])).collect()
    for invalid_centroids in (np.zeros((0, 1), int), np.array([[0.5]]), np.array([1])):
        with pytest.raises(ValueError, match="whole numbers"):
            assign_nearest_centroids(df, invalid_centroids)
    assert continue_k_means(
        df.limit(0), np.array([[1], [2]]), 3
    ).centroids.tolist() == [[1], [2]]


def test_query_matches_reference_k_means(spark, data_dir):
    embeddings = stored(data_dir, "embeddings")
    vectors = np.floor(256 * np.stack(embeddings.embedding).astype(float)).astype(
        np.int64
    )
    assignments, distances, centroids = reference_k_means(
        embeddings.vec_id, vectors, 40, 5, seed=2
    )
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (
            vec_id,
            cluster,
            distance,
            int(distances[assignments == cluster].sum()),
            int(distances.sum()),
            digests[cluster],
        )
        for vec_id, cluster, distance in zip(
            embeddings.vec_id, assignments.tolist(), distances.tolist()
        )
    ]
    assert_rows_equal(queries.embedding_clusters(spark, data_dir), expected)
