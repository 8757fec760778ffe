"""Exact k-means in whole numbers, which gives the same clusters on any cluster of machines.

A round is one pass without a shuffle, in which ``shallot`` reassigns the vectors. They are written with their bounds
as the next round's table, so a lost executor costs only its running tasks. The centroids' sums are then corrected
by the vectors that changed cluster, added up within each task, so a very large cluster is no hot key.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polewright.llm.batches import flatten_lists, to_list_array
from polewright.llm.shallot import Bounds, Centroids
from polewright.llm.vectors import (
    PACKED_VECTOR_TYPE,
    is_finite,
    pack,
    unpack,
    quantize_vector,
)
from polewright.runtime.scratch import IterationCheckpointer
from polewright.runtime.session import records_to_dataframe

# Maximum total entries in the centroids and their neighbour lists, which are sent to every task.
MAX_MODEL_ENTRIES = 1 << 23
# Below this squared norm, all squared distances between vectors and their means fit in 64 bits.
MAX_SQUARED_NORM = 2.0**60

_STATE_SCHEMA = f"id bigint, vector {PACKED_VECTOR_TYPE}, previous int, cluster int, second int, upper double, lower double"
_ASSIGNMENTS_SCHEMA = "id bigint, cluster int, distance bigint"
_UNASSIGNED = -1


@dataclass(frozen=True)
class KMeansResult:
    """Fitted ``centroids`` and the ``assignments``: each vector's ``id``, ``cluster`` and squared ``distance``."""

    assignments: DataFrame
    centroids: np.ndarray

    def clusters(self) -> DataFrame:
        """Return the ``centroid``, ``size`` and ``inertia`` of each ``cluster``, including empty clusters."""
        records = (
            {"cluster": idx, "centroid": point}
            for idx, point in enumerate(self.centroids.tolist())
        )
        centers = records_to_dataframe(
            self.assignments.sparkSession,
            records,
            "cluster int, centroid array<bigint>",
        )
        stats = self.assignments.groupBy("cluster").agg(
            F.count("*").alias("size"), F.sum("distance").alias("inertia")
        )
        return centers.join(F.broadcast(stats), "cluster", "left").fillna(
            0, ["size", "inertia"]
        )


def quantize_embeddings(
    embeddings: DataFrame,
    id_column: str,
    vector_column: str,
    dimensions: int,
    scale: int = 256,
) -> DataFrame:
    """Return ``id`` and ``vector`` columns, with each component x quantized to ``floor(scale * x)``.

    Vectors that are null, have the wrong dimension, or contain null or non-finite components are dropped.
    """
    vectors = embeddings.select(id_column, vector_column).toDF("id", "vector")
    vectors = vectors.where((F.size("vector") == dimensions) & is_finite("vector"))
    return vectors.withColumn("vector", quantize_vector("vector", scale))


def k_means(
    vectors: DataFrame, num_clusters: int, max_iter: int, seed: int = 0
) -> KMeansResult:
    """Cluster rows of ``id`` and ``vector``, arrays of whole numbers that all have the same length.

    The centroids start as the vectors with the smallest SHA-256 of ``<seed>:<id>``, in that order. A round assigns
    each vector to its nearest centroid, the one of smaller number in a tie, and moves each centroid to the floor
    of its vectors' mean. One without vectors stays. After the last round the vectors are assigned once more.

    Every row is a vector, also a repeated one. Rows with a null id are the last to become centroids, those with a
    null vector or component are left out, and other columns are not read. Fewer vectors than ``clusters`` give a
    centroid each, and an empty table gives none. A vector whose distances might not fit 64 bits is an error.
    """
    checkpointer = IterationCheckpointer(vectors.sparkSession)
    state = checkpointer.next(
        _cast_vectors(vectors).mapInArrow(_init_state_batches, _STATE_SCHEMA)
    )
    centers = _init_centroids(state, num_clusters, seed)
    if not len(centers):
        return KMeansResult(
            records_to_dataframe(vectors.sparkSession, [], _ASSIGNMENTS_SCHEMA), centers
        )
    return _run_iterations(state, _validate_centroids(centers), max_iter, checkpointer)


def continue_k_means(
    vectors: DataFrame, centroids: np.ndarray, max_iter: int
) -> KMeansResult:
    """Warm-start ``k_means`` from the given centroids. Cluster ids are preserved, even if the input is empty.

    On the original vectors, this is equivalent to running ``max_iter`` more iterations. Use it to resume a saved
    run in another application, or to update the clusters after the corpus has grown.
    """
    centers = _validate_centroids(centroids)
    checkpointer = IterationCheckpointer(vectors.sparkSession)
    return _run_iterations(
        checkpointer.next(
            _cast_vectors(vectors).mapInArrow(_init_state_batches, _STATE_SCHEMA)
        ),
        centers,
        max_iter,
        checkpointer,
    )


def assign_nearest_centroids(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Assign each vector to its nearest centroid as ``k_means`` does, in a single pass without checkpointing.

    Supports streaming DataFrames. Fails if a vector's dimension differs from that of the centroids.
    """
    centers = _validate_centroids(centroids)
    model = Centroids.at(centers, centers)
    return _cast_vectors(vectors).mapInArrow(
        lambda batches: _assign_batches(_init_state_batches(batches), model),
        _ASSIGNMENTS_SCHEMA,
    )


def collect_centroids(clusters: DataFrame) -> np.ndarray:
    """Collect the centroids of a saved ``KMeansResult.clusters`` table to the driver, checking its size first."""
    num_clusters, total_components = clusters.agg(
        F.count("*"), F.zeroifnull(F.sum(F.size("centroid")))
    ).first()
    _check_model_size(num_clusters, total_components)
    cluster_ids, centers = (
        clusters.select("cluster", "centroid").toArrow().sort_by("cluster").columns
    )
    if cluster_ids.to_pylist() != list(range(num_clusters)):
        raise ValueError("The clusters must be numbered from 0, each once")
    return _to_matrix(*flatten_lists(centers.combine_chunks()))


def _cast_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.select(
        F.col("id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )


def _validate_centroids(centroids: np.ndarray) -> np.ndarray:
    if centroids.ndim != 2 or not len(centroids) or centroids.dtype.kind != "i":
        raise ValueError("The centroids must be one or more rows of whole numbers")
    _check_model_size(len(centroids), centroids.size)
    _check_norms(centroids)
    return centroids.astype(np.int64)


def _check_model_size(centroids: int, total_components: int) -> None:
    if centroids**2 + total_components > MAX_MODEL_ENTRIES:
        raise ValueError(
            f"{centroids} centroids with {total_components} components in all are too many to send to each task"
        )


def _check_norms(vectors: np.ndarray) -> None:
    if (np.square(vectors, dtype=float).sum(axis=1) >= MAX_SQUARED_NORM).any():
        raise OverflowError("The vectors are too long for squared distances of 64 bits")


def _run_iterations(
    state: DataFrame,
    centers: np.ndarray,
    max_iter: int,
    checkpointer: IterationCheckpointer,
) -> KMeansResult:
    centroids = Centroids.at(centers, centers)
    totals = np.zeros((len(centers), 1 + centers.shape[1]), np.int64)
    for iteration in range(max_iter):
        state = checkpointer.next(
            _reassign_clusters(state, centroids, first_round=iteration == 0)
        )
        totals += _compute_cluster_deltas(state, totals.shape)
        sizes, sums = totals[:, :1], totals[:, 1:]
        means = np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids.points)
        centroids = Centroids.at(means, before=centroids.points)
        if not centroids.moved.any():
            break
    assignments = state.mapInArrow(
        partial(_assign_batches, centroids=centroids), _ASSIGNMENTS_SCHEMA
    )
    return KMeansResult(checkpointer.next(assignments), centroids.points)


def _to_matrix(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    if (lengths != lengths[:1]).any():
        raise ValueError("The vectors differ in their number of components")
    return values.reshape(len(lengths), lengths.max(initial=0))


def _init_state_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        valid_mask = batch["vector"].is_valid().to_numpy(zero_copy_only=False)
        valid_mask[
            batch["vector"]
            .value_parent_indices()
            .filter(batch["vector"].flatten().is_null())
            .to_numpy()
        ] = False
        if valid_mask.any():
            batch = batch.filter(valid_mask)
            values, lengths = flatten_lists(batch["vector"])
            _check_norms(_to_matrix(values, lengths))
            yield _state(
                batch["id"], pack(values, lengths), None, Bounds.unknown(len(batch))
            )


def _state(
    ids: pa.Array, vectors: pa.Array, prev_clusters: np.ndarray | None, bounds: Bounds
) -> pa.RecordBatch:
    prev_clusters = (
        np.full_like(bounds.cluster, _UNASSIGNED)
        if prev_clusters is None
        else prev_clusters
    )
    return pa.record_batch(
        {"id": ids, "vector": vectors, "previous": prev_clusters, **bounds._asdict()}
    )


def _unpack_state(state: pa.RecordBatch) -> tuple[np.ndarray, Bounds]:
    return _to_matrix(*unpack(state["vector"])), Bounds(
        *(state[name].to_numpy() for name in Bounds._fields)
    )


def _init_centroids(state: DataFrame, num_clusters: int, seed: int) -> np.ndarray:
    if not 0 < num_clusters**2 <= MAX_MODEL_ENTRIES:
        raise ValueError(
            f"There can be 1 to {int(MAX_MODEL_ENTRIES**0.5)} clusters, not {num_clusters}"
        )
    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    sample = (
        state.orderBy(sort_key.asc_nulls_last(), "vector")
        .limit(num_clusters)
        .select("vector")
        .toArrow()
    )
    return _to_matrix(*unpack(sample["vector"]))


def _reassign_clusters(
    state: DataFrame, centroids: Centroids, first_round: bool
) -> DataFrame:
    def reassign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors, prev_bounds = _unpack_state(batch)
            prev_clusters = None if first_round else prev_bounds.cluster
            yield _state(
                batch["id"],
                batch["vector"],
                prev_clusters,
                centroids.assign(vectors, prev_bounds),
            )

    return state.mapInArrow(reassign, _STATE_SCHEMA)


def _compute_cluster_deltas(state: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Return one row per cluster: the net change in its vector count, followed by the net change in its vector sum."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        deltas = np.zeros(shape, np.int64)
        for batch in batches:
            increments = np.insert(_to_matrix(*unpack(batch["vector"])), 0, 1, axis=1)
            prev_ids = batch["previous"].to_numpy()
            np.add.at(deltas, batch["cluster"].to_numpy(), increments)
            np.subtract.at(
                deltas,
                prev_ids[prev_ids != _UNASSIGNED],
                increments[prev_ids != _UNASSIGNED],
            )
        changed_ids = np.flatnonzero(deltas.any(axis=1))
        delta_lists = to_list_array(
            deltas[changed_ids].ravel(), np.full(len(changed_ids), shape[1])
        )
        yield pa.record_batch({"cluster": changed_ids, "changes": delta_lists})

    reassigned = state.where(F.col("cluster") != F.col("previous")).select(
        "vector", "previous", "cluster"
    )
    partial_sums = reassigned.mapInArrow(
        aggregate_partition, "cluster bigint, changes array<bigint>"
    ).select("cluster", F.posexplode("changes"))
    cluster_ids, positions, sums = (
        partial_sums.groupBy("cluster", "pos").sum("col").toArrow().columns
    )
    deltas = np.zeros(shape, np.int64)
    deltas[cluster_ids.to_numpy(), positions.to_numpy()] = sums.to_numpy()
    return deltas


def _assign_batches(
    states: Iterator[pa.RecordBatch], centroids: Centroids
) -> Iterator[pa.RecordBatch]:
    for batch in states:
        vectors, prev_bounds = _unpack_state(batch)
        cluster_ids = centroids.assign(vectors, prev_bounds).cluster
        distances = centroids.distances(vectors, cluster_ids)
        yield pa.record_batch(
            {"id": batch["id"], "cluster": cluster_ids, "distance": distances}
        )
