"""Histogram-based training of the ``boosted`` trees for datasets with millions of rows.

MLlib allocates and caches several objects per row and tree. This module instead bins the rows once into compact
blocks. One Spark job per tree level sums the errors by node, feature and bin, and only these histograms are collected.

Binning and sampling match MLlib, so the trees are identical up to floating-point rounding, which can break ties
between splits differently.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame

from polewright.models import blocks
from polewright.models.mllib import Sampling, build_gbt_model
from polewright.runtime.scratch import checkpoint
from polewright.runtime.session import tuned

# Limited because a block stores one bit per row and tree, and each task returns the histograms of a whole level.
MAX_BINS, MAX_TREES, MAX_DEPTH = 256, 1_000, 8
# Each task returns its own histograms, so coalesce several partitions per task, using fewer only to avoid idle cores.
PARTITIONS_PER_TASK = 4
MIN_PARTITIONS_PER_TASK = 2
# Refresh the cached predictions after this many trees. In between, each job applies the newer trees itself.
TREES_PER_CACHE = 2
# Each cache derives from the previous one. Rebuild from the checkpoint after this many trees to keep the lineage short.
TREES_PER_CHAIN = 15 * TREES_PER_CACHE
# Tied splits are common in small nodes, so their gains must match MLlib's floating-point rounding. Larger nodes need
# no per-bin squared errors and can use histogram subtraction (parent minus sibling).
SMALL_NODE_ROWS = 2_000
# The JVM does not JIT-compile longer methods, and Spark would otherwise generate one method to sample for all trees.
COMPILED_METHOD_BYTES = 8_000


def supports(regressor: GBTRegressor) -> bool:
    return (
        regressor.getMaxBins() <= MAX_BINS
        and regressor.getMaxIter() <= MAX_TREES
        and regressor.getMaxDepth() <= MAX_DEPTH
    )


def fit(regressor: GBTRegressor, vectors_df: DataFrame) -> GBTRegressionModel:
    """Fit a model equivalent to ``regressor.fit(vectors_df)``.

    ``vectors_df`` must be checkpointed, and ``supports(regressor)`` must be true.
    """
    sampling = Sampling(regressor, vectors_df)
    tree_count = regressor.getMaxIter()
    packed = _build_checkpointed_blocks(regressor, vectors_df, sampling)
    is_absolute_loss = regressor.getLossType() == "absolute"
    # MLlib computes the thresholds from a sample, which may produce a few more bins than requested.
    bin_count = max(map(len, sampling.thresholds)) + 1
    trees, records, cached_rdds = [], [], []
    try:
        for first_tree in range(0, tree_count, TREES_PER_CACHE):
            if first_tree % TREES_PER_CHAIN:
                cached = cached_rdds[-1].map(
                    partial(blocks.advance, trees=trees[-TREES_PER_CACHE:])
                )
            else:
                cached = packed.map(
                    partial(
                        blocks.unpack, trees=trees[:first_tree], ahead=TREES_PER_CHAIN
                    )
                )
            cached_rdds.append(cached.persist(StorageLevel.MEMORY_AND_DISK_DESER))
            for tree_index in range(
                first_tree, min(first_tree + TREES_PER_CACHE, tree_count)
            ):
                loss_options = {
                    "scale": 2.0 if tree_index else 1.0,
                    "signs": is_absolute_loss and tree_index > 0,
                }
                histogram_fn = partial(
                    _compute_histograms,
                    cached,
                    recent=trees[first_tree:],
                    width=bin_count,
                    **loss_options,
                )
                nodes = list(
                    _grow_tree(
                        regressor, histogram_fn, sampling.drawn_features(tree_index)
                    ).walk()
                )
                weight = regressor.getStepSize() if tree_index else 1.0
                trees.append(_serialize_tree(nodes, weight))
                records.append((weight, _to_mllib_records(nodes, sampling.thresholds)))
            if first_tree:
                cached_rdds.pop(0).unpersist()
    finally:
        for cached in (packed, *cached_rdds):
            cached.unpersist()
    return build_gbt_model(
        vectors_df.sparkSession, regressor, records, len(sampling.thresholds)
    )


@dataclass(eq=False)
class _Node:
    """A tree node and its error statistics.

    ``sums`` holds the row count, error sum and squared error sum; ``histogram`` holds each by feature and bin.
    For the child of a large node, the squared error sum is NaN until it has a histogram. Predictions do not use it.
    """

    path: blocks.Path
    sums: np.ndarray
    histogram: np.ndarray | None = None
    gain: float = -1.0
    children: tuple[_Node, ...] = ()

    @property
    def rows(self) -> int:
        return int(self.sums[0])

    @property
    def is_small(self) -> bool:
        return self.rows <= SMALL_NODE_ROWS

    @property
    def prediction(self) -> float:
        return float(_mean(self.sums))

    @property
    def split(self) -> tuple[int, int]:
        """The split feature and the last bin assigned to the left child."""
        return self.children[0].path[-1][:2]

    def walk(self) -> Iterator[_Node]:
        yield self
        for child in self.children:
            yield from child.walk()


def _build_checkpointed_blocks(
    regressor: GBTRegressor, vectors_df: DataFrame, sampling: Sampling
) -> RDD:
    """Pack the rows into blocks and checkpoint them so training jobs neither ship nor recompute their lineage."""
    label_col = regressor.getLabelCol()
    tree_indices = range(regressor.getMaxIter())

    def build_mask_expr(first_tree: int) -> str:
        sample_exprs = map(
            sampling.row_is_drawn,
            tree_indices[first_tree : first_tree + blocks.DRAWS_PER_WORD],
        )
        return " | ".join(
            f"shiftleft(int({expr}), {bit})" for bit, expr in enumerate(sample_exprs)
        )

    inputs_df = vectors_df.select(
        vector_to_array(vectors_df[regressor.getFeaturesCol()]).alias("inputs"),
        label_col,
    ).selectExpr(
        *(
            f"inputs[{feature}] AS input_{feature}"
            for feature in range(len(sampling.thresholds))
        ),
        label_col,
        *(
            f"{build_mask_expr(first_tree)} AS drawn_{first_tree}"
            for first_tree in tree_indices[:: blocks.DRAWS_PER_WORD]
        ),
    )
    pack = partial(blocks.pack, thresholds=sampling.thresholds, trees=len(tree_indices))
    with tuned(
        vectors_df.sparkSession,
        "spark.sql.codegen.hugeMethodLimit",
        COMPILED_METHOD_BYTES,
    ):
        packed = checkpoint(inputs_df.mapInArrow(pack, "block binary")).rdd
    task_count = _choose_task_count(
        packed.getNumPartitions(), packed.context.defaultParallelism
    )
    packed = packed.coalesce(task_count).map(itemgetter(0))
    packed.persist(StorageLevel.DISK_ONLY).checkpoint()
    return packed


def _choose_task_count(partition_count: int, core_count: int) -> int:
    partitions_per_task = min(
        max(math.ceil(partition_count / core_count), MIN_PARTITIONS_PER_TASK),
        PARTITIONS_PER_TASK,
    )
    return math.ceil(partition_count / partitions_per_task)


def _compute_histograms(
    cached: RDD, nodes: Mapping[blocks.Path, bool], width: int, **settings: object
) -> np.ndarray:
    partial_histograms = cached.mapPartitions(
        partial(blocks.sum_errors, nodes=nodes, width=width, **settings)
    ).collect()
    return sum(map(blocks.decompressed, partial_histograms)).reshape(
        len(nodes), 3, -1, width
    )


def _grow_tree(
    regressor: GBTRegressor,
    histogram_fn: Callable[..., np.ndarray],
    features: Iterator[list[int]],
) -> _Node:
    (histogram,) = histogram_fn({(): False})
    root = _Node((), histogram[:, 0].sum(axis=1), histogram)
    min_leaf_rows = regressor.getMinInstancesPerNode()
    _split(root, next(features), min_leaf_rows)
    level_nodes = [root]
    for _ in range(1, regressor.getMaxDepth()):
        if not (parents := [node for node in level_nodes if node.children]):
            break
        sibling_pairs = [
            sorted(parent.children, key=lambda child: child.rows) for parent in parents
        ]
        nodes_to_compute = [smaller for smaller, _ in sibling_pairs] + [
            larger for _, larger in sibling_pairs if larger.is_small
        ]
        for node, histogram in zip(
            nodes_to_compute,
            histogram_fn({node.path: node.is_small for node in nodes_to_compute}),
        ):
            node.histogram = histogram
        for parent, (smaller, larger) in zip(parents, sibling_pairs):
            if larger.histogram is None:
                larger.histogram = parent.histogram - smaller.histogram
                larger.histogram[1, larger.histogram[0] == 0] = 0

        children = [child for parent in parents for child in parent.children]
        for child in children:
            if np.isnan(child.sums[2]):
                child.sums[2] = child.histogram[2, 0].sum()
        # Sample features for the newest node first, skipping pure nodes (zero error variance).
        level_nodes = [
            child
            for child in reversed(children)
            if abs(_variance(child.sums)) >= np.finfo(float).eps
        ]
        for node in level_nodes:
            _split(node, next(features), min_leaf_rows)
    return root


def _split(node: _Node, features: list[int], min_leaf_rows: int) -> None:
    """Apply the split with the largest variance reduction, if any reduces it. Ties go to the first candidate."""
    left = node.histogram[:, features].cumsum(axis=2)
    right = left[:, :, -1:] - left
    row_count = max(node.rows, 1)
    if node.is_small and node.path:
        gains = (
            _variance(node.sums)
            - left[0] / row_count * _variance(left)
            - right[0] / row_count * _variance(right)
        )
    else:
        left[2] = right[2] = np.nan
        gains = (_mean(left) - _mean(right)) ** 2 * (left[0] * right[0]) / row_count**2
    gains[np.minimum(left[0], right[0]) < min_leaf_rows] = 0
    feature_index, last_bin = map(int, np.unravel_index(gains.argmax(), gains.shape))
    if gains[feature_index, last_bin] > 0:
        node.gain = float(gains[feature_index, last_bin])
        node.children = tuple(
            _Node(
                (*node.path, (features[feature_index], last_bin, side is right)),
                side[:, feature_index, last_bin],
            )
            for side in (left, right)
        )


def _mean(sums: np.ndarray) -> np.ndarray:
    return sums[1] / np.maximum(sums[0], 1)


def _variance(sums: np.ndarray) -> np.ndarray:
    row_count = np.maximum(sums[0], 1)
    return (sums[2] - sums[1] * sums[1] / row_count) / row_count


def _serialize_tree(nodes: Sequence[_Node], weight: float) -> blocks.Tree:
    leaves = [node for node in nodes if not node.children]

    def serialize_node(node: _Node) -> tuple | int:
        return (
            (*node.split, *map(serialize_node, node.children))
            if node.children
            else leaves.index(node)
        )

    return serialize_node(nodes[0]), np.array(
        [leaf.prediction * weight for leaf in leaves]
    )


def _to_mllib_records(
    nodes: Sequence[_Node], thresholds: Sequence[np.ndarray]
) -> list[dict]:
    """Convert a tree's nodes to records in MLlib's persistence format."""
    node_ids = {node: index for index, node in enumerate(nodes)}

    def to_record(node: _Node) -> dict:
        left_id = -1
        right_id = -1
        feature = -1
        threshold = []
        if node.children:
            feature, last_bin = node.split
            (left_id, right_id), threshold = map(node_ids.get, node.children), [
                float(thresholds[feature][last_bin])
            ]
        return {
            "id": node_ids[node],
            "prediction": node.prediction,
            "impurity": float(_variance(node.sums)),
            "impurityStats": node.sums.tolist(),
            "rawCount": node.rows,
            "gain": node.gain,
            "leftChild": left_id,
            "rightChild": right_id,
            "split": {
                "featureIndex": feature,
                "leftCategoriesOrThreshold": threshold,
                "numCategories": -1,
            },
        }

    return [to_record(node) for node in nodes]
