"""In-memory version of ``grouped``, with the same arithmetic, for a batch of complete groups in a single task."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BoostingConfig(NamedTuple):
    """Boosting settings. ``allowed[tree, node, feature]`` is a mask of each node's candidate split features."""

    allowed: np.ndarray
    depth: int
    leaf_rows: int
    learning_rate: float
    absolute: bool
    error_unit: float


def predict_batch(
    batch: pa.Table, group_column: str, keys: Sequence[str], config: BoostingConfig
) -> pa.Table:
    """Fit boosted trees per group and return each row's keys and ``prediction``.

    ``batch`` must contain ``label``, ``bins`` and ``drawn``, which holds one sampling flag per tree.
    """
    group_ids = (
        batch[group_column]
        .combine_chunks()
        .dictionary_encode("encode")
        .indices.to_numpy()
        .astype(np.int64)
    )
    bins, sample_masks = (_to_column_arrays(batch[name]) for name in ("bins", "drawn"))
    labels = batch["label"].to_numpy()
    predictions = np.zeros(len(batch))
    row_idx = np.arange(len(batch))
    nodes_per_group = config.allowed.shape[1]

    for tree_idx, feature_mask in enumerate(config.allowed):
        sample_idx = np.flatnonzero(sample_masks[tree_idx])
        residuals = np.nan_to_num((labels - predictions)[sample_idx])
        sample_bins = bins[:, sample_idx]
        errors = np.sign(residuals) if tree_idx and config.absolute else residuals
        errors = np.rint(errors / config.error_unit).astype(np.int64)
        node_ids = np.zeros(len(batch), np.int64)
        for _ in range(config.depth):
            node_keys, node_idx = np.unique(
                group_ids * nodes_per_group + node_ids, return_inverse=True
            )
            splits = _find_best_splits(
                node_idx[sample_idx],
                sample_bins,
                errors,
                feature_mask[node_keys % nodes_per_group],
                config.leaf_rows,
            )
            split_feature, split_bin, left_mean, right_mean = splits
            goes_right = bins[split_feature[node_idx], row_idx] > split_bin[node_idx]
            node_ids = 2 * node_ids + goes_right
        weight = config.learning_rate if tree_idx else 1.0
        predictions += (
            weight
            * np.where(goes_right, right_mean[node_idx], left_mean[node_idx])
            * config.error_unit
        )
    return batch.select(keys).append_column("prediction", pa.array(predictions))


def _to_column_arrays(list_column: pa.ChunkedArray) -> np.ndarray:
    values = list_column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return np.ascontiguousarray(values.reshape(len(list_column), -1).T)


def _find_best_splits(
    node_idx: np.ndarray,
    bins: np.ndarray,
    errors: np.ndarray,
    feature_mask: np.ndarray,
    min_leaf_rows: int,
) -> tuple[np.ndarray, ...]:
    """Return each node's best split: the feature, the left child's highest bin and each child's mean error.

    Unsplit nodes send all rows left. Ties in gain are broken by highest feature index, then highest bin.
    """
    num_nodes = len(feature_mask)
    num_bins = int(bins.max(initial=0)) + 1
    node_sizes = np.bincount(node_idx, minlength=num_nodes)
    error_sums = np.zeros(num_nodes, np.int64)
    np.add.at(error_sums, node_idx, errors)
    row_offsets = node_sizes.cumsum() - node_sizes
    error_offsets = error_sums.cumsum() - error_sums

    best_gain = np.zeros(num_nodes)
    best_feature = np.zeros(num_nodes, int)
    best_bin = np.full(num_nodes, np.iinfo(np.int64).max)
    best_left = error_sums / np.maximum(node_sizes, 1)
    best_right = np.zeros(num_nodes)
    for feature, feature_bins in enumerate(bins):
        sort_keys = node_idx * num_bins + feature_bins
        order = sort_keys.argsort()
        bin_ends = np.flatnonzero(np.diff(sort_keys[order]))
        split_nodes = node_idx[order[bin_ends]]
        left_count = bin_ends + 1 - row_offsets[split_nodes]
        is_valid = feature_mask[split_nodes, feature] & (
            np.minimum(left_count, node_sizes[split_nodes] - left_count)
            >= min_leaf_rows
        )
        bin_ends = bin_ends[is_valid]
        split_nodes = split_nodes[is_valid]
        left_count = left_count[is_valid]

        left_sum = errors[order].cumsum()[bin_ends] - error_offsets[split_nodes]
        right_count = node_sizes[split_nodes] - left_count
        left_mean = left_sum / left_count
        right_mean = (error_sums[split_nodes] - left_sum) / right_count
        gain = (
            (left_mean - right_mean) ** 2
            * (left_count / node_sizes[split_nodes])
            * right_count
        )
        np.maximum.at(best_gain, split_nodes, gain)
        best_idx = np.flatnonzero((gain == best_gain[split_nodes]) & (gain > 0))
        best_idx = best_idx[np.diff(split_nodes[best_idx], append=num_nodes) > 0]
        updated_nodes = split_nodes[best_idx]
        best_feature[updated_nodes], best_bin[updated_nodes] = (
            feature,
            feature_bins[order[bin_ends[best_idx]]],
        )
        best_left[updated_nodes], best_right[updated_nodes] = (
            left_mean[best_idx],
            right_mean[best_idx],
        )
    return best_feature, best_bin, best_left, best_right
