"""Executor-side functions that process blocks of rows for ``large_fit`` and ``bulk``."""

from __future__ import annotations

import pickle
import sys
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_ROWS = 50_000
DRAWS_PER_WORD = 31

# Bin indices per feature, labels, predictions, and a bitmask of the sampled rows per tree.
Block = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]
# The splits from the root to a node, each as (feature, last bin of the left child, whether the path goes right).
Path = tuple[tuple[int, int, bool], ...]
# The root node and the weighted leaf values. A node is a leaf index or (feature, last bin, left, right).
Tree = tuple[tuple | int, np.ndarray]


def pack(
    batches: Iterable[pa.RecordBatch], thresholds: Sequence[np.ndarray], trees: int
) -> Iterator[pa.RecordBatch]:
    """Bin and serialize rows into one ``block`` value per block of rows.

    The input columns are the features, the label, and bitmask words with one sampling bit per tree.
    """
    for table in _coalesce_batches(batches):
        columns = [column.to_numpy() for column in table.columns]
        labels, *mask_words = columns[len(thresholds) :]
        bit_positions = (divmod(tree, DRAWS_PER_WORD) for tree in range(trees))
        sample_masks = np.array(
            [
                np.packbits(mask_words[word] & (1 << bit) != 0)
                for word, bit in bit_positions
            ]
        )
        yield pa.record_batch(
            {
                "block": [
                    pickle.dumps(
                        (
                            _bin_features(columns, thresholds),
                            _downcast_labels(labels),
                            sample_masks,
                        )
                    )
                ]
            }
        )


def unpack(packed: bytes, trees: Sequence[Tree], ahead: int) -> Block:
    """Deserialize a block, add the predictions of ``trees`` and keep sample masks for the next ``ahead`` trees."""
    bins, labels, sample_masks = pickle.loads(packed)
    return (
        bins,
        labels,
        _add_tree_predictions(np.zeros(len(labels)), bins, trees),
        sample_masks[len(trees) : len(trees) + ahead],
    )


def advance(block: Block, trees: Sequence[Tree]) -> Block:
    """Return the block with the predictions of ``trees`` added and their sample masks dropped."""
    bins, labels, predictions, sample_masks = block
    return (
        bins,
        labels,
        _add_tree_predictions(predictions, bins, trees),
        sample_masks[len(trees) :],
    )


def sum_errors(
    blocks: Iterable[Block],
    recent: Sequence[Tree],
    nodes: Mapping[Path, bool],
    scale: float,
    signs: bool,
    width: int,
) -> Iterator[bytes]:
    """Yield compressed histograms of sampled row count, error sum and squared error sum by node, feature and bin.

    Squared errors are binned only for nodes mapped to True; other nodes store their total in the first bin.
    ``recent`` holds the trees not yet included in the blocks' predictions. The error is the residual times
    ``scale``, or the sign of the residual if ``signs`` is set.
    """
    histograms = None
    for bins, labels, predictions, sample_masks in blocks:
        if histograms is None:
            histograms = np.zeros((len(nodes), 3, len(bins), width))
        residuals = labels - _add_tree_predictions(predictions, bins, recent)
        mask_cache = {
            (): np.unpackbits(sample_masks[len(recent)], count=len(labels)).view(bool)
        }
        for histogram, (path, squares_by_bin) in zip(histograms, nodes.items()):
            row_indices = np.flatnonzero(_get_node_mask(path, bins, mask_cache))
            errors = (
                1.0 - 2.0 * (residuals.take(row_indices) < 0)
                if signs
                else scale * residuals.take(row_indices)
            )
            stat_weights = [None, errors, errors * errors]
            if not squares_by_bin:
                histogram[2, :, 0] += stat_weights.pop().sum()
            for feature, column in enumerate(bins):
                bin_indices = column.take(row_indices).astype(np.intp)
                for sums, weights in zip(histogram, stat_weights):
                    sums[feature] += np.bincount(bin_indices, weights, width)
    if histograms is not None:
        # Byte-shuffle the floats (group bytes by position) to improve compression.
        yield zlib.compress(histograms.reshape(-1, 1).view(np.uint8).T.tobytes(), 1)


def decompressed(sums: bytes) -> np.ndarray:
    """Decode a ``sum_errors`` result into a flat array of floats."""
    return np.frombuffer(
        np.frombuffer(zlib.decompress(sums), np.uint8).reshape(8, -1).T.tobytes()
    )


def sum_errors_by_tree(
    batches: Iterable[pa.RecordBatch],
    thresholds: Sequence[np.ndarray],
    trees: Sequence[Tree],
) -> Iterator[pa.RecordBatch]:
    """Yield the row count (``rows``) and total absolute ``error`` after each ``tree``.

    The input columns are the features followed by the label.
    """
    error_sums, row_count = np.zeros(len(trees)), 0
    for table in _coalesce_batches(batches):
        *columns, labels = (column.to_numpy() for column in table.columns)
        bins = _bin_features(columns, thresholds)
        predictions = np.zeros(len(labels))
        row_count += len(labels)
        for index, tree in enumerate(trees):
            predictions = _add_tree_predictions(predictions, bins, [tree])
            error_sums[index] += np.abs(labels - predictions).sum()
    yield pa.record_batch(
        {
            "tree": np.arange(len(trees)),
            "rows": np.full(len(trees), row_count),
            "error": error_sums,
        }
    )


def predictor(
    thresholds: Sequence[np.ndarray], trees: Sequence[Tree]
) -> Callable[..., pa.Array]:
    """Return a function that computes the predictions of ``trees`` from Arrow feature columns."""

    def predict(*columns: pa.Array) -> pa.Array:
        bins = _bin_features([column.to_numpy() for column in columns], thresholds)
        return pa.array(_add_tree_predictions(np.zeros(bins.shape[1]), bins, trees))

    return predict


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= BLOCK_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _bin_features(
    columns: Sequence[np.ndarray], thresholds: Sequence[np.ndarray]
) -> np.ndarray:
    bin_dtype = np.min_scalar_type(max(map(len, thresholds)))
    return np.array(
        [np.searchsorted(*pair) for pair in zip(thresholds, columns)], bin_dtype
    )


def _downcast_labels(labels: np.ndarray) -> np.ndarray:
    """Downcast labels to uint8 when lossless, since every job transfers every block to Python again."""
    downcast = labels.clip(0, 255).astype(np.uint8)
    return downcast if np.array_equal(downcast, labels) else labels


def _add_tree_predictions(
    predictions: np.ndarray, bins: np.ndarray, trees: Sequence[Tree]
) -> np.ndarray:
    predictions = predictions.copy()
    for root, leaf_values in trees:
        predictions += leaf_values.take(_get_leaf_indices(root, bins).astype(np.intp))
    return predictions


def _get_leaf_indices(node: tuple | int, bins: np.ndarray) -> np.ndarray:
    if isinstance(node, int):
        return np.uint8(node)
    feature, last_bin, *children = node
    left, right = (_get_leaf_indices(child, bins) for child in children)
    # uint8 arithmetic is many times faster than ``np.where``.
    return left + (bins[feature] > last_bin).view(np.uint8) * (right - left)


def _get_node_mask(
    path: Path, bins: np.ndarray, mask_cache: dict[Path, np.ndarray]
) -> np.ndarray:
    if path not in mask_cache:
        feature, last_bin, goes_right = path[-1]
        split_mask = (
            bins[feature] > last_bin if goes_right else bins[feature] <= last_bin
        )
        mask_cache[path] = _get_node_mask(path[:-1], bins, mask_cache) & split_mask
    return mask_cache[path]
