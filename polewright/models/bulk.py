"""Vectorized scoring of fitted trees over blocks of rows, avoiding MLlib's row-by-row tree traversal."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.ml import Model
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polewright.models import blocks
from polewright.models.large_fit import MAX_DEPTH

# ``toDebugString`` lists each tree's nodes in preorder, with values at full precision.
_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def is_supported(model: Model) -> bool:
    return isinstance(model, GBTRegressionModel) and model.getMaxDepth() <= MAX_DEPTH


def prediction(model: GBTRegressionModel, input_cols: Sequence[str]) -> Column:
    """Return the model's prediction column. ``input_cols`` are the columns of its feature vector."""
    return F.arrow_udf(blocks.predictor(**_serialize_model(model)), "double")(
        *input_cols
    )


def mae_by_tree_count(
    model: GBTRegressionModel, df: DataFrame, input_cols: Sequence[str]
) -> list[float]:
    """Compute the mean absolute error after each tree. ``input_cols`` are the columns of the feature vector."""
    sum_errors = partial(blocks.sum_errors_by_tree, **_serialize_model(model))
    partial_sums_df = df.select(*input_cols, model.getLabelCol()).mapInArrow(
        sum_errors, "tree bigint, rows bigint, error double"
    )
    return [
        mae
        for _, mae in sorted(
            partial_sums_df.groupBy("tree")
            .agg(F.sum("error") / F.sum("rows"))
            .collect()
        )
    ]


def _serialize_model(model: GBTRegressionModel) -> dict[str, list]:
    """Extract the model's split ``thresholds`` per feature, and its ``trees`` with splits expressed as bin indices."""
    nodes = _NODE_PATTERN.findall(model.toDebugString)
    splits = [
        (int(feature), float(threshold)) for feature, threshold, _ in nodes if feature
    ]
    thresholds = [
        np.unique([threshold for index, threshold in splits if index == feature])
        for feature in range(model.numFeatures)
    ]
    node_iter = iter(nodes)

    def parse_node(leaf_values: list[float]) -> tuple | int:
        feature, threshold, value = next(node_iter)
        if value:
            leaf_values.append(float(value))
            return len(leaf_values) - 1
        last_bin = int(thresholds[int(feature)].searchsorted(float(threshold)))
        return int(feature), last_bin, parse_node(leaf_values), parse_node(leaf_values)

    def parse_tree(weight: float) -> blocks.Tree:
        leaf_values = []
        root = parse_node(leaf_values)
        return root, np.array(leaf_values) * weight

    return {
        "thresholds": thresholds,
        "trees": [parse_tree(weight) for weight in model.treeWeights],
    }
