"""Train one boosted-tree model per group (for example, per racing series), fitting all groups together.

Each pass grows every group's tree by one level. It aggregates errors by group, node, feature and bin, picks each
node's best split and joins it back to assign rows to child nodes, so large groups are distributed by row.
Small groups are shuffled only once, into batches, and a single task runs all passes over a batch in memory.

The algorithm matches ``boosted``: the first tree has full weight, and features are sampled per node. Bins and
samples come from a group's own rows and all sums are exact, so its predictions are independent of other groups.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polewright.columns import (
    ENTRANT_KEYS,
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    PREDICTED_COLUMN,
)
from polewright.models.parameters import TreeParameters
from polewright.models.small_groups import BoostingConfig, predict_batch
from polewright.relational.joins import union_by_name, lookup
from polewright.relational.ranking import with_ranks
from polewright.runtime.scratch import IterationCheckpointer, materialize

# Errors are quantized to integer multiples of this unit, so sums do not depend on aggregation order.
ERROR_UNIT = 2.0**-16

# The maximum row count of a group fitted in a single task, and the average row count of a batch of such groups.
SMALL_GROUP_ROWS = 100_000
BATCH_ROWS = 20_000
# Batch tasks receive a precomputed feature mask for every possible node, which is too large for very deep trees.
MAX_PRECOMPUTED_NODES = 2**20


def count_rows_by_split(df: DataFrame, group: str) -> DataFrame:
    """Count the ``training_rows`` and ``target_rows`` of each group."""
    return df.groupBy(group).agg(
        F.count_if(F.col("split") == "train").alias("training_rows"),
        F.count_if(F.col("split") == "target").alias("target_rows"),
    )


def predict_per_group(
    df: DataFrame, group: str, parameters: TreeParameters
) -> DataFrame:
    """Fit on each group's ``train`` rows, and return its ``target`` rows with their predictions.

    Groups missing either split are dropped. ``df`` has one row per split and entrant. It is
    read several times and should be materialized.
    """
    counts_df = materialize(
        count_rows_by_split(df, group).where(
            F.least("training_rows", "target_rows") > 0
        )
    )
    df = lookup(df, counts_df, [group], "inner")
    keys = list(dict.fromkeys([group, "split", *ENTRANT_KEYS]))

    group_size = F.col("training_rows") + F.col("target_rows")
    can_precompute_mask = (
        parameters.n_estimators * _max_nodes_per_level(parameters)
        <= MAX_PRECOMPUTED_NODES
    )
    is_small = group_size <= (SMALL_GROUP_ROWS if can_precompute_mask else 0)
    small_row_count, large_group_count = counts_df.agg(
        F.sum(F.when(is_small, group_size)), F.count_if(~is_small)
    ).first()

    prediction_dfs = [df.select(*keys, F.lit(0.0).alias(PREDICTED_COLUMN)).limit(0)]
    if small_row_count:
        binned_df = _bin_features(df.where(is_small), group, keys, parameters.max_bin)
        prediction_dfs.append(
            _fit_in_batches(
                binned_df,
                group,
                keys,
                parameters,
                math.ceil(small_row_count / BATCH_ROWS),
            )
        )
    if large_group_count:
        binned_df = _bin_features(df.where(~is_small), group, keys, parameters.max_bin)
        prediction_dfs.append(
            _fit_in_passes(binned_df, group, parameters).select(*keys, PREDICTED_COLUMN)
        )
    predictions_df = materialize(
        union_by_name(*prediction_dfs).where(F.col("split") == "target")
    )
    return lookup(df.where(F.col("split") == "target"), predictions_df, keys, "inner")


def _fit_in_batches(
    binned_df: DataFrame,
    group: str,
    keys: list[str],
    parameters: TreeParameters,
    batches: int,
) -> DataFrame:
    feature_mask = _build_feature_mask(binned_df.sparkSession, parameters)
    config = BoostingConfig(
        feature_mask,
        parameters.depth,
        parameters.leaf_rows,
        parameters.learning_rate,
        parameters.absolute,
        ERROR_UNIT,
    )

    def fit_predict(batch: pa.Table) -> pa.Table:
        return predict_batch(batch, group, keys, config)

    tree_indices = F.sequence(F.lit(0), F.lit(parameters.n_estimators - 1))
    batched_df = binned_df.withColumn(
        "batch", F.pmod(F.xxhash64(group), F.lit(batches))
    ).repartition(batches, "batch")
    batched_df = batched_df.withColumn(
        "drawn",
        F.transform(tree_indices, lambda tree: _is_row_sampled(parameters, tree)),
    )
    schema = binned_df.select(*keys).schema.toNullable().add("prediction", "double")
    predictions_df = (
        batched_df.withColumnRenamed(LABEL_COLUMN, "label")
        .groupBy("batch")
        .applyInArrow(fit_predict, schema)
    )
    return predictions_df.withColumnRenamed("prediction", PREDICTED_COLUMN)


def _fit_in_passes(
    binned_df: DataFrame, group: str, parameters: TreeParameters
) -> DataFrame:
    # Store tree and level as columns rather than literals so every pass reuses the same generated code.
    initial_state = {
        "tree": F.lit(0),
        "level": F.lit(1),
        "node": F.lit(0),
        PREDICTED_COLUMN: F.lit(0.0),
    }
    checkpointer = IterationCheckpointer(binned_df.sparkSession)
    level_pass = _TreeLevelPass(group, parameters)
    state_df = checkpointer.next(binned_df.withColumns(initial_state))
    for _ in range(parameters.n_estimators * parameters.depth):
        state_df = checkpointer.next(level_pass.grow(state_df))
    return state_df


def _bin_features(
    rows: DataFrame, group: str, keys: list[str], bin_count: int
) -> DataFrame:
    """Encode the features as the ``bins`` array, using the quantiles of each group's training rows.

    Nulls go in the last bin.
    """

    def get_bin_index(feature: str) -> Column:
        rank = F.col(f"{feature}_rank")
        quantile = F.floor(
            rank["before"]
            * (bin_count - 1)
            / (rank["before"] + rank["tied"] + rank["after"] + 1)
        )
        return F.when(F.isnull(feature), bin_count - 1).otherwise(quantile).cast("int")

    weighted_df = rows.select(
        *keys,
        LABEL_COLUMN,
        (F.col("split") == "train").cast("int").alias("weight"),
        *FEATURE_COLUMNS,
    )
    ranked_df = with_ranks(
        weighted_df,
        [group],
        {f"{feature}_rank": [feature] for feature in FEATURE_COLUMNS},
        weight="weight",
    )
    return ranked_df.select(
        *keys, LABEL_COLUMN, F.array(*map(get_bin_index, FEATURE_COLUMNS)).alias("bins")
    )


class _TreeLevelPass:
    """A pass that grows every group's tree by one level.

    Column expressions are built once and reused, since building them takes longer than running a small pass.
    """

    def __init__(self, group: str, parameters: TreeParameters) -> None:
        self._node = [group, "tree", "node"]
        self._drawn = _is_row_sampled(parameters, F.col("tree"))
        is_first_tree = F.col("tree") == 0
        residual = F.col(LABEL_COLUMN) - F.col(PREDICTED_COLUMN)
        error = (
            F.when(~is_first_tree, F.signum(residual)).otherwise(residual)
            if parameters.absolute
            else residual
        )
        self._cell = [
            F.posexplode("bins").alias("feature", "bin"),
            F.rint(error / ERROR_UNIT).alias("error"),
        ]
        self._sums = [F.count("*").alias("rows"), F.sum("error").alias("error")]

        # Each window partition holds only one row per bin.
        cumulative_window = Window.partitionBy(*self._node, "feature").orderBy("bin")
        total_window = cumulative_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        self._sides = {
            f"{prefix}_{stat}": F.sum(stat).over(window)
            for prefix, window in (("left", cumulative_window), ("all", total_window))
            for stat in ("rows", "error")
        }
        self._split = _best_split_aggregates(parameters)

        split = F.col("best")
        is_last_level = F.col("level") == parameters.depth
        goes_right = F.coalesce(
            F.col("bins")[split["feature"]] > split["bin"], F.lit(False)
        )
        leaf_value = F.when(goes_right, split["right"]).otherwise(
            F.coalesce(split["left"], "unsplit", F.lit(0.0))
        )
        weight = (
            F.when(~is_last_level, 0.0)
            .when(is_first_tree, 1.0)
            .otherwise(parameters.learning_rate)
        )
        self._moves = {
            PREDICTED_COLUMN: F.col(PREDICTED_COLUMN)
            + weight * leaf_value * ERROR_UNIT,
            "tree": F.col("tree") + is_last_level.cast("int"),
            "level": F.when(is_last_level, 1).otherwise(F.col("level") + 1),
            "node": F.when(is_last_level, 0).otherwise(
                2 * F.col("node") + goes_right.cast("int")
            ),
        }

    def grow(self, rows: DataFrame) -> DataFrame:
        exploded_df = rows.where(self._drawn).select(*self._node, *self._cell)
        histograms_df = (
            exploded_df.groupBy(*self._node, "feature", "bin")
            .agg(*self._sums)
            .repartition(*self._node)
        )
        splits_df = (
            histograms_df.withColumns(self._sides)
            .groupBy(*self._node)
            .agg(*self._split)
        )
        return (
            lookup(rows, splits_df, self._node)
            .withColumns(self._moves)
            .drop("best", "unsplit")
        )


def _deterministic_uniform(
    parameters: TreeParameters, *columns: Column | str
) -> Column:
    """Hash the seed and ``columns`` to a deterministic uniform value between 0 and 1."""
    return F.xxhash64(F.lit(parameters.random_state), *columns) / 2.0**64 + 0.5


def _is_row_sampled(parameters: TreeParameters, tree: Column) -> Column:
    return (F.col("split") == "train") & (
        _deterministic_uniform(parameters, tree, *ENTRANT_KEYS) <= parameters.subsample
    )


def _is_feature_sampled(parameters: TreeParameters, feature: Column) -> Column:
    random_key = _deterministic_uniform(parameters, "tree", "node", feature)
    all_random_keys = (
        _deterministic_uniform(parameters, "tree", "node", F.lit(index))
        for index in range(len(FEATURE_COLUMNS))
    )
    feature_rank = sum((key < random_key).cast("int") for key in all_random_keys)
    return feature_rank < math.ceil(parameters.colsample_bytree * len(FEATURE_COLUMNS))


def _build_feature_mask(spark: SparkSession, parameters: TreeParameters) -> np.ndarray:
    """Collect ``_is_feature_sampled`` for every tree, node and feature.

    The mask size depends on the parameters, not on the data.
    """
    tree_count = parameters.n_estimators
    max_nodes = _max_nodes_per_level(parameters)
    nodes_df = spark.range(0, tree_count * max_nodes, 1, 1).selectExpr(
        f"int(id DIV {max_nodes}) tree", f"int(id % {max_nodes}) node"
    )
    flags = (
        _is_feature_sampled(parameters, F.lit(index)).alias(name)
        for index, name in enumerate(FEATURE_COLUMNS)
    )
    return np.array(nodes_df.select(*flags).collect(), bool).reshape(
        tree_count, max_nodes, len(FEATURE_COLUMNS)
    )


def _max_nodes_per_level(parameters: TreeParameters) -> int:
    """Return the maximum number of nodes that one pass can split in a tree."""
    return 2 ** (parameters.depth - 1)


def _best_split_aggregates(parameters: TreeParameters) -> list[Column]:
    """Build aggregates over a node's bins: the ``best`` split and the node's mean error, ``unsplit``.

    ``best`` is null if no valid split has a positive gain.
    """
    left_count, left_error, total_count, total_error = map(
        F.col, ("left_rows", "left_error", "all_rows", "all_error")
    )
    left_mean = left_error / left_count
    right_mean = F.try_divide(total_error - left_error, total_count - left_count)
    gain = (
        (left_mean - right_mean) ** 2
        * (left_count / total_count)
        * (total_count - left_count)
    )

    is_valid = _is_feature_sampled(parameters, F.col("feature"))
    is_valid &= (
        F.least(left_count, total_count - left_count) >= parameters.leaf_rows
    ) & (gain > 0)
    split = F.struct(
        gain.alias("gain"),
        "feature",
        "bin",
        left_mean.alias("left"),
        right_mean.alias("right"),
    )
    return [
        F.max(F.when(is_valid, split)).alias("best"),
        F.max(total_error / total_count).alias("unsplit"),
    ]
