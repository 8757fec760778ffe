"""Model-agnostic explanations: global permutation importance and per-prediction Shapley values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polewright.columns import (
    ENTRANT_KEYS,
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    PREDICTED_COLUMN,
)
from polewright.models.boosted import predict
from polewright.relational.joins import lookup
from polewright.runtime.scratch import materialize
from polewright.runtime.tasks import ROWS_PER_TASK

ROWS_PER_DEAL = 5_000


def with_shuffled_features(
    features_df: DataFrame, features: Sequence[str], seed: int
) -> DataFrame:
    """Add a ``donor`` struct with the features of another row, using each row as a donor exactly once.

    Rows are hashed into random buckets of a few thousand, and each takes the features of the next row in
    its bucket, wrapping around. Every other row is an equally likely donor, and no global sort is needed.
    """
    bucket_count = max(1, math.ceil(features_df.count() / ROWS_PER_DEAL))
    hashed_df = features_df.withColumn("draw", F.xxhash64(F.lit(seed), *ENTRANT_KEYS))
    bucket_window = Window.partitionBy(F.pmod("draw", F.lit(bucket_count))).orderBy(
        "draw", *ENTRANT_KEYS
    )
    feature_struct = F.struct(*features)
    donor = F.coalesce(
        F.lead(feature_struct).over(bucket_window),
        F.first(feature_struct).over(bucket_window),
    )
    return hashed_df.withColumn("donor", donor).drop("draw")


def compute_permutation_importance(
    model: PipelineModel,
    features_df: DataFrame,
    features: Sequence[str] = FEATURE_COLUMNS,
    seed: int = 0,
) -> DataFrame:
    """Compute the increase in mean absolute error when each feature's values are permuted across rows."""
    feature = F.col("feature")
    permuted_df = with_shuffled_features(features_df, features, seed).withColumn(
        "feature", F.explode(F.lit([*features, None]))
    )
    permuted_df = permuted_df.withColumns(
        {
            name: F.when(feature == name, F.col("donor")[name]).otherwise(F.col(name))
            for name in features
        }
    )

    def mae_where(condition: Column) -> Column:
        return F.avg(
            F.when(condition, F.abs(F.col(PREDICTED_COLUMN) - F.col(LABEL_COLUMN)))
        )

    errors_df = predict(model, permuted_df).agg(
        F.count_if(feature.isNull()).alias("n"),
        mae_where(feature.isNull()).alias("base_mae"),
        *(mae_where(feature == name).alias(name) for name in features),
    )
    errors_df = errors_df.unpivot(
        ["n", "base_mae"], list(features), "feature", "shuffled_mae"
    )
    importance = (F.col("shuffled_mae") - F.col("base_mae")).alias("importance")
    return errors_df.select("feature", "n", "base_mae", "shuffled_mae", importance)


def compute_shapley_values(
    model: PipelineModel,
    rows: DataFrame,
    background_df: DataFrame,
    features: Sequence[str] = FEATURE_COLUMNS,
) -> DataFrame:
    """Compute exact Shapley values for each prediction, returning one row per entrant and feature.

    ``base_position`` is the prediction for an entrant with the mean feature values of ``background_df``.
    A feature's ``contribution`` is its marginal contribution averaged over all feature orderings.
    The base position and the contributions sum to ``predicted_position``.
    Each row is scored once per feature subset, so 64 times for six features.
    """
    subsets = range(2 ** len(features))
    rows = materialize(rows)
    exploded_count = rows.count() * len(subsets)
    # Repartition explicitly, since Spark would size the tasks by the row count before the explode.
    rows = rows.repartition(
        max(1, math.ceil(exploded_count / ROWS_PER_TASK)), *ENTRANT_KEYS
    )
    means_df = background_df.agg(
        *(F.avg(name).alias(f"typical_{name}") for name in features)
    )
    exploded_df = lookup(
        rows.select(*ENTRANT_KEYS, *features), means_df, []
    ).withColumn("subset", F.explode(F.sequence(F.lit(0), F.lit(subsets[-1]))))
    subset = F.col("subset")
    prediction = F.col(PREDICTED_COLUMN)
    exploded_df = exploded_df.withColumns(
        {
            name: F.when(F.bit_get(subset, F.lit(bit)) == 1, F.col(name)).otherwise(
                F.col(f"typical_{name}")
            )
            for bit, name in enumerate(features)
        }
    )

    def get_subset_value(mask: int, column: Column) -> Column:
        return F.max(F.when(subset == mask, column))

    def build_attribution(bit: int, name: str) -> Column:
        weights = F.lit([_shapley_weight(mask, bit, len(features)) for mask in subsets])
        value = get_subset_value(subsets[-1], F.col(name)).alias("feature_value")
        return F.struct(
            value, F.sum(weights[subset] * prediction).alias("contribution")
        ).alias(name)

    entrants_df = (
        predict(model, exploded_df, exploded_count)
        .groupBy(*ENTRANT_KEYS)
        .agg(
            get_subset_value(0, prediction).alias("base_position"),
            get_subset_value(subsets[-1], prediction).alias(PREDICTED_COLUMN),
            *(build_attribution(bit, name) for bit, name in enumerate(features)),
        )
    )
    attributions_df = entrants_df.unpivot(
        [*ENTRANT_KEYS, "base_position", PREDICTED_COLUMN],
        list(features),
        "feature",
        "part",
    )
    return attributions_df.select(
        *ENTRANT_KEYS, "feature", "part.*", "base_position", PREDICTED_COLUMN
    )


def _shapley_weight(subset: int, bit: int, features: int) -> float:
    """Return the weight of a subset's prediction in a feature's Shapley value.

    The weight is positive if the subset contains the feature, and negative otherwise.
    """
    contains_feature = subset >> bit & 1
    weight = 1 / (
        features * math.comb(features - 1, subset.bit_count() - contains_feature)
    )
    return weight if contains_feature else -weight
