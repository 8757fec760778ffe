"""Distributed training of gradient-boosted regression trees, using MLlib or, for large datasets, ``large_fit``."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polewright.columns import (
    ACTUAL_COLUMN,
    ENTRANT_KEYS,
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    PREDICTED_COLUMN,
)
from polewright.errors import MissingDataError
from polewright.models import bulk, large_fit
from polewright.models.parameters import TreeParameters
from polewright.runtime.scratch import checkpoint, materialize
from polewright.runtime.session import run_jobs_concurrently

# MLlib trees do not accept nulls. This sentinel exceeds every real value, so a single split can isolate it.
MISSING_VALUE_SENTINEL = 1e18

# Each tree level is one pass over the data, so a partition should be large enough to justify the task
# overhead and small enough to cache in memory. MLlib samples per partition, so the partition count
# depends only on the row count, which makes the model reproducible on any cluster.
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 1_000_000

# ``large_fit`` has more startup overhead per pass than MLlib, but a much lower cost per row.
LARGE_FIT_ROWS = 1_000_000
# The same trade-off applies to scoring with ``bulk``.
BULK_SCORING_THRESHOLD = 500_000


@dataclass(frozen=True)
class TrainingSet:
    """Training data vectorized for MLlib, reusable across model fits."""

    vectorizer: PipelineModel
    vectors: DataFrame
    rows: int
    mean_label: float

    @classmethod
    def of(
        cls, features_df: DataFrame, features: Sequence[str] = FEATURE_COLUMNS
    ) -> TrainingSet:
        """Build a training set from all rows of ``features_df``, including those with null features.

        Rows are partitioned and sorted by a hash of their keys. A fit therefore does not depend on the
        input partitioning, and a task retried after an executor failure draws the same sample.
        """
        keyed_df = materialize(features_df).select(
            F.xxhash64(*ENTRANT_KEYS).alias("row_key"), *features, LABEL_COLUMN
        )
        row_count, mean_label, *non_null_counts = keyed_df.agg(
            F.count("*"), F.avg(LABEL_COLUMN), *map(F.count, features)
        ).first()
        if not row_count:
            raise MissingDataError("There are no training rows to fit a model on")

        vectorizer = _build_vectorizer(dict(zip(features, non_null_counts)), row_count)
        keyed_df = keyed_df.repartition(
            _choose_task_count(row_count), "row_key"
        ).sortWithinPartitions(*keyed_df.columns)
        vectors_df = checkpoint(
            vectorizer.transform(keyed_df).select("feature_vector", LABEL_COLUMN)
        )
        return cls(vectorizer, vectors_df, row_count, mean_label)

    def fit(self, parameters: TreeParameters) -> PipelineModel:
        regressor = _build_regressor(parameters)
        use_large_fit = self.rows >= LARGE_FIT_ROWS and large_fit.supports(regressor)
        gbt_model = (
            large_fit.fit(regressor, self.vectors)
            if use_large_fit
            else regressor.fit(self.vectors)
        )
        return PipelineModel([*self.vectorizer.stages, gbt_model])

    def fit_beside(
        self, parameters: TreeParameters, target_df: DataFrame
    ) -> tuple[PipelineModel, DataFrame]:
        """Fit a model and concurrently materialize the rows to score, using the cores the fit leaves idle."""
        return tuple(
            run_jobs_concurrently(
                target_df.sparkSession,
                lambda: self.fit(parameters),
                lambda: materialize(target_df),
            )
        )


def fit_trees(
    features_df: DataFrame,
    parameters: TreeParameters,
    features: Sequence[str] = FEATURE_COLUMNS,
) -> PipelineModel:
    """Fit a model that predicts qualifying position from the given features of ``features_df``."""
    return TrainingSet.of(features_df, features).fit(parameters)


def predict(model: PipelineModel, rows: DataFrame, count: int = 0) -> DataFrame:
    """Add ``predicted_position``, a real number that is not rounded, clipped or ranked.

    ``count`` is the number of rows, if it is known. Many rows are scored in bulk, which changes only the rounding.
    """
    if count >= BULK_SCORING_THRESHOLD and bulk.is_supported(model.stages[-1]):
        projection, assembler, gbt_model = model.stages
        prediction = bulk.prediction(gbt_model, assembler.getInputCols())
        return projection.transform(rows).select(
            *rows.columns, prediction.alias(PREDICTED_COLUMN)
        )
    return model.transform(rows).select(*rows.columns, PREDICTED_COLUMN)


def score(model: PipelineModel, features_df: DataFrame, count: int = 0) -> DataFrame:
    """Return the predicted and actual position of each entrant."""
    return predict(model, features_df, count).select(
        *ENTRANT_KEYS, PREDICTED_COLUMN, F.col(LABEL_COLUMN).alias(ACTUAL_COLUMN)
    )


def mae_by_tree_count(
    model: PipelineModel, features_df: DataFrame, count: int = 0
) -> list[float]:
    """Compute the mean absolute error after each boosting iteration in a single pass.

    ``count`` is the row count, if known. Large inputs are scored in bulk, which only affects floating-point rounding.
    """
    *vectorizer_stages, gbt_model = model.stages
    if count >= BULK_SCORING_THRESHOLD and bulk.is_supported(gbt_model):
        projection, assembler = vectorizer_stages
        return bulk.mae_by_tree_count(
            gbt_model, projection.transform(features_df), assembler.getInputCols()
        )
    return list(
        gbt_model.evaluateEachIteration(
            PipelineModel(vectorizer_stages).transform(features_df), "absolute"
        )
    )


def _build_vectorizer(non_null_counts: dict[str, int], row_count: int) -> PipelineModel:
    """Build the pipeline stages that assemble the feature vector.

    All-null features are dropped. Partially null features also get a missing-value indicator,
    since rare nulls would otherwise share a bin with the largest values.
    """
    input_exprs = [
        f"coalesce({name}, {MISSING_VALUE_SENTINEL}D)"
        for name, count in non_null_counts.items()
        if count
    ]
    input_exprs += [
        f"double({name} IS NULL)"
        for name, count in non_null_counts.items()
        if 0 < count < row_count
    ]
    columns = {
        f"model_input_{index}": expr for index, expr in enumerate(input_exprs or ["0D"])
    }
    projection = ", ".join(f"{expr} AS {name}" for name, expr in columns.items())
    return PipelineModel(
        [
            SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__"),
            VectorAssembler(inputCols=list(columns), outputCol="feature_vector"),
        ]
    )


def _choose_task_count(row_count: int) -> int:
    """Scale task count and size with the square root of the row count, capping the size at ``MAX_ROWS_PER_TASK``."""
    return max(
        math.ceil(math.sqrt(row_count / MIN_ROWS_PER_TASK)),
        math.ceil(row_count / MAX_ROWS_PER_TASK),
    )


def _build_regressor(parameters: TreeParameters) -> GBTRegressor:
    return GBTRegressor(
        featuresCol="feature_vector",
        labelCol=LABEL_COLUMN,
        predictionCol=PREDICTED_COLUMN,
        lossType="absolute" if parameters.absolute else "squared",
        maxIter=parameters.n_estimators,
        maxDepth=parameters.depth,
        # MLlib fits each tree to the loss gradient, which for squared error is twice the residual.
        stepSize=parameters.learning_rate / (1 if parameters.absolute else 2),
        minInstancesPerNode=parameters.leaf_rows,
        subsamplingRate=parameters.subsample,
        featureSubsetStrategy=str(float(parameters.colsample_bytree)),
        maxBins=parameters.max_bin,
        seed=parameters.random_state,
    )
