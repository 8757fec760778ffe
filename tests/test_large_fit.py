"""Tests that large-dataset training, which avoids MLlib's per-row overhead, produces the same trees as MLlib."""

from dataclasses import replace

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import functions as F

from polewright.columns import FEATURE_COLUMNS, PREDICTED_COLUMN
from polewright.models import blocks, boosted, large_fit
from polewright.models.boosted import fit_trees, mae_by_tree_count, predict, score
from polewright.models.parameters import TreeParameters
from polewright.runtime.session import run_concurrently
from tests.support import assert_rows_equal, stop_at_call

SUBSAMPLED_PARAMS = TreeParameters(
    5, 4, min_child_weight=3, subsample=0.8, colsample_bytree=0.6, random_state=42
)


@pytest.fixture(scope="module")
def matrix(spark):
    """Return a matrix larger than MLlib's binning sample, with partly null, constant and all-null features."""
    return spark.range(24_000).selectExpr(
        "id DIV 20 AS series_id",
        "2024 AS season",
        "1 AS round",
        "string(id) AS driver",
        "if(id % 50 = 0, NULL, 80 + pmod(hash(id, 1), 9000) / 1000D) AS best_qual_time",
        "pmod(hash(id, 2), 400) / 20D AS driver_avg_qual_pos",
        "double(pmod(hash(id, 3), 7)) AS constructor_strength",
        "pmod(hash(id, 4), 3000) / 1000D AS fp1_gap",
        "0.5D AS fp2_gap",
        "double(NULL) AS fp3_gap",
        "int(if(id % 50 = 0, 20, driver_avg_qual_pos / 9 + pmod(hash(id, 5), 15))) AS qual_position",
    )


@pytest.fixture
def as_if_large(monkeypatch):
    """Return a runner that forces the large-fit path: multiple blocks, tasks and caches, with MLlib's fit disabled."""
    monkeypatch.setattr(boosted, "MIN_ROWS_PER_TASK", 3_000)
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 1)
    monkeypatch.setattr(large_fit, "PARTITIONS_PER_TASK", 2)
    monkeypatch.setattr(large_fit, "TREES_PER_CHAIN", 2 * large_fit.TREES_PER_CACHE)

    def run(job):
        with monkeypatch.context() as patch, stop_at_call(GBTRegressor, "fit"):
            patch.setattr(boosted, "LARGE_FIT_ROWS", 1)
            return job()

    return run


def test_trees_match_mllib(matrix, as_if_large):
    expected = fit_trees(matrix, SUBSAMPLED_PARAMS)
    actual = as_if_large(lambda: fit_trees(matrix, SUBSAMPLED_PARAMS))
    assert_rows_equal(score(actual, matrix), score(expected, matrix))
    importances = [
        model.stages[-1].featureImportances.toArray() for model in (actual, expected)
    ]
    assert importances[0] == pytest.approx(importances[1])


def test_model_save_and_load_preserves_predictions(matrix, as_if_large, tmp_path):
    model = as_if_large(
        lambda: fit_trees(matrix, replace(SUBSAMPLED_PARAMS, n_estimators=2))
    )
    model.save(str(tmp_path / "model"))
    assert_rows_equal(
        score(PipelineModel.load(str(tmp_path / "model")), matrix),
        score(model, matrix),
        tolerance=0,
    )


def test_mae_curve_matches_mllib(matrix, as_if_large):
    def compute_mae_curve():
        return mae_by_tree_count(
            fit_trees(matrix, replace(SUBSAMPLED_PARAMS, max_depth=2)), matrix
        )

    assert as_if_large(compute_mae_curve) == pytest.approx(
        compute_mae_curve(), rel=1e-9
    )


def test_concurrent_fits_use_independent_parameters(spark, matrix, as_if_large):
    training_set = boosted.TrainingSet.of(matrix)
    param_sets = [
        TreeParameters(n_estimators=3, max_depth=2),
        replace(SUBSAMPLED_PARAMS, max_depth=5, random_state=7),
    ]

    def fit_and_score():
        return run_concurrently(
            spark,
            lambda parameters: score(training_set.fit(parameters), matrix),
            param_sets,
        )

    for actual, expected in zip(
        as_if_large(fit_and_score), fit_and_score(), strict=True
    ):
        assert_rows_equal(actual, expected)


def test_respects_absolute_error_objective_and_max_bin(matrix, as_if_large):
    def fit_and_score():
        return score(
            fit_trees(
                matrix,
                replace(SUBSAMPLED_PARAMS, objective="reg:absoluteerror", max_bin=64),
            ),
            matrix,
        )

    assert_rows_equal(as_if_large(fit_and_score), fit_and_score())


def test_fit_handles_all_null_features(matrix, as_if_large):
    null_df = matrix.where("driver = '0'").withColumns(
        {name: F.lit(None).cast("double") for name in FEATURE_COLUMNS}
    )
    model = as_if_large(lambda: fit_trees(null_df, TreeParameters(n_estimators=2)))
    assert_rows_equal(
        predict(model, matrix).select(PREDICTED_COLUMN).distinct(), [(20.0,)]
    )


def test_multiword_subsample_masks_match_mllib(matrix, as_if_large, monkeypatch):
    monkeypatch.setattr(blocks, "DRAWS_PER_WORD", 2)
    scaled_labels_df = matrix.withColumn(
        "qual_position", F.col("qual_position") * 40 - 100
    )

    def fit_and_score():
        return score(
            fit_trees(scaled_labels_df, replace(SUBSAMPLED_PARAMS, max_depth=2)), matrix
        )

    assert_rows_equal(as_if_large(fit_and_score), fit_and_score())


def test_mae_curve_is_aggregated_in_blocks_for_large_inputs(matrix, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 1)
    model = fit_trees(matrix, SUBSAMPLED_PARAMS)
    with stop_at_call(GBTRegressionModel, "evaluateEachIteration"):
        mae_curve = mae_by_tree_count(
            model, matrix.coalesce(2), boosted.BULK_SCORING_THRESHOLD
        )
    assert mae_curve == pytest.approx(mae_by_tree_count(model, matrix), rel=1e-12)


@pytest.mark.parametrize(
    "parameters",
    [
        TreeParameters(3, max_depth=8, max_bin=1_000),
        TreeParameters(2, min_child_weight=20_000),
    ],
)
def test_bulk_scoring_matches_mllib_for_deep_and_single_leaf_trees(matrix, parameters):
    model = fit_trees(matrix, parameters)
    with stop_at_call(GBTRegressionModel, "transform"):
        scored_df = score(model, matrix, boosted.BULK_SCORING_THRESHOLD)
    assert_rows_equal(scored_df, score(model, matrix), tolerance=1e-12)
