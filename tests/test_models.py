"""Tests for model training, persistence and inspection on small synthetic datasets."""

import itertools
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import functions as F

from polewright.columns import ENTRANT_KEYS, FEATURE_COLUMNS, PREDICTED_COLUMN
from polewright.errors import MissingDataError, SettingsError
from polewright.features.entrants import target_rows
from polewright.models import boosted, grouped, inspection
from polewright.models.boosted import fit_trees, mae_by_tree_count, predict, score
from polewright.models.effects import fit_driver_team_effects
from polewright.models.linear import fit_ridge
from polewright.models.parameters import (
    ABSOLUTE_ERROR,
    SQUARED_ERROR,
    TreeParameters,
    find_unsupported_parameters,
)
from polewright.models.store import PredictorStore
from polewright.operators.sessions import select_target
from polewright.plans.predict import train_and_save
from polewright.queries.defaults import FULL_MODEL, WHOLE_SEASON
from polewright.runtime.files import SharedPath
from polewright.runtime.scratch import IterationCheckpointer
from tests.support import (
    SimulatedShutdown,
    assert_rows_equal,
    make_dataframe,
    compute_mae,
    session_conf,
    stop_at_call,
)

SMALL_TREE_PARAMS = TreeParameters(
    n_estimators=3, max_depth=3, subsample=0.8, colsample_bytree=0.8
)


@pytest.fixture(scope="module")
def matrix(spark):
    """Return a matrix whose label is the driver's mean position, or 20 for the few with a null qualifying time."""
    return spark.range(600).selectExpr(
        "least(id % 4, 2) AS series_id",
        "2024 AS season",
        "1 AS round",
        "string(id) AS driver",
        "if(id < 3, NULL, 80D + id % 211) AS best_qual_time",
        "1D + id % 3 AS driver_avg_qual_pos",
        "double(id % 7) AS constructor_strength",
        "if(id % 2 = 0, NULL, id / 100) AS fp1_gap",
        "0.5D AS fp2_gap",
        "double(NULL) AS fp3_gap",
        "int(if(id < 3, 20, 1 + id % 3)) AS qual_position",
    )


def test_reports_unsupported_parameters(caplog):
    assert find_unsupported_parameters(
        FULL_MODEL.with_params(gamma=2, reg_alpha=0)
    ) == ["gamma", "reg_lambda"]
    assert (
        TreeParameters.of(FULL_MODEL.with_params(max_depth=None)).max_depth
        == TreeParameters().max_depth
    )
    assert all(
        name in caplog.text
        for name in ("reg_alpha", "reg_lambda", "learning_rate", "colsample_bytree")
    )
    assert "max_depth" not in caplog.text and "objective" not in caplog.text
    assert (
        TreeParameters.of(
            FULL_MODEL.with_params(max_depth=0, objective="rank:ndcg")
        ).objective
        == SQUARED_ERROR
    )
    assert "max_depth=0" in caplog.text and "rank:ndcg" in caplog.text


@pytest.mark.parametrize(
    "change", [{"n_estimators": 0}, {"subsample": 1.5}, {"learning_rate": float("nan")}]
)
def test_rejects_out_of_range_parameters(change):
    with pytest.raises(SettingsError):
        TreeParameters(**change)


def test_trees_learn_from_rare_missing_values(matrix):
    model = fit_trees(matrix, TreeParameters(n_estimators=1, max_depth=3))
    assert compute_mae(score(model, matrix).toPandas()) == pytest.approx(0)


def test_fit_does_not_depend_on_input_partitioning(matrix):
    assert_rows_equal(
        *(
            score(fit_trees(matrix.repartition(n), SMALL_TREE_PARAMS), matrix)
            for n in (1, 5)
        ),
        tolerance=0,
    )


def test_fit_does_not_depend_on_shuffle_partitions(spark, matrix, monkeypatch):
    monkeypatch.setattr(boosted, "MIN_ROWS_PER_TASK", 20)

    def fit_and_score(num_partitions):
        with session_conf(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            return score(
                fit_trees(matrix, replace(SMALL_TREE_PARAMS, max_depth=1)), matrix
            )

    assert_rows_equal(fit_and_score("2"), fit_and_score("7"), tolerance=0)


def test_absolute_error_objective_predicts_median(matrix):
    skewed_df = matrix.selectExpr(
        *ENTRANT_KEYS, "0D AS a", "if(int(driver) % 10 = 0, 21, 1) AS qual_position"
    )
    for objective, expected in {SQUARED_ERROR: 3.0, ABSOLUTE_ERROR: 1.0}.items():
        model = fit_trees(
            skewed_df,
            TreeParameters(n_estimators=6, learning_rate=0.5, objective=objective),
            ["a"],
        )
        assert_rows_equal(
            predict(model, skewed_df).select(PREDICTED_COLUMN).distinct(), [(expected,)]
        )


def test_max_bin_limits_bins_per_feature(matrix):
    linear_df = matrix.selectExpr(
        *ENTRANT_KEYS, "double(driver) AS a", "int(driver) AS qual_position"
    )
    model = fit_trees(linear_df, TreeParameters(n_estimators=1, max_bin=3), ["a"])
    assert predict(model, linear_df).select(PREDICTED_COLUMN).distinct().count() == 3


@pytest.mark.parametrize(
    "fit",
    [lambda df: fit_trees(df, SMALL_TREE_PARAMS), fit_ridge],
    ids=["trees", "ridge"],
)
def test_fit_accepts_single_row_of_null_features_and_rejects_empty_input(matrix, fit):
    null_df = matrix.where("driver = '0'").withColumns(
        {name: F.lit(None).cast("double") for name in FEATURE_COLUMNS}
    )
    assert_rows_equal(
        predict(fit(null_df), matrix).select(PREDICTED_COLUMN).distinct(), [(20.0,)]
    )
    with pytest.raises(MissingDataError):
        fit(matrix.limit(0))


def test_each_additional_tree_shrinks_residual_by_learning_rate(matrix):
    additive_df = matrix.selectExpr(
        *ENTRANT_KEYS,
        "double(int(driver) % 2) AS a",
        "double(int(driver) div 2 % 2) AS b",
    )
    additive_df = additive_df.selectExpr("*", "int(10 * a + 2 * b) AS qual_position")
    model = fit_trees(
        additive_df,
        TreeParameters(n_estimators=3, max_depth=1, learning_rate=0.25),
        ["a", "b"],
    )
    assert mae_by_tree_count(model, additive_df) == pytest.approx([1, 0.75, 0.75**2])


def test_predictor_save_and_load_preserves_predictions(spark, tables, tmp_path):
    store = PredictorStore(spark, str(tmp_path))
    model = FULL_MODEL.with_params(n_estimators=2, min_child_weight=1)
    predictor = train_and_save(tables, WHOLE_SEASON, model, store)
    with stop_at_call(SharedPath, "create"), pytest.raises(SimulatedShutdown):
        train_and_save(
            tables, replace(WHOLE_SEASON, history_seasons=(2023,)), model, store
        )

    df = target_rows(select_target(tables, WHOLE_SEASON))
    assert_rows_equal(
        PredictorStore(spark, str(tmp_path)).load().score(df),
        predictor.score(df),
        tolerance=0,
    )


@pytest.mark.parametrize("objective", [SQUARED_ERROR, ABSOLUTE_ERROR])
def test_per_group_predictions_match_separately_fitted_models(spark, objective):
    df = spark.range(400).selectExpr(
        "id % 2 AS series_id",
        "2024 AS season",
        "1 AS round",
        "string(id) AS driver",
        *(
            f"double(pmod(hash(id, {index}), 4)) AS {name}"
            for index, name in enumerate(FEATURE_COLUMNS)
        ),
        "int(fp1_gap * (1 + fp2_gap) + series_id * 3 * best_qual_time + pmod(hash(id), 9)) AS qual_position",
    )
    parameters = TreeParameters(
        n_estimators=3, max_depth=2, min_child_weight=15, objective=objective
    )
    split_df = df.withColumn("split", F.explode(F.lit(["train", "target"])))
    actual = grouped.predict_per_group(split_df, "series_id", parameters)
    for series_filter in ("series_id = 0", "series_id = 1"):
        expected = predict(
            fit_trees(df.where(series_filter), parameters), df.where(series_filter)
        )
        assert_rows_equal(
            *(
                result.select("driver", PREDICTED_COLUMN)
                for result in (actual.where(series_filter), expected)
            ),
            tolerance=1e-4,
        )


def test_per_group_predictions_are_unaffected_by_group_size_skew(matrix):
    split_df = matrix.selectExpr(
        "if(int(driver) < 500 OR series_id = 0, 'train', 'target') AS split", "*"
    )
    skewed_df = split_df.withColumn(
        "round", F.explode(F.expr("sequence(1, if(series_id = 2, 500, 1))"))
    )
    parameters = replace(
        SMALL_TREE_PARAMS, n_estimators=2, max_depth=2, colsample_bytree=0.5
    )

    all_groups_df = grouped.predict_per_group(skewed_df, "series_id", parameters)
    assert_rows_equal(
        all_groups_df.groupBy("series_id", "training_rows").count(),
        [(1, 125, 25), (2, 125_000, 25_000)],
    )
    single_group_df = grouped.predict_per_group(
        split_df.where("series_id = 1").repartition(3), "series_id", parameters
    )
    assert_rows_equal(
        single_group_df, all_groups_df.where("series_id = 1"), tolerance=0
    )


@pytest.mark.parametrize("objective", [SQUARED_ERROR, ABSOLUTE_ERROR])
def test_small_groups_produce_same_trees_without_per_level_checkpoints(
    matrix, monkeypatch, objective
):
    split_df = matrix.selectExpr(
        "if(int(driver) % 5 = 4, 'target', 'train') AS split", "*"
    ).withColumns(
        {
            "series_id": F.expr(
                "CASE WHEN int(driver) < 500 THEN nullif(series_id, 0) ELSE int(driver) DIV 2 END"
            ),
            "qual_position": F.expr("qual_position + pmod(hash(driver), 4)"),
        }
    )
    parameters = replace(
        SMALL_TREE_PARAMS,
        n_estimators=2,
        colsample_bytree=0.5,
        min_child_weight=3,
        objective=objective,
    )
    with stop_at_call(IterationCheckpointer, "next"):
        batched_df = grouped.predict_per_group(split_df, "series_id", parameters)
    monkeypatch.setattr(grouped, "SMALL_GROUP_ROWS", 0)
    assert batched_df.count() == 120
    assert_rows_equal(
        batched_df,
        grouped.predict_per_group(split_df, "series_id", parameters),
        tolerance=0,
    )


def test_shuffled_features_are_a_permutation_of_input(matrix, monkeypatch):
    monkeypatch.setattr(inspection, "ROWS_PER_DEAL", 50)
    shuffled_df = inspection.with_shuffled_features(matrix, FEATURE_COLUMNS, seed=1)
    assert_rows_equal(shuffled_df.select("donor.*"), matrix.select(*FEATURE_COLUMNS))
    assert shuffled_df.where("donor.best_qual_time <=> best_qual_time").count() < 15


def test_constant_and_all_null_features_have_zero_importance(matrix):
    importance = inspection.compute_permutation_importance(
        fit_trees(matrix, SMALL_TREE_PARAMS), matrix
    )
    importance = dict(importance.select("feature", "importance").collect())
    assert (
        importance["fp2_gap"]
        == importance["fp3_gap"]
        == 0
        < importance["driver_avg_qual_pos"]
    )


def test_shapley_values_equal_mean_marginal_contribution(spark):
    features = ["a", "b", "c"]
    instance = {"a": 3, "b": -2, "c": 7}
    baseline = {"a": 1, "b": 4, "c": 2}
    model = PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, a * b + greatest(b, c) AS {PREDICTED_COLUMN} FROM __THIS__"
            )
        ]
    )

    def score_coalition(coalition):
        a, b, c = (
            instance[name] if name in coalition else baseline[name] for name in features
        )
        return a * b + max(b, c)

    def compute_contribution(name):
        coalitions = [
            order[: order.index(name)] for order in itertools.permutations(features)
        ]
        return float(
            np.mean(
                [
                    score_coalition([*subset, name]) - score_coalition(subset)
                    for subset in coalitions
                ]
            )
        )

    schema = "series_id int, season int, round int, driver string, a double, b double, c double"
    df, background_df = (
        make_dataframe(spark, [(1, 1, 1, "A", *values.values())], schema)
        for values in (instance, baseline)
    )
    shapley_df = inspection.compute_shapley_values(model, df, background_df, features)
    assert_rows_equal(
        shapley_df.select("feature", "contribution"),
        [(name, compute_contribution(name)) for name in features],
    )


def test_effects_satisfy_normal_equations_with_dominant_driver_team_pair(spark):
    rows = [("same", "same", 1)] * 3000 + [
        (f"d{n % 11}", f"t{n * n % 7}", n % 20) for n in range(90)
    ]
    rows += [("same", "t1", 9), ("d2", "same", 4), ("", "", 3)]
    df = make_dataframe(
        spark, rows, "driver string, constructor string, qual_position int"
    )
    mean = np.mean([row[2] for row in rows])
    effects = {
        (kind, name): value - mean
        for kind, name, _, value in fit_driver_team_effects(df).collect()
    }

    for (kind, name), effect in effects.items():
        entity_rows = [row for row in rows if row[kind == "constructor"] == name]
        residuals = [
            y - mean - effects["driver", driver] - effects["constructor", team]
            for driver, team, y in entity_rows
        ]
        assert sum(residuals) == pytest.approx(5 * effect, abs=1e-6)
    assert fit_driver_team_effects(df.limit(0)).isEmpty()
