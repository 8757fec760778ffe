"""The model queries: held-out accuracy, and agreement with direct computation."""

from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from polewright.columns import ENTRANT_KEYS, EVENT_KEYS, FEATURE_COLUMNS, GAP_COLUMNS
from polewright.models.boosted import TrainingSet
from polewright.queries import (
    common_sql,
    features_sql,
    live,
    live_sql,
    loading_sql,
    prediction,
    quality_sql,
)
from tests import league
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    compute_mae,
    read_output,
    compute_spearman,
    sql_to_pandas,
)

ENTRANT = list(ENTRANT)
FEATURES = list(FEATURES)
GAPS = list(GAPS)


@pytest.fixture(scope="module", params=["league", "generated"])
def data_dir(request, spark, tmp_path_factory):
    """A small league with odd rows, which needs no long model, and then the generated tables with the full one."""
    if request.param == "generated":
        yield str(request.getfixturevalue("data_root") / "sf0.01")
    else:
        models = ("FULL_MODEL", "ROBUST_MODEL")
        short = {
            name: getattr(prediction, name).with_params(n_estimators=20)
            for name in models
        }
        with mock.patch.multiple(prediction, **short):
            yield league.write_tables(tmp_path_factory.mktemp("league"))


@pytest.fixture(scope="module", autouse=True)
def shared_fits():
    """Queries that fit the same parameters on the same rows, in the same order, share one fit."""
    fit, models = TrainingSet.fit, {}

    def fit_once(training, parameters):
        key = parameters, training.vectors.toArrow().to_pandas().to_json(
            double_precision=15
        )
        if key not in models:
            models[key] = fit(training, parameters).stages[-1]
        return PipelineModel([*training.vectorizer.stages, models[key]])

    with mock.patch.object(TrainingSet, "fit", fit_once):
        yield


@pytest.fixture(scope="module")
def training(data_dir):
    return sql_to_pandas(data_dir, features_sql.TRAINING_MATRIX)


@pytest.fixture(scope="module")
def target(data_dir):
    return sql_to_pandas(data_dir, features_sql.TARGET_MATRIX)


def build_season_matrices(data_dir, season):
    """Both sides for a whole season, with the three seasons before it as history."""
    settings = f"""(
        SELECT * REPLACE ({season} AS target_season, range({season - 3}, {season}) AS history_seasons)
        FROM {common_sql.single_run_config(any_round=True)})"""
    rows = sql_to_pandas(data_dir, f"FROM {common_sql.feature_matrices(settings)}")
    return rows[rows.split == "train"], rows[rows.split == "target"]


def baseline_mae(training, target):
    return (target.qual_position - training.qual_position.mean()).abs().mean()


def join_one_to_one(result, expected):
    keys = [key for key in ENTRANT if key in result]
    both = result.merge(expected, on=keys, validate="1:1", suffixes=("", "_expected"))
    assert len(both) == len(result) == len(expected)
    return both


def assert_beats_baseline(result, expected, training):
    both = join_one_to_one(result, expected)
    assert (both.actual_position == both.qual_position).all()
    assert np.isfinite(both.predicted_position).all()
    assert compute_mae(both) < baseline_mae(training, expected)


def test_predict_qualifying_beats_the_mean_and_writes_both_outputs(
    spark, data_dir, training, target, tmp_path
):
    result = prediction.predict_qualifying(spark, data_dir, str(tmp_path))
    assert_beats_baseline(result.toPandas(), target, training)

    written = read_output(tmp_path / "predictions.csv")
    assert list(written) == result.columns
    assert written.predicted_position.is_monotonic_increasing
    assert_rows_equal(result, list(written.itertuples(index=False)), tolerance=0)
    metrics = read_output(tmp_path / "metrics.csv")
    assert list(metrics) == ["mae", "spearman"]
    assert metrics.values.tolist() == [
        pytest.approx([compute_mae(written), compute_spearman(written)])
    ]
    assert len(read_output(tmp_path / "skipped.csv")) == len(
        sql_to_pandas(data_dir, loading_sql.SKIPPED_HISTORY)
    )


def test_every_event_gets_two_plain_files_with_the_same_predictions(
    spark, data_dir, training, target, tmp_path
):
    result = prediction.publish_event_files(
        spark, data_dir, str(tmp_path), "grid.csv", "scores.csv"
    )
    assert result.schema.simpleString() == (
        "struct<series_id:bigint,season:int,round:int,driver:string,place:int,"
        "predicted_position:double,actual_position:int,mae:double,spearman:double>"
    )
    result = result.toPandas().sort_values("place")
    assert_beats_baseline(result, target, training)
    for series_id, rows in result.groupby("series_id"):
        folder = tmp_path / f"series_id={series_id}/season=2025/round=24"
        assert sorted(path.name for path in folder.glob("[!.]*")) == [
            "grid.csv",
            "scores.csv",
        ]
        grid = read_output(folder / "grid.csv")
        assert grid.to_dict("list") == rows[
            ["driver", "predicted_position", "actual_position"]
        ].to_dict("list")
        assert grid.predicted_position.is_monotonic_increasing and list(
            rows.place
        ) == list(range(1, len(grid) + 1))
        for metrics in (
            read_output(folder / "scores.csv"),
            rows[["mae", "spearman"]].drop_duplicates(),
        ):
            assert metrics.values.tolist() == [
                pytest.approx([compute_mae(grid), compute_spearman(grid)])
            ]


def test_a_single_event_is_scored_by_a_model_of_every_series(
    spark, data_dir, training, target, tmp_path
):
    result = prediction.predict_single_event(spark, data_dir, str(tmp_path)).toPandas()
    both = join_one_to_one(result, target[target.series_id == target.series_id.min()])
    assert (
        set(both.training_rows) == {len(training)}
        and (both.actual_position == both.qual_position).all()
    )
    for column in ("driver_avg_qual_pos", "constructor_strength"):
        np.testing.assert_allclose(both[column], both[f"{column}_expected"])
    assert both.predicted_position.corr(both.driver_avg_qual_pos) > 0

    written = read_output(tmp_path / "predictions.csv")
    assert list(written) == ["driver", "predicted_position", "actual_position"]
    assert list(written.predicted_position) == sorted(result.predicted_position)
    metrics = pytest.approx([compute_mae(result), compute_spearman(result)])
    assert read_output(tmp_path / "metrics.csv").values.tolist() == [metrics]
    assert result[["mae", "spearman"]].values.tolist() == [metrics] * len(result)


def test_fetch_and_predict_reports_the_scores_of_its_predictions(
    spark, data_dir, training, tmp_path
):
    (scores,) = prediction.fetch_and_predict(spark, data_dir, str(tmp_path)).collect()
    written = read_output(tmp_path / "predictions.csv")
    assert scores.training_rows >= len(training)
    assert scores.target_rows == len(written)
    assert (scores.mae, scores.spearman) == pytest.approx(
        (compute_mae(written), compute_spearman(written))
    )
    assert scores.mae < scores.baseline_mae and scores.spearman > 0


def test_train_model_fits_better_than_the_driver_means(spark, data_dir, training):
    both = join_one_to_one(prediction.train_model(spark, data_dir).toPandas(), training)
    model, means = (
        (both[name] - both.qual_position) ** 2
        for name in ("fitted_position", "driver_avg_qual_pos")
    )
    assert model.mean(skipna=False) < means.mean()
    assert both.fitted_position.mean() == pytest.approx(
        both.qual_position.mean(), rel=0.02
    )


def test_score_season_covers_every_qualifying(spark, data_dir):
    training, season = build_season_matrices(data_dir, 2025)
    assert_beats_baseline(
        prediction.score_season(spark, data_dir).toPandas(), season, training
    )


def test_live_predictions_equal_those_of_the_batch_job(spark, data_dir):
    streamed = live.stream_predictions(spark, data_dir).toPandas()
    entries = f"FROM {common_sql.session_drivers()} WHERE season = 2025 AND session_type = 'Q'"
    join_one_to_one(streamed, sql_to_pandas(data_dir, entries))
    assert np.isfinite(streamed.predicted_position).all()

    batch = (
        prediction.score_season(spark, data_dir)
        .toPandas()
        .merge(build_season_matrices(data_dir, 2025)[1])
    )
    both = streamed.merge(batch, on=ENTRANT, suffixes=("", "_batch"))
    assert len(both) == len(batch)
    for column in streamed.columns.drop(ENTRANT):
        np.testing.assert_allclose(both[column], both[f"{column}_batch"], rtol=1e-12)


def test_live_event_files_hold_the_scores_of_the_season(spark, data_dir):
    result = live.stream_event_files(spark, data_dir)
    batch = prediction.score_season(spark, data_dir)
    assert_matches_sql(
        result.select(*ENTRANT, "actual_position"),
        data_dir,
        live_sql.PUBLISHED_ENTRANTS,
    )
    assert_rows_equal(result.select(batch.columns), batch)
    for _, rows in result.toPandas().sort_values("place").groupby(list(EVENT_KEYS)):
        assert rows.predicted_position.is_monotonic_increasing and list(
            rows.place
        ) == list(range(1, len(rows) + 1))
        expected = np.array([compute_mae(rows), compute_spearman(rows)], float)
        np.testing.assert_allclose(
            rows[["mae", "spearman"]].drop_duplicates(), [expected], atol=1e-9
        )


def test_forecast_before_qualifying_beats_the_mean(spark, data_dir, training):
    rows = sql_to_pandas(data_dir, features_sql.PRE_QUALIFYING_FEATURES)
    result = prediction.forecast_before_qualifying(spark, data_dir).toPandas()
    assert_beats_baseline(result, rows[rows.season == 2025], training)


def test_prediction_intervals_hold_most_results(spark, data_dir, training, target):
    result = prediction.prediction_intervals(spark, data_dir).toPandas()
    assert_beats_baseline(result, target, training)
    covered = result.actual_position.between(
        result.best_position, result.worst_position
    )
    assert covered.mean() == pytest.approx(0.8, abs=0.1)
    assert result.best_position.min() >= 1


def test_intervals_and_explanations_are_of_the_published_predictions(spark, data_dir):
    columns = ["series_id", "driver", "predicted_position"]
    published = prediction.predict_qualifying(spark, data_dir).select(columns)
    for query in (prediction.prediction_intervals, prediction.explain_predictions):
        assert_rows_equal(
            query(spark, data_dir).select(columns).distinct(), published, tolerance=0
        )


def test_linear_baseline_is_the_exact_ridge_solution(spark, data_dir, training, target):
    def design(rows):
        return np.c_[
            np.ones(len(rows)), rows[FEATURES].fillna(training[FEATURES].mean())
        ]

    penalty = np.eye(7)[1:]
    labels = np.r_[training.qual_position, np.zeros(6)]
    weights = np.linalg.lstsq(np.r_[design(training), penalty], labels)[0]
    both = join_one_to_one(
        prediction.linear_baseline(spark, data_dir).toPandas(), target
    )
    np.testing.assert_allclose(
        both.predicted_position, design(both) @ weights, atol=1e-9, rtol=0
    )


def test_driver_team_effects_are_the_exact_minimum(spark, data_dir):
    rows = sql_to_pandas(data_dir, features_sql.TRAINING_ROWS)
    design = pd.get_dummies(rows[["driver", "constructor"]], dtype=float)
    mean = rows.qual_position.mean()
    x = design.to_numpy()
    effects = np.linalg.solve(
        x.T @ x + 5 * np.eye(x.shape[1]), x.T @ (rows.qual_position - mean)
    )
    expected = [
        (*column.split("_", 1), int(design[column].sum()), float(mean + effect))
        for column, effect in zip(design, effects)
    ]
    assert_rows_equal(
        prediction.driver_team_effects(spark, data_dir), expected, tolerance=1e-8
    )


def test_per_series_models_beat_each_series_mean(spark, data_dir, training, target):
    result = prediction.per_series_models(spark, data_dir).toPandas()
    both = join_one_to_one(result, target[target.series_id.isin(training.series_id)])
    own = training.groupby("series_id").qual_position
    assert (both.training_rows == both.series_id.map(own.size())).all()
    assert (
        compute_mae(both)
        < (both.qual_position - both.series_id.map(own.mean())).abs().mean()
    )


def test_boosting_curve_falls_and_marks_its_best_point(spark, data_dir):
    training, validation = build_season_matrices(data_dir, 2024)
    curve = (
        prediction.boosting_curve(spark, data_dir)
        .toPandas()
        .set_index("trees")
        .sort_index()
    )
    trees = prediction.FULL_MODEL.params["n_estimators"]
    assert list(curve.index) == list(range(10, trees + 1, 10))
    assert set(zip(curve.training_rows, curve.validation_rows)) == {
        (len(training), len(validation))
    }
    assert curve.train_mae[trees] < curve.train_mae[10]
    assert list(curve.index[curve.best]) == [curve.validation_mae.idxmin()]


def test_tune_model_chooses_the_least_error(spark, data_dir):
    training, validation = build_season_matrices(data_dir, 2024)
    trials = prediction.tune_model(spark, data_dir).toPandas()
    assert set(zip(trials.max_depth, trials.learning_rate)) == {
        (2, 0.05),
        (2, 0.2),
        (4, 0.05),
        (4, 0.2),
    }
    assert set(trials.validation_rows) == {len(validation)}
    np.testing.assert_allclose(trials.baseline_mae, baseline_mae(training, validation))
    assert list(trials.mae[trials.chosen]) == [trials.mae.min()]
    assert trials.mae.min() < trials.baseline_mae[0]


def test_walk_forward_metrics_follow_from_the_written_predictions(
    spark, data_dir, tmp_path
):
    seasons = prediction.walk_forward_backtest(spark, data_dir, str(tmp_path)).collect()
    assert [row.test_season for row in seasons] == [2023, 2024, 2025]
    for row in seasons:
        training, test = build_season_matrices(data_dir, row.test_season)
        written = read_output(tmp_path / f"test_season={row.test_season}")
        assert_beats_baseline(written, test, training)
        expected = (
            len(training),
            len(test),
            baseline_mae(training, test),
            compute_mae(written),
            compute_spearman(written),
        )
        assert row[1:] == pytest.approx(expected)
        assert row.spearman > 0


def test_practice_ablation_changes_only_the_gaps(spark, data_dir, training, target):
    variants = (
        prediction.practice_ablation(spark, data_dir).toPandas().set_index("variant")
    )
    fp1, fp2, fp3 = sql_to_pandas(data_dir, features_sql.TRAINING_ROWS)[GAPS].count()
    assert variants.observed_gaps.to_dict() == {
        "none": 0,
        "fp1": fp1,
        "fp2": fp2,
        "fp3": fp3,
        "all": fp1 + fp2 + fp3,
    }
    assert set(zip(variants.training_rows, variants.target_rows)) == {
        (len(training), len(target))
    }
    assert variants.train_mae["all"] < variants.train_mae["none"]


def test_feature_importance_ranks_the_driver_mean_above_the_lap_time(
    spark, data_dir, training
):
    features = (
        prediction.feature_importance(spark, data_dir).toPandas().set_index("feature")
    )
    assert sorted(features.index) == sorted(FEATURES)
    assert set(features.n) == {len(training)} and features.base_mae.nunique() == 1
    assert features.importance["driver_avg_qual_pos"] > max(
        0, features.importance["best_qual_time"]
    )


def test_contributions_add_up_to_each_prediction(spark, data_dir, target):
    parts = prediction.explain_predictions(spark, data_dir).toPandas()
    assert len(parts) == len(FEATURES) * len(target)
    drivers = parts.groupby(["series_id", "driver"])
    totals = drivers.base_position.first() + drivers.contribution.sum()
    np.testing.assert_allclose(totals, drivers.predicted_position.first())
    np.testing.assert_allclose(
        parts.contribution[parts.feature.isin(GAPS)], 0, atol=1e-9
    )


def test_run_experiments_scores_each_runnable_config(spark, data_dir, tmp_path):
    checks = sql_to_pandas(data_dir, quality_sql.CONFIG_CHECKS).set_index("config_id")
    configs = "(SELECT *, false AS any_round FROM run_configs)"
    matrices = sql_to_pandas(data_dir, f"FROM {common_sql.feature_matrices(configs)}")
    outcomes = prediction.run_experiments(spark, data_dir, str(tmp_path)).collect()
    assert [row.config_id for row in outcomes] == sorted(checks.index)

    for row in outcomes:
        check = checks.loc[row.config_id]
        folder = tmp_path / f"config_{row.config_id}"
        own = matrices[matrices.config_id == row.config_id]
        training = own[own.split == "train"]
        target = own[own.split == "target"]
        if check.status != "ok" or training.empty or target.empty:
            assert row[1:] == (
                "no_rows" if check.status == "ok" else check.status,
                *[None] * 5,
            )
            assert not folder.exists()
            continue
        written = read_output(next(folder.rglob("predictions.csv")))
        mae = compute_mae(written) if "mae" in check.metrics_used else None
        spearman = (
            compute_spearman(written) if "spearman" in check.metrics_used else None
        )
        expected = (
            "ok",
            len(training),
            len(target),
            baseline_mae(training, target),
            mae,
            spearman,
        )
        assert row[1:] == pytest.approx(expected)
