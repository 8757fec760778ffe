"""Queries that evaluate forecasters and baseline predictors against the qualifying results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from polewright.columns import (
    ACTUAL_COLUMN,
    FEATURE_COLUMNS,
    PRACTICE_SESSIONS,
    PREDICTED_COLUMN,
)
from polewright.features.entrants import training_rows
from polewright.features.matrices import training_matrix
from polewright.features.point_in_time import (
    PRIOR_FORM_COLUMNS,
    build_pre_qualifying_features,
)
from polewright.operators import forecasts, intervals, profiles, sketches
from polewright.operators.metrics import evaluate_pooled
from polewright.operators.sessions import select_history
from polewright.queries.defaults import FINALE
from polewright.runtime.scratch import new_output_path
from polewright.settings import METRICS
from polewright.sources import csv_files
from polewright.sources.tables import TimingTables, read_table


def prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join forecasts to actual positions and rank them into a predicted grid per event and forecaster."""
    return forecasts.build_predicted_grids(
        *_read_forecasts_and_results(spark, data_dir)
    )


def write_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the scored forecasts as sorted CSV and return the rows read back from it."""
    path = (
        f"{output_dir or new_output_path(spark, 'write_predictions')}/predictions.csv"
    )
    scored = _load_scored_forecasts(spark, data_dir).select(
        *forecasts.FORECAST_KEYS, PREDICTED_COLUMN, ACTUAL_COLUMN
    )
    csv_files.write_predictions(scored, path, ties=["driver", *forecasts.GRID_KEYS])
    return csv_files.read_csv_in_order(spark, path, scored.schema)


def evaluate_forecasts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    metrics: Sequence[str] = METRICS,
) -> DataFrame:
    """Return each forecaster's mean absolute error and rank correlation, also writing them as CSV."""
    path = f"{output_dir or new_output_path(spark, 'evaluate_forecasts')}/metrics.csv"
    forecaster_metrics = evaluate_pooled(
        _load_scored_forecasts(spark, data_dir), ["forecaster"], metrics
    )
    csv_files.write_csv(forecaster_metrics, path)
    return csv_files.read_csv(spark, path, forecaster_metrics.schema)


def event_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean absolute error and rank correlation per event and forecaster."""
    return forecasts.compute_grid_metrics(
        *_read_forecasts_and_results(spark, data_dir)
    ).drop("pole_called")


def forecaster_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank forecasters within each season by their mean per-event MAE."""
    return forecasts.build_leaderboard(
        forecasts.compute_grid_metrics(*_read_forecasts_and_results(spark, data_dir))
    )


def forecast_error_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction error by team and season to identify overrated and underrated teams."""
    return forecasts.compute_error_by_team(_load_scored_forecasts(spark, data_dir))


def forecast_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize actual positions by forecaster and rounded predicted position to detect overconfidence."""
    return forecasts.compute_calibration(_load_scored_forecasts(spark, data_dir))


def late_tip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each forecaster's MAE for forecasts issued before and after qualifying began, to detect leakage."""
    return forecasts.compute_error_by_timing(
        *_read_forecasts_and_results(spark, data_dir),
        read_table(spark, data_dir, "laps"),
    )


def consensus_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the forecasts per event and driver, weighting each forecaster by their past accuracy."""
    return forecasts.compute_consensus(*_read_forecasts_and_results(spark, data_dir))


def approx_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the rank correlation of all forecasts, per season and overall, to within 0.01 without a sort."""
    return sketches.approx_spearman_by_season(_load_scored_forecasts(spark, data_dir))


def mae_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% confidence interval for each forecaster's MAE, to separate real differences from noise."""
    return intervals.bootstrap_mae_interval(
        _load_scored_forecasts(spark, data_dir), ["forecaster"]
    )


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate prior form and team strength as standalone baselines that a model should outperform."""
    features = build_pre_qualifying_features(
        TimingTables.read(spark, data_dir), practice=()
    )
    return profiles.compute_predictor_metrics(
        features, PRIOR_FORM_COLUMNS, "predictor", groups=["season"]
    )


def practice_predictiveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean rank correlation between each practice session and qualifying, per season."""
    history = select_history(
        TimingTables.read(spark, data_dir), practice=PRACTICE_SESSIONS
    )
    return profiles.compute_practice_correlations(training_rows(history))


def feature_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's rank correlation with the label over the whole training matrix."""
    matrix = training_matrix(TimingTables.read(spark, data_dir), FINALE)
    correlations = profiles.compute_predictor_metrics(
        matrix, FEATURE_COLUMNS, "feature"
    ).drop("mae")
    return profiles.fill_missing_groups(
        correlations, [{"feature": name} for name in FEATURE_COLUMNS], counts=["n"]
    )


def _read_forecasts_and_results(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "forecasts"), read_table(
        spark, data_dir, "session_results"
    )


def _load_scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecasts.join_forecasts_to_actuals(
        *_read_forecasts_and_results(spark, data_dir)
    )
