"""Queries for model training, scoring and evaluation."""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polewright.columns import (
    ACTUAL_COLUMN,
    ENTRANT_KEYS,
    EVENT_KEYS,
    LABEL_COLUMN,
    PREDICTED_COLUMN,
    WEEKEND_KEYS,
)
from polewright.features.entrants import target_rows, training_rows
from polewright.features.matrices import FeatureSet, derive_features, training_matrix
from polewright.models import effects, inspection
from polewright.models.boosted import TrainingSet, fit_trees, predict, score
from polewright.models.linear import fit_ridge
from polewright.models.parameters import TreeParameters
from polewright.models.store import PredictorStore
from polewright.operators.sessions import select_history, select_target
from polewright.plans import experiments, studies
from polewright.plans.predict import (
    get_event_files,
    run_from_feed,
    run_pipeline,
    score_with_saved_predictor,
    train_and_save,
)
from polewright.queries.defaults import (
    FINALE,
    FULL_MODEL,
    QUICK_MODEL,
    ROBUST_MODEL,
    VALIDATION,
    WHOLE_SEASON,
)
from polewright.relational.joins import semi_join
from polewright.runtime.scratch import materialize, new_output_path
from polewright.runtime.session import records_to_dataframe
from polewright.settings import METRICS, FeatureSettings, RunSettings
from polewright.sources.merge_table import MergeTable, partition_by_weekend
from polewright.sources.session_store import SessionStore
from polewright.sources.tables import TimingTables, read_table

_ENCODED_FEATURES = ("driver_avg_qual_pos", "constructor_strength")


def predict_qualifying(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline for the target qualifying session and write predictions and metrics as CSV."""
    settings = _build_run_settings(
        output_dir or new_output_path(spark, "predict_qualifying")
    )
    return run_pipeline(TimingTables.read(spark, data_dir), settings).predictions.drop(
        *WEEKEND_KEYS
    )


def predict_single_event(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    series_id: int | None = None,
) -> DataFrame:
    """Run the full pipeline for the target qualifying session of one series, using absolute error loss.

    ``series_id`` defaults to the lowest ID that has target rows. Each of the two outputs is written as a single file.
    """
    tables = TimingTables.read(spark, data_dir)
    if series_id is None:
        (series_id,) = (
            target_rows(select_target(tables, FINALE)).agg(F.min("series_id")).first()
        )
    settings = _build_run_settings(
        output_dir or new_output_path(spark, "predict_single_event")
    )
    feature_settings = replace(FINALE, target_series=series_id)
    run = run_pipeline(
        tables,
        replace(
            settings, features=feature_settings, model=ROBUST_MODEL, single_files=True
        ),
    )
    return run.scored.select(
        "series_id",
        "driver",
        F.lit(run.scores.training_rows).cast("bigint").alias("training_rows"),
        *_ENCODED_FEATURES,
        PREDICTED_COLUMN,
        ACTUAL_COLUMN,
        *(
            F.lit(getattr(run.scores, metric)).cast("double").alias(metric)
            for metric in METRICS
        ),
    )


def publish_event_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    predictions_name: str = "predictions.csv",
    metrics_name: str = "metrics.csv",
) -> DataFrame:
    """Run the full pipeline, write predictions and metrics CSV files per target event, and return their contents."""
    output_path = output_dir or new_output_path(spark, "publish_event_files")
    settings = RunSettings(
        FINALE, FULL_MODEL, predictions_name, metrics_name, event_folder=output_path
    )
    run = run_pipeline(TimingTables.read(spark, data_dir), settings)
    return semi_join(
        get_event_files(spark, settings).read(),
        run.scored.select(*EVENT_KEYS).distinct(),
        EVENT_KEYS,
    )


def fetch_and_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new sessions from the feed, run the full pipeline on the session store, and return its metrics."""
    output_path = output_dir or new_output_path(spark, "fetch_and_predict")
    tables = TimingTables.read(spark, data_dir)
    feed = read_table(spark, data_dir, "session_feed")
    run = run_from_feed(
        tables,
        feed,
        SessionStore(spark, f"{output_path}/store"),
        _build_run_settings(output_path),
    )
    schema = "training_rows bigint, target_rows bigint, baseline_mae double, mae double, spearman double"
    return records_to_dataframe(spark, [asdict(run.scores)], schema)


def train_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the boosted-tree model and return its prediction for each training row."""
    matrix = materialize(training_matrix(TimingTables.read(spark, data_dir), FINALE))
    model = fit_trees(matrix, TreeParameters.of(FULL_MODEL))
    return predict(model, matrix, matrix.count()).select(
        *ENTRANT_KEYS, LABEL_COLUMN, F.col(PREDICTED_COLUMN).alias("fitted_position")
    )


def score_season(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model with its feature statistics, then score a full season using only the saved artifacts."""
    output_path = output_dir or new_output_path(spark, "score_season")
    tables = TimingTables.read(spark, data_dir)
    store = PredictorStore(spark, f"{output_path}/predictor")
    train_and_save(tables, WHOLE_SEASON, QUICK_MODEL, store)
    predictions = MergeTable(
        spark, f"{output_path}/predictions", partition_by_weekend()
    )
    score_with_saved_predictor(tables, WHOLE_SEASON, store, predictions)
    return predictions.read()


def run_experiments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline for every run config, isolating each run's outputs and failures."""
    output_path = output_dir or new_output_path(spark, "run_experiments")
    configs = read_table(spark, data_dir, "run_configs")
    return experiments.run_experiments(
        configs, TimingTables.read(spark, data_dir), output_path
    )


def per_series_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the target event with a separate model and feature statistics for each series."""
    skipped_path = f"{output_dir or new_output_path(spark, 'per_series_models')}/skipped_series.csv"
    tables = TimingTables.read(spark, data_dir)
    predictions = studies.predict_per_series(
        tables, FINALE, TreeParameters.of(QUICK_MODEL), skipped_path
    )
    return predictions.select(
        "series_id",
        "driver",
        "training_rows",
        *_ENCODED_FEATURES,
        PREDICTED_COLUMN,
        F.col(LABEL_COLUMN).alias(ACTUAL_COLUMN),
    )


def forecast_before_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast a season from practice and past performance, without using qualifying lap times."""
    tables = TimingTables.read(spark, data_dir)
    return studies.forecast_from_form(
        tables, WHOLE_SEASON, TreeParameters.of(QUICK_MODEL)
    )


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each target driver's predicted position with an 80% prediction interval."""
    tables = TimingTables.read(spark, data_dir)
    return studies.predict_with_intervals(
        tables, FINALE, TreeParameters.of(FULL_MODEL)
    ).drop(*WEEKEND_KEYS)


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the target event with a ridge regression baseline on the same features."""
    features = _features(spark, data_dir, FINALE)
    return score(fit_ridge(features.training), features.target).drop(*WEEKEND_KEYS)


def driver_team_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate driver and team effects on position, each controlling for the other."""
    history = select_history(TimingTables.read(spark, data_dir), FINALE.history_seasons)
    return effects.fit_driver_team_effects(training_rows(history))


def boosting_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute training and validation error across boosting iterations, to help choose the number of trees."""
    return studies.compute_boosting_curve(
        _features(spark, data_dir, VALIDATION), TreeParameters.of(FULL_MODEL)
    )


def tune_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune tree depth and learning rate using the error on a held-out season."""
    features = _features(spark, data_dir, VALIDATION)
    return studies.tune_hyperparameters(
        features, TreeParameters.of(QUICK_MODEL), depths=(2, 4), rates=(0.05, 0.2)
    )


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the pipeline on three past seasons against a baseline that always predicts the mean."""
    output_path = output_dir or new_output_path(spark, "walk_forward_backtest")
    tables = TimingTables.read(spark, data_dir)
    return studies.run_walk_forward_backtest(
        tables, (2023, 2024, 2025), TreeParameters.of(QUICK_MODEL), output_path
    )


def practice_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare model errors with none, one or all of the practice sessions enabled."""
    tables = TimingTables.read(spark, data_dir)
    return studies.run_practice_ablation(tables, FINALE, TreeParameters.of(QUICK_MODEL))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute permutation importance: the increase in training error when each feature is shuffled."""
    matrix = materialize(training_matrix(TimingTables.read(spark, data_dir), FINALE))
    return inspection.compute_permutation_importance(
        fit_trees(matrix, TreeParameters.of(QUICK_MODEL)), matrix
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each target driver's predicted position into a base value and the six features' Shapley values."""
    features = _features(spark, data_dir, FINALE)
    training = materialize(features.training)
    model, target = TrainingSet.of(training).fit_beside(
        TreeParameters.of(FULL_MODEL), features.target
    )
    return inspection.compute_shapley_values(model, target, training).drop(
        *WEEKEND_KEYS
    )


def _features(
    spark: SparkSession, data_dir: str, settings: FeatureSettings
) -> FeatureSet:
    return derive_features(TimingTables.read(spark, data_dir), settings)


def _build_run_settings(folder: str) -> RunSettings:
    predictions_path, metrics_path, skipped_path = (
        f"{folder}/{name}.csv" for name in ("predictions", "metrics", "skipped")
    )
    return RunSettings(
        FINALE, FULL_MODEL, predictions_path, metrics_path, skipped_path=skipped_path
    )
