"""Prediction job: train on stored sessions, score the target, and write predictions and metrics."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from itertools import pairwise

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polewright.columns import (
    ACTUAL_COLUMN,
    ENTRANT_KEYS,
    EVENT_KEYS,
    LABEL_COLUMN,
    PREDICTED_COLUMN,
)
from polewright.errors import SettingsError
from polewright.features.entrants import target_rows
from polewright.features.matrices import (
    FeatureSet,
    HistorySummary,
    build_features,
    warn_on_leakage,
)
from polewright.models.boosted import TrainingSet, predict
from polewright.models.parameters import TreeParameters
from polewright.models.store import Predictor, PredictorStore
from polewright.operators.metrics import evaluate
from polewright.operators.sessions import (
    error_reason,
    find_failed_sessions,
    is_target,
    load_history,
    load_target,
    filter_qualifying,
    find_skipped_history,
    get_target_keys,
)
from polewright.plans.ingest import ingest_feed, ingest_archive
from polewright.relational.joins import union_by_name, anti_join
from polewright.runtime.files import SharedPath
from polewright.runtime.scratch import materialize
from polewright.runtime.session import records_to_dataframe, run_jobs_concurrently
from polewright.settings import (
    METRICS,
    FeatureSettings,
    ModelSettings,
    RunSettings,
    filter_supported_metrics,
)
from polewright.sources.csv_files import (
    check_safe_to_overwrite,
    write_csv,
    write_csv_file,
    write_predictions,
)
from polewright.sources.event_files import EventFiles
from polewright.sources.merge_table import MergeTable
from polewright.sources.session_store import SessionStore
from polewright.sources.tables import TimingTables

log = logging.getLogger(__name__)

MAX_LOGGED_REASONS = 10


@dataclass(frozen=True)
class Scores:
    """Evaluation metrics on the target set. ``baseline_mae`` is the MAE of always predicting the training mean."""

    training_rows: int
    target_rows: int
    baseline_mae: float | None
    mae: float | None = None
    spearman: float | None = None


@dataclass(frozen=True)
class RunResult:
    """A fitted model with its scored target features, evaluation metrics and materialized training matrix."""

    model: PipelineModel
    scored: DataFrame
    scores: Scores
    training: DataFrame

    @property
    def predictions(self) -> DataFrame:
        return self.scored.select(*ENTRANT_KEYS, PREDICTED_COLUMN, ACTUAL_COLUMN)


def fit_and_score(
    features: FeatureSet, parameters: TreeParameters, metrics: Iterable[str] = METRICS
) -> RunResult:
    """Fit on the training set and score the target set, which does not affect the fit."""
    training_matrix = materialize(features.training)
    training_set = TrainingSet.of(training_matrix)
    model, target = training_set.fit_beside(parameters, features.target)
    scored = materialize(
        predict(model, target, target.count()).withColumnRenamed(
            LABEL_COLUMN, ACTUAL_COLUMN
        )
    )
    evaluation = evaluate(
        scored.select(PREDICTED_COLUMN, ACTUAL_COLUMN),
        metrics=metrics,
        extra=[baseline_error(training_set, ACTUAL_COLUMN)],
    )
    evaluation = evaluation.withColumnRenamed("n", "target_rows").first().asDict()
    return RunResult(
        model, scored, Scores(training_set.rows, **evaluation), training_matrix
    )


def baseline_error(training_set: TrainingSet, actual_col: str) -> Column:
    """Build an aggregate expression for the MAE of always predicting the mean training position."""
    return F.avg(F.abs(F.col(actual_col) - training_set.mean_label)).alias(
        "baseline_mae"
    )


def validate_output_paths(spark: SparkSession, settings: RunSettings) -> None:
    """Fail fast if output paths overlap or would overwrite unrelated data."""
    if settings.event_folder:
        get_event_files(spark, settings).check()
    outputs = (
        [settings.event_folder]
        if settings.event_folder
        else [settings.predictions_path, settings.metrics_path]
    )
    paths = [path for path in (*outputs, settings.skipped_path) if path]
    for parent, child in pairwise(
        sorted(f"{SharedPath(spark, path).qualified()}/" for path in paths)
    ):
        if child.startswith(parent):
            raise SettingsError(f"The outputs {parent} and {child} overlap")
    for path in paths:
        if path != settings.event_folder:
            check_safe_to_overwrite(spark, path)


def get_event_files(spark: SparkSession, settings: RunSettings) -> EventFiles:
    """Return the per-event output files for a run configured with an ``event_folder``."""
    return EventFiles(
        spark, settings.event_folder, settings.predictions_path, settings.metrics_path
    )


def get_output_columns(settings: FeatureSettings) -> list[str]:
    """Return the prediction output columns. Single-weekend targets omit the keys fixed by the settings."""
    fixed_keys = get_target_keys(settings) if settings.target_round is not None else ()
    return [
        column
        for column in (*ENTRANT_KEYS, PREDICTED_COLUMN, ACTUAL_COLUMN)
        if column not in fixed_keys
    ]


def publish(run: RunResult, settings: RunSettings) -> None:
    """Write the sorted predictions and requested metrics in the configured output layout."""
    spark = run.scored.sparkSession
    metrics = filter_supported_metrics(settings.metrics)
    if settings.event_folder:
        event_metrics = evaluate(
            run.predictions, EVENT_KEYS, metrics, no_larger_than=run.scored
        )
        get_event_files(spark, settings).write(
            run.predictions, event_metrics.select(*EVENT_KEYS, *metrics)
        )
        return
    predictions = run.predictions.select(get_output_columns(settings.features))
    tiebreakers = [key for key in ("driver", *EVENT_KEYS) if key in predictions.columns]
    scores = records_to_dataframe(
        spark, [asdict(run.scores)], "mae double, spearman double"
    ).select(*metrics)
    if settings.single_files:
        write_csv_file(
            predictions, settings.predictions_path, [PREDICTED_COLUMN, *tiebreakers]
        )
        write_csv_file(scores, settings.metrics_path)
    else:
        write_predictions(predictions, settings.predictions_path, tiebreakers)
        write_csv(scores, settings.metrics_path)


def run_pipeline(tables: TimingTables, settings: RunSettings) -> RunResult:
    """Run the job end to end. Fail before writing if the settings are invalid or the history or target is empty."""
    parameters = TreeParameters.of(settings.model)
    validate_output_paths(tables.spark, settings)
    skipped, features = run_jobs_concurrently(
        tables.spark,
        lambda: report_skipped(tables, settings.features),
        lambda: build_features(tables, settings.features),
    )
    run = fit_and_score(features, parameters, settings.metrics)
    publish(run, settings)
    if settings.skipped_path:
        write_csv(skipped, settings.skipped_path)
    return run


def run_from_feed(
    tables: TimingTables, feed: DataFrame, store: SessionStore, settings: RunSettings
) -> RunResult:
    """Ingest new sessions from the archive and feed, then run the pipeline on the stored sessions only."""
    ingest_archive(store, tables)
    ingest_feed(store, feed)
    return run_pipeline(store.timing_tables(tables.schedule), settings)


def report_skipped(tables: TimingTables, settings: FeatureSettings) -> DataFrame:
    """Log skipped history counts and the most frequent errors, and return the skipped items with their last errors."""
    skipped = materialize(find_skipped_history(tables, settings))
    if counts := dict(skipped.groupBy("skipped").count().collect()):
        log.warning(
            "The history skips %d seasons of a series, %d events and %d practice sessions",
            *(counts.get(category, 0) for category in ("season", "event", "practice")),
        )
    failed_targets = find_failed_sessions(
        filter_qualifying(tables.loads).where(is_target(settings))
    )
    failed_targets = failed_targets.withColumn("skipped", F.lit("target"))
    reason_counts = (
        union_by_name(failed_targets, skipped)
        .where(F.isnotnull("last_error"))
        .groupBy("skipped", error_reason())
        .count()
    )
    sorted_reasons = reason_counts.orderBy(
        F.col("skipped") != "target", F.desc("count"), "skipped", "reason"
    )
    for category, reason, count in sorted_reasons.take(MAX_LOGGED_REASONS):
        log.warning("%d skipped (%s) after the error: %s", count, category, reason)
    return skipped


def train_and_save(
    tables: TimingTables,
    settings: FeatureSettings,
    model: ModelSettings,
    store: PredictorStore,
) -> Predictor:
    """Fit the statistics and model on the history and save them. No target session is needed yet."""
    parameters = TreeParameters.of(model)
    warn_on_leakage(settings)
    history = HistorySummary.of(load_history(tables, settings))
    return store.fit(
        history,
        settings.target_season,
        parameters,
        trained_through=history.last_weekend(),
    )


def score_with_saved_predictor(
    tables: TimingTables,
    settings: FeatureSettings,
    store: PredictorStore,
    output_table: MergeTable,
) -> None:
    """Score the target using only the saved predictor and overwrite the scored events in ``output_table``."""
    predictions = store.load().score(target_rows(load_target(tables, settings)))
    output_table.merge(predictions, _replace_events)


def _replace_events(stored: DataFrame, new: DataFrame) -> DataFrame:
    return union_by_name(
        anti_join(stored, new.select(*EVENT_KEYS).distinct(), EVENT_KEYS), new
    )
