"""Queries that run a streaming job over all available input and return its output table.

When rerun with the same ``output_dir``, a query resumes and reads only files added since the last run.
``files_per_batch`` limits the micro-batch size; by default, all pending files are processed in one batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polewright.models.parameters import TreeParameters
from polewright.models.store import PredictorStore
from polewright.operators.sessions import get_loaded_sessions
from polewright.plans.predict import train_and_save
from polewright.queries.defaults import FINALE, FULL_MODEL, QUICK_MODEL, WHOLE_SEASON
from polewright.runtime.scratch import new_output_path
from polewright.settings import ModelSettings
from polewright.sources.event_files import EventFiles
from polewright.sources.tables import (
    TIMING_TABLES,
    TimingTables,
    read_table,
    stream_table,
)
from polewright.streaming.history import LiveHistory
from polewright.streaming.ingest import FeedIngest
from polewright.streaming.predictions import LivePredictions, Retraining
from polewright.streaming.publishing import LiveEventFiles
from polewright.streaming.results import (
    AmendedLabels,
    ForecastErrors,
    LabelledEntrants,
    LiveTeamStrength,
)
from polewright.streaming.timing import SessionPace, TimingBoard


def stream_ingest_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each new session from the feed exactly once and return the inserted rows."""
    loaded_sessions = get_loaded_sessions(read_table(spark, data_dir, "session_loads"))
    job = FeedIngest(
        loaded_sessions, output_dir or new_output_path(spark, "feed_ingest")
    )
    return job.catch_up(stream_table(spark, data_dir, "session_feed", files_per_batch))


def stream_gap_to_fastest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a live timing board with each driver's best lap, gap and rank per session."""
    job = TimingBoard(spark, output_dir or new_output_path(spark, "timing_board"))
    return job.catch_up(stream_table(spark, data_dir, "laps", files_per_batch))


def stream_session_pace(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute each session's fastest lap per ten-minute window, excluding laps that arrive too late."""
    job = SessionPace(spark, output_dir or new_output_path(spark, "session_pace"))
    return job.catch_up(stream_table(spark, data_dir, "laps", files_per_batch))


def stream_labelled_entrants(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Join the lap and result streams to produce labelled rows as soon as qualifying results arrive."""
    job = LabelledEntrants(
        spark, output_dir or new_output_path(spark, "labelled_entrants")
    )
    table_names = ("laps", "session_results")
    return job.catch_up(
        *(stream_table(spark, data_dir, name, files_per_batch) for name in table_names)
    )


def stream_constructor_strength(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update next season's team strengths as qualifying results arrive."""
    output_path = output_dir or new_output_path(spark, "live_team_strength")
    job = LiveTeamStrength(
        TimingTables.read(spark, data_dir), WHOLE_SEASON.target_season + 1, output_path
    )
    return job.catch_up(
        stream_table(spark, data_dir, "session_results", files_per_batch)
    )


def stream_training_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update the training matrix as schedule, load, lap and result records arrive in any order."""
    job = LiveHistory(
        spark, FINALE, output_dir or new_output_path(spark, "live_history")
    )
    return job.catch_up(
        *(
            stream_table(spark, data_dir, name, files_per_batch)
            for name in TIMING_TABLES
        )
    )


def stream_result_amendments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Apply amendments, which may arrive out of order, to qualifying positions."""
    results = read_table(spark, data_dir, "session_results")
    job = AmendedLabels(results, output_dir or new_output_path(spark, "amended_labels"))
    return job.catch_up(
        stream_table(spark, data_dir, "result_amendments", files_per_batch)
    )


def stream_forecast_errors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Compute each forecaster's error per race weekend from separate forecast and result streams."""
    job = ForecastErrors(spark, output_dir or new_output_path(spark, "forecast_errors"))
    table_names = ("forecasts", "session_results")
    return job.catch_up(
        *(stream_table(spark, data_dir, name, files_per_batch) for name in table_names)
    )


def stream_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update predicted qualifying positions as laps arrive, first training and saving a model if none exists."""
    job = LivePredictions(
        spark, WHOLE_SEASON, output_dir or new_output_path(spark, "live_predictions")
    )
    if not job.predictors.exists():
        train_and_save(
            TimingTables.read(spark, data_dir),
            WHOLE_SEASON,
            QUICK_MODEL,
            job.predictors,
        )
    return job.catch_up(stream_table(spark, data_dir, "laps", files_per_batch))


def stream_event_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each event's predictions and metrics CSV files from the streams and return their contents."""
    output_path = output_dir or new_output_path(spark, "live_event_files")
    store = PredictorStore(spark, f"{output_path}/predictor")
    files = EventFiles(spark, f"{output_path}/files")
    if not store.exists():
        train_and_save(
            TimingTables.read(spark, data_dir), WHOLE_SEASON, QUICK_MODEL, store
        )
    job = LiveEventFiles(store, WHOLE_SEASON, files, output_path)
    table_names = ("session_loads", "laps", "session_results")
    job.catch_up(
        *(stream_table(spark, data_dir, name, files_per_batch) for name in table_names)
    )
    return files.read()


def stream_retrain_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    model: ModelSettings = FULL_MODEL,
) -> DataFrame:
    """Retrain as the season's results arrive, and log whether each candidate replaced the saved model."""
    output_path = output_dir or new_output_path(spark, "retraining")
    parameters = TreeParameters.of(model)
    job = Retraining(
        lambda: TimingTables.read(spark, data_dir),
        WHOLE_SEASON,
        parameters,
        output_path,
        defer_first_fit=True,
    )
    return job.catch_up(
        stream_table(spark, data_dir, "session_results", files_per_batch)
    )
