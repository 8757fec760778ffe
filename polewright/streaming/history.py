"""Incrementally maintained training history tables, so a model can be fitted at any time without rescanning laps.

The schedule and session loads are also streams. Laps and results may arrive before their event is scheduled or
its sessions are marked as loaded; they are stored as pending and included from the batch in which that happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polewright.columns import EVENT_KEYS, PRACTICE_SESSIONS, QUALIFYING, SESSION_KEYS
from polewright.features.entrants import (
    combine_entries,
    build_lap_entries,
    build_result_entries,
    build_training_rows_from_entries,
)
from polewright.features.matrices import HistorySummary
from polewright.features.teams import sum_team_totals
from polewright.operators.results import filter_valid_positions
from polewright.operators.sessions import (
    get_event_status,
    filter_seasons,
    is_session,
    filter_qualifying,
)
from polewright.relational.joins import union_by_name, semi_join
from polewright.runtime.scratch import materialize
from polewright.settings import FeatureSettings
from polewright.streaming.job import StreamJob
from polewright.streaming.results import add_once

_MIN_AGG_COLUMNS = ("lap_seq", "lap_time_ms")


class LiveHistory(StreamJob):
    """Maintains the training history configured in ``settings`` from four streams, in any order and batching.

    After each micro-batch, the tables match the batch job's output for all rows received so far. Each micro-batch
    is scanned once and rewrites only the affected weekend and series bucket partitions.
    """

    def __init__(
        self, spark: SparkSession, settings: FeatureSettings, folder: str
    ) -> None:
        """An existing folder must be reopened with the same seasons and practice sessions, as no others are stored."""
        super().__init__(spark, folder)
        self._settings = settings
        self._events = self.table("events")
        self._entries = self.table("entries")
        self._totals = self.table("event_totals")
        self._rows = self.table("training_rows")

    def prepare(
        self, schedule: DataFrame, loads: DataFrame, laps: DataFrame, results: DataFrame
    ) -> DataFrame:
        session_filter = is_session(QUALIFYING, *self._settings.practice)
        team_col = F.col("team_name").alias("team")
        sources = {
            "schedule": schedule.select(*EVENT_KEYS),
            "loads": loads.where(session_filter).select(*SESSION_KEYS, "loaded"),
            "laps": laps.where(session_filter).select(
                *SESSION_KEYS, "driver", "team", *_MIN_AGG_COLUMNS
            ),
            "results": filter_qualifying(results).select(
                *SESSION_KEYS, "driver", team_col, "result_seq", "position"
            ),
        }
        combined_df = union_by_name(
            *(
                stream.withColumn("source", F.lit(name))
                for name, stream in sources.items()
            )
        )
        return filter_seasons(combined_df, self._settings.history_seasons)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        aggregated_df = materialize(_preaggregate_batch(batch_df))
        source_names = ("schedule", "loads", "laps", "results")
        schedule, loads, laps, results = (
            aggregated_df.where(F.col("source") == name) for name in source_names
        )

        affected_partitions = self._events.fold(
            get_event_status(schedule, loads), _merge_flags
        )
        entries = union_by_name(
            build_lap_entries(laps, PRACTICE_SESSIONS), build_result_entries(results)
        )
        affected_partitions |= self._entries.fold(entries, combine_entries)
        self._totals.merge(
            _aggregate_event_totals(results).withColumn(
                "batch_id", F.lit(batch_id).cast("long")
            ),
            add_once,
        )

        events = _filter_usable_events(self._events.read(affected_partitions))
        self._rows.follow(
            self._entries,
            affected_partitions,
            lambda df: build_training_rows_from_entries(df, events),
        )

    def summary(self) -> HistorySummary:
        """Return the input for ``Predictor.fit``. Mid-batch, the team totals may be ahead of the training rows."""
        totals = semi_join(
            self._totals.read(), _filter_usable_events(self._events.read()), EVENT_KEYS
        )
        return HistorySummary(self._rows.read(), sum_team_totals(totals))

    def result(self) -> DataFrame:
        """Return the training matrix. Statistics are applied at read time because every new row changes them."""
        history = self.summary()
        return history.statistics(self._settings.target_season).training_matrix(
            history.rows
        )

    def waiting(self) -> DataFrame:
        """Return pending events with their valid result count (``lines``) and ``scheduled`` and ``q_loaded`` flags."""
        result_counts = (
            self._totals.read()
            .groupBy(*EVENT_KEYS)
            .agg(F.sum("entries").alias("lines"))
        )
        events = result_counts.join(
            self._events.read().select(*EVENT_KEYS, "scheduled", "q_loaded"),
            list(EVENT_KEYS),
            "left",
        )
        return events.fillna(False).where("NOT (scheduled AND q_loaded)")


def _preaggregate_batch(batch_df: DataFrame) -> DataFrame:
    """Deduplicate rows, counting them in ``copies``, and reduce a driver's laps to the minimum sequence and time."""
    grouped = batch_df.groupBy(
        *(name for name in batch_df.columns if name not in _MIN_AGG_COLUMNS)
    )
    return grouped.agg(
        F.count("*").alias("copies"),
        *(F.min(name).alias(name) for name in _MIN_AGG_COLUMNS),
    )


def _merge_flags(events: DataFrame) -> DataFrame:
    return events.groupBy(*EVENT_KEYS).agg(
        *(
            F.bool_or(flag).alias(flag)
            for flag in events.columns
            if flag not in EVENT_KEYS
        )
    )


def _filter_usable_events(events: DataFrame) -> DataFrame:
    return events.where("scheduled AND q_loaded").drop("scheduled")


def _aggregate_event_totals(results: DataFrame) -> DataFrame:
    return (
        filter_valid_positions(results)
        .groupBy(*EVENT_KEYS, F.col("team").alias("constructor"))
        .agg(
            F.sum("copies").alias("entries"),
            F.sum(F.col("position") * F.col("copies")).alias("position_sum"),
        )
    )
