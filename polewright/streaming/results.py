"""Streaming jobs that incrementally update tables as session results and their amendments arrive."""

from __future__ import annotations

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
from polewright.features.entrants import (
    LABELLED_COLUMNS,
    combine_entries,
    filter_labelled_entries,
    build_result_entries,
)
from polewright.features.teams import team_strengths, team_totals
from polewright.operators.forecasts import FORECAST_KEYS, filter_finite_forecasts
from polewright.operators.laps import drop_null_drivers
from polewright.operators.metrics import absolute_error
from polewright.operators.results import get_first_valid_positions, get_current_results
from polewright.operators.sessions import (
    in_weekends,
    filter_qualifying,
    select_history,
    collect_weekends,
)
from polewright.plans.refresh import merge_amendments, initialize_results_table
from polewright.relational.joins import union_by_name, anti_join, lookup
from polewright.sources.merge_table import partition_by_hash
from polewright.sources.tables import TimingTables
from polewright.streaming.job import StreamJob


class LabelledEntrants(StreamJob):
    """Joins qualifying laps with qualifying results, regardless of which arrive first.

    An entrant is buffered in the state table until both sides have arrived, and later rows update the entry.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._entries = self.table("entries")

    def prepare(self, laps: DataFrame, results: DataFrame) -> DataFrame:
        return union_laps_and_labels(laps, results)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._entries.fold(to_partial_entries(batch_df), combine_entries)

    def result(self) -> DataFrame:
        return filter_labelled_entries(self._entries.read()).select(*LABELLED_COLUMNS)


def union_laps_and_labels(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Union the qualifying laps that have a non-null driver with the valid result rows."""
    qualifying_laps = drop_null_drivers(filter_qualifying(laps)).select(
        *ENTRANT_KEYS, "team", "lap_seq", "lap_time_ms"
    )
    return union_by_name(
        qualifying_laps.withColumnRenamed("team", "constructor"),
        build_result_entries(results),
    )


def to_partial_entries(batch_df: DataFrame) -> DataFrame:
    """Pre-aggregate a batch from ``union_laps_and_labels`` for ``combine_entries``, preserving any extra columns."""
    return batch_df.groupBy(*batch_df.drop("lap_seq", "lap_time_ms").columns).agg(
        F.min("lap_seq").alias("first_lap_seq"), F.min("lap_time_ms").alias("q_best_ms")
    )


class LiveTeamStrength(StreamJob):
    """Maintains team strengths for ``target_season``, using all earlier seasons as history.

    Only the schedule and loads are read from ``tables``, and both are assumed to be complete: results for events
    missing from them are permanently excluded. Use ``LiveHistory`` if those tables are still receiving rows.
    """

    def __init__(self, tables: TimingTables, target_season: int, folder: str) -> None:
        super().__init__(tables.spark, folder)
        self._tables = tables
        self._target_season = target_season
        self._totals = self.table("team_totals", partition_by_hash("constructor"))
        self._strengths = self.table("strengths", partition_by_hash("constructor"))

    def prepare(self, results: DataFrame) -> DataFrame:
        return filter_qualifying(results).drop("driver", "received_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        events = select_history(self._tables).events.where(
            in_weekends(collect_weekends(batch_df))
        )
        totals = team_totals(batch_df, events).withColumn(
            "batch_id", F.lit(batch_id).cast("long")
        )
        affected_partitions = self._totals.merge(totals, add_once)
        self._strengths.follow(
            self._totals,
            affected_partitions,
            lambda df: team_strengths(df, self._target_season),
        )

    def result(self) -> DataFrame:
        return self._strengths.read()


def add_once(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Add a batch's team totals idempotently. Each total stores its latest ``batch_id``, so a replay is a no-op."""
    keys = [
        name
        for name in new.columns
        if name not in ("entries", "position_sum", "batch_id")
    ]
    unapplied_totals = anti_join(new, stored, [*keys, "batch_id"])
    return (
        union_by_name(stored, unapplied_totals)
        .groupBy(*keys)
        .agg(
            F.sum("entries").alias("entries"),
            F.sum("position_sum").alias("position_sum"),
            F.max("batch_id").alias("batch_id"),
        )
    )


class AmendedLabels(StreamJob):
    """Merges amendments into a stored copy of ``results`` as they arrive, in any order."""

    def __init__(self, results: DataFrame, folder: str) -> None:
        super().__init__(results.sparkSession, folder)
        self._lines = self.table("results")
        initialize_results_table(self._lines, results)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_amendments(self._lines, batch_df)

    def result(self) -> DataFrame:
        """Return each entrant's qualifying position and whether it comes from an amendment."""
        labels = get_first_valid_positions(
            filter_qualifying(get_current_results(self._lines.read())),
            also=["amendment_id"],
        )
        is_amended = F.isnotnull("amendment_id").alias("amended")
        return labels.select(
            *ENTRANT_KEYS, F.col("position").alias(LABEL_COLUMN), is_amended
        )


class ForecastErrors(StreamJob):
    """Computes each forecaster's MAE per weekend from a stream of forecasts and a stream of results."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        # Holds both forecasts and actual positions; the latter have a null forecaster.
        self._positions = self.table("positions")
        self._errors = self.table("errors")

    def prepare(self, forecasts: DataFrame, results: DataFrame) -> DataFrame:
        return union_by_name(
            filter_finite_forecasts(forecasts),
            build_result_entries(results).withColumnRenamed(
                LABEL_COLUMN, ACTUAL_COLUMN
            ),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_partitions = self._positions.fold(batch_df, _merge_positions)
        self._errors.follow(self._positions, affected_partitions, _compute_event_errors)

    def result(self) -> DataFrame:
        return (
            self._errors.read()
            .groupBy(*WEEKEND_KEYS, "forecaster")
            .agg(
                F.sum("scored").alias("scored"),
                F.sum("pending").alias("pending"),
                F.try_divide(F.sum("error"), F.sum("scored")).alias("mae"),
            )
        )


def _merge_positions(positions: DataFrame) -> DataFrame:
    return positions.groupBy(*FORECAST_KEYS).agg(
        F.min(PREDICTED_COLUMN).alias(PREDICTED_COLUMN),
        F.min("result_seq").alias("result_seq"),
        F.min_by(ACTUAL_COLUMN, "result_seq").alias(ACTUAL_COLUMN),
    )


def _compute_event_errors(positions: DataFrame) -> DataFrame:
    forecasts = positions.where(F.isnotnull("forecaster")).select(
        *FORECAST_KEYS, PREDICTED_COLUMN
    )
    actuals = positions.where(F.isnull("forecaster")).select(
        *ENTRANT_KEYS, ACTUAL_COLUMN
    )
    return (
        lookup(forecasts, actuals, ENTRANT_KEYS)
        .groupBy(*EVENT_KEYS, "forecaster")
        .agg(
            F.count(ACTUAL_COLUMN).alias("scored"),
            F.count_if(F.isnull(ACTUAL_COLUMN)).alias("pending"),
            F.sum(absolute_error()).alias("error"),
        )
    )
