"""Queries on the laps and results of individual sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polewright.operators import laps, results, sketches
from polewright.operators.sessions import (
    is_target,
    get_loaded_events,
    get_loaded_sessions,
    filter_qualifying,
)
from polewright.queries.defaults import FINALE
from polewright.sources.tables import read_table


def best_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's best lap time per session, in milliseconds and seconds."""
    return laps.best_lap(read_table(spark, data_dir, "laps"))


def first_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the drivers in each session with the team recorded on their first lap."""
    return laps.build_session_entries(read_table(spark, data_dir, "laps")).drop(
        "best_lap_ms"
    )


def valid_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return result rows with a non-null driver and a valid position, casting the position to an integer."""
    return results.filter_valid_results(
        read_table(spark, data_dir, "session_results")
    ).drop("received_at")


def first_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the integer position from the first valid result row for each session and driver."""
    return results.get_first_valid_positions(
        read_table(spark, data_dir, "session_results")
    )


def driver_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full lap history of drivers with a valid result in the target qualifying session."""
    target_results = filter_qualifying(
        read_table(spark, data_dir, "session_results")
    ).where(is_target(FINALE))
    return laps.get_driver_laps(
        read_table(spark, data_dir, "laps"),
        results.filter_valid_results(target_results),
    )


def gap_to_fastest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's gap to the fastest lap per session."""
    return laps.compute_gap_to_fastest(read_table(spark, data_dir, "laps"))


def practice_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's three practice gaps per event, which are available before qualifying."""
    events = get_loaded_events(read_table(spark, data_dir, "session_loads"))
    return laps.compute_practice_gaps(read_table(spark, data_dir, "laps"), events)


def teammate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's qualifying gap to their team's fastest lap, aggregated by season."""
    sessions = get_loaded_sessions(
        filter_qualifying(read_table(spark, data_dir, "session_loads"))
    )
    return laps.compute_teammate_gaps(
        filter_qualifying(read_table(spark, data_dir, "laps")), sessions
    )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of per-lap gaps to the session's fastest lap, by team and season."""
    return sketches.approx_lap_gap_quantiles(read_table(spark, data_dir, "laps"))


def approx_distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of drivers, teams and session entries, per season and overall."""
    return sketches.approx_count_participants(read_table(spark, data_dir, "laps"))
