"""Aggregation of laps into best times, entry lists and gaps.

Laps are by far the largest table, so each operator starts with an aggregation that Spark combines
map-side before the shuffle. A session's fastest lap is aggregated and joined back, because a window
would put the whole session in one task. Deleted and implausible laps are not filtered out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polewright.columns import (
    ENTRANT_KEYS,
    EVENT_KEYS,
    GAP_COLUMNS,
    PRACTICE_SESSIONS,
    SESSION_KEYS,
    session_column_name,
)
from polewright.functions.lap_sets import (
    count_bits,
    sequence_bitmap_agg,
    sequence_block,
)
from polewright.functions.values import duration_seconds, gap_millis, gap_seconds
from polewright.operators.sessions import is_session
from polewright.relational.joins import lookup
from polewright.relational.salting import salted_semi_join

LAP_BLOCK_KEYS = (*SESSION_KEYS, "driver", "block")


def drop_null_event_keys(df: DataFrame) -> DataFrame:
    """Drop rows with a null event key.

    A join on the event keys adds these null checks to just one branch of the plan. Applying them
    up front lets all branches reuse the same scan.
    """
    return df.where(" AND ".join(f"{key} IS NOT NULL" for key in EVENT_KEYS))


def drop_null_drivers(df: DataFrame) -> DataFrame:
    return df.where(F.isnotnull("driver"))


def _drop_null_drivers_without_pushdown(entries: DataFrame) -> DataFrame:
    """Like ``drop_null_drivers``, but for an aggregate that is also used to compute the fastest laps.

    Predicate pushdown on a plain filter would prevent scan reuse. Spark does not push down ``explode``.
    """
    return entries.withColumn(
        "driver", F.explode(F.when(F.isnotnull("driver"), F.array("driver")))
    )


def get_driver_laps(laps: DataFrame, drivers: DataFrame) -> DataFrame:
    """Return all laps by the given ``drivers``, with lap times in seconds."""
    driver_laps = salted_semi_join(
        drop_null_drivers(laps), drivers.select("driver").distinct(), ["driver"]
    )
    return driver_laps.select(
        *SESSION_KEYS,
        "lap_seq",
        "driver",
        "team",
        duration_seconds("lap_time_ms").alias("lap_seconds"),
    )


def lap_blocks(laps: DataFrame) -> DataFrame:
    """Compute a lap bitmap and the best lap time per session, driver and block of lap numbers."""
    return (
        laps.withColumn("block", sequence_block("lap_seq"))
        .groupBy(*LAP_BLOCK_KEYS)
        .agg(
            sequence_bitmap_agg("lap_seq").alias("lap_bits"),
            F.min("lap_time_ms").alias("best_lap_ms"),
        )
    )


def aggregate_lap_blocks(blocks: DataFrame) -> DataFrame:
    """Compute the distinct lap count and best time (null if no lap is timed) per session and driver."""
    return blocks.groupBy(*SESSION_KEYS, "driver").agg(
        count_bits("lap_bits").alias("laps_driven"),
        F.min("best_lap_ms").alias("best_lap_ms"),
    )


def best_lap(laps: DataFrame) -> DataFrame:
    """Return each driver's lap count and best lap time per session, in milliseconds and seconds."""
    totals = aggregate_lap_blocks(lap_blocks(drop_null_drivers(laps)))
    return totals.withColumn("best_lap_seconds", duration_seconds("best_lap_ms"))


def build_session_entries(laps: DataFrame) -> DataFrame:
    """Return the team on the first lap (even if null) and the best lap time per session and driver.

    A string-valued aggregate forces a sort-based aggregation. Grouping by team first keeps the pass
    over the laps a hash aggregation, and leaves about one row per driver to sort.
    """
    team_entries = (
        drop_null_drivers(laps)
        .groupBy(*SESSION_KEYS, "driver", "team")
        .agg(
            F.min("lap_seq").alias("first_lap_seq"),
            F.min("lap_time_ms").alias("best_lap_ms"),
        )
    )
    return team_entries.groupBy(*SESSION_KEYS, "driver").agg(
        F.min("first_lap_seq").alias("first_lap_seq"),
        F.min_by("team", "first_lap_seq").alias("constructor"),
        F.count("team").alias("teams_named"),
        F.min("best_lap_ms").alias("best_lap_ms"),
    )


def get_fastest_laps(laps: DataFrame, time_column: str = "lap_time_ms") -> DataFrame:
    """Return each session's fastest lap time as ``fastest_ms``, including laps with a null driver."""
    return laps.groupBy(*SESSION_KEYS).agg(F.min(time_column).alias("fastest_ms"))


def compute_gap_to_fastest(laps: DataFrame) -> DataFrame:
    """Compute each driver's gap to the fastest lap per session, or null if the driver has no timed lap."""
    best_laps = laps.groupBy(*SESSION_KEYS, "driver").agg(
        F.min("lap_time_ms").alias("best_lap_ms")
    )
    return lookup(
        _drop_null_drivers_without_pushdown(best_laps),
        get_fastest_laps(best_laps, "best_lap_ms"),
        SESSION_KEYS,
    ).select(
        *SESSION_KEYS,
        "driver",
        "fastest_ms",
        gap_seconds("best_lap_ms", "fastest_ms").alias("gap_seconds"),
    )


def min_lap_time_in_session(session_type: str, suffix: str) -> Column:
    """Build an aggregate for the minimum lap time in the given session, aliased as ``<session>_<suffix>``."""
    lap_time = F.when(is_session(session_type), F.col("lap_time_ms"))
    return F.min(lap_time).alias(session_column_name(session_type, suffix))


def attach_practice_gaps(
    entries: DataFrame, fastest_laps: DataFrame, events: DataFrame
) -> DataFrame:
    """Filter entries to ``events`` and add the gap between each best practice lap and the session's fastest.

    ``entries`` has ``fp1_best_ms`` and so on, and ``fastest_laps`` has each event's ``fp1_fastest_ms``. A gap
    is null if the driver has no timed lap in the session or if ``events`` does not flag it as loaded.
    """
    gap_exprs = {
        gap_column: F.when(
            F.col(session_column_name(session, "loaded")),
            gap_seconds(
                session_column_name(session, "best_ms"),
                session_column_name(session, "fastest_ms"),
            ),
        )
        for session, gap_column in zip(PRACTICE_SESSIONS, GAP_COLUMNS)
    }
    return lookup(
        entries,
        events.join(fastest_laps, list(EVENT_KEYS), "left"),
        EVENT_KEYS,
        "inner",
    ).withColumns(gap_exprs)


def compute_practice_gaps(laps: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the three practice gap columns for each driver with a lap in a loaded practice session."""
    entries = (
        drop_null_event_keys(laps)
        .where(is_session(*PRACTICE_SESSIONS))
        .groupBy(*ENTRANT_KEYS)
        .agg(
            *(
                min_lap_time_in_session(session, "best_ms")
                for session in PRACTICE_SESSIONS
            ),
            *(
                F.bool_or(is_session(session)).alias(
                    session_column_name(session, "driven")
                )
                for session in PRACTICE_SESSIONS
            ),
        )
    )
    has_laps = {
        session: F.col(session_column_name(session, "driven"))
        for session in PRACTICE_SESSIONS
    }
    best_times = {
        session: F.when(
            has_laps[session], F.col(session_column_name(session, "best_ms"))
        )
        for session in PRACTICE_SESSIONS
    }
    fastest_laps = entries.groupBy(*EVENT_KEYS).agg(
        *(
            F.min(best_times[session]).alias(session_column_name(session, "fastest_ms"))
            for session in best_times
        )
    )
    has_loaded_laps = F.greatest(
        *(
            has_laps[session] & F.col(session_column_name(session, "loaded"))
            for session in PRACTICE_SESSIONS
        )
    )
    return (
        attach_practice_gaps(
            _drop_null_drivers_without_pushdown(entries), fastest_laps, events
        )
        .where(has_loaded_laps)
        .select(*ENTRANT_KEYS, *GAP_COLUMNS)
    )


def compute_teammate_gaps(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute the mean gap to the team's fastest car over the given sessions, per season, team and driver.

    A session counts for a team only if at least two of its drivers set a time.
    """
    team_keys = [*SESSION_KEYS, "constructor"]
    entries = build_session_entries(drop_null_event_keys(laps)).dropna(
        subset=["constructor", "best_lap_ms"]
    )
    team_stats = entries.groupBy(*team_keys).agg(
        F.count("*").alias("cars"), F.min("best_lap_ms").alias("team_best_ms")
    )
    eligible_teams = team_stats.where(F.col("cars") >= 2).join(
        sessions, list(SESSION_KEYS), "left_semi"
    )
    gap_ms = gap_millis("best_lap_ms", "team_best_ms")
    return (
        lookup(entries, eligible_teams, team_keys, "inner")
        .groupBy("season", "constructor", "driver")
        .agg(
            F.count("*").alias("events"),
            F.count_if(gap_ms == 0).alias("times_fastest"),
            duration_seconds(F.avg(gap_ms)).alias("mean_gap_seconds"),
        )
    )
