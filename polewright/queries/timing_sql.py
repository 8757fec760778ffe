"""DuckDB SQL equivalents of the ``timing`` queries."""

from polewright.queries.common_sql import (
    LOADED_SESSIONS,
    POSITION,
    SESSION_KEYS,
    first_valid_results,
    practice_gaps,
    session_drivers,
)

BEST_LAPS = f"""
    SELECT {SESSION_KEYS}, driver, laps_driven, best_lap_ms, best_lap_ms / 1000e0 AS best_lap_seconds
    FROM {session_drivers()}"""

FIRST_TEAMS = f"SELECT {SESSION_KEYS}, driver, first_lap_seq, constructor, teams_named FROM {session_drivers()}"

VALID_RESULTS = f"""
    SELECT {SESSION_KEYS}, result_seq, driver, team_name, {POSITION} AS position
    FROM session_results WHERE driver IS NOT NULL AND {POSITION} IS NOT NULL"""

FIRST_POSITIONS = f"SELECT {SESSION_KEYS}, driver, result_seq, label AS position FROM {first_valid_results()}"

TARGET_DRIVER_LAPS = f"""
    SELECT {SESSION_KEYS}, lap_seq, driver, team, lap_time_ms / 1000e0 AS lap_seconds FROM laps
    WHERE driver IN (
        SELECT driver FROM {first_valid_results()} WHERE season = 2025 AND round = 24 AND session_type = 'Q')"""

GAPS_TO_FASTEST = f"""
    SELECT {SESSION_KEYS}, driver, fastest_ms, (best_lap_ms - fastest_ms) / 1000e0 AS gap_seconds
    FROM {session_drivers()}"""

PRACTICE_GAPS = f"SELECT * FROM {practice_gaps()}"

TEAMMATE_GAPS = f"""
    SELECT season, constructor, driver, count(*) AS events, count(*) FILTER (gap = 0) AS times_fastest,
           avg(gap) / 1000e0 AS mean_gap_seconds
    FROM (SELECT *, best_lap_ms - min(best_lap_ms) OVER garage AS gap
          FROM {session_drivers()} JOIN {LOADED_SESSIONS} USING ({SESSION_KEYS})
          WHERE session_type = 'Q' AND constructor IS NOT NULL AND best_lap_ms IS NOT NULL
          WINDOW garage AS (PARTITION BY {SESSION_KEYS}, constructor)
          QUALIFY count(*) OVER garage >= 2)
    GROUP BY ALL"""
