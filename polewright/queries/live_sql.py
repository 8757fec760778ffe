"""DuckDB SQL equivalents of the final ``live`` output tables, computed in a single batch over all rows."""

from polewright.queries.common_sql import (
    EVENT_KEYS,
    SESSION_KEYS,
    eligible_team_results,
    first_valid_results,
    session_drivers,
    strengths,
)
from polewright.queries.loading_sql import (
    ACCEPTED_DELIVERIES,
    delivered_laps,
    delivered_results,
)
from polewright.queries.upkeep_sql import AMENDED_RESULTS

INGESTED_ROWS = f"""
    WITH accepted AS {ACCEPTED_DELIVERIES}
    SELECT {SESSION_KEYS}, 'lap' AS row_kind, lap_seq AS seq, delivery_id, driver, team, lap_time_ms,
           NULL AS position
    FROM {delivered_laps("accepted")}
    UNION ALL
    SELECT {SESSION_KEYS}, 'result', result_seq, delivery_id, driver, team_name, NULL, position
    FROM {delivered_results("accepted")}"""

TIMING_BOARD = f"""
    SELECT {SESSION_KEYS}, driver, laps_driven, best_lap_ms, (best_lap_ms - fastest_ms) / 1000e0 AS gap_seconds,
           CASE WHEN best_lap_ms IS NOT NULL
                THEN rank() OVER (PARTITION BY {SESSION_KEYS} ORDER BY best_lap_ms NULLS LAST)::INT END AS standing
    FROM {session_drivers()}"""

SESSION_PACE = f"""
    SELECT {SESSION_KEYS}, time_bucket(INTERVAL 10 MINUTES, make_timestamp(epoch_us(ended_at))) AS window_start,
           count(*) AS laps_driven, count(lap_time_ms) AS timed_laps, min(lap_time_ms) AS fastest_ms
    FROM (SELECT DISTINCT * FROM laps WHERE received_at <= ended_at + INTERVAL 24 HOURS) GROUP BY ALL"""

NEXT_SEASON_STRENGTHS = f"SELECT * FROM {strengths(eligible_team_results(), 2026)}"

AMENDED_LABELS = f"""
    SELECT {EVENT_KEYS}, driver, label AS qual_position, amendment_id IS NOT NULL AS amended
    FROM {first_valid_results(f"({AMENDED_RESULTS})")} WHERE session_type = 'Q'"""

# Rows of the live event files, excluding model-dependent columns.
PUBLISHED_ENTRANTS = f"""
    SELECT {EVENT_KEYS}, driver, label AS actual_position
    FROM {first_valid_results()}
    SEMI JOIN laps USING ({SESSION_KEYS}, driver)
    SEMI JOIN (FROM session_loads WHERE loaded) USING ({SESSION_KEYS})
    WHERE season = 2025 AND session_type = 'Q'"""

WEEKEND_FORECAST_ERRORS = f"""
    SELECT season, round, forecaster, count(label) AS scored, count(*) - count(label) AS pending,
           avg(abs(tipped_position - label)) AS mae
    FROM (SELECT DISTINCT * FROM forecasts WHERE isfinite(tipped_position))
    LEFT JOIN (FROM {first_valid_results()} WHERE session_type = 'Q') USING ({EVENT_KEYS}, driver) GROUP BY ALL"""
