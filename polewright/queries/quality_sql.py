"""DuckDB SQL equivalents of the ``quality`` queries."""

from polewright.queries.common_sql import (
    EVENT_KEYS,
    FEATURE_NAMES,
    FEATURE_VALUES,
    LOADED_SESSIONS,
    POSITION,
    SESSION_KEYS,
    USABLE_EVENTS,
    feature_matrices,
    single_run_config,
    session_drivers,
)

_IS_SCHEDULED = f"({EVENT_KEYS}) IN (SELECT ({EVENT_KEYS}) FROM event_schedule)"
_IS_LOADED = f"({SESSION_KEYS}) IN (SELECT ({SESSION_KEYS}) FROM {LOADED_SESSIONS})"


def _row_counts(table: str, team_column: str, value_expr: str) -> str:
    return f"""
        SELECT '{table}' AS source, season, count(*) AS total_rows,
               count(*) - count(DISTINCT whole_row) AS repeated_rows,
               count(*) FILTER (NOT {_IS_LOADED}) AS unloaded_rows,
               count(*) FILTER (NOT {_IS_SCHEDULED}) AS unscheduled_rows,
               count(*) - count(driver) AS no_driver, count(*) - count({team_column}) AS no_team,
               count(*) - count({value_expr}) AS no_value
        FROM {table} AS whole_row GROUP BY season"""


TIMING_ROW_COUNTS = f"""
    {_row_counts("laps", "team", "lap_time_ms")}
    UNION ALL {_row_counts("session_results", "team_name", POSITION)}"""

CONFIG_CHECKS = f"""
    WITH history AS (FROM run_configs JOIN {USABLE_EVENTS} ON list_contains(history_seasons, season))
    SELECT config_id, coalesce(sessions, 0) AS target_sessions, coalesce(events, 0) AS history_events,
           CASE WHEN target_sessions = 0 THEN 'no_target' WHEN history_events = 0 THEN 'no_history'
                WHEN model_type IS DISTINCT FROM 'xgboost' THEN 'unknown_model' ELSE 'ok' END AS status,
           coalesce(holds_target, false) AS trains_on_target,
           concat_ws(',', CASE WHEN list_contains(metrics, 'mae') THEN 'mae' END,
                     CASE WHEN list_contains(metrics, 'spearman') THEN 'spearman' END) AS metrics_used
    FROM run_configs
    LEFT JOIN (SELECT season AS target_season, round AS target_round, count(*) AS sessions
               FROM {LOADED_SESSIONS} WHERE session_type = 'Q' GROUP BY ALL) USING (target_season, target_round)
    LEFT JOIN (SELECT config_id, count(*) AS events,
                      bool_or(season = target_season AND round = target_round) AS holds_target
               FROM history GROUP BY ALL) USING (config_id)"""

RUN_DIAGNOSES = f"""
    WITH series AS (SELECT series_id FROM event_schedule UNION SELECT series_id FROM session_loads),
    expected AS (
        SELECT DISTINCT config_id, 'event' AS skipped, {EVENT_KEYS}, 'Q' AS session_type
        FROM run_configs JOIN event_schedule ON list_contains(history_seasons, season)
        UNION ALL
        SELECT config_id, 'practice', {EVENT_KEYS}, kind
        FROM run_configs JOIN {USABLE_EVENTS} ON list_contains(history_seasons, season)
        JOIN (VALUES ('FP1'), ('FP2'), ('FP3')) AS kinds(kind)
            ON CASE kind WHEN 'FP1' THEN use_fp1 WHEN 'FP2' THEN use_fp2 ELSE use_fp3 END
        UNION ALL
        SELECT config_id, 'target', series_id, target_season, target_round, 'Q' FROM run_configs, series),
    missing AS (
        SELECT config_id, skipped, count(load_id) AS tries,
               first(error_text ORDER BY attempted_at DESC, load_id DESC) AS last_error
        FROM expected ANTI JOIN {LOADED_SESSIONS} USING ({SESSION_KEYS}) LEFT JOIN session_loads USING ({SESSION_KEYS})
        GROUP BY config_id, skipped, {SESSION_KEYS}
        UNION ALL
        SELECT config_id, 'season', 0, NULL
        FROM (SELECT config_id, series_id, unnest(list_distinct(history_seasons)) AS season FROM run_configs, series)
        ANTI JOIN event_schedule USING (series_id, season)),
    reasons AS (
        SELECT config_id, skipped, string_split(last_error, chr(10))[1] AS reason,
               count(*) AS items, sum(tries)::BIGINT AS attempts
        FROM missing GROUP BY ALL)
    SELECT config_id, status, skipped, reason, items, attempts,
           (rank() OVER (PARTITION BY config_id ORDER BY items DESC))::INT AS reason_rank
    FROM reasons JOIN ({CONFIG_CHECKS}) USING (config_id)"""

ENTRANT_ATTRITION = f"""
    WITH on_sheet AS (
        SELECT {SESSION_KEYS}, driver, count({POSITION}) AS positions
        FROM session_results WHERE driver IS NOT NULL GROUP BY ALL),
    entrants AS (FROM {session_drivers()} FULL JOIN on_sheet USING ({SESSION_KEYS}, driver))
    SELECT season, outcome, count(*) AS entrants
    FROM (SELECT season, CASE
              WHEN NOT {_IS_SCHEDULED} THEN 'unscheduled' WHEN NOT {_IS_LOADED} THEN 'not_loaded'
              WHEN first_lap_seq IS NULL THEN 'no_laps' WHEN positions IS NULL THEN 'no_result'
              WHEN positions = 0 THEN 'no_position' WHEN constructor IS NULL THEN 'no_team'
              ELSE 'kept' END AS outcome
          FROM entrants WHERE session_type = 'Q')
    GROUP BY ALL"""

TEAM_NAME_MISMATCHES = f"""
    SELECT constructor AS lap_team, result_team, count(*) AS entries,
           min(season) AS first_season, max(season) AS last_season
    FROM {session_drivers()}
    JOIN (SELECT {SESSION_KEYS}, driver, arg_min_null(team_name, result_seq) AS result_team
          FROM session_results GROUP BY ALL) USING ({SESSION_KEYS}, driver)
    WHERE session_type = 'Q' AND constructor IS DISTINCT FROM result_team GROUP BY ALL"""

DELETED_LAP_IMPACT = f"""
    SELECT season, session_type, count(*) AS entries, count(*) - count(standing) AS only_deleted,
           count(*) FILTER (standing > best) AS flattered,
           avg(standing - best) FILTER (standing > best) / 1000e0 AS mean_gain_seconds
    FROM (SELECT {SESSION_KEYS}, driver, min(lap_time_ms) AS best,
                 min(lap_time_ms) FILTER (deleted IS NOT TRUE) AS standing
          FROM laps GROUP BY ALL)
    WHERE driver IS NOT NULL AND best IS NOT NULL GROUP BY ALL"""

COLD_STARTS = f"""
    SELECT {EVENT_KEYS}, count(*) AS entrants, count(*) FILTER (unseen_driver) AS unseen_drivers,
           count(*) FILTER (unseen_team) AS unseen_teams,
           count(*) FILTER (unseen_driver AND unseen_team) AS unseen_both,
           count(*) - count(best_qual_time) AS untimed
    FROM {feature_matrices(single_run_config(any_round=True))} WHERE split = 'target' GROUP BY ALL"""

FEATURE_PROFILE = f"""
    SELECT split, feature, count(driver) AS n, count(driver) - count(value) AS missing,
           avg(value) AS mean_value, min(value) AS min_value, median(value) AS median_value,
           max(value) AS max_value
    FROM (SELECT unnest(['train', 'target']) AS split, feature FROM {FEATURE_NAMES})
    LEFT JOIN {FEATURE_VALUES} USING (split, feature) GROUP BY ALL"""
