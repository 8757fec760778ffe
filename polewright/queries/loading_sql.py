"""DuckDB SQL equivalents of the ``loading`` queries."""

from polewright.queries.common_sql import (
    EVENT_KEYS,
    FINITE_POSITION,
    LOADED_SESSIONS,
    SESSION_KEYS,
    USABLE_EVENTS,
    first_valid_results,
    filter_history_seasons,
    session_drivers,
)

_LOADED_ROWS = f"""(
    FROM (SELECT {SESSION_KEYS}, 'lap' AS row_kind, lap_seq AS seq, driver, team, lap_time_ms, NULL AS position
          FROM laps
          UNION ALL
          SELECT {SESSION_KEYS}, 'result', result_seq, driver, team_name, NULL, {FINITE_POSITION}
          FROM session_results WHERE session_type = 'Q')
    JOIN {LOADED_SESSIONS} USING ({SESSION_KEYS}))"""

SCHEDULED_EVENTS = (
    f"SELECT DISTINCT {EVENT_KEYS} FROM {filter_history_seasons('event_schedule')}"
)

HISTORY_LAPS_AND_RESULTS = f"""
    SELECT * FROM {_LOADED_ROWS} JOIN {filter_history_seasons(USABLE_EVENTS)} USING ({EVENT_KEYS})
    WHERE session_type IN ('Q', 'FP1', 'FP2', 'FP3')"""

HISTORY_ROW_COUNTS = f"""
    WITH lap_counts AS (
        SELECT {SESSION_KEYS}, count(lap_seq) AS n FROM {LOADED_SESSIONS} LEFT JOIN laps USING ({SESSION_KEYS})
        GROUP BY ALL),
    sheets AS (SELECT {EVENT_KEYS}, count(*) AS lines FROM session_results WHERE session_type = 'Q' GROUP BY ALL)
    SELECT {EVENT_KEYS}, coalesce(lines, 0) AS result_rows,
           max(n) FILTER (session_type = 'Q') AS q_laps, max(n) FILTER (session_type = 'FP1') AS fp1_laps,
           max(n) FILTER (session_type = 'FP2') AS fp2_laps, max(n) FILTER (session_type = 'FP3') AS fp3_laps
    FROM {filter_history_seasons(USABLE_EVENTS)} JOIN lap_counts USING ({EVENT_KEYS}) LEFT JOIN sheets USING ({EVENT_KEYS})
    GROUP BY ALL"""

TARGET_LAPS_AND_RESULTS = f"""
    SELECT * EXCLUDE (season, round, session_type) FROM {_LOADED_ROWS}
    WHERE season = 2025 AND round = 24 AND session_type = 'Q'"""

SKIPPED_HISTORY = f"""
    WITH expected AS (
        SELECT DISTINCT 'event' AS skipped, {EVENT_KEYS}, 'Q' AS session_type FROM {filter_history_seasons("event_schedule")}
        UNION ALL
        SELECT 'practice', {EVENT_KEYS}, unnest(['FP1', 'FP2', 'FP3']) FROM {filter_history_seasons(USABLE_EVENTS)}),
    series AS (SELECT series_id FROM event_schedule UNION SELECT series_id FROM session_loads)
    SELECT skipped, {SESSION_KEYS}, count(load_id) AS attempts,
           first(error_text ORDER BY attempted_at DESC, load_id DESC) AS last_error
    FROM expected ANTI JOIN {LOADED_SESSIONS} USING ({SESSION_KEYS}) LEFT JOIN session_loads USING ({SESSION_KEYS})
    GROUP BY ALL
    UNION ALL
    SELECT 'season', series_id, season, NULL, NULL, 0, NULL
    FROM (SELECT series_id, unnest([2022, 2023, 2024]) AS season FROM series)
    ANTI JOIN event_schedule USING (series_id, season)"""

_DELIVERIES = """(
    SELECT *, CASE
        WHEN series_id IS NULL OR season IS NULL OR round IS NULL OR session_type IS NULL THEN 'no_session'
        WHEN json_type(document, '$.laps') = 'ARRAY' AND json_type(document, '$.results') = 'ARRAY' THEN NULL
        ELSE 'malformed' END AS defect
    FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS document FROM session_feed))"""

_DELIVERY_STATUSES = f"""(
    SELECT *, CASE
        WHEN defect IS NOT NULL THEN defect
        WHEN is_stored THEN 'stored'
        WHEN row_number() OVER (PARTITION BY {SESSION_KEYS}, defect ORDER BY received_at, delivery_id) > 1
            THEN 'superseded'
        ELSE 'accepted' END AS status
    FROM (SELECT DISTINCT * FROM {_DELIVERIES})
    LEFT JOIN (SELECT *, true AS is_stored FROM {LOADED_SESSIONS}) USING ({SESSION_KEYS}))"""

ACCEPTED_DELIVERIES = f"(FROM {_DELIVERY_STATUSES} WHERE status = 'accepted')"


def _unnest_json_array(deliveries: str, array_field: str) -> str:
    return f"""(
        SELECT delivery_id, {SESSION_KEYS}, generate_subscripts(items, 1) AS seq, unnest(items) AS item
        FROM (SELECT *, json_extract(document, '$.{array_field}[*]') AS items
              FROM {deliveries} WHERE defect IS NULL))"""


def delivered_laps(deliveries: str) -> str:
    return rf"""(
        SELECT delivery_id, {SESSION_KEYS}, seq AS lap_seq, item ->> 'Driver' AS driver, item ->> 'Team' AS team,
               CASE WHEN regexp_full_match(lap_time, '[0-9]{{1,3}}:[0-5][0-9]\.[0-9]{{3}}')
                    THEN split_part(lap_time, ':', 1)::BIGINT * 60000
                         + replace(split_part(lap_time, ':', 2), '.', '')::BIGINT END AS lap_time_ms
        FROM (SELECT *, item ->> 'LapTime' AS lap_time FROM {_unnest_json_array(deliveries, "laps")}))"""


def delivered_results(deliveries: str) -> str:
    return f"""(
        SELECT delivery_id, {SESSION_KEYS}, seq AS result_seq,
               item ->> 'Abbreviation' AS driver, item ->> 'TeamName' AS team_name,
               CASE WHEN regexp_full_match(item ->> 'Position', '[0-9]{{1,9}}')
                    THEN (item ->> 'Position')::DOUBLE END AS position
        FROM {_unnest_json_array(deliveries, "results")})"""


FEED_LAPS = f"SELECT DISTINCT * FROM {delivered_laps(_DELIVERIES)}"

STORED_AND_DELIVERED_RESULTS = f"""
    SELECT 'stored' AS origin, {SESSION_KEYS}, result_seq, driver, team_name, {FINITE_POSITION} AS position
    FROM session_results
    UNION ALL SELECT 'feed', * EXCLUDE delivery_id FROM {delivered_results(_DELIVERIES)}"""

DELIVERY_VERDICTS = f"""
    SELECT delivery_id, status,
           CASE WHEN defect IS NULL THEN json_array_length(document, '$.laps')::BIGINT END AS lap_rows,
           CASE WHEN defect IS NULL THEN json_array_length(document, '$.results')::BIGINT END AS result_rows
    FROM {_DELIVERY_STATUSES}"""

_LAP = f"{SESSION_KEYS}, lap_seq, driver, team, lap_time_ms"
_LINE = f"{SESSION_KEYS}, result_seq, driver, position"

_STORE = f"""
    accepted AS {ACCEPTED_DELIVERIES},
    stored_laps AS (
        SELECT {_LAP} FROM laps JOIN {LOADED_SESSIONS} USING ({SESSION_KEYS})
        UNION ALL SELECT {_LAP} FROM {delivered_laps("accepted")}),
    stored_results AS (
        SELECT {_LINE} FROM session_results JOIN {LOADED_SESSIONS} USING ({SESSION_KEYS})
        UNION ALL SELECT {_LINE} FROM {delivered_results("accepted")})"""

STORE_INVENTORY = f"""
    WITH {_STORE}
    SELECT {SESSION_KEYS}, delivery_id, coalesce(lap_count, 0) AS lap_rows, coalesce(lines, 0) AS result_rows,
           fastest_ms
    FROM (SELECT {SESSION_KEYS}, delivery_id FROM accepted UNION ALL SELECT *, NULL FROM {LOADED_SESSIONS})
    LEFT JOIN (SELECT {SESSION_KEYS}, count(*) AS lap_count, min(lap_time_ms) AS fastest_ms
               FROM stored_laps GROUP BY ALL) USING ({SESSION_KEYS})
    LEFT JOIN (SELECT {SESSION_KEYS}, count(*) AS lines FROM stored_results GROUP BY ALL) USING ({SESSION_KEYS})"""

# The compaction report, excluding file counts.
STORE_CHECKSUMS = f"""
    WITH {_STORE}
    SELECT inventory.*, coalesce(named, 0) AS drivers, mean_lap_ms
    FROM ({STORE_INVENTORY}) AS inventory
    LEFT JOIN (SELECT {SESSION_KEYS}, count(DISTINCT driver) AS named, avg(lap_time_ms) AS mean_lap_ms
               FROM stored_laps GROUP BY ALL) USING ({SESSION_KEYS})"""


def _driver_summaries(laps: str, results: str) -> str:
    return f"""(
        SELECT {SESSION_KEYS}, driver, true AS present, best_lap_ms, constructor, label
        FROM (SELECT {SESSION_KEYS}, driver FROM {laps} UNION SELECT {SESSION_KEYS}, driver FROM {results})
        LEFT JOIN {session_drivers(laps)} USING ({SESSION_KEYS}, driver)
        LEFT JOIN {first_valid_results(results)} USING ({SESSION_KEYS}, driver)
        WHERE driver IS NOT NULL)"""


STORED_AGAINST_LATEST = f"""
    WITH {_STORE},
    newest AS (
        FROM {_DELIVERIES} WHERE defect IS NULL
        QUALIFY row_number() OVER (PARTITION BY {SESSION_KEYS} ORDER BY received_at DESC, delivery_id DESC) = 1)
    SELECT {SESSION_KEYS}, driver, delivery_id,
           CASE WHEN l.present IS NULL THEN 'only_stored' WHEN s.present IS NULL THEN 'only_latest'
                WHEN s.best_lap_ms IS DISTINCT FROM l.best_lap_ms OR s.constructor IS DISTINCT FROM l.constructor
                     OR s.label IS DISTINCT FROM l.label THEN 'changed'
                ELSE 'same' END AS outcome,
           s.best_lap_ms AS stored_best_ms, l.best_lap_ms AS latest_best_ms,
           s.constructor AS stored_team, l.constructor AS latest_team,
           s.label AS stored_position, l.label AS latest_position
    FROM {_driver_summaries("stored_laps", "stored_results")} AS s
    FULL JOIN {_driver_summaries(delivered_laps("newest"), delivered_results("newest"))} AS l USING ({SESSION_KEYS}, driver)
    JOIN newest USING ({SESSION_KEYS})"""
