"""DuckDB reference SQL for the ``evaluation`` queries."""

from polewright.queries.common_sql import (
    EVENT_KEYS,
    FEATURE_NAMES,
    FEATURE_VALUES,
    SESSION_KEYS,
    first_valid_results,
    metrics,
    round_to_six_decimals,
    training_rows,
)
from polewright.queries.features_sql import PRE_QUALIFYING_FEATURES

SCORED_FORECASTS = f"""(
    SELECT {EVENT_KEYS}, forecaster, driver, tipped_position AS predicted_position, label AS actual_position,
           row_number() OVER (PARTITION BY {EVENT_KEYS}, forecaster ORDER BY tipped_position, driver)::INT
               AS predicted_rank,
           team_name
    FROM (SELECT DISTINCT * FROM forecasts WHERE isfinite(tipped_position))
    JOIN {first_valid_results()} USING ({EVENT_KEYS}, driver)
    WHERE session_type = 'Q')"""

PREDICTED_GRIDS = f"SELECT * EXCLUDE team_name FROM {SCORED_FORECASTS}"

PUBLISHED_PREDICTIONS = f"""
    SELECT row_number() OVER (ORDER BY predicted_position, driver, {EVENT_KEYS}, forecaster) AS place,
           * EXCLUDE (predicted_rank, team_name)
    FROM {SCORED_FORECASTS}"""

FORECASTER_METRICS = f"SELECT * FROM {metrics(SCORED_FORECASTS, 'forecaster')}"

GRID_METRICS = f"SELECT * FROM {metrics(SCORED_FORECASTS, f'{EVENT_KEYS}, forecaster')}"

LEADERBOARD = f"""
    SELECT season, forecaster, count(*) AS events, avg(mae) AS mean_mae, avg(spearman) AS mean_spearman,
           count(*) FILTER (actual_position = 1) AS poles_called,
           rank() OVER (PARTITION BY season ORDER BY {round_to_six_decimals("avg(mae)")})::INT AS standing
    FROM ({GRID_METRICS}) JOIN {SCORED_FORECASTS} USING ({EVENT_KEYS}, forecaster)
    WHERE predicted_rank = 1 GROUP BY season, forecaster"""

ERROR_BY_TEAM = f"""
    SELECT season, team_name, count(*) AS n, avg(abs(predicted_position - actual_position)) AS mae,
           max(abs(predicted_position - actual_position)) AS worst_error,
           avg(predicted_position) AS mean_predicted, avg(actual_position) AS mean_actual,
           count(*) FILTER (predicted_position < actual_position) AS overrated
    FROM {SCORED_FORECASTS} GROUP BY ALL"""

CALIBRATION = f"""
    SELECT forecaster, round(predicted_position) + 0e0 AS tipped_place, count(*) AS n,
           avg(predicted_position) AS mean_predicted, avg(actual_position) AS mean_actual,
           count(*) FILTER (round(predicted_position) = actual_position) AS exact_hits
    FROM {SCORED_FORECASTS} GROUP BY ALL"""

ERROR_BY_TIMING = f"""
    SELECT forecaster,
           CASE WHEN issued_at < began THEN 'before' WHEN issued_at >= began THEN 'after' ELSE 'unknown' END
               AS timing,
           count(*) AS n, avg(abs(predicted_position - actual_position)) AS mae
    FROM {SCORED_FORECASTS} JOIN (SELECT DISTINCT * FROM forecasts) USING ({EVENT_KEYS}, forecaster, driver)
    LEFT JOIN (SELECT {EVENT_KEYS}, min(ended_at) AS began FROM laps WHERE session_type = 'Q' GROUP BY ALL)
        USING ({EVENT_KEYS})
    GROUP BY ALL"""

CONSENSUS = f"""
    WITH tips AS (
        SELECT *, (count(label) OVER earlier + 1)
                  / (coalesce(sum(pow(tipped_position - label, 2)) OVER earlier, 0) + 25) AS weight
        FROM (SELECT DISTINCT * FROM forecasts WHERE isfinite(tipped_position))
        LEFT JOIN (FROM {first_valid_results()} WHERE session_type = 'Q') USING ({EVENT_KEYS}, driver)
        WINDOW earlier AS (
            PARTITION BY forecaster ORDER BY season, round GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    SELECT {EVENT_KEYS}, driver, count(*) AS tips, sum(weight * tipped_position) / sum(weight) AS predicted_position,
           min(label) AS actual_position
    FROM tips GROUP BY ALL"""

PRIOR_FORM_METRICS = f"""
    WITH guesses AS (
        SELECT season, predictor, {round_to_six_decimals("value")} AS guess, qual_position FROM ({PRE_QUALIFYING_FEATURES})
        UNPIVOT (value FOR predictor IN (driver_prior_mean, constructor_strength)))
    SELECT * FROM {metrics("guesses", "season, predictor", "guess", "qual_position")}"""

PRACTICE_PREDICTIVENESS = f"""
    WITH gaps AS (
        FROM {training_rows()}
        UNPIVOT (gap FOR session_type IN (fp1_gap AS 'FP1', fp2_gap AS 'FP2', fp3_gap AS 'FP3')))
    SELECT season, session_type, count(*) AS events, sum(n)::BIGINT AS entries, avg(spearman) AS mean_spearman
    FROM {metrics("gaps", SESSION_KEYS, "gap", "qual_position")} WHERE spearman IS NOT NULL GROUP BY ALL"""

FEATURE_RANK_CORRELATIONS = f"""
    WITH rounded AS (
        SELECT feature, {round_to_six_decimals("value")} AS guess, qual_position
        FROM {FEATURE_VALUES} WHERE split = 'train' AND value IS NOT NULL)
    SELECT feature, coalesce(n, 0) AS n, spearman
    FROM {FEATURE_NAMES} LEFT JOIN {metrics("rounded", "feature", "guess", "qual_position")} USING (feature)"""
