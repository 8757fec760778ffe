"""Shared SQL fragments for the DuckDB reference queries.

The reference queries favour readability over speed and share no code with the Spark jobs. They
expect each input table to be registered as a view of the same name.
"""

EVENT_KEYS = "series_id, season, round"
SESSION_KEYS = f"{EVENT_KEYS}, session_type"
FEATURES = "best_qual_time, driver_avg_qual_pos, constructor_strength, fp1_gap, fp2_gap, fp3_gap"

POSITION = "CASE WHEN isfinite(position) THEN try_cast(trunc(position) AS INT) END"
FINITE_POSITION = "CASE WHEN isfinite(position) THEN position END"

LOADED_SESSIONS = f"(SELECT DISTINCT {SESSION_KEYS} FROM session_loads WHERE loaded)"

USABLE_EVENTS = f"""(
    SELECT DISTINCT {EVENT_KEYS} FROM event_schedule JOIN {LOADED_SESSIONS} USING ({EVENT_KEYS})
    WHERE session_type = 'Q')"""


def weight(target_season: object) -> str:
    return f"""CASE {target_season} - season
        WHEN 1 THEN 1e0 WHEN 2 THEN 0.8e0 WHEN 3 THEN 0.6e0 WHEN 4 THEN 0.4e0 ELSE 0.2e0 END"""


def round_to_six_decimals(expr: str) -> str:
    """Round using decimal arithmetic, so that halfway values are represented exactly."""
    return f"round({expr}::DECIMAL(38, 10), 6)::DOUBLE"


def session_drivers(laps: str = "laps") -> str:
    """Aggregate laps to one row per session and non-null driver."""
    return f"""(
        SELECT {SESSION_KEYS}, driver,
               min(lap_seq) AS first_lap_seq, arg_min_null(team, lap_seq) AS constructor,
               count(DISTINCT team) AS teams_named, count(DISTINCT lap_seq) AS laps_driven,
               min(lap_time_ms) AS best_lap_ms,
               min(min(lap_time_ms)) OVER (PARTITION BY {SESSION_KEYS}) AS fastest_ms
        FROM {laps} GROUP BY {SESSION_KEYS}, driver QUALIFY driver IS NOT NULL)"""


def first_valid_results(results: str = "session_results") -> str:
    """Select the first result with a valid position per session and driver, adding that position as ``label``."""
    return f"""(
        SELECT *, {POSITION} AS label FROM {results} WHERE driver IS NOT NULL AND {POSITION} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {SESSION_KEYS}, driver ORDER BY result_seq) = 1)"""


def labelled_entrants(laps: str = "laps", results: str = "session_results") -> str:
    return f"""(
        SELECT {SESSION_KEYS}, driver, constructor, best_lap_ms / 1000e0 AS best_qual_time, label AS qual_position
        FROM {session_drivers(laps)} JOIN {first_valid_results(results)} USING ({SESSION_KEYS}, driver)
        WHERE session_type = 'Q')"""


def practice_gaps(laps: str = "laps") -> str:
    return f"""(
        SELECT {EVENT_KEYS}, driver,
               max(best_lap_ms - fastest_ms) FILTER (session_type = 'FP1') / 1000e0 AS fp1_gap,
               max(best_lap_ms - fastest_ms) FILTER (session_type = 'FP2') / 1000e0 AS fp2_gap,
               max(best_lap_ms - fastest_ms) FILTER (session_type = 'FP3') / 1000e0 AS fp3_gap
        FROM {session_drivers(laps)} JOIN {LOADED_SESSIONS} USING ({SESSION_KEYS})
        WHERE session_type IN ('FP1', 'FP2', 'FP3') GROUP BY ALL)"""


def training_rows(laps: str = "laps", results: str = "session_results") -> str:
    """Select the training rows for every season, with all practice sessions enabled."""
    return f"""(
        SELECT {EVENT_KEYS}, driver, constructor, best_qual_time, fp1_gap, fp2_gap, fp3_gap, qual_position
        FROM {labelled_entrants(laps, results)}
        JOIN {USABLE_EVENTS} USING ({EVENT_KEYS})
        LEFT JOIN {practice_gaps(laps)} USING ({EVENT_KEYS}, driver)
        WHERE constructor IS NOT NULL)"""


def eligible_team_results(results: str = "session_results") -> str:
    """Select the result rows used for team statistics, across all seasons."""
    return f"""(
        SELECT series_id, season, team_name AS constructor, {POSITION} AS label
        FROM {results} JOIN {USABLE_EVENTS} USING ({EVENT_KEYS})
        WHERE session_type = 'Q' AND {POSITION} IS NOT NULL)"""


def strengths(
    team_results: str, target_season: object, keys: str = "constructor"
) -> str:
    return f"""(
        SELECT {keys}, sum(n)::BIGINT AS entries, count(*) AS seasons,
               sum(w * mean_position) / sum(w) AS constructor_strength
        FROM (SELECT {keys}, season, {weight(target_season)} AS w, count(*) AS n, avg(label) AS mean_position
              FROM {team_results} WHERE constructor IS NOT NULL AND season < {target_season} GROUP BY ALL)
        GROUP BY ALL)"""


def filter_history_seasons(relation: str) -> str:
    return f"(FROM {relation} WHERE season BETWEEN 2022 AND 2024)"


def metrics(
    relation: str, keys: str, x: str = "predicted_position", y: str = "actual_position"
) -> str:
    """Compute ``n``, ``mae`` and ``spearman`` for columns ``x`` and ``y``, grouped by ``keys``."""

    def mean_rank(column: str) -> str:
        tie_count = f"count(*) OVER (PARTITION BY {keys}, {column})"
        return f"rank() OVER (PARTITION BY {keys} ORDER BY {column}) + ({tie_count} - 1) / 2e0"

    return f"""(
        SELECT {keys}, count(*) AS n, avg(abs({x} - {y})) AS mae,
               CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr(x_rank, y_rank) END AS spearman
        FROM (SELECT *, {mean_rank(x)} AS x_rank, {mean_rank(y)} AS y_rank FROM {relation})
        GROUP BY {keys})"""


def feature_matrices(settings: str) -> str:
    """Build the training and target matrices for each row of ``settings``.

    ``settings`` has the leading columns of ``run_configs``, plus an ``any_round`` flag to target the whole season.
    """
    return f"""(
        WITH settings AS (FROM {settings}),
        history AS (
            SELECT config_id, {EVENT_KEYS}, driver, constructor, best_qual_time, qual_position,
                   CASE WHEN use_fp1 THEN fp1_gap END AS fp1_gap,
                   CASE WHEN use_fp2 THEN fp2_gap END AS fp2_gap,
                   CASE WHEN use_fp3 THEN fp3_gap END AS fp3_gap
            FROM {training_rows()} JOIN settings ON list_contains(history_seasons, season)),
        targets AS (
            SELECT config_id, {EVENT_KEYS}, driver, constructor, best_qual_time, qual_position
            FROM {labelled_entrants()} JOIN {LOADED_SESSIONS} USING ({SESSION_KEYS})
            JOIN settings ON season = target_season AND (any_round OR round = target_round)),
        counted AS (
            SELECT config_id, target_season, season, constructor, label
            FROM {eligible_team_results()}
            JOIN settings ON list_contains(history_seasons, season) AND season < target_season),
        drivers AS (SELECT config_id, driver, avg(qual_position) AS driver_mean FROM history GROUP BY ALL),
        fallbacks AS (
            SELECT config_id, driver_fallback, coalesce(pooled, 10e0) AS constructor_fallback,
                   fp1_mean, fp2_mean, fp3_mean
            FROM settings
            LEFT JOIN (SELECT config_id, avg(driver_mean) AS driver_fallback FROM drivers GROUP BY ALL)
                USING (config_id)
            LEFT JOIN (SELECT config_id, avg(label) AS pooled FROM counted GROUP BY ALL) USING (config_id)
            LEFT JOIN (SELECT config_id, avg(fp1_gap) AS fp1_mean, avg(fp2_gap) AS fp2_mean,
                              avg(fp3_gap) AS fp3_mean FROM history GROUP BY ALL) USING (config_id))
        SELECT config_id, split, {EVENT_KEYS}, driver, best_qual_time,
               coalesce(driver_mean, driver_fallback) AS driver_avg_qual_pos,
               coalesce(teams.constructor_strength, constructor_fallback) AS constructor_strength,
               coalesce(fp1_gap, fp1_mean) AS fp1_gap,
               coalesce(fp2_gap, fp2_mean) AS fp2_gap,
               coalesce(fp3_gap, fp3_mean) AS fp3_gap,
               qual_position,
               driver_mean IS NULL AS unseen_driver, teams.constructor_strength IS NULL AS unseen_team
        FROM (SELECT 'train' AS split, * FROM history
              UNION ALL BY NAME SELECT 'target' AS split, * FROM targets)
        JOIN fallbacks USING (config_id)
        LEFT JOIN drivers USING (config_id, driver)
        LEFT JOIN {strengths("counted", "target_season", "config_id, constructor")} AS teams
            USING (config_id, constructor))"""


def single_run_config(
    first_season: int = 2022, use_fp3: bool = True, any_round: bool = False
) -> str:
    """Build a single settings row for ``feature_matrices``, targeting round 24 of 2025."""
    return f"""(
        SELECT 0 AS config_id, 2025 AS target_season, 24 AS target_round,
               range({first_season}, 2025) AS history_seasons,
               true AS use_fp1, true AS use_fp2, {use_fp3} AS use_fp3, {any_round} AS any_round)"""


MATRICES = feature_matrices(single_run_config())
FEATURE_VALUES = (
    f"(FROM {MATRICES} UNPIVOT INCLUDE NULLS (value FOR feature IN ({FEATURES})))"
)
FEATURE_NAMES = f"(SELECT unnest(string_split('{FEATURES}', ', ')) AS feature)"
