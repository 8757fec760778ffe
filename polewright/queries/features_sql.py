"""DuckDB reference SQL for the ``features`` queries."""

from polewright.queries.common_sql import (
    EVENT_KEYS,
    FEATURES,
    MATRICES,
    eligible_team_results,
    feature_matrices,
    filter_history_seasons,
    labelled_entrants,
    single_run_config,
    strengths,
    training_rows,
    weight,
)

LABELLED_ENTRANTS = f"SELECT * EXCLUDE session_type FROM {labelled_entrants()}"

TRAINING_ROWS = f"SELECT * FROM {filter_history_seasons(training_rows())}"

DRIVER_MEANS = f"""
    SELECT driver, count(*) AS events, avg(qual_position) AS driver_avg_qual_pos
    FROM ({TRAINING_ROWS}) GROUP BY driver"""

TEAM_SEASON_MEANS = f"""
    SELECT constructor, season, count(*) AS entries, avg(label) AS mean_position, {weight(2025)} AS weight
    FROM {eligible_team_results()} WHERE constructor IS NOT NULL AND season < 2025 GROUP BY constructor, season"""

TEAM_STRENGTHS = f"SELECT * EXCLUDE entries FROM {strengths(filter_history_seasons(eligible_team_results()), 2025)}"

STRENGTH_BACKFILL = f"""
    WITH history AS (
        FROM {eligible_team_results()}
        JOIN (SELECT DISTINCT season AS target_season FROM event_schedule) ON season < target_season)
    SELECT * EXCLUDE entries
    FROM {strengths("history", "target_season", "target_season, constructor")}
    JOIN (SELECT target_season, avg(label) AS constructor_fallback FROM history GROUP BY ALL)
        USING (target_season)"""

LINEAGE_STRENGTHS = f"""
    WITH RECURSIVE counted AS (FROM {eligible_team_results()} WHERE constructor IS NOT NULL AND season < 2025),
    links AS (
        SELECT unnest([old_name, new_name]) AS one, unnest([new_name, old_name]) AS other
        FROM team_renames WHERE old_name IS NOT NULL AND new_name IS NOT NULL),
    reachable(team_name, reached) AS (
        SELECT one, one FROM (SELECT one FROM links UNION SELECT constructor FROM counted)
        UNION SELECT team_name, other FROM reachable JOIN links ON one = reached),
    members AS (SELECT team_name, min(reached) AS lineage FROM reachable GROUP BY ALL),
    pooled AS (FROM counted JOIN members ON constructor = team_name)
    SELECT team_name, lineage, count(*) OVER (PARTITION BY lineage) AS names,
           constructor_strength AS lineage_strength
    FROM members LEFT JOIN {strengths("pooled", 2025, "lineage")} USING (lineage)"""

FALLBACKS = f"""
    SELECT (SELECT avg(driver_avg_qual_pos) FROM ({DRIVER_MEANS})) AS driver_fallback,
           (SELECT coalesce(avg(label), 10e0) FROM {filter_history_seasons(eligible_team_results())}) AS constructor_fallback,
           avg(fp1_gap) AS fp1_mean, avg(fp2_gap) AS fp2_mean, avg(fp3_gap) AS fp3_mean
    FROM ({TRAINING_ROWS})"""

TRAINING_MATRIX = f"SELECT {EVENT_KEYS}, driver, {FEATURES}, qual_position FROM {MATRICES} WHERE split = 'train'"

TARGET_MATRIX = f"SELECT {EVENT_KEYS}, driver, {FEATURES}, qual_position FROM {MATRICES} WHERE split = 'target'"

LONG_HISTORY_MATRICES = f"""
    SELECT split, {EVENT_KEYS}, driver, {FEATURES}, qual_position
    FROM {feature_matrices(single_run_config(first_season=2018, use_fp3=False))}"""

PRE_QUALIFYING_FEATURES = f"""
    SELECT {EVENT_KEYS}, driver, count(*) OVER earlier AS prior_events,
           avg(qual_position) OVER earlier AS driver_prior_mean,
           constructor_strength, fp1_gap, fp2_gap, fp3_gap, qual_position
    FROM {training_rows()}
    LEFT JOIN (SELECT *, target_season AS season FROM ({STRENGTH_BACKFILL})) USING (season, constructor)
    WINDOW earlier AS (
        PARTITION BY driver ORDER BY season, round GROUPS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

CONFIG_TARGET_MATRICES = f"""
    SELECT config_id, series_id, driver, {FEATURES}, qual_position
    FROM {feature_matrices("(SELECT *, false AS any_round FROM run_configs)")}
    QUALIFY split = 'target' AND bool_or(split = 'train') OVER (PARTITION BY config_id)"""
