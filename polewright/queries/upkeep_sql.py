"""DuckDB SQL equivalents of the ``upkeep`` queries, each written as a full recompute."""

from polewright.queries.common_sql import (
    EVENT_KEYS,
    FINITE_POSITION,
    SESSION_KEYS,
    eligible_team_results,
    filter_history_seasons,
    strengths,
    training_rows,
)

AMENDED_RESULTS = f"""
    WITH rulings AS (
        FROM result_amendments
        QUALIFY row_number() OVER (
            PARTITION BY {SESSION_KEYS}, result_seq ORDER BY issued_at DESC, amendment_id DESC) = 1)
    SELECT {SESSION_KEYS}, result_seq, driver, team_name, {FINITE_POSITION} AS position, amendment_id
    FROM rulings WHERE NOT withdrawn
    UNION
    SELECT {SESSION_KEYS}, result_seq, driver, team_name, {FINITE_POSITION}, NULL
    FROM session_results ANTI JOIN rulings USING ({SESSION_KEYS}, result_seq)"""

STRENGTHS_BEFORE_AND_AFTER = f"""
    WITH unamended AS (SELECT DISTINCT * FROM session_results), amended AS ({AMENDED_RESULTS})
    SELECT constructor, earlier.constructor_strength AS strength_before,
           later.constructor_strength AS strength_after
    FROM {strengths(filter_history_seasons(eligible_team_results("unamended")), 2025)} AS earlier
    FULL JOIN {strengths(filter_history_seasons(eligible_team_results("amended")), 2025)} AS later USING (constructor)"""

_FIRST_ARRIVALS = (
    f"QUALIFY received_at = min(received_at) OVER (PARTITION BY {SESSION_KEYS})"
)

LATE_ROW_CHANGES = f"""
    WITH first_laps AS (FROM laps {_FIRST_ARRIVALS}), first_results AS (FROM session_results {_FIRST_ARRIVALS}),
    earlier AS {filter_history_seasons(training_rows("first_laps", "first_results"))},
    later AS {filter_history_seasons(training_rows())}
    SELECT {EVENT_KEYS}, driver, outcome, constructor, best_qual_time, fp1_gap, fp2_gap, fp3_gap, qual_position
    FROM (SELECT *, 'inserted' AS outcome FROM later ANTI JOIN earlier USING ({EVENT_KEYS}, driver)
          UNION ALL SELECT *, 'deleted' FROM earlier ANTI JOIN later USING ({EVENT_KEYS}, driver)
          UNION ALL SELECT *, 'unchanged' FROM (FROM later INTERSECT FROM earlier)
          UNION ALL SELECT *, 'updated' FROM (FROM later EXCEPT FROM earlier)
                    SEMI JOIN earlier USING ({EVENT_KEYS}, driver))"""
