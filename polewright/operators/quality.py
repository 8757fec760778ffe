"""Data quality reports on rows that the feature job skips, treats as missing or fills with a fallback."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polewright.columns import ENTRANT_KEYS, EVENT_KEYS, SESSION_KEYS
from polewright.functions.lap_sets import (
    count_bits,
    sequence_bitmap_agg,
    sequence_block,
)
from polewright.functions.values import duration_seconds, gap_millis, position_label
from polewright.operators.laps import build_session_entries, drop_null_drivers
from polewright.operators.results import get_first_results
from polewright.operators.sessions import (
    get_event_status,
    get_loaded_sessions,
    filter_qualifying,
    get_scheduled_events,
)
from polewright.relational.joins import union_by_name, lookup
from polewright.sources.tables import TimingTables


def count_timing_rows(tables: TimingTables) -> DataFrame:
    """Count total, duplicate, unloaded, unscheduled and incomplete rows per table and season."""
    block_counts = union_by_name(
        _count_rows_by_block(
            tables.laps, "laps", "lap_seq", "team", F.col("lap_time_ms")
        ),
        _count_rows_by_block(
            tables.results,
            "session_results",
            "result_seq",
            "team_name",
            position_label("position"),
        ),
    )
    block_counts = lookup(
        block_counts,
        get_loaded_sessions(tables.loads).withColumn("loaded", F.lit(True)),
        SESSION_KEYS,
    )
    block_counts = lookup(
        block_counts,
        get_scheduled_events(tables.schedule).withColumn("scheduled", F.lit(True)),
        EVENT_KEYS,
    )

    def count_unflagged_rows(flag_col: str) -> Column:
        return F.sum(F.when(F.col(flag_col), 0).otherwise(F.col("rows")))

    return block_counts.groupBy("source", "season").agg(
        F.sum("rows").alias("total_rows"),
        (F.sum("rows") - count_bits("bits")).alias("repeated_rows"),
        count_unflagged_rows("loaded").alias("unloaded_rows"),
        count_unflagged_rows("scheduled").alias("unscheduled_rows"),
        *(
            F.sum(column).alias(column)
            for column in ("no_driver", "no_team", "no_value")
        ),
    )


def _count_rows_by_block(
    df: DataFrame, source: str, seq_col: str, team_col: str, value: Column
) -> DataFrame:
    """Count rows and nulls per session and sequence block. Rows sharing a sequence number are duplicates."""
    return df.groupBy(*SESSION_KEYS, sequence_block(seq_col).alias("block")).agg(
        F.lit(source).alias("source"),
        F.count("*").alias("rows"),
        sequence_bitmap_agg(seq_col).alias("bits"),
        F.count_if(F.isnull("driver")).alias("no_driver"),
        F.count_if(F.isnull(team_col)).alias("no_team"),
        F.count_if(value.isNull()).alias("no_value"),
    )


def compute_entrant_attrition(tables: TimingTables) -> DataFrame:
    """Count qualifying entrants per season by outcome: kept for training, or the reason they were dropped."""
    lap_entries = build_session_entries(filter_qualifying(tables.laps)).select(
        *ENTRANT_KEYS, "first_lap_seq", "constructor"
    )
    result_entries = drop_null_drivers(filter_qualifying(tables.results)).select(
        *ENTRANT_KEYS, "result_seq", position_label("position").alias("position")
    )
    required_columns = {
        "no_laps": "first_lap_seq",
        "no_result": "result_seq",
        "no_position": "position",
        "no_team": "constructor",
    }
    drop_reason = F.coalesce(
        *(
            F.when(F.count(column) == 0, reason)
            for reason, column in required_columns.items()
        )
    )
    entrants = (
        union_by_name(lap_entries, result_entries)
        .groupBy(*ENTRANT_KEYS)
        .agg(drop_reason.alias("lack"))
    )

    events = get_event_status(tables.schedule, filter_qualifying(tables.loads))
    outcome = (
        F.when(~F.col("scheduled").eqNullSafe(True), "unscheduled")
        .when(~F.col("q_loaded"), "not_loaded")
        .otherwise(F.coalesce("lack", F.lit("kept")))
    )
    entrant_counts = lookup(
        entrants.groupBy(*EVENT_KEYS, "lack").count(), events, EVENT_KEYS
    )
    return entrant_counts.groupBy("season", outcome.alias("outcome")).agg(
        F.sum("count").alias("entrants")
    )


def find_team_name_mismatches(laps: DataFrame, results: DataFrame) -> DataFrame:
    """Find team names that differ between a driver's first qualifying lap and first result row.

    Team strengths are keyed by the name in the results but looked up by the name in the laps, so
    each mismatched pair is a team that silently gets the wrong strength.
    """
    join_keys = [*SESSION_KEYS, "driver"]
    lap_teams = build_session_entries(filter_qualifying(laps)).select(
        *join_keys, F.col("constructor").alias("lap_team")
    )
    result_teams = get_first_results(
        drop_null_drivers(filter_qualifying(results)), ["team_name"]
    )
    team_names = lap_teams.join(
        result_teams.withColumnRenamed("team_name", "result_team"), join_keys
    )
    mismatches = team_names.where(~F.col("lap_team").eqNullSafe(F.col("result_team")))
    return mismatches.groupBy("lap_team", "result_team").agg(
        F.count("*").alias("entries"),
        F.min("season").alias("first_season"),
        F.max("season").alias("last_season"),
    )


def count_cold_starts(encoded_targets: DataFrame) -> DataFrame:
    """Count the entrants per target event that use a fallback encoding or have no qualifying time."""
    return encoded_targets.groupBy(*EVENT_KEYS).agg(
        F.count("*").alias("entrants"),
        F.count_if("unseen_driver").alias("unseen_drivers"),
        F.count_if("unseen_team").alias("unseen_teams"),
        F.count_if(F.col("unseen_driver") & F.col("unseen_team")).alias("unseen_both"),
        F.count_if(F.isnull("best_qual_time")).alias("untimed"),
    )


def compute_deleted_lap_impact(laps: DataFrame) -> DataFrame:
    """Count drivers whose best lap was deleted by officials, per season and session type.

    ``entries`` counts drivers with a timed lap in a session. Of those, ``only_deleted`` have no valid
    time, and ``flattered`` have a slower best valid time, on average by ``mean_gain_seconds``.
    """
    valid_lap_time = F.when(~F.col("deleted").eqNullSafe(True), F.col("lap_time_ms"))
    entries = (
        laps.dropna(subset=["driver", "lap_time_ms"])
        .groupBy(*SESSION_KEYS, "driver")
        .agg(gap_millis(F.min(valid_lap_time), F.min("lap_time_ms")).alias("gain"))
    )
    positive_gain = F.when(F.col("gain") > 0, F.col("gain"))
    return entries.groupBy("season", "session_type").agg(
        F.count("*").alias("entries"),
        F.count_if(F.isnull("gain")).alias("only_deleted"),
        F.count(positive_gain).alias("flattered"),
        duration_seconds(F.avg(positive_gain)).alias("mean_gain_seconds"),
    )
