"""Build one row per event and driver with the team, best lap times and qualifying position.

Laps and results are mapped to partial entries, unioned and merged in a single aggregation, which
avoids joining the two tables. Further partial entries can be merged in any order and any number
of times, so streaming jobs can update entries incrementally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polewright.columns import (
    ENTRANT_KEYS,
    EVENT_KEYS,
    GAP_COLUMNS,
    LABEL_COLUMN,
    PRACTICE_SESSIONS,
    QUALIFYING,
    session_column_name,
)
from polewright.functions.values import duration_seconds
from polewright.operators.laps import (
    attach_practice_gaps,
    min_lap_time_in_session,
    drop_null_event_keys,
)
from polewright.operators.results import filter_valid_results
from polewright.operators.sessions import EventSelection, is_session, filter_qualifying
from polewright.relational.joins import union_by_name, semi_join

LABELLED_COLUMNS = (*ENTRANT_KEYS, "constructor", "best_qual_time", LABEL_COLUMN)

# Maps each column taken from a driver's first row to the column that orders those rows.
_FIRST_VALUE_ORDER_COLUMNS = {
    "constructor": "first_lap_seq",
    LABEL_COLUMN: "result_seq",
}


def build_lap_entries(laps: DataFrame, practice: Sequence[str] = ()) -> DataFrame:
    """Aggregate laps into one partial entry per event, driver and team. Laps with a null driver are kept."""
    session_laps = laps.where(is_session(QUALIFYING, *practice))
    return session_laps.groupBy(*ENTRANT_KEYS, F.col("team").alias("constructor")).agg(
        F.min(F.when(is_session(QUALIFYING), F.col("lap_seq"))).alias("first_lap_seq"),
        *(
            min_lap_time_in_session(session_type, "best_ms")
            for session_type in (QUALIFYING, *practice)
        ),
    )


def build_result_entries(results: DataFrame) -> DataFrame:
    """Return one partial entry per valid qualifying result row."""
    return filter_valid_results(filter_qualifying(results)).select(
        *ENTRANT_KEYS, "result_seq", F.col("position").alias(LABEL_COLUMN)
    )


def combine_entries(partial: DataFrame) -> DataFrame:
    """Merge entries by event and driver, taking the first team and position and the minimum of other columns."""

    def build_agg_expr(name: str) -> Column:
        order_column = _FIRST_VALUE_ORDER_COLUMNS.get(name)
        return (F.min_by(name, order_column) if order_column else F.min(name)).alias(
            name
        )

    return partial.groupBy(*ENTRANT_KEYS).agg(
        *(build_agg_expr(name) for name in partial.columns if name not in ENTRANT_KEYS)
    )


def with_best_qual_time(entries: DataFrame) -> DataFrame:
    return entries.withColumn("best_qual_time", duration_seconds("q_best_ms"))


def filter_labelled_entries(entries: DataFrame) -> DataFrame:
    """Keep entries that have both a qualifying lap (timed or not) and a position."""
    is_complete = F.isnotnull("first_lap_seq") & F.isnotnull(LABEL_COLUMN)
    return with_best_qual_time(entries.where(is_complete))


def join_results(lap_entries: DataFrame, results: DataFrame) -> DataFrame:
    """Add positions to the output of ``build_lap_entries``, keeping only drivers with a result."""
    return filter_labelled_entries(
        combine_entries(union_by_name(lap_entries, build_result_entries(results)))
    )


def drop_unknown_team(entries: DataFrame) -> DataFrame:
    """Drop drivers whose first lap has a null team, even if a later lap has a team."""
    return entries.where(F.isnotnull("constructor"))


def training_rows(history: EventSelection) -> DataFrame:
    """Return one labelled row per history event and driver whose first qualifying lap has a non-null team."""
    lap_entries, fastest_laps = _aggregate_entries_and_fastest_laps(history.lap_scan)
    return _with_gaps(
        join_results(lap_entries, history.result_scan), fastest_laps, history.events
    )


def build_training_rows_from_entries(
    entries: DataFrame, events: DataFrame
) -> DataFrame:
    """Build ``training_rows`` output for the given events from stored entries with all laps and results merged."""
    return _with_gaps(
        filter_labelled_entries(entries),
        entries.groupBy(*EVENT_KEYS).agg(*_fastest_practice_lap_aggs()),
        events,
    )


def target_rows(target: EventSelection) -> DataFrame:
    """Return one labelled row per target event and driver. Unlike in training, drivers with a null team are kept."""
    entries = join_results(build_lap_entries(target.lap_scan), target.result_scan)
    return semi_join(entries, target.events, EVENT_KEYS).select(*LABELLED_COLUMNS)


def _aggregate_entries_and_fastest_laps(laps: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute partial entries and each event's fastest practice laps in a single scan of the laps.

    Spark reuses the shared subplan only if it is identical in both branches. The null filters that
    a join would infer for one branch are therefore applied to both, and events are filtered on the
    qualifying columns to prevent those columns from being pruned.
    """
    lap_entries = build_lap_entries(drop_null_event_keys(laps), PRACTICE_SESSIONS)
    fastest_laps = lap_entries.groupBy(*EVENT_KEYS).agg(
        F.count(F.coalesce("first_lap_seq", "q_best_ms")).alias("qualifiers"),
        *_fastest_practice_lap_aggs(),
    )
    return lap_entries, fastest_laps.where("qualifiers > 0")


def _fastest_practice_lap_aggs() -> list[Column]:
    return [
        F.min(session_column_name(session_type, "best_ms")).alias(
            session_column_name(session_type, "fastest_ms")
        )
        for session_type in PRACTICE_SESSIONS
    ]


def _with_gaps(
    entries: DataFrame, fastest_laps: DataFrame, events: DataFrame
) -> DataFrame:
    df = attach_practice_gaps(drop_unknown_team(entries), fastest_laps, events)
    return df.select(
        *ENTRANT_KEYS, "constructor", "best_qual_time", *GAP_COLUMNS, LABEL_COLUMN
    )
