"""Select the sessions a job processes and report the ones it skips."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polewright.columns import (
    EVENT_KEYS,
    QUALIFYING,
    SESSION_KEYS,
    SESSION_TYPES,
    WEEKEND_KEYS,
    session_column_name,
)
from polewright.errors import MissingDataError
from polewright.functions.values import finite_or_null
from polewright.relational.joins import union_by_name, semi_join
from polewright.relational.salting import salted_semi_join
from polewright.settings import FeatureSettings, normalize_seasons
from polewright.sources.tables import TimingTables


def is_session(*session_types: str) -> Column:
    return F.expr(f"session_type IN ({', '.join(map(repr, session_types))})")


def filter_qualifying(df: DataFrame) -> DataFrame:
    return df.where(is_session(QUALIFYING))


def filter_seasons(df: DataFrame, seasons: Iterable[int] | None) -> DataFrame:
    """Filter to the given seasons; ``None`` keeps all seasons."""
    return (
        df
        if seasons is None
        else df.where(F.col("season").isin(list(normalize_seasons(seasons))))
    )


def collect_weekends(df: DataFrame) -> list[tuple[int, int]]:
    """Collect the distinct (season, round) pairs in chronological order. The calendar bounds the result size."""
    return sorted(map(tuple, df.select(*WEEKEND_KEYS).distinct().collect()))


def in_weekends(weekends: Iterable[tuple[int, int]]) -> Column:
    """Build a predicate for the given weekends that can be pushed down to Parquet scans."""
    rounds_by_season = defaultdict(list)
    for season, round_number in weekends:
        rounds_by_season[season].append(f"{round_number:d}")
    clauses = (
        f"(season = {season:d} AND round IN ({', '.join(rounds)}))"
        for season, rounds in rounds_by_season.items()
    )
    return F.expr(" OR ".join(clauses) or "false")


def get_scheduled_events(
    schedule: DataFrame, seasons: Iterable[int] | None = None
) -> DataFrame:
    """Return the distinct scheduled events."""
    return filter_seasons(schedule, seasons).select(*EVENT_KEYS).distinct()


def get_loaded_sessions(loads: DataFrame) -> DataFrame:
    """Return the distinct sessions with a successful load, regardless of earlier or later failures."""
    return loads.where("loaded").select(*SESSION_KEYS).distinct()


def get_loaded_events(loads: DataFrame) -> DataFrame:
    """Return one row per event with a loaded session, with flags ``q_loaded``, ``fp1_loaded``, etc."""
    return loads.where("loaded").groupBy(*EVENT_KEYS).agg(*_loaded_flags())


def get_event_status(schedule: DataFrame, loads: DataFrame) -> DataFrame:
    """Return all scheduled or loaded events, with a ``scheduled`` flag and the ``get_loaded_events`` flags."""
    event_records = union_by_name(
        schedule.select(*EVENT_KEYS, F.lit(True).alias("scheduled")),
        loads.where("loaded").select(*SESSION_KEYS, F.lit(False).alias("scheduled")),
    )
    return event_records.groupBy(*EVENT_KEYS).agg(
        F.bool_or("scheduled").alias("scheduled"), *_loaded_flags()
    )


def _loaded_flags() -> list[Column]:
    return [
        (F.count_if(is_session(session_type)) > 0).alias(
            session_column_name(session_type, "loaded")
        )
        for session_type in SESSION_TYPES
    ]


def _explode_session_types(conditions: dict[str, Column]) -> Column:
    """Explode into one ``session_type`` row for each condition that is true."""
    session_types = F.array(
        *(
            F.when(condition, session_type)
            for session_type, condition in conditions.items()
        )
    )
    return F.explode(F.array_compact(session_types)).alias("session_type")


@dataclass(frozen=True)
class EventSelection:
    """Selected events with their laps and qualifying results.

    ``events`` flags the included sessions. The two scans are filtered only by season and session
    type, which can be pushed down to Parquet. Aggregating jobs should start from a scan and join
    the much smaller aggregate to ``events``; ``laps`` and ``results`` join at the row level.
    """

    events: DataFrame
    lap_scan: DataFrame
    result_scan: DataFrame

    @property
    def sessions(self) -> DataFrame:
        """One row per selected session."""
        loaded_flags = {
            session_type: F.col(session_column_name(session_type, "loaded"))
            for session_type in SESSION_TYPES
        }
        return self.events.select(*EVENT_KEYS, _explode_session_types(loaded_flags))

    @property
    def laps(self) -> DataFrame:
        """All laps of the selected sessions, including duplicates."""
        return salted_semi_join(self.lap_scan, self.sessions, SESSION_KEYS)

    @property
    def results(self) -> DataFrame:
        """All qualifying results of the selected events, including duplicates."""
        return salted_semi_join(self.result_scan, self.events, EVENT_KEYS)

    def where(self, condition: Column) -> EventSelection:
        """Filter the selection by a condition on the event columns."""
        return EventSelection(*(df.where(condition) for df in self._parts()))

    def only(self, events: DataFrame) -> EventSelection:
        """Restrict the selection to a small set of distinct events, scanning only their weekends."""
        pruned = self.where(in_weekends(collect_weekends(events)))
        scans = (
            salted_semi_join(scan, events, EVENT_KEYS)
            for scan in (pruned.lap_scan, pruned.result_scan)
        )
        return EventSelection(semi_join(pruned.events, events, EVENT_KEYS), *scans)

    def row_counts(self) -> DataFrame:
        """Count each event's results and its laps per session. Missing sessions get a null lap count."""
        combined = union_by_name(
            self.lap_scan.select(*SESSION_KEYS),
            self.result_scan.select(*EVENT_KEYS, F.lit(True).alias("is_result")),
        )
        counts = combined.groupBy(*EVENT_KEYS).agg(
            F.count("is_result").alias("result_rows"),
            *(
                F.count_if(is_session(session_type)).alias(session_type)
                for session_type in SESSION_TYPES
            ),
        )
        return self.events.join(counts, list(EVENT_KEYS), "left").select(
            *EVENT_KEYS,
            F.zeroifnull("result_rows").alias("result_rows"),
            *(
                F.when(
                    F.col(session_column_name(session_type, "loaded")),
                    F.zeroifnull(session_type),
                ).alias(session_column_name(session_type, "laps"))
                for session_type in SESSION_TYPES
            ),
        )

    def _parts(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        return self.events, self.lap_scan, self.result_scan


def union_laps_and_results(
    laps: DataFrame, results: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Union laps and results, tagging each row with ``row_kind``. Non-finite positions become null."""

    def get_common_columns(
        row_kind: str, seq_col: str, team_col: str
    ) -> list[Column | str]:
        row_kind_expr = F.lit(row_kind).alias("row_kind")
        return [
            *SESSION_KEYS,
            row_kind_expr,
            F.col(seq_col).alias("seq"),
            *also,
            "driver",
            F.col(team_col).alias("team"),
        ]

    position = finite_or_null("position").alias("position")
    return union_by_name(
        laps.select(*get_common_columns("lap", "lap_seq", "team"), "lap_time_ms"),
        results.select(
            *get_common_columns("result", "result_seq", "team_name"), position
        ),
    )


def select_history(
    tables: TimingTables,
    seasons: Sequence[int] | None = None,
    practice: Sequence[str] = (),
) -> EventSelection:
    """Select scheduled events whose qualifying loaded, with their enabled and loaded practice sessions.

    A failed qualifying load excludes the whole event; a failed practice load excludes only that session.
    """
    session_filter = is_session(QUALIFYING, *practice)
    loads = filter_seasons(tables.loads, seasons).where(session_filter)
    status = get_event_status(filter_seasons(tables.schedule, seasons), loads)
    return EventSelection(
        events=status.where("scheduled AND q_loaded").drop("scheduled"),
        lap_scan=filter_seasons(tables.laps, seasons).where(session_filter),
        result_scan=filter_qualifying(filter_seasons(tables.results, seasons)),
    )


def select_qualifying(tables: TimingTables) -> EventSelection:
    """Select all loaded qualifying sessions, scheduled or not, without practice sessions."""
    return EventSelection(
        get_loaded_events(filter_qualifying(tables.loads)),
        filter_qualifying(tables.laps),
        filter_qualifying(tables.results),
    )


def get_target_keys(settings: FeatureSettings) -> dict[str, int]:
    """Return the event key columns specified in the settings, mapped to their values."""
    values = (settings.target_series, settings.target_season, settings.target_round)
    return {
        column: value
        for column, value in zip(EVENT_KEYS, values)
        if value is not None or column == "season"
    }


def is_target(settings: FeatureSettings) -> Column:
    """Build a predicate for the target season, optionally restricted to one round and/or series."""
    return reduce(
        and_,
        (F.col(column) == value for column, value in get_target_keys(settings).items()),
    )


def select_target(tables: TimingTables, settings: FeatureSettings) -> EventSelection:
    """Select the loaded qualifying sessions to predict."""
    return select_qualifying(tables).where(is_target(settings))


def load_history(tables: TimingTables, settings: FeatureSettings) -> EventSelection:
    """Return the configured history, or raise ``MissingDataError`` if it has no usable events."""
    history = select_history(tables, settings.history_seasons, settings.practice)
    if history.events.isEmpty():
        raise MissingDataError(
            f"No scheduled qualifying is loaded for seasons {settings.history_seasons}"
        )
    return history


def load_target(tables: TimingTables, settings: FeatureSettings) -> EventSelection:
    """Return the configured target, or raise ``MissingDataError`` if it has no loaded sessions."""
    target = select_target(tables, settings)
    if target.events.isEmpty():
        description = ", ".join(
            f"{column} {value}" for column, value in get_target_keys(settings).items()
        )
        raise MissingDataError(f"No target qualifying is loaded for {description}")
    return target


def find_skipped_history(tables: TimingTables, settings: FeatureSettings) -> DataFrame:
    """Find the seasons, events and practice sessions missing from the history, each with its last error."""
    seasons = settings.history_seasons
    return union_by_name(
        _find_skipped_sessions(
            filter_seasons(tables.schedule, seasons),
            filter_seasons(tables.loads, seasons),
            settings.practice,
        ),
        _find_skipped_seasons(tables, seasons),
    )


def find_failed_sessions(loads: DataFrame) -> DataFrame:
    """Find sessions whose load attempts all failed, with their ``attempts`` and ``last_error``."""
    return _aggregate_load_failures(loads).join(
        get_loaded_sessions(loads), list(SESSION_KEYS), "left_anti"
    )


def error_reason() -> Column:
    """Extract the first line of ``last_error``, used to group errors that differ only in their details."""
    return F.substring_index("last_error", "\n", 1).alias("reason")


def get_distinct_series(tables: TimingTables) -> DataFrame:
    """Return the distinct series IDs across the schedule and loads tables."""
    return union_by_name(
        tables.schedule.select("series_id"), tables.loads.select("series_id")
    ).distinct()


def _aggregate_load_failures(loads: DataFrame) -> DataFrame:
    return (
        loads.where(~F.col("loaded"))
        .groupBy(*SESSION_KEYS)
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("error_text", F.struct("attempted_at", "load_id")).alias(
                "last_error"
            ),
        )
    )


def _find_skipped_sessions(
    schedule: DataFrame, loads: DataFrame, practice: Sequence[str]
) -> DataFrame:
    skip_conditions = {
        session_type: F.col("q_loaded")
        & ~F.col(session_column_name(session_type, "loaded"))
        for session_type in practice
    }
    skip_conditions[QUALIFYING] = ~F.col("q_loaded")
    skipped = (
        get_event_status(schedule, loads)
        .where("scheduled")
        .select(*EVENT_KEYS, _explode_session_types(skip_conditions))
    )
    return skipped.join(
        _aggregate_load_failures(loads), list(SESSION_KEYS), "left"
    ).select(
        F.when(is_session(QUALIFYING), "event").otherwise("practice").alias("skipped"),
        *SESSION_KEYS,
        F.zeroifnull("attempts").alias("attempts"),
        "last_error",
    )


def _find_skipped_seasons(tables: TimingTables, seasons: Sequence[int]) -> DataFrame:
    expected = get_distinct_series(tables).withColumn(
        "season", F.explode(F.lit(list(normalize_seasons(seasons))).cast("array<int>"))
    )
    scheduled = (
        filter_seasons(tables.schedule, seasons)
        .select("series_id", "season")
        .distinct()
    )
    return expected.join(scheduled, ["series_id", "season"], "left_anti").withColumns(
        {"skipped": F.lit("season"), "attempts": F.lit(0).cast("long")}
    )
