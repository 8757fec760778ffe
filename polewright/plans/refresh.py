"""Incrementally refresh stored tables for amendments and late-arriving rows.

Each refresh recomputes the affected keys from their sources and commits atomically, so it is
idempotent and safe to retry after an interruption.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polewright.columns import EVENT_KEYS, RESULT_KEYS, SESSION_KEYS
from polewright.features.entrants import training_rows
from polewright.features.teams import team_strengths, team_totals
from polewright.operators.results import (
    amendments_to_versions,
    latest_versions,
    get_current_results,
    results_to_versions,
)
from polewright.operators.sessions import (
    EventSelection,
    filter_seasons,
    filter_qualifying,
)
from polewright.relational.joins import union_by_name, semi_join
from polewright.relational.salting import salted_semi_join
from polewright.runtime.scratch import materialize
from polewright.settings import FeatureSettings
from polewright.sources.merge_table import MergeTable


def initialize_results_table(table: MergeTable, results: DataFrame) -> None:
    """Write the unamended results if the table does not exist yet."""
    if not table.exists():
        table.replace(results_to_versions(results))


def merge_amendments(table: MergeTable, amendments: DataFrame) -> None:
    """Merge upserts and withdrawals into a stored results table, keeping the latest version per result key."""
    table.fold(amendments_to_versions(amendments), latest_versions)


def compute_strengths_from_versions(
    versions: DataFrame, events: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Compute team strengths from the versioned results of the given history events."""
    totals = team_totals(
        get_current_results(_filter_history_qualifying(versions, settings)), events
    )
    strengths = team_strengths(totals, settings.target_season)
    return strengths.select("constructor", "constructor_strength")


def refresh_strengths(
    table: MergeTable,
    versions: DataFrame,
    amendments: DataFrame,
    events: DataFrame,
    settings: FeatureSettings,
) -> None:
    """Upsert or delete the stored strength of each team affected by the amendments.

    ``versions`` must be the result versions the table was computed from, so refresh it before merging the
    amendments into them. An amendment affects both the team it names and the result row's previous team.
    """
    updates = latest_versions(
        amendments_to_versions(_filter_history_qualifying(amendments, settings))
    )
    updates = materialize(semi_join(updates, events, EVENT_KEYS))
    versions = _filter_history_qualifying(versions, settings)
    amended = materialize(
        union_by_name(versions.join(updates, list(RESULT_KEYS), "left_semi"), updates)
    )
    affected_teams = amended.select("team_name").dropna().distinct()

    unamended = salted_semi_join(versions, affected_teams, ["team_name"]).join(
        updates, list(RESULT_KEYS), "left_anti"
    )
    strengths = compute_strengths_from_versions(
        union_by_name(unamended, latest_versions(amended)), events, settings
    )
    table.replace_keys(affected_teams.toDF("constructor"), strengths)


def preaggregate_laps(history: EventSelection) -> EventSelection:
    """Aggregate the history's laps to one row per session, driver, team and arrival time.

    Keeping the first lap number and the best time yields the same training rows, while downstream
    steps read and shuffle this small table instead of the raw laps.
    """
    aggregated_laps = history.lap_scan.groupBy(
        *SESSION_KEYS, "driver", "team", "received_at"
    ).agg(F.min("lap_seq").alias("lap_seq"), F.min("lap_time_ms").alias("lap_time_ms"))
    return EventSelection(
        history.events, materialize(aggregated_laps), history.result_scan.distinct()
    )


def drop_late_rows(history: EventSelection) -> EventSelection:
    """Keep only the first batch of laps and the first batch of results received for each session."""
    return EventSelection(
        history.events,
        _filter_first_arrivals(history.lap_scan),
        _filter_first_arrivals(history.result_scan),
    )


def find_events_with_late_rows(history: EventSelection) -> DataFrame:
    """Return the events where any session's laps or results arrived in more than one batch."""
    late_sessions = (
        df.groupBy(*SESSION_KEYS)
        .agg((F.max("received_at") > F.min("received_at")).alias("late"))
        .where("late")
        for df in (history.lap_scan, history.result_scan)
    )
    return union_by_name(*late_sessions).select(*EVENT_KEYS).distinct()


def refresh_events(
    table: MergeTable, history: EventSelection, events: DataFrame
) -> None:
    """Rebuild the stored training rows of the given distinct events from all their laps and results.

    Events are recomputed in full, since one late-arriving fastest lap changes every other driver's gap.
    """
    events = materialize(events)
    table.replace_keys(events, training_rows(history.only(events)))


def diff_rows(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Diff two table snapshots, returning each key's latest values and its change type as ``outcome``."""
    values = F.struct(*after.drop(*keys).columns)
    old, new = F.col("old"), F.col("new")
    joined = before.select(*keys, values.alias("old")).join(
        after.select(*keys, values.alias("new")), list(keys), "full"
    )
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "deleted")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    diff = joined.select(
        *keys, outcome.alias("outcome"), F.coalesce(new, old).alias("newest")
    )
    return diff.select(*keys, "outcome", "newest.*")


def _filter_history_qualifying(df: DataFrame, settings: FeatureSettings) -> DataFrame:
    return filter_qualifying(filter_seasons(df, settings.history_seasons))


def _filter_first_arrivals(df: DataFrame) -> DataFrame:
    first_arrivals = df.groupBy(*SESSION_KEYS).agg(
        F.min("received_at").alias("received_at")
    )
    return salted_semi_join(df, first_arrivals, [*SESSION_KEYS, "received_at"])
