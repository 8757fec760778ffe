"""Build feature matrices by fitting statistics once on the history and applying them to training and target rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polewright.columns import GAP_COLUMNS, PRACTICE_SESSIONS, WEEKEND_KEYS
from polewright.features.entrants import target_rows, training_rows
from polewright.features.statistics import FeatureStatistics, compute_driver_totals
from polewright.features.teams import team_totals
from polewright.operators.sessions import (
    EventSelection,
    filter_seasons,
    load_history,
    load_target,
    select_history,
    select_target,
)
from polewright.relational.joins import union_by_name
from polewright.runtime.scratch import materialize
from polewright.runtime.session import run_concurrently
from polewright.runtime.tasks import use_small_file_splits
from polewright.settings import FeatureSettings
from polewright.sources.tables import TimingTables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FeatureSet:
    """Training and target rows, with feature matrices built from the same fitted statistics."""

    statistics: FeatureStatistics
    training_rows: DataFrame
    target_rows: DataFrame

    @cached_property
    def training(self) -> DataFrame:
        return self.statistics.training_matrix(self.training_rows)

    @cached_property
    def target(self) -> DataFrame:
        return self.statistics.target_matrix(self.target_rows)

    def both_sides(self) -> DataFrame:
        """Union the training and target matrices, tagging each row with a ``split`` column."""
        return union_by_name(
            self.training.select(F.lit("train").alias("split"), "*"),
            self.target.select(F.lit("target").alias("split"), "*"),
        )


@dataclass(frozen=True)
class HistorySummary:
    """History aggregates needed to build features, computed once and much smaller than the raw laps.

    Jobs that evaluate multiple settings summarize the widest history once and filter it for each.
    """

    rows: DataFrame
    team_totals: DataFrame
    scope: tuple[str, ...] = ()

    @classmethod
    def of(cls, history: EventSelection, scope: Sequence[str] = ()) -> HistorySummary:
        summary_dfs = [
            training_rows(history),
            team_totals(history.result_scan, history.events, scope),
        ]
        spark = history.events.sparkSession
        with use_small_file_splits(spark):
            return cls(*run_concurrently(spark, materialize, summary_dfs), tuple(scope))

    def narrowed(self, settings: FeatureSettings) -> HistorySummary:
        """Return a copy filtered to the configured seasons, with null gaps for disabled practice sessions."""
        null_gap = F.lit(None).cast("double")
        disabled_gaps = {
            gap: null_gap
            for session_type, gap in zip(PRACTICE_SESSIONS, GAP_COLUMNS)
            if session_type not in settings.practice
        }
        return replace(
            self,
            rows=filter_seasons(self.rows, settings.history_seasons).withColumns(
                disabled_gaps
            ),
            team_totals=filter_seasons(self.team_totals, settings.history_seasons),
        )

    def last_weekend(self) -> tuple[int, int] | None:
        """Return the latest (season, round) in the training rows, or None if there are no rows."""
        (weekend,) = self.rows.agg(F.max(F.struct(*WEEKEND_KEYS))).first()
        return tuple(weekend) if weekend else None

    def statistics(self, target_season: int) -> FeatureStatistics:
        """Fit driver and gap means on all seasons, and team strengths on seasons before the target."""
        # Materialize the totals because both the means and the fallbacks read them for every matrix.
        by_driver = materialize(compute_driver_totals(self.rows, self.scope))
        return FeatureStatistics.fit(
            by_driver, self.team_totals, target_season, self.scope
        )

    def features(self, target_season: int, targets: DataFrame) -> FeatureSet:
        return FeatureSet(self.statistics(target_season), self.rows, targets)


def summarize_history(
    tables: TimingTables, settings: FeatureSettings, scope: Sequence[str] = ()
) -> HistorySummary:
    """Summarize the history selected by the settings. The summary may be empty."""
    return HistorySummary.of(
        select_history(tables, settings.history_seasons, settings.practice), scope
    )


def training_matrix(tables: TimingTables, settings: FeatureSettings) -> DataFrame:
    """Build only the training matrix. No target session is required."""
    summary = summarize_history(tables, settings)
    return summary.statistics(settings.target_season).training_matrix(summary.rows)


def derive_features(
    tables: TimingTables, settings: FeatureSettings, scope: Sequence[str] = ()
) -> FeatureSet:
    """Build features from the available data. Either split may be empty."""
    targets = target_rows(select_target(tables, settings))
    return summarize_history(tables, settings, scope).features(
        settings.target_season, targets
    )


def build_features(tables: TimingTables, settings: FeatureSettings) -> FeatureSet:
    """Build features for a run, raising an error if no target session or no history event is loaded."""
    target = load_target(tables, settings)
    history = load_history(tables, settings)
    warn_on_leakage(settings)
    return HistorySummary.of(history).features(
        settings.target_season, target_rows(target)
    )


def warn_on_leakage(settings: FeatureSettings) -> None:
    if settings.target_season in settings.history_seasons:
        log.warning(
            "The history includes the target season %d, so the model may be trained on the very "
            "events that it is scored on",
            settings.target_season,
        )
