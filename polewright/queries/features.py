"""Queries that build training rows, statistics and feature matrices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from polewright.columns import WEEKEND_KEYS
from polewright.features import (
    configs,
    entrants,
    matrices,
    point_in_time,
    statistics,
    teams,
)
from polewright.operators.sessions import select_history
from polewright.queries.defaults import FINALE, LONG_HISTORY
from polewright.runtime.scratch import materialize
from polewright.sources.tables import TimingTables, read_table


def join_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return qualifying entrants that have both laps and a valid position, with their team and best lap."""
    laps = read_table(spark, data_dir, "laps")
    results = read_table(spark, data_dir, "session_results")
    return entrants.join_results(entrants.build_lap_entries(laps), results).select(
        *entrants.LABELLED_COLUMNS
    )


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one labelled row per past qualifying and driver: team, best lap, practice gaps and position."""
    tables = TimingTables.read(spark, data_dir)
    return entrants.training_rows(
        select_history(tables, FINALE.history_seasons, FINALE.practice)
    )


def driver_mean_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's historical mean qualifying position, used to target-encode drivers."""
    history = select_history(TimingTables.read(spark, data_dir), FINALE.history_seasons)
    return statistics.compute_driver_means(
        statistics.compute_driver_totals(entrants.training_rows(history))
    )


def constructor_season_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's mean qualifying position per earlier season, with the season's recency weight."""
    return teams.compute_season_means(
        _load_team_totals(spark, data_dir), FINALE.target_season
    )


def constructor_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's strength as of the start of the target season. Lower is stronger."""
    totals = _load_team_totals(spark, data_dir, FINALE.history_seasons)
    return teams.team_strengths(totals, FINALE.target_season).drop("entries")


def constructor_strength_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill team strengths as of the start of every season, for backtests and trend tables."""
    totals = materialize(_load_team_totals(spark, data_dir))
    return teams.backfill_team_strengths(
        totals, read_table(spark, data_dir, "event_schedule")
    )


def team_lineage_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute team strengths across chains of renames, so that a renamed team keeps its history."""
    renames = read_table(spark, data_dir, "team_renames")
    return teams.compute_lineage_strengths(
        _load_team_totals(spark, data_dir), renames, FINALE.target_season
    )


def feature_fallbacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the imputation values for unseen drivers, unseen teams and missing practice gaps."""
    summary = matrices.summarize_history(TimingTables.read(spark, data_dir), FINALE)
    return summary.statistics(FINALE.target_season).fallbacks


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training input: history rows with driver and team encoded and missing gaps imputed."""
    return matrices.training_matrix(TimingTables.read(spark, data_dir), FINALE)


def target_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring input: each target driver's best lap, encodings and mean-imputed gaps."""
    return matrices.derive_features(TimingTables.read(spark, data_dir), FINALE).target


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build training and target features using shared statistics from a seven-season history."""
    return matrices.build_features(
        TimingTables.read(spark, data_dir), LONG_HISTORY
    ).both_sides()


def pre_qualifying_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build point-in-time features for every past entry, using only data known before its qualifying began."""
    return point_in_time.build_pre_qualifying_features(
        TimingTables.read(spark, data_dir)
    )


def config_target_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring input for each run config from that config's own history."""
    run_configs = read_table(spark, data_dir, "run_configs")
    return configs.build_config_target_matrices(
        run_configs, TimingTables.read(spark, data_dir)
    ).drop(*WEEKEND_KEYS)


def _load_team_totals(
    spark: SparkSession, data_dir: str, seasons: Sequence[int] | None = None
) -> DataFrame:
    history = select_history(TimingTables.read(spark, data_dir), seasons)
    return teams.team_totals(history.result_scan, history.events)
