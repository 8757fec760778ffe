"""Queries that validate input data and run configs before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polewright.columns import FEATURE_COLUMNS
from polewright.features.configs import check_configs, diagnose_configs
from polewright.features.matrices import derive_features, training_matrix
from polewright.operators import profiles, quality, sketches
from polewright.queries.defaults import FINALE, WHOLE_SEASON
from polewright.sources.tables import (
    TIMING_TABLES,
    TimingTables,
    check_schemas,
    read_table,
)

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def validate_timing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the table schemas and count the rows that the feature job would skip or treat as missing."""
    check_schemas(spark, data_dir, TIMING_TABLES)
    return quality.count_timing_rows(TimingTables.read(spark, data_dir))


def check_run_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each run config against the stored sessions and report the reason for any failure."""
    return check_configs(
        read_table(spark, data_dir, "run_configs"), TimingTables.read(spark, data_dir)
    )


def diagnose_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report why sessions are missing for each run config, with errors ranked by frequency."""
    return diagnose_configs(
        read_table(spark, data_dir, "run_configs"), TimingTables.read(spark, data_dir)
    )


def training_row_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the qualifying entrants kept in or dropped from the training table, by season and reason."""
    return quality.compute_entrant_attrition(TimingTables.read(spark, data_dir))


def team_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team names that differ between laps and results, which causes the fallback strength to be used."""
    tables = TimingTables.read(spark, data_dir)
    return quality.find_team_name_mismatches(tables.laps, tables.results)


def deleted_lap_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often, and by how much, deleted laps affect the best lap times used in features."""
    return quality.compute_deleted_lap_impact(read_table(spark, data_dir, "laps"))


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the drivers scored with fallback values due to missing history, per event in the target season."""
    features = derive_features(
        TimingTables.read(spark, data_dir), WHOLE_SEASON.without_practice()
    )
    return quality.count_cold_starts(features.statistics.encode(features.target_rows))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-feature statistics for the training and target splits, to detect missing values and drift."""
    combined_splits = derive_features(
        TimingTables.read(spark, data_dir), FINALE
    ).both_sides()
    feature_values = combined_splits.unpivot(
        "split", list(FEATURE_COLUMNS), "feature", "value"
    )
    expected_groups = [
        {"split": split, "feature": name}
        for split in ("train", "target")
        for name in FEATURE_COLUMNS
    ]
    profile = profiles.profile_column(feature_values, ["split", "feature"])
    return profiles.fill_missing_groups(
        profile, expected_groups, counts=["n", "missing"]
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of the training features, to detect timing outliers and set plausible ranges."""
    matrix = training_matrix(TimingTables.read(spark, data_dir), FINALE)
    return sketches.approx_column_percentiles(matrix, FEATURE_COLUMNS, PERCENTILES)
