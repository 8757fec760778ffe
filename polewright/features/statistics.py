"""Fit feature statistics on historical data and use them for target encoding and imputation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polewright.columns import ENTRANT_KEYS, FEATURE_COLUMNS, GAP_COLUMNS, LABEL_COLUMN
from polewright.features.teams import (
    pooled_mean_position,
    filter_prior_seasons,
    team_strengths,
)
from polewright.functions.values import duration_seconds, deterministic_sum
from polewright.relational.joins import union_by_name, lookup

GAP_MEAN_COLUMNS = dict(zip(GAP_COLUMNS, ("fp1_mean", "fp2_mean", "fp3_mean")))


def compute_driver_totals(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate training rows into counts and sums per driver.

    Gaps are summed as whole milliseconds so that their means do not depend on row order.
    """
    return df.groupBy(*scope, "driver").agg(
        F.count("*").alias("events"),
        F.sum(LABEL_COLUMN).alias("label_sum"),
        *(F.count(gap).alias(f"{gap}_count") for gap in GAP_COLUMNS),
        *(
            F.sum(F.rint(F.col(gap) * 1000)).alias(f"{gap}_millis")
            for gap in GAP_COLUMNS
        ),
    )


def _driver_mean() -> Column:
    return F.col("label_sum") / F.col("events")


def compute_driver_means(totals: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute each driver's mean qualifying position."""
    return totals.select(
        *scope, "driver", "events", _driver_mean().alias("driver_avg_qual_pos")
    )


@dataclass(frozen=True)
class FeatureStatistics:
    """Driver means, team strengths, and fallbacks for unseen categories and missing values.

    These are kept as DataFrames because driver and team cardinality grows with the data. ``fallbacks``
    has one row, or one per ``scope`` group when statistics are fitted per series or per run.
    """

    drivers: DataFrame
    teams: DataFrame
    fallbacks: DataFrame
    scope: tuple[str, ...] = ()

    @classmethod
    def fit(
        cls,
        by_driver: DataFrame,
        by_team: DataFrame,
        target_season: Column | int,
        scope: Sequence[str] = (),
    ) -> FeatureStatistics:
        """Fit on the output of ``compute_driver_totals`` and ``team_totals``.

        Unseen drivers fall back to the mean of the driver means, and unseen teams to the mean of all positions.
        """
        gap_means = [
            duration_seconds(
                F.try_divide(F.sum(f"{gap}_millis"), F.sum(f"{gap}_count"))
            ).alias(mean)
            for gap, mean in GAP_MEAN_COLUMNS.items()
        ]
        totals = union_by_name(by_driver, filter_prior_seasons(by_team, target_season))
        mean_of_means = F.try_divide(
            deterministic_sum(_driver_mean()), F.count("events")
        )
        fallbacks = totals.groupBy(*scope).agg(
            mean_of_means.alias("driver_fallback"), pooled_mean_position(), *gap_means
        )
        return cls(
            drivers=compute_driver_means(by_driver, scope).drop("events"),
            teams=team_strengths(by_team, target_season, scope).drop(
                "entries", "seasons"
            ),
            fallbacks=fallbacks,
            scope=tuple(scope),
        )

    def encode(self, df: DataFrame) -> DataFrame:
        """Add driver and team encodings and gap means. ``unseen_driver`` and ``unseen_team`` flag fallbacks."""
        df = lookup(df, self.drivers, [*self.scope, "driver"])
        df = lookup(df, self.teams, [*self.scope, "constructor"])
        return lookup(df, self.fallbacks, self.scope).withColumns(
            {
                "unseen_driver": F.isnull("driver_avg_qual_pos"),
                "unseen_team": F.isnull("constructor_strength"),
                "driver_avg_qual_pos": F.coalesce(
                    "driver_avg_qual_pos", "driver_fallback"
                ),
                "constructor_strength": F.coalesce(
                    "constructor_strength", "constructor_fallback"
                ),
            }
        )

    def training_matrix(self, df: DataFrame) -> DataFrame:
        """Build the feature matrix for training rows. The driver mean includes the row's own label."""
        return select_features(impute_gaps(self.encode(df)), self.scope)

    def target_matrix(self, df: DataFrame) -> DataFrame:
        """Build the feature matrix for target rows."""
        return select_features(attach_training_means(self.encode(df)), self.scope)


def impute_gaps(encoded_df: DataFrame) -> DataFrame:
    """Impute missing gaps with their training means. A gap column with no observed values stays null."""
    return encoded_df.withColumns(
        {gap: F.coalesce(gap, mean) for gap, mean in GAP_MEAN_COLUMNS.items()}
    )


def attach_training_means(encoded_df: DataFrame) -> DataFrame:
    """Set every gap to its training mean. The target event's practice data is never read."""
    return encoded_df.withColumns(
        {gap: F.col(mean) for gap, mean in GAP_MEAN_COLUMNS.items()}
    )


def select_features(df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Select the keys, the six features in model input order, and the label."""
    return df.select(
        *(column for column in scope if column not in ENTRANT_KEYS),
        *ENTRANT_KEYS,
        *FEATURE_COLUMNS,
        LABEL_COLUMN,
    )
