"""Evaluation of external forecasts against qualifying results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polewright.columns import (
    ACTUAL_COLUMN,
    ENTRANT_KEYS,
    EVENT_KEYS,
    PREDICTED_COLUMN,
    WEEKEND_KEYS,
)
from polewright.functions.values import is_finite, round_to_six_decimals
from polewright.operators.metrics import absolute_error, evaluate
from polewright.operators.results import get_first_valid_positions
from polewright.operators.sessions import filter_qualifying
from polewright.relational.joins import lookup
from polewright.relational.ranking import standing, with_ranks
from polewright.runtime.scratch import materialize

# A grid is one forecaster's set of predictions for one event.
GRID_KEYS = (*EVENT_KEYS, "forecaster")
FORECAST_KEYS = (*GRID_KEYS, "driver")

# Prior error, in positions, added to each forecaster's history as one pseudo-observation.
COLD_START_ERROR = 5.0


def filter_finite_forecasts(
    forecasts: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Keep forecasts with a finite predicted position, regardless of when they were issued."""
    finite_df = forecasts.where(is_finite("tipped_position"))
    return finite_df.select(
        *FORECAST_KEYS, F.col("tipped_position").alias(PREDICTED_COLUMN), *also
    )


def _get_actual_positions(results: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    return get_first_valid_positions(filter_qualifying(results), also).select(
        *ENTRANT_KEYS, F.col("position").alias(ACTUAL_COLUMN), *also
    )


def join_forecasts_to_actuals(
    forecasts: DataFrame, results: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Inner-join deduplicated forecasts to the position and team from each driver's qualifying result."""
    actuals = _get_actual_positions(results, also=["team_name"])
    return lookup(
        filter_finite_forecasts(forecasts, also).distinct(),
        actuals,
        ENTRANT_KEYS,
        "inner",
    )


def build_predicted_grids(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """Rank the scored forecasts within each grid by predicted position, breaking ties by driver."""
    scored = join_forecasts_to_actuals(forecasts, results).drop("team_name")
    ranked = with_ranks(
        scored,
        GRID_KEYS,
        {"order": [PREDICTED_COLUMN, "driver"]},
        no_larger_than=forecasts,
    )
    return ranked.select(
        *FORECAST_KEYS,
        PREDICTED_COLUMN,
        ACTUAL_COLUMN,
        standing("order").alias("predicted_rank"),
    )


def compute_grid_metrics(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """Compute each grid's MAE, rank correlation and whether its top-ranked driver took pole position."""
    top_pick_position = F.min_by(ACTUAL_COLUMN, F.struct(PREDICTED_COLUMN, "driver"))
    scored = join_forecasts_to_actuals(forecasts, results).drop("team_name")
    return evaluate(
        scored,
        GRID_KEYS,
        extra=[(top_pick_position == 1).alias("pole_called")],
        no_larger_than=forecasts,
    )


def build_leaderboard(grid_metrics: DataFrame) -> DataFrame:
    """Rank forecasters within each season by mean per-event MAE, given the output of ``compute_grid_metrics``.

    Errors are rounded to six decimals for ranking, so that floating-point noise does not break ties.
    """
    season_metrics = grid_metrics.groupBy("season", "forecaster").agg(
        F.count("*").alias("events"),
        F.avg("mae").alias("mean_mae"),
        F.avg("spearman").alias("mean_spearman"),
        F.count_if("pole_called").alias("poles_called"),
    )
    ranked = with_ranks(
        season_metrics.withColumn("score", round_to_six_decimals("mean_mae")),
        ["season"],
        {"order": ["score"]},
    )
    return ranked.select(*season_metrics.columns, standing("order").alias("standing"))


def compute_error_by_team(scored: DataFrame) -> DataFrame:
    """Compute error magnitude and bias per season and team. ``overrated`` counts overly optimistic forecasts."""
    return scored.groupBy("season", "team_name").agg(
        F.count("*").alias("n"),
        F.avg(absolute_error()).alias("mae"),
        F.max(absolute_error()).alias("worst_error"),
        F.avg(PREDICTED_COLUMN).alias("mean_predicted"),
        F.avg(ACTUAL_COLUMN).alias("mean_actual"),
        F.count_if(F.col(PREDICTED_COLUMN) < F.col(ACTUAL_COLUMN)).alias("overrated"),
    )


def compute_calibration(scored: DataFrame) -> DataFrame:
    """Compare predicted and actual positions per forecaster and rounded prediction (``tipped_place``)."""
    rounded_position = F.round(PREDICTED_COLUMN)
    return scored.groupBy("forecaster", rounded_position.alias("tipped_place")).agg(
        F.count("*").alias("n"),
        F.avg(PREDICTED_COLUMN).alias("mean_predicted"),
        F.avg(ACTUAL_COLUMN).alias("mean_actual"),
        F.count_if(rounded_position == F.col(ACTUAL_COLUMN)).alias("exact_hits"),
    )


def compute_error_by_timing(
    forecasts: DataFrame, results: DataFrame, laps: DataFrame
) -> DataFrame:
    """Compute each forecaster's MAE for forecasts issued ``before`` and ``after`` the first qualifying lap ended.

    Later forecasts may have look-ahead bias. ``timing`` is ``unknown`` if no lap has an end time.
    """
    cutoffs = (
        filter_qualifying(laps)
        .groupBy(*EVENT_KEYS)
        .agg(F.min("ended_at").alias("first_lap_at"))
    )
    timing = (
        F.when(F.isnull("first_lap_at"), "unknown")
        .when(F.col("issued_at") < F.col("first_lap_at"), "before")
        .otherwise("after")
    )
    scored = lookup(
        join_forecasts_to_actuals(forecasts, results, also=["issued_at"]),
        cutoffs,
        EVENT_KEYS,
    )
    return evaluate(
        scored.withColumn("timing", timing), ["forecaster", "timing"], ["mae"]
    )


def compute_consensus(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """Average the forecasts for each entrant, weighted by each forecaster's historical accuracy.

    A weight is the inverse of the forecaster's mean squared error over earlier weekends only, which
    avoids target leakage. New forecasters start from ``COLD_START_ERROR``. Errors are pre-aggregated
    per weekend, so each window partition has at most one row per weekend.
    """
    predictions = materialize(
        lookup(
            filter_finite_forecasts(forecasts).distinct(),
            _get_actual_positions(results),
            ENTRANT_KEYS,
        )
    )
    weekend_errors = predictions.groupBy("forecaster", *WEEKEND_KEYS).agg(
        F.count(ACTUAL_COLUMN).alias("scored"),
        F.sum(absolute_error() ** 2).alias("squared_error"),
    )
    history_window = (
        Window.partitionBy("forecaster")
        .orderBy(*WEEKEND_KEYS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    scored_count, squared_error = (
        F.zeroifnull(F.sum(name).over(history_window))
        for name in ("scored", "squared_error")
    )
    weight = (scored_count + 1) / (squared_error + COLD_START_ERROR**2)
    weights = weekend_errors.select("forecaster", *WEEKEND_KEYS, weight.alias("weight"))
    return (
        lookup(predictions, weights, ["forecaster", *WEEKEND_KEYS])
        .groupBy(*ENTRANT_KEYS)
        .agg(
            F.count("*").alias("tips"),
            F.try_divide(
                F.sum(F.col("weight") * F.col(PREDICTED_COLUMN)), F.sum("weight")
            ).alias(PREDICTED_COLUMN),
            F.min(ACTUAL_COLUMN).alias(ACTUAL_COLUMN),
        )
    )
