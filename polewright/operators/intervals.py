"""Bootstrap confidence intervals for mean absolute error, and conformal prediction intervals."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polewright.columns import EVENT_KEYS, PREDICTED_COLUMN
from polewright.operators.metrics import absolute_error
from polewright.relational.joins import lookup
from polewright.relational.ranking import with_ranks
from polewright.runtime.scratch import materialize
from polewright.runtime.session import get_shuffle_partitions

TAIL_PROBABILITY = 0.025
BOOTSTRAP_RESAMPLES = 1000

# CDF of the Poisson(1) distribution, truncated where the remaining probability is negligible.
_POISSON_CDF = list(
    accumulate(1 / (math.e * math.factorial(count)) for count in range(16))
)


def bootstrap_mae_interval(scored: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute each group's ``events`` count, exact ``mae`` and 95% confidence interval (``mae_low``, ``mae_high``).

    Errors within an event are correlated (rain affects every forecast), so whole events are resampled.
    The Poisson bootstrap draws each event's weight independently, which allows map-side aggregation
    without shuffling a whole group to one task. Sampling is hash-based, so reruns are deterministic.
    Empty resamples are discarded.
    """
    row_count, error = F.col("rows"), F.col("error")
    event_errors = scored.groupBy(*groups, *EVENT_KEYS).agg(
        F.count("*").alias("rows"), F.sum(absolute_error()).alias("error")
    )
    event_errors = materialize(event_errors)
    group_metrics = event_errors.groupBy(*groups).agg(
        F.count("*").alias("events"),
        (F.sum(error) / F.sum(row_count)).alias("mae"),
        F.min(error / row_count).alias("least"),
        F.max(error / row_count).alias("greatest"),
    )

    # Use an explicit partition count, since the explode expands this small table a thousandfold.
    samples = event_errors.repartition(
        get_shuffle_partitions(scored.sparkSession), *EVENT_KEYS
    )
    samples = samples.withColumn(
        "resample", F.explode(F.sequence(F.lit(1), F.lit(BOOTSTRAP_RESAMPLES)))
    )
    samples = samples.withColumn(
        "chance", F.xxhash64(*EVENT_KEYS, "resample") / 2.0**64 + 0.5
    )
    samples = samples.withColumn(
        "times",
        sum((F.col("chance") > threshold).cast("int") for threshold in _POISSON_CDF),
    )
    resampled_mae = F.try_divide(
        _weighted_sum(error, F.col("times")), F.sum(row_count * F.col("times"))
    )
    bounds = (
        samples.groupBy(*groups, "resample")
        .agg(resampled_mae.alias("resampled"))
        .groupBy(*groups)
    )
    bounds = bounds.agg(
        F.percentile("resampled", [TAIL_PROBABILITY, 1 - TAIL_PROBABILITY]).alias(
            "bounds"
        )
    )

    lower, upper = (
        F.greatest("least", F.least(F.col("bounds")[i], "greatest")) for i in (0, 1)
    )
    return lookup(group_metrics, bounds, groups).select(
        *groups, "events", "mae", lower.alias("mae_low"), upper.alias("mae_high")
    )


def with_prediction_intervals(
    predictions: DataFrame, calibration_df: DataFrame, coverage: float
) -> DataFrame:
    """Add a prediction interval, ``best_position`` to ``worst_position``, with the target ``coverage``.

    Uses split conformal prediction: the margin is an exact quantile of the same model's errors on
    ``calibration_df``, which must be held out from training. The bounds are clipped at 1 (pole position),
    and are null if there are too few calibration rows.
    """
    error_counts = calibration_df.groupBy(absolute_error().alias("error")).count()
    rank = F.col("rank")
    cumulative_count = rank["before"] + rank["tied"]
    meets_coverage = cumulative_count >= F.round(
        coverage * (cumulative_count + rank["after"] + 1), 6
    )
    ranked = with_ranks(error_counts, [], {"rank": ["error"]}, weight="count")
    margin_df = ranked.where(meets_coverage).agg(F.min("error").alias("margin"))
    lower = F.col(PREDICTED_COLUMN) - F.col("margin")
    upper = F.col(PREDICTED_COLUMN) + F.col("margin")
    return lookup(predictions, margin_df, []).select(
        *predictions.columns,
        F.when(lower < 1, 1.0).otherwise(lower).alias("best_position"),
        F.when(upper < 1, 1.0).otherwise(upper).alias("worst_position"),
    )


def _weighted_sum(value: Column, weight: Column) -> Column:
    """Aggregate: the sum of ``value * times``, as two sums of whole numbers, which are the same in any order."""
    high_part = F.rint(value * 2.0**14)
    low_part = F.rint((value * 2.0**14 - high_part) * 2.0**24)
    return (F.sum(high_part * weight) + F.sum(low_part * weight) / 2.0**24) / 2.0**14
