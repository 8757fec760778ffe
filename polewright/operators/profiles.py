"""Exact summary statistics and univariate predictive metrics for feature columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polewright.columns import (
    ACTUAL_COLUMN,
    EVENT_KEYS,
    GAP_COLUMNS,
    LABEL_COLUMN,
    PRACTICE_SESSIONS,
    PREDICTED_COLUMN,
    SESSION_KEYS,
)
from polewright.functions.values import round_to_six_decimals
from polewright.operators.metrics import evaluate
from polewright.relational.joins import union_by_name
from polewright.relational.ranking import with_ranks
from polewright.runtime.scratch import materialize
from polewright.runtime.session import records_to_dataframe


def profile_column(df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Compute the row count, null count, mean, min, median and max of the ``value`` column per group.

    The median is exact. It is computed by ranking the distinct values, so no task holds a whole group.
    """
    value_counts = df.groupBy(*groups, "value").agg(
        F.count("*").alias("rows"), F.count("value").alias("present")
    )
    ranked = with_ranks(value_counts, groups, {"rank": ["value"]}, weight="present")
    value, rank = F.col("value"), F.col("rank")
    is_median_value = F.abs(rank["before"] - rank["after"]) <= rank["tied"]
    return ranked.groupBy(*groups).agg(
        F.sum("rows").alias("n"),
        F.sum(F.col("rows") - F.col("present")).alias("missing"),
        F.try_divide(F.sum(value * F.col("present")), F.sum("present")).alias(
            "mean_value"
        ),
        F.min(value).alias("min_value"),
        F.avg(F.when(is_median_value, value)).alias("median_value"),
        F.max(value).alias("max_value"),
    )


def fill_missing_groups(
    summary: DataFrame, groups: Sequence[dict], counts: Sequence[str]
) -> DataFrame:
    """Add a row for each listed group missing from ``summary``, with zero ``counts`` and all other measures null."""
    keys = list(groups[0])
    default_rows = [group | dict.fromkeys(counts, 0) for group in groups]
    combined_df = union_by_name(
        summary,
        records_to_dataframe(
            summary.sparkSession, default_rows, summary.schema.toNullable()
        ),
    )
    measures = [
        F.max(column).alias(column) for column in summary.columns if column not in keys
    ]
    return combined_df.groupBy(*keys).agg(*measures)


def compute_predictor_metrics(
    df: DataFrame, predictors: Sequence[str], name: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Evaluate each predictor column as a standalone prediction, rounding to six decimals and skipping nulls."""
    keys = [*groups, name]
    pair_counts = (
        _unpivot_predictors(df, groups, predictors, name)
        .groupBy(*keys, PREDICTED_COLUMN, ACTUAL_COLUMN)
        .count()
    )
    return evaluate(
        pair_counts.withColumn(
            PREDICTED_COLUMN, round_to_six_decimals(PREDICTED_COLUMN)
        ),
        keys,
        weight="count",
    )


def compute_practice_correlations(df: DataFrame) -> DataFrame:
    """Compute the mean per-event rank correlation with qualifying for each season and practice session."""
    df = materialize(df)
    gap_exprs = [
        F.col(gap_column).alias(session)
        for gap_column, session in zip(GAP_COLUMNS, PRACTICE_SESSIONS)
    ]
    scored = _unpivot_predictors(df, EVENT_KEYS, gap_exprs, "session_type")
    session_metrics = evaluate(
        scored, SESSION_KEYS, ["spearman"], no_larger_than=scored
    ).where(F.isnotnull("spearman"))
    return session_metrics.groupBy("season", "session_type").agg(
        F.count("*").alias("events"),
        F.sum("n").alias("entries"),
        F.avg("spearman").alias("mean_spearman"),
    )


def _unpivot_predictors(
    df: DataFrame, keys: Sequence[str], columns: Sequence[Column | str], name: str
) -> DataFrame:
    wide_df = df.select(*keys, F.col(LABEL_COLUMN).alias(ACTUAL_COLUMN), *columns)
    return wide_df.unpivot([*keys, ACTUAL_COLUMN], None, name, PREDICTED_COLUMN).where(
        F.isnotnull(PREDICTED_COLUMN)
    )
