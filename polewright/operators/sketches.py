"""Approximate summaries from mergeable sketches: every row is read, but only sketches are shuffled."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polewright.columns import ACTUAL_COLUMN, PREDICTED_COLUMN, SESSION_KEYS
from polewright.functions.values import gap_seconds
from polewright.operators.laps import get_fastest_laps
from polewright.operators.metrics import evaluate
from polewright.relational.joins import union_by_name
from polewright.relational.salting import salted_lookup
from polewright.runtime.scratch import materialize
from polewright.runtime.tasks import small_tasks

# 2^14 HyperLogLog registers give a standard error of 0.8% for distinct counts.
HLL_LG_CONFIG_K = 14
RANK_BUCKETS = 256


def approx_lap_gap_quantiles(laps: DataFrame, rank_error: float = 0.002) -> DataFrame:
    """Estimate the p10, p50 and p90 gap to the session's fastest lap, per season and team."""
    timed_laps = laps.where(F.isnotnull("lap_time_ms"))
    team_laps = timed_laps.where(F.isnotnull("team")).select(
        *SESSION_KEYS, "team", "lap_time_ms"
    )
    probabilities = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    quantiles = _approx_quantiles(
        gap_seconds("lap_time_ms", "fastest_ms"),
        list(probabilities.values()),
        rank_error,
    )
    team_quantiles = (
        salted_lookup(team_laps, get_fastest_laps(timed_laps), SESSION_KEYS)
        .groupBy("season", "team")
        .agg(
            F.count("*").alias("n"),
            *(quantiles[index].alias(name) for index, name in enumerate(probabilities)),
        )
    )
    with small_tasks(laps.sparkSession, laps.count()):
        return materialize(team_quantiles)


def approx_column_percentiles(
    rows: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return the estimated ``value`` and non-null count ``n`` for each ``feature`` and ``percentile``."""
    probabilities = [percentile / 100 for percentile in percentiles]

    def summarize_column(column: str) -> Column:
        quantiles = _approx_quantiles(F.col(column), probabilities, rank_error)
        return F.struct(F.count(column).alias("n"), quantiles.alias("values")).alias(
            column
        )

    summaries = rows.agg(*map(summarize_column, columns)).unpivot(
        [], list(columns), "feature", "summary"
    )
    return summaries.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("index", "percentile")
    ).select(
        "feature",
        "percentile",
        "summary.n",
        F.get("summary.values", "index").alias("value"),
    )


def approx_count_participants(laps: DataFrame) -> DataFrame:
    """Estimate distinct drivers, teams and session entries per season and overall (null season).

    The overall row merges the per-season sketches, so the laps are scanned only once.
    """

    def build_hll_sketch(column: str, *scope_keys: str) -> Column:
        # Hash first, because the sketch ignores empty strings and accepts only one column.
        key_hash = F.when(F.isnotnull(column), F.xxhash64(*scope_keys, column))
        return F.hll_sketch_agg(key_hash, HLL_LG_CONFIG_K)

    sketches = {
        "drivers": build_hll_sketch("driver"),
        "teams": build_hll_sketch("team"),
        "entries": build_hll_sketch("driver", *SESSION_KEYS),
    }
    season_sketches = laps.groupBy("season").agg(
        F.count("*").alias("lap_rows"),
        *(column.alias(name) for name, column in sketches.items()),
    )
    agg_exprs = [
        F.zeroifnull(F.sum("lap_rows")).alias("lap_rows"),
        *(
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
            for name in sketches
        ),
    ]
    return union_by_name(
        season_sketches.groupBy("season").agg(*agg_exprs),
        season_sketches.agg(*agg_exprs),
    )


def approx_spearman_by_season(
    scored: DataFrame, buckets: int = RANK_BUCKETS
) -> DataFrame:
    """Estimate Spearman correlation per season and overall (null season), using a joint histogram to avoid a sort.

    Predicted and actual values are bucketed at every season's quantiles, so no bucket merges more than
    about ``1 / buckets`` of a season's rows. Each quantile value also gets its own bucket, which keeps
    heavy ties exact. The histogram size depends on the number of seasons, not the number of rows.
    """
    columns = [PREDICTED_COLUMN, ACTUAL_COLUMN]
    pairs = materialize(
        scored.select("season", *(F.col(column).cast("double") for column in columns))
    )
    probabilities = [step / buckets for step in range(buckets + 1)]
    season_quantiles = (
        pairs.groupBy("season")
        .agg(
            *(
                _approx_quantiles(F.col(column), probabilities, 0.25 / buckets).alias(
                    column
                )
                for column in columns
            )
        )
        .collect()
    )

    def get_splits(column: str) -> list[float]:
        edges = {edge + 0.0 for row in season_quantiles for edge in row[column]} or {
            0.0
        }
        return sorted(
            {
                -math.inf,
                *edges,
                *(math.nextafter(edge, math.inf) for edge in edges),
                math.inf,
            }
        )

    # Adding zero normalizes -0.0 to 0.0; Bucketizer would otherwise treat them as different values.
    values = pairs.select(
        "season",
        *((F.col(column) + 0.0).alias(f"{column}_value") for column in columns),
    )
    bucketizer = Bucketizer(
        splitsArray=list(map(get_splits, columns)),
        inputCols=values.columns[1:],
        outputCols=columns,
    )
    histogram = bucketizer.transform(values).groupBy("season", *columns).count()
    histogram = histogram.select(
        F.explode(F.array("season", F.lit(None))).alias("season"), *columns, "count"
    )
    return evaluate(histogram, ["season"], ["spearman"], weight="count")


def _approx_quantiles(
    value: Column, probabilities: list[float], rank_error: float
) -> Column:
    return F.percentile_approx(value, probabilities, math.ceil(1 / rank_error))
