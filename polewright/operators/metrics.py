"""Mean absolute error and Spearman correlation of predictions, for any grouping."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polewright.columns import ACTUAL_COLUMN, PREDICTED_COLUMN
from polewright.relational.ranking import centred_rank, with_ranks
from polewright.settings import METRICS, filter_supported_metrics

_RANK_ORDERINGS = {
    "_predicted_rank": [PREDICTED_COLUMN],
    "_actual_rank": [ACTUAL_COLUMN],
}


def absolute_error() -> Column:
    return F.abs(F.col(PREDICTED_COLUMN) - F.col(ACTUAL_COLUMN))


def compute_mae(scored: DataFrame) -> float | None:
    """Return the mean absolute error over all rows as a scalar."""
    return scored.agg(F.avg(absolute_error())).first()[0]


def evaluate(
    scored: DataFrame,
    groups: Sequence[str] = (),
    metrics: Iterable[str] = METRICS,
    *,
    weight: str | None = None,
    extra: Sequence[Column] = (),
    no_larger_than: DataFrame | None = None,
) -> DataFrame:
    """Return one row per group with the count ``n``, the requested metrics and any ``extra`` aggregates.

    Every row of ``scored`` must have a ``predicted_position`` and an ``actual_position``. Unknown metric
    names are ignored, and ``mae`` always comes before ``spearman``. Tied values share their average
    rank; the correlation is null if either column is constant. See ``with_ranks`` for ``weight`` and
    ``no_larger_than``.
    """
    metrics = filter_supported_metrics(metrics)
    row_weight = F.col(weight) if weight else F.lit(1)
    if "spearman" in metrics:
        scored = with_ranks(scored, groups, _RANK_ORDERINGS, weight, no_larger_than)
    metric_exprs = {
        "mae": F.sum(row_weight * absolute_error()) / F.sum(row_weight),
        "spearman": _correlation(*map(centred_rank, _RANK_ORDERINGS), row_weight),
    }
    return scored.groupBy(*groups).agg(
        F.coalesce(F.sum(row_weight), F.lit(0)).alias("n"),
        *(metric_exprs[metric].alias(metric) for metric in metrics),
        *extra,
    )


def evaluate_pooled(
    scored: DataFrame, groups: Sequence[str] = (), metrics: Iterable[str] = METRICS
) -> DataFrame:
    """Run ``evaluate`` on a few large groups, pre-aggregating so each (predicted, actual) pair is ranked once."""
    pair_counts = scored.groupBy(*groups, PREDICTED_COLUMN, ACTUAL_COLUMN).agg(
        F.count("*").alias("times")
    )
    return evaluate(pair_counts, groups, metrics, weight="times")


def _correlation(x: Column, y: Column, row_weight: Column) -> Column:
    """Compute the weighted Pearson correlation of two zero-mean columns."""
    denominator = F.sqrt(F.sum(row_weight * x * x) * F.sum(row_weight * y * y))
    correlation = F.sum(row_weight * x * y) / denominator
    return F.when(
        denominator > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation))
    )
