"""Point-in-time features, using only data available before each qualifying session.

The standard matrices use a driver's lap from the session being predicted and a mean that includes
its result. These features avoid both sources of leakage, so they suit backtesting and forecasting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from polewright.columns import (
    ENTRANT_KEYS,
    GAP_COLUMNS,
    LABEL_COLUMN,
    PRACTICE_SESSIONS,
    WEEKEND_KEYS,
)
from polewright.features.matrices import HistorySummary
from polewright.features.teams import backfill_team_strengths
from polewright.operators.sessions import select_history
from polewright.relational.joins import lookup
from polewright.sources.tables import TimingTables

PRIOR_FORM_COLUMNS = ("driver_prior_mean", "constructor_strength")
PRE_QUALIFYING_FEATURES = (*PRIOR_FORM_COLUMNS, *GAP_COLUMNS)


def compute_driver_form(df: DataFrame) -> DataFrame:
    """Compute the event count and mean position over all prior weekends, per driver and weekend.

    Pre-aggregating by weekend limits each window partition to one row per calendar weekend,
    regardless of how many series a driver code appears in.
    """
    weekend_totals = df.groupBy("driver", *WEEKEND_KEYS).agg(
        F.count("*").alias("events"), F.sum(LABEL_COLUMN).alias("label_sum")
    )
    prior_window = (
        Window.partitionBy("driver")
        .orderBy(*WEEKEND_KEYS)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_events = F.sum("events").over(prior_window)
    return weekend_totals.select(
        "driver",
        *WEEKEND_KEYS,
        F.coalesce(prior_events, F.lit(0)).alias("prior_events"),
        (F.sum("label_sum").over(prior_window) / prior_events).alias(
            "driver_prior_mean"
        ),
    )


def build_pre_qualifying_features(
    tables: TimingTables, practice: Sequence[str] = PRACTICE_SESSIONS
) -> DataFrame:
    """Return each historical entry with prior driver form, pre-season team strength and practice gaps.

    Missing values are not imputed: a new driver's form and a new team's strength are null.
    """
    summary = HistorySummary.of(select_history(tables, practice=practice))
    strengths = backfill_team_strengths(summary.team_totals, tables.schedule).select(
        F.col("target_season").alias("season"), "constructor", "constructor_strength"
    )
    features = lookup(
        summary.rows, compute_driver_form(summary.rows), ["driver", *WEEKEND_KEYS]
    )
    features = lookup(features, strengths, ["season", "constructor"])
    return features.select(
        *ENTRANT_KEYS, "prior_events", *PRE_QUALIFYING_FEATURES, LABEL_COLUMN
    )
