"""Reconcile immutable stored sessions against their latest download."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polewright.columns import SESSION_KEYS
from polewright.functions.values import position_label
from polewright.operators.laps import build_session_entries, drop_null_drivers
from polewright.operators.sessions import in_weekends, collect_weekends
from polewright.relational.joins import union_by_name, lookup
from polewright.runtime.scratch import materialize
from polewright.sources import feed as downloads
from polewright.sources.session_store import SessionStore

_COMPARED_COLUMNS = ("best_ms", "team", "position")


def reconcile(store: SessionStore, feed: DataFrame) -> DataFrame:
    """Compare the ``stored`` and ``latest`` best lap, first team and position per delivered session and driver.

    ``outcome`` is ``same``, ``changed``, ``only_stored`` or ``only_latest``. Malformed deliveries are skipped,
    and the store is not modified. Both sides are aggregated to one row per session and driver before the join.
    """
    deliveries = materialize(
        downloads.get_valid_deliveries(downloads.parse_deliveries(feed))
    )
    latest_deliveries = materialize(downloads.get_latest_per_session(deliveries))
    payloads = downloads.filter_deliveries_by_id(deliveries, latest_deliveries)
    weekend_filter = in_weekends(collect_weekends(latest_deliveries))

    stored = _summarize_drivers(
        store.laps.where(weekend_filter), store.results.where(weekend_filter), "stored"
    )
    latest = _summarize_drivers(
        downloads.explode_laps(payloads), downloads.explode_results(payloads), "latest"
    )
    outcome = (
        F.when(F.isnull("latest"), "only_stored")
        .when(F.isnull("stored"), "only_latest")
        .when(F.col("stored") == F.col("latest"), "same")
        .otherwise("changed")
    )
    value_columns = (
        F.col(side)[field].alias(f"{side}_{field}")
        for field in _COMPARED_COLUMNS
        for side in ("stored", "latest")
    )
    joined = lookup(
        stored.join(latest, [*SESSION_KEYS, "driver"], "full"),
        latest_deliveries,
        SESSION_KEYS,
        "inner",
    )
    return joined.select(
        *SESSION_KEYS, "driver", "delivery_id", outcome.alias("outcome"), *value_columns
    )


def _summarize_drivers(
    laps: DataFrame, results: DataFrame, struct_name: str
) -> DataFrame:
    """Aggregate the compared values into a struct for each session and driver with any lap or result row."""
    positions = drop_null_drivers(results).select(
        *SESSION_KEYS,
        "driver",
        "result_seq",
        position_label("position").alias("position"),
    )
    summary = F.struct(
        F.min("best_lap_ms").alias("best_ms"),
        F.min("constructor").alias("team"),
        F.min_by(
            "position", F.when(F.isnotnull("position"), F.col("result_seq"))
        ).alias("position"),
    )
    return (
        union_by_name(build_session_entries(laps), positions)
        .groupBy(*SESSION_KEYS, "driver")
        .agg(summary.alias(struct_name))
    )
