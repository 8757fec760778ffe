"""Incrementally load the session store from the archive, the feed or exports."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polewright.columns import SESSION_KEYS
from polewright.operators.sessions import (
    in_weekends,
    get_loaded_sessions,
    collect_weekends,
)
from polewright.relational.joins import union_by_name, lookup
from polewright.relational.ranking import with_ranks
from polewright.relational.salting import high_match_semi_join
from polewright.runtime.scratch import materialize
from polewright.runtime.tasks import use_small_file_splits
from polewright.sources import feed as downloads
from polewright.sources.exports import parse_exported_laps, parse_exported_results
from polewright.sources.merge_table import MergeTable
from polewright.sources.session_store import SessionStore
from polewright.sources.tables import TimingTables

log = logging.getLogger(__name__)


def ingest_archive(store: SessionStore, tables: TimingTables) -> None:
    """Append loaded sessions that are not yet in the store, with all their rows."""
    _append_new_sessions(
        store, get_loaded_sessions(tables.loads), tables.laps, tables.results
    )


def import_exports(
    store: SessionStore, laps: DataFrame, results: DataFrame, time_unit: str = "ns"
) -> None:
    """Append new sessions from exported laps and results. See ``sources.exports`` for the format."""
    laps = parse_exported_laps(laps, time_unit)
    results = parse_exported_results(results)
    _append_new_sessions(
        store,
        union_by_name(laps, results).select(*SESSION_KEYS).distinct(),
        laps,
        results,
    )


def _append_new_sessions(
    store: SessionStore, sessions: DataFrame, laps: DataFrame, results: DataFrame
) -> None:
    store.recover()
    new_sessions = materialize(
        sessions.join(store.sessions, list(SESSION_KEYS), "left_anti")
    )
    if weekends := collect_weekends(new_sessions):
        pruned_dfs = (df.where(in_weekends(weekends)) for df in (laps, results))
        store.append(
            new_sessions,
            *(
                high_match_semi_join(df, new_sessions, SESSION_KEYS)
                for df in pruned_dfs
            ),
        )


def ingest_feed(
    store: SessionStore, feed: DataFrame, external_sessions: DataFrame | None = None
) -> int:
    """Store each new session from its earliest valid delivery and return the number of sessions added.

    Invalid deliveries go to the store's quarantine table. ``external_sessions`` lists additional
    sessions to treat as already stored. Ingestion is idempotent.
    """
    with use_small_file_splits(feed.sparkSession):
        deliveries = materialize(downloads.parse_deliveries(feed))
    quarantine(deliveries, store.quarantine)
    return _store_deliveries(
        store, downloads.get_valid_deliveries(deliveries), external_sessions
    )


def ingest_in_batches(store: SessionStore, feed: DataFrame, num_batches: int) -> None:
    """Like ``ingest_feed``, but commit ``num_batches`` roughly equal batches separately, in arrival order.

    A large backlog becomes available incrementally, and committed batches survive an interruption.
    """
    arrivals = feed.select("received_at", "delivery_id").distinct()
    ranked = with_ranks(arrivals, [], {"rank": arrivals.columns})
    rank = F.col("rank")
    batch_expr = F.floor(
        rank["before"] * num_batches / (rank["before"] + 1 + rank["after"])
    ).alias("part")
    deliveries = downloads.parse_deliveries(
        lookup(feed, ranked.select("delivery_id", batch_expr), ["delivery_id"])
    )
    deliveries = materialize(deliveries, folders_by=["part"])
    quarantine(deliveries, store.quarantine)
    for batch_id in range(num_batches):
        _store_deliveries(
            store,
            downloads.get_valid_deliveries(deliveries.where(F.col("part") == batch_id)),
        )


def _store_deliveries(
    store: SessionStore,
    valid_deliveries: DataFrame,
    external_sessions: DataFrame | None = None,
) -> int:
    """Append new sessions, selecting deliveries by header before reading their payload arrays."""
    store.recover()
    existing_sessions = (
        store.sessions
        if external_sessions is None
        else union_by_name(store.sessions, external_sessions)
    )
    existing_sessions = existing_sessions.where(
        in_weekends(collect_weekends(valid_deliveries))
    )
    new_sessions = materialize(
        downloads.get_earliest_per_session(valid_deliveries).join(
            existing_sessions, list(SESSION_KEYS), "left_anti"
        )
    )
    added_count = new_sessions.count()
    if added_count:
        payloads = materialize(
            downloads.filter_deliveries_by_id(valid_deliveries, new_sessions)
        )
        store.append(
            new_sessions,
            downloads.explode_laps(payloads),
            downloads.explode_results(payloads),
        )
    log.info("Stored %d new sessions in %s", added_count, store.path)
    return added_count


def quarantine(deliveries: DataFrame, table: MergeTable) -> None:
    """Upsert deliveries that failed parsing into the quarantine table and log their count."""
    invalid_deliveries = downloads.get_invalid_deliveries(deliveries)
    table.upsert(invalid_deliveries, ["delivery_id"])
    if count := invalid_deliveries.count():
        log.warning(
            "Skipped %d unreadable deliveries; they are kept in %s", count, table.path
        )


def get_store_inventory(store: SessionStore) -> DataFrame:
    """Return one row per stored session with its delivery ID, row counts and fastest lap time."""
    combined = union_by_name(
        store.sessions,
        store.laps.select(*SESSION_KEYS, "lap_seq", "lap_time_ms"),
        store.results.select(*SESSION_KEYS, "result_seq"),
    )
    return combined.groupBy(*SESSION_KEYS).agg(
        F.max("delivery_id").alias("delivery_id"),
        F.count("lap_seq").alias("lap_rows"),
        F.count("result_seq").alias("result_rows"),
        F.min("lap_time_ms").alias("fastest_ms"),
    )


def compact_store(store: SessionStore) -> DataFrame:
    """Compact the store and return the resulting inventory, with per-season lap file counts before and after.

    Each session's ``drivers`` count and ``mean_lap_ms`` are included as checksums of its laps.
    """
    store.recover()
    files_before = materialize(
        store.season_sizes("laps").select(
            "season", F.col("files").alias("files_before")
        )
    )
    store.compact()
    files_after = store.season_sizes("laps").select(
        "season", F.col("files").alias("files_after")
    )
    checksums = store.laps.groupBy(*SESSION_KEYS).agg(
        F.count_distinct("driver").alias("drivers"),
        F.avg("lap_time_ms").alias("mean_lap_ms"),
    )
    inventory = get_store_inventory(store).join(checksums, list(SESSION_KEYS), "left")
    inventory = lookup(inventory, files_before.join(files_after, "season"), ["season"])
    return inventory.fillna(0, ["drivers", "files_before", "files_after"])
