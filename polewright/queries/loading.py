"""Queries that select, parse and ingest sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polewright.columns import RESULT_KEYS
from polewright.functions.values import finite_or_null
from polewright.operators import sessions
from polewright.plans import ingest
from polewright.plans.reconcile import reconcile
from polewright.queries.defaults import FINALE
from polewright.relational.joins import union_by_name
from polewright.runtime.scratch import materialize, new_output_path
from polewright.sources import feed
from polewright.sources.session_store import SessionStore, get_quarantine_table
from polewright.sources.tables import TimingTables, read_table


def scan_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct scheduled events in the history seasons, regardless of load status."""
    return sessions.get_scheduled_events(
        read_table(spark, data_dir, "event_schedule"), FINALE.history_seasons
    )


def scan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training history: qualifying laps and results, plus laps from loaded practice sessions."""
    history = sessions.load_history(TimingTables.read(spark, data_dir), FINALE)
    return sessions.union_laps_and_results(history.laps, history.results)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event in the training history with its result count and per-session lap counts."""
    return sessions.load_history(
        TimingTables.read(spark, data_dir), FINALE
    ).row_counts()


def load_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target event's qualifying laps and results across all series."""
    target = sessions.load_target(TimingTables.read(spark, data_dir), FINALE)
    return sessions.union_laps_and_results(target.laps, target.results).drop(
        "season", "round", "session_type"
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the seasons, events and practice sessions missing from the history, with the last error for each."""
    return sessions.find_skipped_history(TimingTables.read(spark, data_dir), FINALE)


def parse_feed_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the laps of each valid feed delivery into typed rows, preserving their original sequence."""
    deliveries = feed.parse_deliveries(
        feed.deduplicate_deliveries(read_table(spark, data_dir, "session_feed"))
    )
    return feed.explode_laps(feed.get_valid_deliveries(deliveries)).drop("received_at")


def union_session_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored results with the feed results without deduplicating."""
    deliveries = feed.get_valid_deliveries(
        feed.parse_deliveries(read_table(spark, data_dir, "session_feed"))
    )
    results_by_origin = {
        "stored": read_table(spark, data_dir, "session_results"),
        "feed": feed.explode_results(deliveries),
    }
    columns = [
        *RESULT_KEYS,
        "driver",
        "team_name",
        finite_or_null("position").alias("position"),
    ]
    return union_by_name(
        *(
            df.select(F.lit(origin).alias("origin"), *columns)
            for origin, df in results_by_origin.items()
        )
    )


def validate_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the status ingestion would assign to each delivery, and write invalid ones to a quarantine table."""
    output_path = output_dir or new_output_path(spark, "validate_feed")
    headers = materialize(
        feed.get_delivery_headers(
            feed.parse_deliveries(read_table(spark, data_dir, "session_feed"))
        )
    )
    ingest.quarantine(headers, get_quarantine_table(spark, f"{output_path}/quarantine"))
    loaded_sessions = sessions.get_loaded_sessions(
        read_table(spark, data_dir, "session_loads")
    )
    return feed.classify_deliveries(headers, loaded_sessions)


def ingest_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new sessions from the feed into the session store and return its inventory."""
    store = _create_store_from_archive(spark, data_dir, output_dir)
    ingest.ingest_feed(store, read_table(spark, data_dir, "session_feed"))
    return ingest.get_store_inventory(store)


def compact_session_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_batches: int = 8,
) -> DataFrame:
    """Ingest the feed in batches, compact the resulting small files, and return the store inventory."""
    store = _create_store_from_archive(spark, data_dir, output_dir)
    ingest.ingest_in_batches(
        store, read_table(spark, data_dir, "session_feed"), num_batches
    )
    return ingest.compact_store(store)


def reconcile_session_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the stored best laps, teams and positions with each session's latest delivery."""
    store = _create_store_from_archive(spark, data_dir, output_dir)
    deliveries = read_table(spark, data_dir, "session_feed")
    ingest.ingest_feed(store, deliveries)
    return reconcile(store, deliveries)


def _create_store_from_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> SessionStore:
    store = SessionStore(spark, output_dir or new_output_path(spark, "session_store"))
    ingest.ingest_archive(store, TimingTables.read(spark, data_dir))
    return store
