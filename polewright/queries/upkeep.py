"""Queries that write a table and then update it incrementally."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from polewright.columns import ENTRANT_KEYS
from polewright.features.entrants import training_rows
from polewright.operators.results import get_current_results, results_to_versions
from polewright.operators.sessions import select_history
from polewright.plans import refresh
from polewright.queries.defaults import FINALE
from polewright.runtime.scratch import new_output_path
from polewright.sources.merge_table import (
    MergeTable,
    partition_by_hash,
    partition_by_weekend,
)
from polewright.sources.tables import TimingTables, read_table


def apply_result_amendments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the session results, merge in the amendments, and return the current results."""
    table = MergeTable(
        spark,
        output_dir or new_output_path(spark, "amended_results"),
        partition_by_weekend(),
    )
    refresh.initialize_results_table(
        table, read_table(spark, data_dir, "session_results")
    )
    refresh.merge_amendments(table, read_table(spark, data_dir, "result_amendments"))
    return get_current_results(table.read())


def refresh_constructor_strength(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write constructor strengths, refresh those affected by amendments, and return the old and new values."""
    table = MergeTable(
        spark,
        output_dir or new_output_path(spark, "team_strengths"),
        partition_by_hash("constructor"),
    )
    tables = TimingTables.read(spark, data_dir)
    versions = results_to_versions(tables.results)
    events = select_history(tables, FINALE.history_seasons).events

    table.replace(refresh.compute_strengths_from_versions(versions, events, FINALE))
    before = table.read().toDF("constructor", "strength_before")
    refresh.refresh_strengths(
        table,
        versions,
        read_table(spark, data_dir, "result_amendments"),
        events,
        FINALE,
    )
    return before.join(
        table.read().toDF("constructor", "strength_after"), "constructor", "full"
    )


def refresh_training_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the initial training rows, recompute events with late-arriving data, and return the diff."""
    table = MergeTable(
        spark,
        output_dir or new_output_path(spark, "training_rows"),
        partition_by_weekend(),
    )
    tables = TimingTables.read(spark, data_dir)
    history = refresh.preaggregate_laps(
        select_history(tables, FINALE.history_seasons, FINALE.practice)
    )

    table.replace(training_rows(refresh.drop_late_rows(history)))
    before = table.read()
    refresh.refresh_events(table, history, refresh.find_events_with_late_rows(history))
    return refresh.diff_rows(before, table.read(), ENTRANT_KEYS)
