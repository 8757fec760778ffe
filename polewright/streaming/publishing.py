"""End-to-end streaming prediction job that turns incoming laps and results into two CSV files per event."""

from __future__ import annotations

from collections.abc import Iterable
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polewright.columns import ENTRANT_KEYS, EVENT_KEYS
from polewright.features.entrants import (
    LABELLED_COLUMNS,
    combine_entries,
    filter_labelled_entries,
)
from polewright.models.store import PredictorStore
from polewright.operators.laps import drop_null_drivers
from polewright.operators.metrics import evaluate
from polewright.operators.sessions import is_target, filter_qualifying
from polewright.relational.joins import union_by_name, anti_join, semi_join
from polewright.runtime.scratch import materialize
from polewright.settings import METRICS, FeatureSettings, filter_supported_metrics
from polewright.sources.event_files import EventFiles
from polewright.streaming.job import StreamJob
from polewright.streaming.results import union_laps_and_labels, to_partial_entries

# Nearly all rows in a micro-batch use one of the two latest predictor versions.
MAX_CACHED_PREDICTORS = 2


class LiveEventFiles(StreamJob):
    """Publishes predictions and metrics for every target event from three streams that may arrive in any order.

    An event is published once its qualifying is loaded and a driver has both a lap and a position. After each
    micro-batch, its files match the batch job's output for all rows received so far. They are overwritten only
    when a prediction or position changes, so duplicate rows and slower laps cause no file writes.

    Another job, such as ``Retraining``, may concurrently save new versions to ``predictors``. Each event is pinned
    to the version that was current when its first row arrived, so a late lap never causes it to be rescored by a
    model that has since been trained on its result.
    """

    def __init__(
        self,
        predictors: PredictorStore,
        settings: FeatureSettings,
        files: EventFiles,
        folder: str,
        metrics: Iterable[str] = METRICS,
    ) -> None:
        """An existing folder must be reopened with the same predictors, files and metrics.

        This job must be the only writer of the files.
        """
        super().__init__(files.spark, folder)
        files.check()
        self._predictors = predictors
        self._load = lru_cache(MAX_CACHED_PREDICTORS)(predictors.load)
        self._settings = settings
        self._files = files
        self._metrics = filter_supported_metrics(metrics)
        self._events = self.table("events")
        self._entries = self.table("entries")
        self._published = self.table("published")

    def prepare(
        self, loads: DataFrame, laps: DataFrame, results: DataFrame
    ) -> DataFrame:
        loaded_events = (
            filter_qualifying(loads).where("loaded").select(*EVENT_KEYS, "loaded")
        )
        return union_by_name(union_laps_and_labels(laps, results), loaded_events).where(
            is_target(self._settings)
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        current_version = self._predictors.version()
        partial_entries = materialize(to_partial_entries(batch_df))
        batch_events = partial_entries.groupBy(*EVENT_KEYS).agg(
            (F.count("loaded") > 0).alias("loaded")
        )
        affected_partitions = self._events.fold(
            batch_events.withColumn("predictor", F.lit(current_version)), _merge_events
        )
        self._entries.fold(
            drop_null_drivers(partial_entries).drop("loaded"), combine_entries
        )

        events = materialize(
            semi_join(
                self._events.read(affected_partitions).where("loaded"),
                batch_events,
                EVENT_KEYS,
            )
        )
        versions = sorted(events.agg(F.collect_set("predictor")).first()[0]) or [
            current_version
        ]
        entrants = filter_labelled_entries(
            self._entries.read(affected_partitions)
        ).select(*LABELLED_COLUMNS)
        self._publish(
            union_by_name(
                *(self._scored(entrants, events, version) for version in versions)
            ),
            affected_partitions,
        )

    def result(self) -> DataFrame:
        """Return the published predictions with their actual positions and ``predictor`` versions."""
        return self._published.read()

    def _scored(
        self, entrants: DataFrame, events: DataFrame, version: int
    ) -> DataFrame:
        version_entrants = semi_join(
            entrants, events.where(F.col("predictor") == version), EVENT_KEYS
        )
        return (
            self._load(version)
            .score(version_entrants)
            .withColumn("predictor", F.lit(version))
        )

    def _publish(self, scored_df: DataFrame, partitions: set[int]) -> None:
        """Write the files of changed events, then upsert their predictions into the published table.

        Files are written first so that, if the job stops between the two steps, a replay still detects the changes.
        """
        scored_df = materialize(scored_df)
        if self._published.exists():
            changed_events = (
                anti_join(
                    scored_df, self._published.read(partitions), scored_df.columns
                )
                .select(*EVENT_KEYS)
                .distinct()
            )
            scored_df = materialize(semi_join(scored_df, changed_events, EVENT_KEYS))
            if scored_df.isEmpty():
                return
        metrics = evaluate(
            scored_df, EVENT_KEYS, self._metrics, no_larger_than=scored_df
        )
        self._files.write(scored_df, metrics.select(*EVENT_KEYS, *self._metrics))
        self._published.upsert(scored_df, ENTRANT_KEYS)


def _merge_events(events: DataFrame) -> DataFrame:
    return events.groupBy(*EVENT_KEYS).agg(
        F.bool_or("loaded").alias("loaded"), F.min("predictor").alias("predictor")
    )
