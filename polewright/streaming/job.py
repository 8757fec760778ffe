"""Base class and shared utilities for streaming jobs.

Most jobs must not drop late rows, so they cannot use a watermark to evict state. Instead, they keep
state in tables partitioned by race weekend and series bucket, and each micro-batch reads and rewrites
only the affected partitions. Every write is atomic and idempotent, which together with Spark's
checkpointing gives exactly-once semantics across restarts.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryProgress,
)

from polewright.errors import MissingDataError
from polewright.runtime.scratch import short_lived_tables
from polewright.runtime.session import records_to_dataframe
from polewright.sources.merge_table import (
    SERIES_BUCKETS,
    MergeTable,
    partition_by_weekend,
)

log = logging.getLogger(__name__)

# Spark config key for the bucket count. An existing job folder must be reopened with the same value.
SERIES_BUCKETS_KEY = "spark.polewright.seriesBuckets"


def warn_of_late_rows(progress: StreamingQueryProgress) -> None:
    """Log how many rows, or partial aggregates of rows, fell behind the watermark in a batch."""
    if dropped_count := sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    ):
        log.warning(
            "%d groups of rows came behind the watermark and are not counted",
            dropped_count,
        )


class _LateRowListener(StreamingQueryListener):
    """Logs late-row warnings for a single query run and unregisters itself when the query terminates."""

    def __init__(self, spark: SparkSession, query: StreamingQuery) -> None:
        self._streams = spark.streams
        self._run_id = query.runId

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        pass

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        if str(event.progress.runId) == self._run_id:
            warn_of_late_rows(event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        if str(event.runId) == self._run_id:
            self._streams.removeListener(self)


class StreamJob(ABC):
    """Base class for jobs that store their tables and checkpoints under ``folder`` and resume from it on restart."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self.series_buckets = int(
            spark.conf.get(SERIES_BUCKETS_KEY, str(SERIES_BUCKETS))
        )

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Combine the input streams into the single stream whose micro-batches are passed to ``apply``."""
        (stream,) = streams
        return stream

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the tables. Must be idempotent, since a batch may be replayed."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the latest micro-batch."""

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger interval such as ``"30 seconds"``, or with ``availableNow`` by default."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        queries = [
            writer.option("checkpointLocation", f"{self.folder}/_checkpoints/{name}")
            .trigger(**trigger)
            .start()
            for name, writer in self.writers(*streams).items()
        ]
        if every:
            for query in queries:
                self.spark.streams.addListener(_LateRowListener(self.spark, query))
        return queries

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available input, stop the queries, and return the result."""
        queries = self.start(*streams)
        try:
            for query in queries:
                query.awaitTermination()
                for progress in query.recentProgress:
                    warn_of_late_rows(progress)
        finally:
            for query in queries:
                query.stop()
        try:
            return self.result()
        except MissingDataError:
            # A source with no files never triggers a micro-batch, so apply an empty one to create the tables.
            self.apply(
                records_to_dataframe(self.spark, [], self.prepare(*streams).schema),
                batch_id=-1,
            )
            return self.result()

    def writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted stream writers, keyed by checkpoint name."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with short_lived_tables(self.spark):
                self.apply(batch_df, batch_id)

        writer = self.prepare(*streams).writeStream.outputMode(self.output_mode)
        return {"batches": writer.foreachBatch(process_batch)}

    def table(self, name: str, partition_expr: str | None = None) -> MergeTable:
        """Return the job's table called ``name``, partitioned by weekend and series bucket by default."""
        return MergeTable(
            self.spark,
            f"{self.folder}/{name}",
            partition_expr or partition_by_weekend(self.series_buckets),
        )
