"""Incrementally maintained views over the lap stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from polewright.columns import SESSION_KEYS
from polewright.functions.lap_sets import (
    count_bits,
    sequence_bitmap_agg,
    sequence_block,
)
from polewright.functions.values import gap_seconds
from polewright.operators.laps import (
    LAP_BLOCK_KEYS,
    get_fastest_laps,
    lap_blocks,
    aggregate_lap_blocks,
    drop_null_drivers,
)
from polewright.relational.joins import lookup
from polewright.relational.ranking import standing, with_ranks
from polewright.runtime.scratch import short_lived_tables
from polewright.runtime.tasks import small_tasks
from polewright.sources.merge_table import partition_by_weekend_session
from polewright.sources.tables import SCHEMAS
from polewright.streaming.job import StreamJob


class TimingBoard(StreamJob):
    """Maintains each driver's lap count, best lap, gap and standing per session. Laps may arrive in any order."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._blocks = self.table(
            "lap_blocks", partition_by_weekend_session(self.series_buckets)
        )
        self._board = self.table(
            "board", partition_by_weekend_session(self.series_buckets)
        )

    def prepare(self, laps: DataFrame) -> DataFrame:
        return laps.select(*SESSION_KEYS, "driver", "lap_seq", "lap_time_ms")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        lap_count = batch_df.count()
        # Configure both SparkSessions: the micro-batch uses the stream's clone, and the stored tables use the original.
        with small_tasks(batch_df.sparkSession, lap_count), small_tasks(
            self.spark, lap_count
        ):
            affected_partitions = self._blocks.fold(lap_blocks(batch_df), _merge_blocks)
            self._board.follow(self._blocks, affected_partitions, _build_timing_board)

    def result(self) -> DataFrame:
        return self._board.read()


def _merge_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy(*LAP_BLOCK_KEYS).agg(
        F.bit_or("lap_bits").alias("lap_bits"),
        F.min("best_lap_ms").alias("best_lap_ms"),
    )


def _build_timing_board(blocks: DataFrame) -> DataFrame:
    """Rank drivers by best lap per session. Null-driver laps can set the fastest time but get no row on the board."""
    driver_stats = aggregate_lap_blocks(drop_null_drivers(blocks)).withColumn(
        "untimed", F.isnull("best_lap_ms")
    )
    ranked_df = with_ranks(
        driver_stats,
        SESSION_KEYS,
        {"order": ["untimed", "best_lap_ms"]},
        no_larger_than=blocks,
    )
    return lookup(
        ranked_df, get_fastest_laps(blocks, "best_lap_ms"), SESSION_KEYS
    ).select(
        *SESSION_KEYS,
        "driver",
        "laps_driven",
        "best_lap_ms",
        gap_seconds("best_lap_ms", "fastest_ms").alias("gap_seconds"),
        F.when(~F.col("untimed"), standing("order")).alias("standing"),
    )


class SessionPace(StreamJob):
    """Computes lap counts and the fastest lap per session and ten-minute window from laps in arrival order.

    Laps that have no end time, or arrive more than a day after it, are routed to a side table. Bounding
    lateness this way lets a watermark evict the state of old windows. Laps from a file delivered out of order
    may be dropped by the watermark. The job logs a warning when that happens, and ``backfill`` recovers them.
    """

    output_mode = "update"
    WINDOW = "10 minutes"
    MAX_DELAY_SECONDS = 24 * 3600
    _PART = (*SESSION_KEYS, "window_start", "clock_start", "block")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._parts = self.table(
            "window_parts", partition_by_weekend_session(self.series_buckets)
        )
        self._windows = self.table(
            "windows", partition_by_weekend_session(self.series_buckets)
        )
        self._side_table = f"{folder}/set_aside"

    def prepare(self, laps: DataFrame) -> DataFrame:
        # Watermark on the end time, capped at the arrival time. Otherwise a single lap with a
        # far-future timestamp would cause all other laps to be dropped as late.
        on_time_laps = laps.where(self._in_time()).withColumn(
            "clock", F.least("ended_at", "received_at")
        )
        on_time_laps = on_time_laps.withColumn(
            "window_start", F.window("ended_at", self.WINDOW)["start"]
        )
        partial_aggs = on_time_laps.withWatermark(
            "clock", f"{self.MAX_DELAY_SECONDS} seconds"
        ).groupBy(
            *SESSION_KEYS,
            "window_start",
            F.window("clock", self.WINDOW),
            sequence_block("lap_seq").alias("block"),
        )
        partial_aggs = partial_aggs.agg(
            sequence_bitmap_agg("lap_seq").alias("lap_bits"),
            sequence_bitmap_agg(
                F.when(F.isnotnull("lap_time_ms"), F.col("lap_seq"))
            ).alias("timed_bits"),
            F.min("lap_time_ms").alias("fastest_ms"),
        )
        return partial_aggs.withColumn("clock_start", F.col("window.start")).drop(
            "window"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_partitions = self._parts.fold(batch_df, self._merge_parts)
        self._windows.follow(self._parts, affected_partitions, _aggregate_window_totals)

    def backfill(self, laps: DataFrame) -> DataFrame:
        """Reprocess a table of laps that the stream has already read, ignoring the watermark, and return the result.

        Laps are never double-counted, so ``laps`` may come from any files that include the dropped ones.
        The stream must be stopped during a backfill because the tables do not support concurrent writers.
        """
        with short_lived_tables(self.spark):
            self.apply(self.prepare(laps), batch_id=-1)
        return self.result()

    def writers(self, laps: DataFrame) -> dict[str, DataStreamWriter]:
        side_table_writer = (
            laps.where(~self._in_time())
            .writeStream.format("parquet")
            .option("path", self._side_table)
        )
        return {**super().writers(laps), "set_aside": side_table_writer}

    def result(self) -> DataFrame:
        return self._windows.read()

    def set_aside(self) -> DataFrame:
        """Return the raw laps that were excluded from the windows and routed to the side table."""
        return self.spark.read.schema(SCHEMAS["laps"]).parquet(self._side_table)

    def _merge_parts(self, parts: DataFrame) -> DataFrame:
        bitmap_aggs = (
            F.bit_or(name).alias(name) for name in ("lap_bits", "timed_bits")
        )
        return parts.groupBy(*self._PART).agg(
            *bitmap_aggs, F.min("fastest_ms").alias("fastest_ms")
        )

    def _in_time(self) -> Column:
        delay_micros = F.unix_micros("received_at") - F.unix_micros("ended_at")
        return F.isnotnull("ended_at") & (
            delay_micros <= self.MAX_DELAY_SECONDS * 10**6
        )


def _aggregate_window_totals(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*SESSION_KEYS, "window_start").agg(
        count_bits("lap_bits").alias("laps_driven"),
        count_bits("timed_bits").alias("timed_laps"),
        F.min("fastest_ms").alias("fastest_ms"),
    )
