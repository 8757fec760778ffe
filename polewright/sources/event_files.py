"""Per-event predictions and metrics as two plain CSV files, for consumers that do not use Spark.

Files are stored in ``<folder>/series_id=<id>/season=<season>/round=<round>``. Each is staged, then renamed into place.
Previous versions are backed up under ``_replaced``, and the files of other events are not modified.

Executor tasks write, rename, list and read the files in parallel. Spark's built-in CSV writer and reader rename and
list files on the driver, so they are used only for small writes, or when PyArrow cannot access the file system.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from polewright.columns import ACTUAL_COLUMN, ENTRANT_KEYS, EVENT_KEYS, PREDICTED_COLUMN
from polewright.errors import SettingsError
from polewright.relational.joins import union_by_name, lookup
from polewright.runtime.files import OwnedFolder, SharedPath, unique_name
from polewright.runtime.scratch import materialize
from polewright.runtime.session import run_concurrently, get_shuffle_partitions
from polewright.settings import METRICS
from polewright.sources import event_folders
from polewright.sources.csv_files import (
    BACKUP_DIR,
    to_csv_line,
    only_part,
    read_csv,
    write_partitioned_csv,
)

EVENTS_PER_BATCH = 1_000
# Batches up to this size do not justify the startup cost of Python workers.
SMALL_BATCH_MAX_EVENTS = 16

_EVENT_SCHEMA = "series_id bigint, season int, round int"
_LOCATION_FIELD = "place string"
_SORT_ORDERS = ([PREDICTED_COLUMN, "driver"], [])
# Spark ignores names that start with a dot or an underscore, and decompresses files with these extensions.
_FILE_NAME_PATTERN = re.compile(
    r"(?!.*\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)$)[^\W_][\w .()+-]*"
)


@dataclass(frozen=True)
class EventFiles:
    spark: SparkSession
    folder: str
    predictions_name: str = "predictions.csv"
    metrics_name: str = "metrics.csv"

    def check(self) -> None:
        """Validate that the files can be written and read back with the configured folder and file names."""
        for name in self._names():
            if not _FILE_NAME_PATTERN.fullmatch(name):
                raise SettingsError(f"{name!r} is not a plain file name")
        if self.predictions_name == self.metrics_name:
            raise SettingsError(
                f"The predictions and the metrics cannot both be named {self.metrics_name}"
            )
        if SharedPath(self.spark, self.folder).is_file():
            raise SettingsError(
                f"{self.folder} is a file; choose a folder for the events"
            )

    def write(self, predictions: DataFrame, metrics: DataFrame) -> None:
        """Overwrite both files of each event. ``metrics`` must have one row per event in ``predictions``.

        After an interrupted write, each event has either its old or its new files, though one or both may be
        missing. Old and new files are never mixed, and rerunning the write completes every event.
        """
        self.check()
        tables = materialize(
            predictions.select(*ENTRANT_KEYS, PREDICTED_COLUMN, ACTUAL_COLUMN)
        ), materialize(metrics)
        draft = OwnedFolder(self.spark, self.folder, "_draft")
        replaced = f"{BACKUP_DIR}/{unique_name('events')}"
        try:
            draft.make()
            if tables[
                1
            ].count() > SMALL_BATCH_MAX_EVENTS and event_folders.is_reachable(
                draft.qualified()
            ):
                self._write_in_tasks(tables, draft, replaced)
            else:
                self._write_with_spark(tables, draft, replaced)
        finally:
            draft.remove()

    def read(self, metrics: Sequence[str] = METRICS) -> DataFrame:
        """Read all predictions, each with its 1-based row number in the file (``place``) and its event's ``metrics``."""
        reader = (
            self._read_in_tasks
            if event_folders.is_reachable(self._qualified())
            else self._read_with_spark
        )
        predictions_df, metrics_df = reader(metrics)
        return lookup(predictions_df, materialize(metrics_df), EVENT_KEYS).select(
            *ENTRANT_KEYS,
            "place",
            PREDICTED_COLUMN,
            ACTUAL_COLUMN,
            *(
                F.nullif(metric, F.lit("")).cast("double").alias(metric)
                for metric in metrics
            ),
        )

    def _write_in_tasks(
        self, tables: Sequence[DataFrame], draft: OwnedFolder, replaced: str
    ) -> None:
        file_dfs = []
        for file_index, (df, sort_columns) in enumerate(zip(tables, _SORT_ORDERS)):
            columns = [name for name in df.columns if name not in EVENT_KEYS]
            header = tables[1].select(
                *EVENT_KEYS,
                F.lit(0).alias("section"),
                F.lit(",".join(columns)).alias("line"),
            )
            body = df.select(
                *EVENT_KEYS,
                F.lit(1).alias("section"),
                to_csv_line(columns).alias("line"),
                *sort_columns,
            )
            file_dfs.append(
                union_by_name(header, body).withColumn("file", F.lit(file_index))
            )
        lines = self._spread(
            union_by_name(*file_dfs), *EVENT_KEYS
        ).sortWithinPartitions(*EVENT_KEYS, "file", "section", *_SORT_ORDERS[0])
        event_path = F.concat_ws(
            "/", *(F.concat(F.lit(f"{key}="), key) for key in EVENT_KEYS)
        ).alias("place")
        paths = {
            "folder": self._qualified(),
            "names": self._names(),
            "draft": draft.name,
            "replaced": replaced,
        }
        lines.select(event_path, "file", "line").mapInArrow(
            partial(event_folders.write_events, **paths), _LOCATION_FIELD
        ).collect()

    def _write_with_spark(
        self, tables: Sequence[DataFrame], draft: OwnedFolder, replaced: str
    ) -> None:
        folder = SharedPath(self.spark, self.folder)

        def publish_event(event: Row) -> None:
            event_path = "/".join(f"{key}={event[key]}" for key in EVENT_KEYS)
            for name in self._names():
                if (existing_file := folder / f"{event_path}/{name}").exists():
                    existing_file.move_to(folder / f"{replaced}/{event_path}/{name}")
            for name in self._names():
                only_part(draft / f"{name}/{event_path}").move_to(
                    folder / f"{event_path}/{name}"
                )

        for name, df, sort_columns in zip(self._names(), tables, _SORT_ORDERS):
            write_partitioned_csv(
                self._spread(df, *EVENT_KEYS).sortWithinPartitions(
                    *EVENT_KEYS, *sort_columns
                ),
                draft / name,
                EVENT_KEYS,
            )
        events = tables[1].select(*EVENT_KEYS).toLocalIterator()
        while batch := list(islice(events, EVENTS_PER_BATCH)):
            run_concurrently(self.spark, publish_event, batch)

    def _read_in_tasks(self, metrics: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        folder, paths_df = self._qualified(), self.spark.range(0, 1, 1, 1).select(
            F.lit("").alias("place")
        )
        for keys in (EVENT_KEYS[:1], EVENT_KEYS[1:]):
            subfolders_df = paths_df.mapInArrow(
                partial(event_folders.list_folders, folder=folder, keys=keys),
                _LOCATION_FIELD,
            )
            paths_df = self._spread(subfolders_df, "place")
        partition_values = F.str_to_map("place", F.lit("/"), F.lit("="))
        event_columns = [
            partition_values[key.name].cast(key.dataType).alias(key.name)
            for key in StructType.fromDDL(_EVENT_SCHEMA)
        ]

        def read_as_strings(name: str, columns: Sequence[str]) -> DataFrame:
            schema = ", ".join(
                [
                    *(f"{column} string" for column in columns),
                    _LOCATION_FIELD,
                    "number int",
                ]
            )
            reader = partial(
                event_folders.read_events, folder=folder, name=name, columns=columns
            )
            return paths_df.mapInArrow(reader, schema).select(
                *event_columns, *columns, F.col("number").alias("place")
            )

        df = read_as_strings(
            self.predictions_name, ["driver", PREDICTED_COLUMN, ACTUAL_COLUMN]
        )
        df = df.withColumns(
            {
                PREDICTED_COLUMN: F.col(PREDICTED_COLUMN).cast("double"),
                ACTUAL_COLUMN: F.col(ACTUAL_COLUMN).cast("int"),
            }
        )
        return materialize(df), (
            read_as_strings(self.metrics_name, metrics).drop("place")
            if metrics
            else paths_df.select(*event_columns)
        )

    def _read_with_spark(self, metrics: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        schema = f"driver string, {PREDICTED_COLUMN} double, {ACTUAL_COLUMN} int, {_EVENT_SCHEMA}"
        df = read_csv(self.spark, self.folder, schema, self.predictions_name)
        # Files are never split across partitions, so the rows of each file get consecutive IDs.
        df = materialize(df.withColumn("row_id", F.monotonically_increasing_id()))
        first_ids_df = materialize(
            df.groupBy(*EVENT_KEYS).agg(F.min("row_id").alias("first_id"))
        )
        df = lookup(df, first_ids_df, EVENT_KEYS).withColumn(
            "place", (F.col("row_id") - F.col("first_id") + 1).cast("int")
        )

        schema = ", ".join([*(f"{metric} string" for metric in metrics), _EVENT_SCHEMA])
        return df, read_csv(self.spark, self.folder, schema, self.metrics_name)

    def _spread(self, rows: DataFrame, *keys: str) -> DataFrame:
        """Repartition to a fixed partition count: the data is small, but opening each file is slow."""
        return rows.repartition(get_shuffle_partitions(self.spark), *keys)

    def _qualified(self) -> str:
        return SharedPath(self.spark, self.folder).qualified()

    def _names(self) -> tuple[str, str]:
        return self.predictions_name, self.metrics_name
