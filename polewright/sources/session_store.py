"""Storage for downloaded sessions: the ``sessions``, ``laps`` and ``results`` tables.

Each table is plain Parquet, partitioned by season and then by load. A load is first written to a staging
folder. A journal record then lists the renames that publish it, so that the next writer can complete them
after a crash. The table folders therefore contain only complete loads, each exactly once, and ``SessionStore``
also hides a load while it is being published.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from polewright.runtime.files import Journal, SharedPath, unique_name
from polewright.runtime.session import run_concurrently, records_to_dataframe, tuned
from polewright.runtime.tasks import use_small_file_splits
from polewright.sources.merge_table import MergeTable
from polewright.sources.tables import SCHEMAS, SESSION_FIELDS, TimingTables

# ``delivery_id`` is null for rows that were not ingested from the feed.
STORE_SCHEMAS = {
    "sessions": f"{SESSION_FIELDS}, delivery_id bigint",
    "laps": f"{SCHEMAS['laps']}, delivery_id bigint",
    "results": f"{SCHEMAS['session_results']}, delivery_id bigint",
}
ROWS_PER_FILE = 1_000_000
# Maximum concurrent file writers per task, one per season. Only rows of additional seasons are sorted, and may spill.
MAX_OPEN_SEASONS = 32

# These high-cardinality columns do not benefit from Parquet dictionary encoding.
_NO_DICTIONARY_OPTIONS = {
    f"parquet.enable.dictionary#{column}": "false"
    for column in ("lap_time_ms", "ended_at")
}
# Spark defaults to INT96, which Parquet hashes and compares far more slowly than INT64.
_TIMESTAMP_MICROS_CONF = ("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")

_SECONDS_PER_WEEK = 7 * 24 * 3600

# ``loads`` counts the published loads, and ``compacted`` maps each table and season to the load that superseded
# all earlier ones. A state with pending ``moves`` transitions to the state in ``then`` once they are applied.
State = dict[str, Any]


def get_quarantine_table(spark: SparkSession, path: str) -> MergeTable:
    """Return the quarantine table for invalid deliveries, partitioned by week of arrival."""
    return MergeTable(
        spark, path, f"floor(unix_seconds(received_at) / {_SECONDS_PER_WEEK})"
    )


class SessionStore:
    """The session store under ``path``. It supports one writer at a time; stored sessions are immutable."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.quarantine = get_quarantine_table(spark, f"{path}/quarantine")
        self._spark = spark
        self._root = SharedPath(spark, path)
        self._journal = Journal(spark, f"{path}/_journal")

    @property
    def sessions(self) -> DataFrame:
        return self._read("sessions")

    @property
    def laps(self) -> DataFrame:
        return self._read("laps")

    @property
    def results(self) -> DataFrame:
        return self._read("results")

    def timing_tables(self, schedule: DataFrame) -> TimingTables:
        """Return the feature job's input tables. A session counts as loaded if and only if it is stored."""
        loads = self.sessions.withColumn("loaded", F.lit(True))
        loads = loads.to(StructType.fromDDL(SCHEMAS["session_loads"]))
        return TimingTables(schedule, loads, self.laps, self.results)

    def season_sizes(self, name: str) -> DataFrame:
        """Return the row count (``rows``) and file count (``files``) for each season of a table."""
        file_row_counts = (
            self._read(name).groupBy("season", F.input_file_name()).count()
        )
        return file_row_counts.groupBy("season").agg(
            F.sum("count").alias("rows"), F.count("*").alias("files")
        )

    def recover(self) -> None:
        """Complete any committed but unfinished renames. Writers call this before reading the store."""
        while "moves" in (state := self._state()):
            for source, target in state["moves"]:
                if (self._root / source).exists():
                    (self._root / source).move_to(self._root / target)
            self._journal.append(state["then"])

    def append(self, sessions: DataFrame, laps: DataFrame, results: DataFrame) -> None:
        """Append sessions that are not yet stored, with their laps and results. Missing columns are stored as null."""
        self.recover()
        state = self._state()
        moves = self._stage(
            {"laps": laps, "results": results, "sessions": sessions}, state["loads"]
        )
        self._journal.append(
            state | {"moves": moves, "then": state | {"loads": state["loads"] + 1}}
        )
        self.recover()

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Compact each season partition that has more than ``ceil(rows / rows_per_file)`` files.

        Superseded loads are moved to ``_replaced``. Any query that was reading them must be restarted.
        """
        self.recover()
        state, plans = self._state(), {}
        table_stats = run_concurrently(
            self._spark, lambda name: self.season_sizes(name).collect(), STORE_SCHEMAS
        )
        for name, season_stats in zip(STORE_SCHEMAS, table_stats):
            target_files = {
                row.season: -(-row.rows // rows_per_file) for row in season_stats
            }
            if to_compact := {
                row.season: target_files[row.season]
                for row in season_stats
                if row.files > target_files[row.season]
            }:
                plans[name] = to_compact
        if not plans:
            return

        load_id = state["loads"]
        folders = [
            f"{name}/season={season}" for name in plans for season in plans[name]
        ]
        publish_moves = self._stage_merged(plans, load_id)
        old_paths = [
            f"{folder}/{partition}"
            for folder in folders
            for partition in self._partitions(folder, "load")
        ]
        final_state = {
            "loads": load_id + 1,
            "compacted": state["compacted"] | dict.fromkeys(folders, load_id),
        }
        backup_state = final_state | {
            "moves": [(path, f"_replaced/by-{load_id}/{path}") for path in old_paths],
            "then": final_state,
        }
        self._journal.append(state | {"moves": publish_moves, "then": backup_state})
        self.recover()

    def unused_folders(self) -> list[str]:
        """List staging folders and superseded loads, for a retention job to delete while no writer is running."""
        if "moves" in self._state():
            return []
        parents = (self._root / "_staging", self._root / "_replaced")
        return [f"{parent}/{name}" for parent in parents for name in parent.names()]

    def _state(self) -> State:
        return {"loads": 0, "compacted": {}} | (self._journal.latest() or {})

    def _partitions(self, folder: str, column: str) -> list[str]:
        return [
            name
            for name in (self._root / folder).names()
            if name.startswith(f"{column}=")
        ]

    def _stage(
        self, tables: Mapping[str, DataFrame], load_id: int
    ) -> list[tuple[str, str]]:
        """Write the tables to a staging folder and return the renames that publish them as load ``load_id``."""
        staging_dir = f"_staging/{unique_name('load')}"

        def stage_table(name: str) -> list[tuple[str, str]]:
            folder = f"{staging_dir}/{name}"
            df = tables[name].to(StructType.fromDDL(STORE_SCHEMAS[name]))
            df.write.options(**_NO_DICTIONARY_OPTIONS).partitionBy("season").parquet(
                f"{self.path}/{folder}"
            )
            seasons = self._partitions(folder, "season")
            return [
                (f"{folder}/{season}", f"{name}/{season}/load={load_id}")
                for season in seasons
            ]

        with (
            tuned(
                self._spark,
                "spark.sql.maxConcurrentOutputFileWriters",
                MAX_OPEN_SEASONS,
            ),
            tuned(self._spark, *_TIMESTAMP_MICROS_CONF),
            use_small_file_splits(self._spark),
        ):
            return [
                move
                for moves in run_concurrently(self._spark, stage_table, tables)
                for move in moves
            ]

    def _stage_merged(
        self, target_files: Mapping[str, Mapping[int, int]], load_id: int
    ) -> list[tuple[str, str]]:
        """Stage compacted copies of stored season partitions and return the renames that publish them.

        ``target_files`` gives the maximum file count per table and season. Coalescing avoids a shuffle or sort.
        """
        staging_dir = f"_staging/{unique_name('load')}"
        tables = {name: self._read(name) for name in target_files}

        def stage_partition(partition: tuple[str, int]) -> tuple[str, str]:
            name, season = partition
            folder = f"{name}/season={season}"
            df = tables[name].where(F.col("season") == season)
            df.drop("season").coalesce(target_files[name][season]).write.parquet(
                f"{self.path}/{staging_dir}/{folder}"
            )
            return f"{staging_dir}/{folder}", f"{folder}/load={load_id}"

        return run_concurrently(
            self._spark,
            stage_partition,
            [(name, season) for name in target_files for season in target_files[name]],
        )

    def _read(self, name: str) -> DataFrame:
        schema = StructType.fromDDL(STORE_SCHEMAS[name])
        state = self._state()
        if not (self._root / name).exists():
            return records_to_dataframe(self._spark, [], schema)
        predicates = [f"load < {state['loads']}"]
        for folder, load_id in state["compacted"].items():
            table, season_predicate = folder.split("/")
            if table == name:
                predicates.append(f"NOT ({season_predicate} AND load < {load_id})")
        df = self._spark.read.schema(f"{STORE_SCHEMAS[name]}, load int").parquet(
            f"{self.path}/{name}"
        )
        return df.where(" AND ".join(predicates)).select(*schema.names)
