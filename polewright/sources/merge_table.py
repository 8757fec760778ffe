"""A copy-on-write Parquet table for jobs that need crash-safe merges.

Plain Parquet cannot be updated in place, and an interrupted overwrite loses data. Each change is therefore
written to a new folder and committed with a journal record that maps every logical partition (slice) to its
folder. A change scans only the physical partitions it needs, and rewrites only the affected logical partitions.
A table supports one writer at a time and any number of readers.

A read scans every folder that still holds live data. To limit their number, a write occasionally compacts the
smallest folders into its own. Compaction is part of the same write and journal record, so it is also atomic.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from polewright.columns import SESSION_TYPES
from polewright.errors import MissingDataError, SettingsError
from polewright.relational.joins import union_by_name, anti_join
from polewright.runtime.files import Journal, OwnedFolder, SharedPath
from polewright.runtime.scratch import materialize
from polewright.runtime.session import records_to_dataframe

_SLICE, _GROUP = "table_slice", "slice_group"

# Physical partitions per folder. Low so that small tables have few files, and prime to spread logical partitions evenly.
_GROUPS = 17

# Maximum folders per table version, which also bounds the number of scans in a read plan.
MAX_FOLDERS = 8
# Compaction also includes the next smallest folder, unless it has over this many times the partitions selected so far.
_COMPACTION_RATIO = 2

Record = dict[str, Any]

# How long a superseded table version remains available to readers.
GRACE_SECONDS = 6 * 3600

# Enough for a few thousand series. Beyond that, choose a count that keeps logical partitions at a few megabytes.
SERIES_BUCKETS = 64

# One logical partition per race weekend, for tables that rewrite a weekend for all series at once.
WEEKEND_PARTITION_EXPR = "bigint(season) * 100 + round"


def partition_by_weekend(series_buckets: int = SERIES_BUCKETS) -> str:
    """Return SQL that partitions by race weekend and series bucket, so new rows rewrite only a few partitions."""
    return f"({WEEKEND_PARTITION_EXPR}) * {series_buckets} + {partition_by_hash('series_id', series_buckets)}"


def partition_by_weekend_session(series_buckets: int = SERIES_BUCKETS) -> str:
    """Extend ``partition_by_weekend`` with the session type, for tables updated during a live session."""
    return f"({partition_by_weekend(series_buckets)}) * 10 + array_position(array{SESSION_TYPES}, session_type)"


def partition_by_hash(column: str, slices: int = 4096) -> str:
    """Return SQL that hashes ``column`` into a fixed number of partitions, for keys that are not time-ordered."""
    return f"pmod(xxhash64({column}), {slices})"


class MergeTable:
    """A table at ``path``, logically partitioned by ``slice_by``, a numeric SQL expression of bounded cardinality.

    The journal lists each folder with its live (``slices``) and superseded (``replaced``) logical partitions.
    """

    def __init__(self, spark: SparkSession, path: str, slice_by: str) -> None:
        self._spark = spark
        self.path = path
        self._slice_by = slice_by
        self._journal = Journal(spark, f"{path}/_journal")
        self._written: list[OwnedFolder] = []
        self._replaced_at: dict[str, float] = {}

    def exists(self) -> bool:
        return len(self._journal) > 0

    def read(self, slices: Collection[int] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given logical partitions. Later writes do not affect the result."""
        commit = self._latest()
        if commit is None:
            raise MissingDataError(f"No table has been written at {self.path}")
        schema = StructType.fromJson(commit["schema"])
        folders = commit["folders"]
        slices = _get_partition_ids(folders) if slices is None else set(slices)
        scans = [
            self._scan(folder, slices, schema)
            for folder in folders
            if not slices.isdisjoint(folder["slices"])
        ]
        return (
            union_by_name(*scans).drop(_SLICE, _GROUP)
            if scans
            else records_to_dataframe(self._spark, [], schema)
        )

    def slices_of(self, rows: DataFrame) -> set[int]:
        """Return the IDs of the logical partitions that ``rows`` belong to."""
        return set(rows.agg(F.collect_set(F.expr(self._slice_by))).first()[0])

    def replace(self, rows: DataFrame, slices: Collection[int] | None = None) -> None:
        """Atomically overwrite the given logical partitions, or the whole table, with ``rows``."""
        commit = self._latest()
        folder = OwnedFolder(self._spark, self.path, "rows")
        schema, retained, to_compact = rows.schema.toNullable(), [], []
        if commit and slices is not None:
            retained, to_compact = _plan_compaction(
                _exclude_partitions(commit["folders"], set(slices)), len(slices)
            )
        output_df = union_by_name(
            rows.withColumn(_SLICE, F.expr(self._slice_by).cast("long")),
            *(
                self._scan(old_folder, set(old_folder["slices"]), schema).drop(_GROUP)
                for old_folder in to_compact
            ),
        )
        # Rebalancing keeps a small partition in one file, and splits a large one.
        rebalanced_df = output_df.withColumn(
            _GROUP, F.pmod(_SLICE, F.lit(_GROUPS))
        ).hint("rebalance", _GROUP)
        rebalanced_df.sortWithinPartitions(_GROUP, _SLICE).write.partitionBy(
            _GROUP
        ).parquet(str(folder))

        written_ids = (
            self._spark.read.schema(f"{_SLICE} long")
            .parquet(str(folder))
            .agg(F.collect_set(_SLICE))
            .first()[0]
        )
        folders = (
            [
                {"name": folder.name, "slices": sorted(written_ids), "replaced": []},
                *retained,
            ]
            if written_ids
            else retained
        )
        self._journal.append(
            {
                "schema": schema.jsonValue(),
                "slice_by": self._slice_by,
                "folders": folders,
            }
        )
        self._written.append(folder)
        self._remove_own_old_versions(in_use={folder["name"] for folder in folders})

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> set[int]:
        """Overwrite the affected logical partitions with ``merge_fn(existing, changes)`` and return their IDs.

        The first merge creates the table.
        """
        if not self.exists():
            self.replace(merge_fn(changes.limit(0), changes))
            return _get_partition_ids(self._latest()["folders"])
        changes = materialize(changes)
        partition_ids = self.slices_of(changes)
        if partition_ids:
            self.replace(merge_fn(self.read(partition_ids), changes), partition_ids)
        return partition_ids

    def fold(
        self, changes: DataFrame, aggregate_fn: Callable[[DataFrame], DataFrame]
    ) -> set[int]:
        """Merge by aggregating the union of the existing rows and ``changes``."""
        return self.merge(
            changes,
            lambda existing, updates: aggregate_fn(union_by_name(existing, updates)),
        )

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> set[int]:
        """Insert ``rows``, replacing existing rows with the same key. ``rows`` must be unique by ``keys``."""
        return self.merge(
            rows,
            lambda existing, updates: union_by_name(
                anti_join(existing, updates, keys), updates
            ),
        )

    def replace_keys(self, keys: DataFrame, rows: DataFrame) -> None:
        """Replace all rows matching the distinct ``keys`` with ``rows``. Keys with no new rows are deleted."""
        if partition_ids := self.slices_of(keys):
            self.replace(
                union_by_name(
                    anti_join(self.read(partition_ids), keys, keys.columns), rows
                ),
                partition_ids,
            )

    def follow(
        self,
        source: MergeTable,
        slices: Collection[int],
        transform_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Recompute the given logical partitions from ``source``, which must use the same partitioning."""
        if slices or not self.exists():
            self.replace(transform_fn(source.read(slices)), slices)

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and interrupted writes, for a retention job to delete.

        A writer deletes only the versions that it wrote itself, never those of a previous run.
        """
        commit = self._latest()
        in_use = {folder["name"] for folder in commit["folders"]} if commit else set()
        names = SharedPath(self._spark, self.path).names()
        return [
            f"{self.path}/{name}"
            for name in names
            if name.startswith("rows-") and name not in in_use
        ]

    def _latest(self) -> Record | None:
        commit = self._journal.latest()
        if commit and commit.get("slice_by") != self._slice_by:
            raise SettingsError(
                f"{self.path} is sliced by {commit.get('slice_by')}, not by {self._slice_by}"
            )
        if commit and "folders" not in commit:
            raise SettingsError(
                f"{self.path} was written in an earlier layout and must be rebuilt"
            )
        return commit

    def _scan(self, folder: Record, slices: set[int], schema: StructType) -> DataFrame:
        """Read the given logical partitions from a folder. Files are sorted, so Parquet skips the pages of the rest."""
        path = f"{self.path}/{folder['name']}"
        live_ids = set(folder["slices"])
        included_ids = live_ids & slices
        excluded_ids = (live_ids - slices) | set(folder["replaced"])
        # Pass explicit partition paths so that Spark does not list the others.
        partition_paths = sorted(
            {
                f"{path}/{_GROUP}={partition_id % _GROUPS}"
                for partition_id in included_ids
            }
        )
        storage_schema = (
            StructType(list(schema)).add(_SLICE, "long").add(_GROUP, "long")
        )
        df = (
            self._spark.read.schema(storage_schema)
            .option("basePath", path)
            .parquet(*partition_paths)
        )
        operator, filter_ids = (
            ("IN", included_ids)
            if len(included_ids) < len(excluded_ids)
            else ("NOT IN", excluded_ids)
        )
        return (
            df.where(
                f"{_SLICE} {operator} ({', '.join(f'{partition_id}L' for partition_id in filter_ids)})"
            )
            if excluded_ids
            else df
        )

    def _remove_own_old_versions(self, in_use: set[str]) -> None:
        now = time.monotonic()
        for folder in [folder for folder in self._written if folder.name not in in_use]:
            if now - self._replaced_at.setdefault(folder.name, now) >= GRACE_SECONDS:
                folder.remove()
                self._written.remove(folder)
                del self._replaced_at[folder.name]


def _get_partition_ids(folders: list[Record]) -> set[int]:
    return {partition_id for folder in folders for partition_id in folder["slices"]}


def _exclude_partitions(folders: list[Record], slices: set[int]) -> list[Record]:
    """Return the folder records with ``slices`` marked as replaced, omitting folders with no live partitions left."""
    return [
        folder
        | {
            "slices": sorted(live_ids - slices),
            "replaced": [*folder["replaced"], *(live_ids & slices)],
        }
        for folder in folders
        if (live_ids := set(folder["slices"])) - slices
    ]


def _plan_compaction(
    folders: list[Record], new_partition_count: int
) -> tuple[list[Record], list[Record]]:
    """Split ``folders`` into those to retain and those to compact into a write of ``new_partition_count`` partitions.

    A folder with mostly superseded partitions is always compacted, so readers never skip more superseded partitions
    than they read. Otherwise compaction is size-tiered: similarly sized folders are merged, so sizes grow
    geometrically and each partition is rewritten only a logarithmic number of times.
    """
    to_compact = [
        folder for folder in folders if len(folder["replaced"]) > len(folder["slices"])
    ]
    retained = sorted(
        (folder for folder in folders if folder not in to_compact),
        key=lambda folder: -len(folder["slices"]),
    )
    if len(retained) >= MAX_FOLDERS:
        partition_count = new_partition_count + len(_get_partition_ids(to_compact))
        while len(retained) >= MAX_FOLDERS or (
            retained
            and len(retained[-1]["slices"]) <= _COMPACTION_RATIO * partition_count
        ):
            partition_count += len(retained[-1]["slices"])
            to_compact.append(retained.pop())
    return retained, to_compact
