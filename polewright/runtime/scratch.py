"""Scratch storage under the directory configured by ``spark.checkpoint.dir``.

Intermediate results are written there instead of being cached, so losing an executor only requires
retrying the tasks it was running.
"""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from polewright.errors import SettingsError
from polewright.runtime.files import OwnedFolder, unique_name

CHECKPOINT_DIR = "spark.checkpoint.dir"

_setup_lock = threading.RLock()
_application_folders: dict[str, OwnedFolder] = {}
_materialized: WeakSet[DataFrame] = WeakSet()
_scoped_folder: ContextVar[OwnedFolder | None] = ContextVar(
    "block_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory. It is required except in local mode, which falls back to a temporary one."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    with _setup_lock:
        if context.getCheckpointDir() is None:
            if not configured_dir and context.master.partition("[")[0] != "local":
                raise SettingsError(
                    f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
                )
            context.setCheckpointDir(
                configured_dir or tempfile.mkdtemp(prefix="polewright-")
            )
        return configured_dir or context.getCheckpointDir()


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique default output path for a job. It is not cleaned up automatically."""
    return f"{get_shared_folder(spark)}/{unique_name(purpose)}"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path for temporary files, which have the same lifetime as materialized tables."""
    return f"{_get_scratch_folder(spark)}/{unique_name(purpose)}"


def materialize(rows: DataFrame, folders_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a temporary Parquet table that lasts until the application ends, and read it back.

    Unlike a checkpoint, the table has size statistics for Spark's broadcast decisions and supports
    column pruning. ``folders_by`` lists partition columns, which also enable partition pruning.
    An already materialized DataFrame is returned as is unless ``folders_by`` is set.
    """
    if rows in _materialized and not folders_by:
        return rows
    table = _written(rows, new_scratch_path(rows.sparkSession, "table"), folders_by)
    _materialized.add(table)
    return table


class IterationCheckpointer:
    """Materializes each iteration's DataFrame, then deletes the previous iteration's files."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._current: OwnedFolder | None = None

    def next(self, rows: DataFrame) -> DataFrame:
        previous, self._current = self._current, OwnedFolder(
            self._spark, str(_get_scratch_folder(self._spark)), "table"
        )
        table = _written(rows, str(self._current))
        if previous:
            previous.remove()
        return table


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows``, preserving its partitions and the row order within them."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized within this context on exit, so that long-running jobs do not fill the disk."""
    folder = OwnedFolder(spark, str(_get_application_folder(spark)), "block")
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def _written(rows: DataFrame, path: str, folders_by: Sequence[str] = ()) -> DataFrame:
    rows.write.partitionBy(*folders_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_scratch_folder(spark: SparkSession) -> OwnedFolder:
    return _scoped_folder.get() or _get_application_folder(spark)


def _get_application_folder(spark: SparkSession) -> OwnedFolder:
    with _setup_lock:
        parent = get_shared_folder(spark)
        if parent not in _application_folders:
            _application_folders[parent] = OwnedFolder(spark, parent, "intermediate")
            _application_folders[parent].remove_at_exit()
        return _application_folders[parent]
