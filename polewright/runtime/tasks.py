"""Partition sizing that keeps tasks small regardless of table size.

Spark sizes tasks by compressed bytes and caps post-shuffle tasks at the session's partition count. Narrow rows
need many times their compressed size in memory when a task sorts or hashes them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

from polewright.runtime.session import get_shuffle_partitions, tuned

ROWS_PER_TASK = 750_000
SHUFFLE_BYTES_PER_TASK = 8 * 2**20
FILE_BYTES_PER_TASK = 16 * 2**20
FILE_BYTES_PER_SMALL_SPLIT = 32 * 2**20

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_ADVISORY_PARTITION_BYTES_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@contextmanager
def small_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Temporarily tune scan and adaptive shuffle partition sizes for a narrow table with the given row count."""
    if rows <= ROWS_PER_TASK:
        yield
        return
    configured_partitions = int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or get_shuffle_partitions(spark)
    )
    with (
        tuned(
            spark,
            _INITIAL_PARTITIONS_KEY,
            max(configured_partitions, math.ceil(rows / ROWS_PER_TASK)),
        ),
        tuned(spark, _ADVISORY_PARTITION_BYTES_KEY, SHUFFLE_BYTES_PER_TASK),
        tuned(spark, _MAX_PARTITION_BYTES_KEY, FILE_BYTES_PER_TASK),
    ):
        yield


def use_small_file_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap the file split size so that straggler tasks do not leave most cores idle."""
    configured_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return tuned(
        spark,
        _MAX_PARTITION_BYTES_KEY,
        min(configured_bytes, FILE_BYTES_PER_SMALL_SPLIT),
    )
