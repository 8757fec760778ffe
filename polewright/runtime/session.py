"""Helpers for creating a Spark session and running independent jobs concurrently."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 6
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Several copies of each Arrow batch are held outside the JVM heap, where executor memory is limited.
    ARROW_BATCH_BYTES: "4m",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_conf_lock = threading.Lock()
# Maps (session, config key) to the original value followed by each active override.
_conf_overrides: dict[tuple[SparkSession, str], list[str | None]] = {}


def start_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. If omitted, ``master`` comes from ``spark-submit``."""
    builder = SparkSession.builder.appName("polewright").config(
        map={**RECOMMENDED_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def tuned(spark: SparkSession, key: str, value: int | str) -> Iterator[None]:
    """Temporarily override a Spark config value. Other threads see it too, so it must only affect performance."""
    with _conf_lock:
        values = _conf_overrides.setdefault((spark, key), [spark.conf.get(key, None)])
        spark.conf.set(key, str(value))
        values.append(str(value))
    try:
        yield
    finally:
        with _conf_lock:
            del values[values.index(str(value), 1)]
            if len(values) == 1:
                del _conf_overrides[spark, key]
            if values[-1] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, values[-1])


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``job`` on each item in a thread pool and return the results in input order.

    Fitting a model runs many short, sequential stages and leaves the cluster idle between them.
    Running several independent fits concurrently improves utilization.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Wrap the job separately for each item so that threads do not share Spark local properties.
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_jobs_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run the given jobs with ``run_concurrently``. All jobs finish before any exception is propagated."""
    return run_concurrently(spark, lambda job: job(), jobs)


def records_to_dataframe(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few summary records, such as one per fitted model. Missing fields are null."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )
