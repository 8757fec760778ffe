"""Salted many-to-one joins of raw rows that handle skew without relying on adaptive query execution.

A first pass scans only the join keys and counts them. A key is hot if it has more than half the average rows
per task, so there are fewer than two hot keys per task regardless of table size. Only their hashes are broadcast.
Each hot key gets a number of salts proportional to its row count, and its lookup row is replicated once per
salt. All other keys have a single salt and cost the same as in an unsalted join.

If the lookup table is below the session's broadcast threshold, the rows are not shuffled, so skew does not
matter and the counting pass is skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polewright.relational.joins import anti_join, lookup
from polewright.runtime.scratch import materialize
from polewright.runtime.session import records_to_dataframe, get_shuffle_partitions

# Salts are hash-partitioned, so many small salt buckets are needed to balance the tasks.
SALTS_PER_TASK = 32


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Run ``lookup`` with hot keys salted. Supports ``left``, ``inner``, ``left_semi`` and ``left_anti`` joins.

    Unless ``table`` can be broadcast, the keys of ``rows`` are counted eagerly. If ``rows`` is expensive to
    compute, pass a table with the same key frequencies as ``counted_in``.
    """
    salts_by_hash = (
        {}
        if _is_broadcastable(table)
        else hot_keys(rows if counted_in is None else counted_in, keys)
    )
    if not salts_by_hash:
        return lookup(rows, table, keys, how)
    records = (
        {"_key_hash": key_hash, "_salts": num_salts}
        for key_hash, num_salts in salts_by_hash.items()
    )
    salt_counts = F.broadcast(
        records_to_dataframe(
            rows.sparkSession, records, "_key_hash bigint, _salts bigint"
        )
    )
    # Cast first, because equal values of different types hash differently.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(rows.schema[key].dataType) for key in keys)
    )

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        df = df.withColumn("_key_hash", key_hash).join(salt_counts, "_key_hash", "left")
        return df.withColumn("_salt", salt).drop("_key_hash", "_salts", "_row_hash")

    num_salts = F.coalesce("_salts", F.lit(1))
    salted_rows = with_salt(
        rows.withColumn("_row_hash", _row_hash(rows)), F.pmod("_row_hash", num_salts)
    )
    replicated_table = with_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return lookup(salted_rows, replicated_table, [*keys, "_salt"], how).drop("_salt")


def salted_semi_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows with a match in ``table``, keeping duplicates. ``table`` must be unique on ``keys``."""
    return salted_lookup(rows, table.select(*keys), keys, "left_semi")


def high_match_semi_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Variant of ``salted_semi_join`` for a table that may contain nearly all keys of ``rows``.

    If ``table`` is too large to broadcast but the unmatched keys are not, anti-join on those to avoid shuffling rows.
    """
    if not _is_broadcastable(table):
        unmatched_keys = materialize(
            anti_join(rows.select(*keys).distinct(), table, keys)
        )
        if _is_broadcastable(unmatched_keys):
            return anti_join(rows, unmatched_keys, keys)
    return salted_semi_join(rows, table, keys)


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to its salt count. A hash collision only salts an extra key, which is harmless."""
    tasks = get_shuffle_partitions(rows.sparkSession)
    counts = rows.select(F.xxhash64(*keys).alias("key_hash")).rollup("key_hash").count()
    sizes = dict(counts.orderBy(F.desc("count"), "key_hash").take(1 + 2 * tasks))
    total = sizes.pop(None, 0)
    return {
        key: 1 + size * tasks * SALTS_PER_TASK // total
        for key, size in sizes.items()
        if 2 * tasks * size > total
    }


def _is_broadcastable(table: DataFrame) -> bool:
    """Return whether the planner's size estimate for ``table`` is within the auto-broadcast threshold."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def _row_hash(rows: DataFrame) -> Column:
    """Return a per-row hash that is deterministic across task retries.

    For a Parquet scan, this hashes the file name and row index, which also distinguishes duplicate rows.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
        position_hash = F.xxhash64(metadata["file_name"], metadata["row_index"])
        rows.select(position_hash)
    except AnalysisException:
        return F.xxhash64(*(name for name, dtype in rows.dtypes if "map<" not in dtype))
    return position_hash
