"""Many-to-one joins that tolerate skewed join keys.

No broadcast hints are used. Spark broadcasts the lookup side when it is below the session's
threshold; otherwise it shuffles both sides, and adaptive query execution (AQE) splits skewed
partitions across tasks.

AQE only splits partitions when both sides of the join read directly from a shuffle. A lookup
table is nearly always aggregated on the join key, so Spark would reuse the aggregate's
partitioning and leave the hot key in one task. Null-safe equality hashes the keys differently
from any aggregate, which forces separate shuffles for the join and keeps it eligible for splitting.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to ``table`` using null-safe equality. ``table`` must be unique on ``keys``.

    If ``keys`` is empty, ``table`` must have a single row, whose columns are added to every row.
    """
    if not keys:
        scalar_row = table.select(F.struct(*table.columns)).scalar()
        return rows.withColumn("_only_row", scalar_row).select(
            *rows.columns, "_only_row.*"
        )
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def semi_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with a match in ``table``, which must be unique on ``keys``."""
    return lookup(rows, table.select(*keys), keys, "left_semi")


def anti_join(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with no match in ``table``, which must be unique on ``keys``."""
    return lookup(rows, table.select(*keys), keys, "left_anti")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda rows, other: rows.unionByName(other, allowMissingColumns=True), dfs
    )
