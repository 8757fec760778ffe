"""Salted joins for skewed data, where one hot key may account for a large share of the rows.

Rows are salted with a hash of another column. A bitmask per key records which salts occur, and the other side of
the join is replicated only to those salts, so a rare key costs no more than in a plain join. Adaptive query
execution can split the salted join further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from polewright.llm.selection import prefilter_by_key
from polewright.runtime.scratch import materialize

NUM_SALTS = 64


def with_group_summary(
    rows: DataFrame,
    key: str,
    summary: dict[str, Column],
    salt_by: str,
    keep: Column | None = None,
) -> DataFrame:
    """Add each group's ``summary`` aggregates to its rows, dropping null keys and groups that fail ``keep``.

    Unlike a window, this never shuffles a whole group into one partition: aggregates are combined map-side.
    """
    rows = _with_salt(rows, salt_by)
    groups = _aggregate_with_salts(rows, key, summary)
    return _join_salted_groups(
        rows, groups if keep is None else groups.where(keep), key
    )


def with_rare_group_summary(
    rows: DataFrame, key: str, summary: dict[str, Column], salt_by: str, keep: Column
) -> DataFrame:
    """Like ``with_group_summary``, for an integer key and a selective ``keep``. Most dropped rows are not shuffled."""
    rows = _with_salt(rows, salt_by)
    groups = materialize(_aggregate_with_salts(rows, key, summary).where(keep))
    return _join_salted_groups(prefilter_by_key(rows, groups, key), groups, key)


def salted_join(rows: DataFrame, table: DataFrame, key: str, salt_by: str) -> DataFrame:
    """Inner join skewed ``rows`` with ``table``, which may have several rows per key, but far fewer than ``rows``."""
    rows = _with_salt(rows, salt_by)
    return _join_salted_groups(
        rows, table.join(_aggregate_with_salts(rows, key, {}), key), key
    )


def _with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    # Unlike modulo, this is non-nullable, so the join adds no null filter and both sides reuse upstream shuffles.
    return rows.withColumn(
        "_salt", F.xxhash64(salt_by).bitwiseAND(NUM_SALTS - 1).cast("int")
    )


def _aggregate_with_salts(
    rows: DataFrame, key: str, summary: dict[str, Column]
) -> DataFrame:
    salt_mask = F.bit_or(F.expr("shiftleft(1L, _salt)")).alias("_salts")
    return rows.groupBy(key).agg(
        salt_mask, *(column.alias(name) for name, column in summary.items())
    )


def _join_salted_groups(rows: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    salts = F.filter(
        F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)),
        lambda salt: F.getbit("_salts", salt) == 1,
    )
    return rows.join(groups.withColumn("_salt", F.explode(salts)), [key, "_salt"]).drop(
        "_salt", "_salts"
    )
