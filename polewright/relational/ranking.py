"""Exact ranks within groups of any size.

A window function processes each group in a single task, which is fastest for small groups but a
bottleneck for large ones. Group sizes are therefore counted first: small groups use a window, while
large groups are range-partitioned, ranked in parallel and combined using per-partition offsets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from polewright.relational.joins import anti_join, semi_join, lookup
from polewright.runtime.scratch import materialize

MAX_WINDOW_ROWS = 100_000


def with_ranks(
    rows: DataFrame,
    groups: Sequence[str],
    orders: Mapping[str, Sequence[str]],
    weight: str | None = None,
    no_larger_than: DataFrame | None = None,
) -> DataFrame:
    """Add a rank struct column for each entry of ``orders``, a mapping of output name to sort columns.

    The struct counts the rows in the group that sort ``before`` the current row, are ``tied`` with it
    (including itself), and sort ``after`` it. ``weight`` names an optional column of frequency weights.

    ``no_larger_than`` is a cheap-to-scan table whose group sizes are upper bounds on those of ``rows``.
    If all of its groups are small, materializing ``rows`` is skipped.
    """
    if not groups:
        return with_ranks(
            rows.withColumn("_all", F.lit(0)), ["_all"], orders, weight
        ).drop("_all")
    size = F.col(weight) if weight else F.lit(1)
    if (
        no_larger_than is not None
        and _find_large_groups(no_larger_than, groups).isEmpty()
    ):
        return _rank_in_windows(rows, groups, orders, size)

    rows = materialize(rows)
    large_groups = _find_large_groups(rows, groups)
    if large_groups.isEmpty():
        return _rank_in_windows(rows, groups, orders, size)

    large_groups = materialize(large_groups)
    ranked = skewed_rows = semi_join(rows, large_groups, groups)
    for name, order in orders.items():
        ranked = lookup(
            ranked,
            _rank_by_range_partition(skewed_rows, groups, order, size, name),
            [*groups, *order],
        )
    unskewed_rows = anti_join(rows, large_groups, groups)
    return _rank_in_windows(unskewed_rows, groups, orders, size).unionByName(ranked)


def with_row_numbers(
    rows: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 1-based row number, sorted by ``order``, as column ``name``. Tied rows get consecutive numbers.

    Range partitions are sorted in parallel, and only one offset per shuffle partition is broadcast.
    ``rows`` is also sampled to choose the range boundaries, so it should be cheap to compute.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    id_columns = {
        "_range": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    indexed = materialize(sorted_rows.withColumns(id_columns))
    partition_stats = indexed.groupBy("_range").agg(
        F.count("*").alias("_size"), F.max("_id").alias("_last_id")
    )
    last_row_number = F.sum("_size").over(Window.orderBy("_range"))
    offsets = partition_stats.select(
        "_range", (last_row_number - F.col("_last_id")).alias("_offset")
    )
    numbered = indexed.join(F.broadcast(offsets), "_range").withColumn(
        name, F.col("_id") + F.col("_offset")
    )
    return numbered.drop("_range", "_id", "_offset")


def standing(rank: str) -> Column:
    """Return the 1-based rank, with ties sharing the lowest rank, as in SQL ``RANK``."""
    return (F.col(rank)["before"] + 1).cast("int")


def centred_rank(rank: str) -> Column:
    """Return the rank, averaged over ties, minus the mean rank of the group."""
    return (F.col(rank)["before"] - F.col(rank)["after"]) / 2


def _find_large_groups(rows: DataFrame, groups: Sequence[str]) -> DataFrame:
    return rows.groupBy(*groups).count().where(F.col("count") > MAX_WINDOW_ROWS)


def _rank(cumulative: Column, tied: Column, total: Column) -> Column:
    return F.struct(
        (cumulative - tied).alias("before"),
        tied.alias("tied"),
        (total - cumulative).alias("after"),
    )


def _rank_in_windows(
    rows: DataFrame,
    groups: Sequence[str],
    orders: Mapping[str, Sequence[str]],
    size: Column,
) -> DataFrame:
    def rank_by(order: Sequence[str]) -> Column:
        window = Window.partitionBy(*groups).orderBy(*order)
        ties_window = window.rangeBetween(Window.currentRow, Window.currentRow)
        group_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return _rank(
            *(F.sum(size).over(frame) for frame in (window, ties_window, group_window))
        )

    return rows.withColumns({name: rank_by(order) for name, order in orders.items()})


def _rank_by_range_partition(
    rows: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    size: Column,
    name: str,
) -> DataFrame:
    """Rank the distinct values in each group using range partitioning.

    Ties are pre-aggregated, so a frequent value becomes a single row. Range boundaries are sampled,
    so the partitioned data is materialized to give both consumers the same boundaries.
    """
    value_counts = rows.groupBy(*groups, *order).agg(F.sum(size).alias("_tied"))
    value_counts = materialize(
        value_counts.repartitionByRange(*groups, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    # A group has at most one row per shuffle partition here.
    group_window = Window.partitionBy(*groups)
    partition_stats = value_counts.groupBy(*groups, "_range").agg(
        F.sum("_tied").alias("_size")
    )
    offsets = partition_stats.select(
        *groups,
        "_range",
        (F.sum("_size").over(group_window.orderBy("_range")) - F.col("_size")).alias(
            "_offset"
        ),
        F.sum("_size").over(group_window).alias("_total"),
    )

    partition_window = Window.partitionBy(*groups, "_range").orderBy(*order)
    cumulative = F.col("_offset") + F.sum("_tied").over(partition_window)
    return lookup(value_counts, offsets, [*groups, "_range"]).select(
        *groups, *order, _rank(cumulative, F.col("_tied"), F.col("_total")).alias(name)
    )
