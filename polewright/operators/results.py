"""Clean session results into labels and apply later amendments to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from polewright.columns import RESULT_KEYS, SESSION_KEYS
from polewright.functions.values import finite_or_null, position_label


def filter_valid_positions(results: DataFrame) -> DataFrame:
    """Keep rows with a valid position and cast it to int."""
    return results.withColumn("position", position_label("position")).where(
        F.isnotnull("position")
    )


def filter_valid_results(results: DataFrame) -> DataFrame:
    """Keep rows usable as labels: those with a non-null driver and a valid position."""
    return filter_valid_positions(results).where(F.isnotnull("driver"))


def get_first_results(results: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``result_seq`` and the given columns from the first result row per session and driver."""
    return results.groupBy(*SESSION_KEYS, "driver").agg(
        F.min("result_seq").alias("result_seq"),
        *(F.min_by(column, "result_seq").alias(column) for column in columns),
    )


def get_first_valid_positions(
    results: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Return the position and the ``also`` columns from the first valid row per session and driver."""
    return get_first_results(filter_valid_results(results), ["position", *also])


def amendments_to_versions(amendments: DataFrame) -> DataFrame:
    """Convert amendments to versions of the result rows they update."""
    return amendments.select(
        *RESULT_KEYS,
        "driver",
        "team_name",
        finite_or_null("position").alias("position"),
        "amendment_id",
        "issued_at",
        "withdrawn",
    )


def results_to_versions(results: DataFrame) -> DataFrame:
    """Deduplicate result rows and convert them to initial versions that precede any amendment."""
    amendment_defaults = {
        "amendment_id": F.lit(None).cast("long"),
        "issued_at": F.lit(None).cast("timestamp"),
        "withdrawn": F.lit(False),
    }
    distinct_results = results.select(
        *RESULT_KEYS, "driver", "team_name", "position"
    ).distinct()
    return amendments_to_versions(distinct_results.withColumns(amendment_defaults))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each result row.

    Withdrawn rows are kept as tombstones so that a late-arriving older amendment cannot restore them.
    Merging versions is idempotent and order-independent.
    """
    value_columns = [column for column in versions.columns if column not in RESULT_KEYS]
    latest = F.max_by(F.struct(*value_columns), F.struct("issued_at", "amendment_id"))
    return (
        versions.groupBy(*RESULT_KEYS)
        .agg(latest.alias("newest"))
        .select(*RESULT_KEYS, "newest.*")
    )


def get_current_results(latest: DataFrame) -> DataFrame:
    """Return the non-withdrawn results from the latest versions, each with its ``amendment_id``."""
    return latest.where(~F.col("withdrawn")).drop("withdrawn", "issued_at")
