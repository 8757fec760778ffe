"""Parsers for laps and results exported from pandas with the timing source's original column names.

An export also has the four session key columns and ``row_number``, the row's position within its
session. pandas preserves row order implicitly; Spark needs this column to order laps and results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DayTimeIntervalType, StructType

from polewright.functions.values import duration_millis, finite_or_null
from polewright.sources.tables import SESSION_FIELDS


def parse_exported_laps(export_df: DataFrame, time_unit: str = "ns") -> DataFrame:
    """Parse laps from ``Driver``, ``Team`` and ``LapTime`` (an interval, or a number in ``time_unit``)."""
    is_interval = isinstance(export_df.schema["LapTime"].dataType, DayTimeIntervalType)
    return export_df.select(
        *_key_columns("lap_seq"),
        F.col("Driver").cast("string").alias("driver"),
        F.col("Team").cast("string").alias("team"),
        duration_millis("LapTime", "interval" if is_interval else time_unit).alias(
            "lap_time_ms"
        ),
    )


def parse_exported_results(export_df: DataFrame) -> DataFrame:
    """Parse results from ``Abbreviation``, ``TeamName`` and ``Position``."""
    return export_df.select(
        *_key_columns("result_seq"),
        F.col("Abbreviation").cast("string").alias("driver"),
        F.col("TeamName").cast("string").alias("team_name"),
        finite_or_null(F.col("Position").cast("double")).alias("position"),
    )


def _key_columns(sequence_column: str) -> list[Column]:
    session_columns = (
        F.col(field.name).cast(field.dataType)
        for field in StructType.fromDDL(SESSION_FIELDS)
    )
    return [*session_columns, F.col("row_number").cast("long").alias(sequence_column)]
