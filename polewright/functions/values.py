"""Column expressions for cleaning and converting positions and lap times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text formats of the download feed: "1:29.500" for a lap time, plain digits for a position.
LAP_TIME_FORMAT = r"\A[0-9]{1,3}:[0-5][0-9]\.[0-9]{3}\z"
POSITION_FORMAT = r"\A[0-9]{1,9}\z"

_UNITS_PER_SECOND = {"interval": 1, "s": 1, "ms": 10**3, "us": 10**6, "ns": 10**9}


def as_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, so the upper bound also excludes NaN."""
    value = as_column(value)
    return (value > float("-inf")) & (value < float("inf"))


def finite_or_null(value: Column | str) -> Column:
    return F.when(is_finite(value), as_column(value))


def deterministic_sum(value: Column) -> Column:
    """Sum as decimals to be independent of row order. A last-bit difference in a feature can change a tree split."""
    return F.sum(value.cast("decimal(38,20)")).cast("double")


def round_to_six_decimals(value: Column | str) -> Column:
    """Round to six decimals so that means differing only by floating-point error compare equal.

    Rounding to ten decimals first prevents that error from deciding how halfway values are rounded.
    """
    return F.round(F.round(value, 10), 6)


def position_label(position: Column | str) -> Column:
    """Truncate a position toward zero, returning null if it is missing, non-finite or overflows an int."""
    return as_column(position).try_cast("int")


def duration_seconds(millis: Column | str) -> Column:
    """Convert milliseconds to fractional seconds."""
    return as_column(millis) / 1000.0


def duration_millis(duration: Column | str, unit: str = "interval") -> Column:
    """Convert a lap time from an external source to whole milliseconds.

    Spark reads a pandas timedelta as an ``interval``, or as a number of ``ns`` when loaded from Parquet.
    """
    millis = as_column(duration).cast("decimal(30,6)") * 1000 / _UNITS_PER_SECOND[unit]
    return F.round(millis).cast("long")


def gap_millis(millis: Column | str, fastest_millis: Column | str) -> Column:
    """Return the gap to the fastest lap in milliseconds.

    The result is a whole number stored as a double, so sums are exact, independent of row order
    and safe from overflow.
    """
    return as_column(millis).cast("double") - as_column(fastest_millis)


def gap_seconds(millis: Column | str, fastest_millis: Column | str) -> Column:
    """Return the gap in seconds. Subtracting before dividing ensures that equal gaps compare exactly equal."""
    return duration_seconds(gap_millis(millis, fastest_millis))


def parse_lap_time(text: Column) -> Column:
    """Parse a lap time in the feed's format into milliseconds, returning null for any other text."""
    minutes = F.substring_index(text, ":", 1).cast("long")
    seconds = F.substring(text, -6, 2).cast("long")
    millis = F.substring(text, -3, 3).cast("long")
    return F.when(text.rlike(LAP_TIME_FORMAT), (minutes * 60 + seconds) * 1000 + millis)


def parse_position(text: Column) -> Column:
    """Parse a position in the feed's format, returning null for any other text, such as ``NC``."""
    return F.when(text.rlike(POSITION_FORMAT), text.cast("double"))
