"""CSV outputs with headers, overwritten on rerun: a directory of part files, or a single file for small results.

Output is written to a staging directory and renamed into place, so a failed run leaves the previous output intact.
The previous output is not deleted: it is moved to a sibling ``_replaced`` directory, which readers ignore.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from polewright.columns import ACTUAL_COLUMN, ENTRANT_KEYS, PREDICTED_COLUMN
from polewright.errors import SettingsError
from polewright.relational.joins import lookup
from polewright.relational.ranking import with_ranks
from polewright.runtime.files import OwnedFolder, SharedPath, unique_name
from polewright.runtime.scratch import materialize
from polewright.settings import METRICS

# RFC 4180 quoting, preserving whitespace and line breaks within values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Without this option, the reader drops a NUL character next to a quote.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

BACKUP_DIR = "_replaced"
_SPARK_OUTPUT_PATTERN = re.compile(r"part-.*\.csv|_SUCCESS|_temporary")
_SINGLE_FILE_COLUMNS = {*ENTRANT_KEYS, PREDICTED_COLUMN, ACTUAL_COLUMN, *METRICS}


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise unless ``path`` is unused or holds only a previous CSV output, so a typo cannot replace other data."""
    target = SharedPath(spark, path)
    if target.is_file():
        text = target.head()
        is_safe = not text or _SINGLE_FILE_COLUMNS.issuperset(
            text.partition("\n")[0].split(",")
        )
    else:
        is_safe = all(map(_SPARK_OUTPUT_PATTERN.fullmatch, target.names()))
    if not is_safe:
        raise SettingsError(
            f"{path} holds something other than an earlier output; choose another path"
        )


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV part files with a header and no index. Nulls become empty fields, and empty strings become ``""``."""
    _publish(df, path, lambda folder: folder)


def write_csv_file(df: DataFrame, path: str, order: Sequence[str] = ()) -> None:
    """Write a single CSV file in one task. Use only for small outputs, such as one event's predictions or metrics."""
    df = df.repartition(1)
    _publish(df.sortWithinPartitions(*order) if order else df, path, only_part)


def write_partitioned_csv(
    df: DataFrame, folder: SharedPath, partition_by: Sequence[str] = ()
) -> None:
    """Write a new directory with one file per DataFrame partition and ``partition_by`` value."""
    options = dict(_CSV_OPTIONS, maxRecordsPerFile=0)
    columns = [name for name in df.columns if name not in partition_by]
    if not columns:
        df, options["header"] = df.select(F.lit("")).limit(0), False
    elif len(columns) == 1:
        df = df.withColumn(columns[0], _format_single_field(columns[0]))
    df.write.options(**options).partitionBy(*partition_by).csv(str(folder))


def to_csv_line(columns: Sequence[str]) -> Column:
    """Serialize a row in the format of ``write_partitioned_csv``, without the trailing newline."""
    fields = [_format_single_field(*columns)] if len(columns) == 1 else columns
    return F.to_csv(F.struct(*fields), dict(_CSV_OPTIONS, header=False))


def _format_single_field(column: str) -> Column:
    """Cast to string and replace null with ``""``. A single null field would be a blank line, which readers skip."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def only_part(folder: SharedPath) -> SharedPath:
    (name,) = (name for name in folder.names() if name.startswith("part-"))
    return folder / name


def _publish(
    df: DataFrame, path: str, resolve_output: Callable[[SharedPath], SharedPath]
) -> None:
    check_safe_to_overwrite(df.sparkSession, path)
    target = SharedPath(df.sparkSession, path)
    parent, name = target.split()
    staging_dir = OwnedFolder(df.sparkSession, parent, "_draft")
    try:
        write_partitioned_csv(df, staging_dir / "rows")
        output = resolve_output(staging_dir / "rows")
        if target.exists():
            target.move_to(
                SharedPath(df.sparkSession, parent) / BACKUP_DIR / unique_name(name)
            )
        output.move_to(target)
    finally:
        staging_dir.remove()


def read_csv(
    spark: SparkSession, path: str, schema: str | StructType, names: str = "*"
) -> DataFrame:
    """Read the CSV files matching the glob ``names``. Fails if the header or a value does not match the schema."""
    # Spark also reads "" as null unless nullValue is set to a sentinel that never occurs in the data.
    strict_options = {
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "nullValue": unique_name("null"),
    }
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, **strict_options)
        .csv(path, pathGlobFilter=names)
    )


def read_csv_in_order(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read with ``read_csv`` and add ``place``, a 1-based row number across the files in name order.

    Files are never split in multi-line mode, so each file's rows get consecutive IDs. Converting them
    to global row numbers only requires ranking one row per file.
    """
    df = read_csv(spark, path, schema)
    indexed = materialize(
        df.withColumns(
            {
                "_file": F.col("_metadata.file_name"),
                "_id": F.monotonically_increasing_id(),
            }
        )
    )
    file_stats = indexed.groupBy("_file").agg(
        F.count("*").alias("_rows"), F.min("_id").alias("_first_id")
    )
    file_stats = with_ranks(file_stats, [], {"_rank": ["_file"]}, weight="_rows")
    row_number = F.col("_rank.before") + F.col("_id") - F.col("_first_id") + 1
    return lookup(indexed, file_stats, ["_file"]).select(
        row_number.alias("place"), *df.columns
    )


def sort_predictions(predictions: DataFrame, ties: Sequence[str]) -> DataFrame:
    return predictions.orderBy(PREDICTED_COLUMN, *ties)


def write_predictions(predictions: DataFrame, path: str, ties: Sequence[str]) -> None:
    """Write predictions in ascending order. Each task writes one range partition, so file names preserve the order."""
    write_csv(sort_predictions(predictions, ties), path)
