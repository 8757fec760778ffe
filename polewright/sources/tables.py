"""Declared schemas of the input tables, with batch and streaming readers.

A data folder holds one ``<name>.parquet`` per table, which may be a single file or a folder.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from polewright.errors import SchemaError
from polewright.runtime.files import SharedPath

EVENT_FIELDS = "series_id bigint, season int, round int"
SESSION_FIELDS = f"{EVENT_FIELDS}, session_type string"

SCHEMAS = {
    "event_schedule": f"{EVENT_FIELDS}, circuit string, event_format string, event_date date",
    "session_loads": f"""
        load_id bigint, {SESSION_FIELDS}, loaded boolean, attempted_at timestamp, error_text string""",
    "laps": f"""
        {SESSION_FIELDS}, lap_seq bigint, driver string, team string, lap_time_ms bigint,
        deleted boolean, remark string, ended_at timestamp, received_at timestamp""",
    "session_results": f"""
        {SESSION_FIELDS}, result_seq bigint, driver string, team_name string, position double,
        received_at timestamp""",
    "session_feed": f"delivery_id bigint, {SESSION_FIELDS}, received_at timestamp, payload string",
    "result_amendments": f"""
        amendment_id bigint, {SESSION_FIELDS}, result_seq bigint, driver string, team_name string,
        position double, withdrawn boolean, issued_at timestamp""",
    "forecasts": f"""
        {EVENT_FIELDS}, forecaster string, driver string, tipped_position double, issued_at timestamp""",
    "team_renames": "old_name string, new_name string, season int",
    "run_configs": """
        config_id bigint, target_season int, target_round int, history_seasons array<int>,
        use_fp1 boolean, use_fp2 boolean, use_fp3 boolean, model_type string,
        model_params struct<
            n_estimators: int, max_depth: int, learning_rate: double, min_child_weight: int,
            subsample: double, colsample_bytree: double, reg_alpha: double, reg_lambda: double,
            random_state: int>,
        metrics array<string>, predictions_file string, metrics_file string""",
}

TIMING_TABLES = ("event_schedule", "session_loads", "laps", "session_results")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, so that no file is opened for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a stream of its existing files, followed by new files as they arrive."""
    path = table_path(data_dir, name)
    if SharedPath(spark, path).is_file():
        # The file stream source requires a folder or a glob, so pass a single file as a glob.
        path = table_path(data_dir, f"{{{name}}}")
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def check_schemas(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> None:
    """Raise ``SchemaError`` on missing columns or type mismatches, which a declared schema would otherwise hide.

    Extra columns are allowed, and so are timestamps without a time zone, which are read as UTC.
    """
    errors = []
    for name in table_names:
        actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
        for field in StructType.fromDDL(SCHEMAS[name]):
            expected_type = field.dataType.simpleString()
            actual_type = actual_types.get(field.name, "missing")
            if actual_type.removesuffix("_ntz") != expected_type:
                errors.append(
                    f"{name}.{field.name} should be {expected_type} but is {actual_type}"
                )
    if errors:
        raise SchemaError("; ".join(errors))


@dataclass(frozen=True)
class TimingTables:
    """The four tables that features are built from."""

    schedule: DataFrame
    loads: DataFrame
    laps: DataFrame
    results: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> TimingTables:
        return cls(*(read_table(spark, data_dir, name) for name in TIMING_TABLES))

    @property
    def spark(self) -> SparkSession:
        return self.laps.sparkSession
