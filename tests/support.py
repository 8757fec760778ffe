"""Test helpers for comparing Spark results with expected results."""

import itertools
import math
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest import mock

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from polewright.runtime.session import records_to_dataframe
from polewright.sources.tables import SCHEMAS


def make_dataframe(spark, rows, schema):
    """Create a DataFrame from tuples and a DDL schema string."""
    column_names = StructType.fromDDL(schema).names
    return records_to_dataframe(
        spark, (dict(zip(column_names, row, strict=True)) for row in rows), schema
    )


def connect_duckdb(data_dir):
    """Return a DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def run_sql(data_dir, query):
    return connect_duckdb(data_dir).sql(query).to_arrow_table()


def sql_to_pandas(data_dir, query):
    return run_sql(data_dir, query).to_pandas()


def to_sorted_rows(table):
    """Return the rows of a DataFrame, Arrow table or list as tuples in a deterministic order."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if not isinstance(table, list):
        table = list(zip(*(column.to_pylist() for column in table.columns)))
    return sorted(
        (tuple(map(_normalize_value, row)) for row in table), key=_row_sort_key
    )


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that the rows match in any order, including duplicates, with floats compared within ``tolerance``."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row)
        assert all(
            _values_match(a, b, tolerance) for a, b in zip(row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(df, data_dir, query):
    """Assert that ``df`` has the same columns, types and rows as ``query`` run in DuckDB against ``data_dir``."""
    actual = df.toArrow()
    expected = run_sql(data_dir, query)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert_rows_equal(actual, expected)


def compute_mae(pdf, predicted_col="predicted_position", actual_col="actual_position"):
    return (pdf[predicted_col] - pdf[actual_col]).abs().mean()


def compute_spearman(pdf):
    """Return the Spearman correlation of predicted and actual positions, or ``None`` if either is constant."""
    ranks = pdf[["predicted_position", "actual_position"]].rank()
    return ranks.corr().iloc[0, 1] if (ranks.nunique() > 1).all() else None


def read_output(path):
    """Read a CSV file, or a directory's part files in name order, into a pandas DataFrame without Spark."""
    parts = [path] if Path(path).is_file() else sorted(Path(path).glob("part-*.csv"))
    options = {"keep_default_na": False, "float_precision": "round_trip"}
    return pd.concat(
        [pd.read_csv(part, **options) for part in parts], ignore_index=True
    )


@contextmanager
def session_conf(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedShutdown(Exception):
    """Raised to simulate an application shutdown."""


@contextmanager
def stop_at_call(owner, method, number=1):
    """Patch a method so that call ``number`` (1-based) raises ``SimulatedShutdown`` instead of running."""
    original = getattr(owner, method)
    call_counter = itertools.count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == number:
            raise SimulatedShutdown
        return original(*args, **kwargs)

    with mock.patch.object(owner, method, wrapper):
        yield


def get_final_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plan of every query run inside the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def iter_latest_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().reverseIterator()
        while executions.hasNext():
            yield executions.next()

    last_id = next(
        (execution.executionId() for execution in iter_latest_executions()), -1
    )
    yield plans
    new_executions = itertools.takewhile(
        lambda execution: execution.executionId() > last_id, iter_latest_executions()
    )
    plans += [execution.physicalPlanDescription() for execution in new_executions]


def count_file_scans(df):
    return df._jdf.queryExecution().executedPlan().toString().count("FileScan")


def _get_column_types(table):
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _row_sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [value for value in row if isinstance(value, float)]


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
