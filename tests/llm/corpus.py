"""Synthetic text generation and helpers for the corpus tests."""

import random
import re
import uuid
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow.parquet as pq

from polewright.runtime import scratch
from tests.support import assert_rows_equal, make_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string"
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def generate_text(seed, num_words, syllables=SYLLABLES):
    """Generate ``num_words`` random words. Texts from different seeds have almost no overlap."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def make_documents(spark, texts):
    """The texts as documents, numbered from 0."""
    return make_dataframe(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)


def stored(data_dir, name):
    return pq.read_table(Path(data_dir) / f"{name}.parquet").to_pandas()


def mount_folder(spark, folder):
    """Mount a local directory with ViewFs and return a URI that only Spark's Hadoop file systems can open."""
    mount_table = uuid.uuid4().hex
    spark._jsc.hadoopConfiguration().set(
        f"fs.viewfs.mounttable.{mount_table}.link./mount", Path(folder).as_uri()
    )
    return f"viewfs://{mount_table}/mount"


def assert_matches_sql(result_df, data_dir, table, query):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW {table} AS FROM read_parquet('{data_dir}/{table}.parquet')"
    )
    actual = result_df.toArrow()
    expected = connection.sql(query).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows_equal(actual, expected)


def assert_native_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan)


def get_shuffle_metrics(df):
    """Execute ``df`` and return the row count and size in bytes of each shuffle stage."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    stages = re.findall(
        r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w+), rowCount=([\d.E+]+)", plan
    )
    return [
        (float(count), float(size) * 1024 ** ["B", "KiB", "MiB"].index(unit))
        for size, unit, count in stages
    ]


@contextmanager
def written_tables():
    """Yield a list that is populated on exit with the plans materialized inside the block."""
    plans = []
    with mock.patch.object(scratch, "_written", wraps=scratch._written) as write_spy:
        yield plans
    plans += [call.args[0] for call in write_spy.call_args_list]
