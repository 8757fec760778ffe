"""Tests for data skew where one hot key holds a third of the raw rows, with broadcast joins and AQE disabled."""

from dataclasses import replace
from unittest import mock

import pytest
from pyspark.sql import functions as F

from polewright.operators import sessions, sketches
from polewright.operators.laps import get_driver_laps
from polewright.plans.ingest import ingest_archive
from polewright.queries.defaults import FINALE
from polewright.relational import salting
from polewright.relational.joins import semi_join, lookup
from polewright.relational.salting import SALTS_PER_TASK, hot_keys, salted_lookup
from polewright.runtime.scratch import materialize
from polewright.sources.session_store import SessionStore
from polewright.sources.tables import TimingTables
from tests import sample
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    to_sorted_rows,
    session_conf,
)

TASKS, HOT_LAPS, SERIES = 16, 6_000, 600
NO_AQE_OR_BROADCAST_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": str(TASKS),
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture(autouse=True)
def unaided(spark):
    with session_conf(spark, NO_AQE_OR_BROADCAST_CONF):
        yield


@pytest.fixture(scope="module", params=["different_laps", "copies_of_one_lap"])
def skewed(request, spark, tmp_path_factory):
    """Build skewed tables in which one driver in one session accounts for a third of all laps."""
    session_keys = [(series, 2025, 24, "Q") for series in range(SERIES + 1)]
    hot_laps = sample.laps(session_keys[0], *[("HOT", "Red", 80000)] * HOT_LAPS)
    laps = hot_laps if request.param == "different_laps" else hot_laps[:1] * HOT_LAPS
    for session in session_keys[1:]:
        laps += sample.laps(
            session, *[(f"D{session[0]}", "Blue", 81000)] * (2 * HOT_LAPS // SERIES)
        )
    folder = sample.write_tables(
        tmp_path_factory.mktemp("skewed"),
        laps=laps,
        event_schedule=[(*session[:3], None, None, None) for session in session_keys],
        session_loads=[
            (load_id, *session, True, sample.at(), None)
            for load_id, session in enumerate(session_keys)
        ],
    )
    return TimingTables.read(spark, folder)


def get_partition_sizes(df):
    return [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]


def assert_complete_and_balanced(laps):
    partition_sizes = get_partition_sizes(laps)
    assert sum(partition_sizes) == 3 * HOT_LAPS and len(partition_sizes) == TASKS
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / TASKS


def test_unsalted_join_puts_hot_key_in_one_partition(skewed):
    assert (
        max(
            get_partition_sizes(
                semi_join(
                    skewed.laps, skewed.laps.select("driver").distinct(), ["driver"]
                )
            )
        )
        >= HOT_LAPS
    )


def test_driver_laps_partitions_are_balanced(skewed):
    assert_complete_and_balanced(get_driver_laps(skewed.laps, skewed.laps))


def test_history_and_target_partitions_are_balanced(skewed):
    history = sessions.load_history(skewed, replace(FINALE, history_seasons=(2025,)))
    assert_complete_and_balanced(history.laps)
    assert_complete_and_balanced(history.only(history.events).lap_scan)
    assert_complete_and_balanced(sessions.load_target(skewed, FINALE).laps)


def test_archive_ingestion_partitions_are_balanced(spark, skewed, tmp_path):
    store = SessionStore(spark, str(tmp_path))
    with mock.patch.object(store, "append") as append_mock:
        ingest_archive(store, skewed)
    assert_complete_and_balanced(append_mock.call_args.args[1])


def test_lap_gap_join_partitions_are_balanced(skewed):
    with mock.patch.object(
        sketches, "salted_lookup", wraps=salted_lookup
    ) as lookup_spy:
        quantiles = sketches.approx_lap_gap_quantiles(skewed.laps)
    assert_rows_equal(
        quantiles.select("team", "n"), [("Red", HOT_LAPS), ("Blue", 2 * HOT_LAPS)]
    )
    assert_complete_and_balanced(
        salted_lookup(*lookup_spy.call_args.args).where("fastest_ms > 0")
    )


def test_salting_preserves_predicate_pushdown_and_column_pruning(skewed):
    plan = get_final_plan(sessions.load_target(skewed, FINALE).laps.select("driver"))
    (scan,) = (line for line in plan.splitlines() if "/laps.parquet" in line)
    assert "EqualTo(round,24)" in scan and "remark" not in scan


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize(
    "stored", [materialize, lambda df: df], ids=["scan", "computed"]
)
def test_salted_lookup_matches_unsalted_lookup(spark, how, stored):
    key_expr = "CASE id % 5 WHEN 0 THEN NULL WHEN 1 THEN 7 WHEN 2 THEN 8 ELSE id % 300 END AS key"
    df = stored(
        spark.range(3_000).selectExpr(
            key_expr, "'a' AS kind", "map(1, id % 2000) AS value"
        )
    )
    lookup_df = spark.range(0, 400, 2).selectExpr(
        "int(nullif(id, 0)) AS key", "'a' AS kind", "-id AS found"
    )
    assert len(hot_keys(df, ["key", "kind"])) == 3
    salted, unsalted = (
        join(df, lookup_df, ["key", "kind"], how) for join in (salted_lookup, lookup)
    )
    assert salted.dtypes == unsalted.dtypes
    assert_rows_equal(salted, unsalted)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_hot_key_detection_runs_only_above_broadcast_threshold(spark, how):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS value"
    )
    lookup_df = materialize(
        spark.range(0, 4_000, 2).selectExpr("id AS key", "-id AS found")
    )
    results = []
    for threshold, expect_salting in (("200k", False), ("1k", True)):
        with (
            session_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}),
            mock.patch.object(salting, "hot_keys", wraps=hot_keys) as hot_keys_spy,
        ):
            joined = salted_lookup(df, lookup_df, ["key"], how)
            assert (
                hot_keys_spy.called
                == ("hashpartitioning" in get_final_plan(joined))
                == expect_salting
            )
            results.append(to_sorted_rows(joined))
    assert results[0] == results[1]


def test_hot_key_and_salt_counts_are_bounded(spark):
    assert (
        hot_keys(spark.range(0), ["id"])
        == hot_keys(spark.range(2 * TASKS), ["id"])
        == {}
    )
    salt_counts = hot_keys(spark.range(2 * TASKS - 1), ["id"])
    assert len(salt_counts) == 2 * TASKS - 1 and sum(salt_counts.values()) <= TASKS * (
        SALTS_PER_TASK + 2
    )
