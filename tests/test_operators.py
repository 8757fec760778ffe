"""Tests for generic operators: correctness against brute-force results and behaviour under key skew."""

import random
import statistics

import pytest
from pyspark.sql import functions as F

from polewright.operators.intervals import with_prediction_intervals
from polewright.operators.metrics import evaluate, evaluate_pooled
from polewright.operators.profiles import profile_column
from polewright.relational import components, ranking
from polewright.relational.joins import anti_join, semi_join, lookup
from tests.support import (
    assert_rows_equal,
    get_final_plan,
    make_dataframe,
    session_conf,
)

SCORED_SCHEMA = "actual_position int, predicted_position double"

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(params=[100_000, 3], ids=["in_windows", "in_ranges"])
def either_way(request, spark, monkeypatch):
    """Run a test with both window-based and range-partitioned ranking."""
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", request.param)
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_joins_are_null_safe_and_preserve_duplicates(spark):
    df = make_dataframe(spark, [("a",), ("a",), ("",), (None,)], "key string")
    lookup_df = make_dataframe(spark, [("a", 1), (None, 2)], "key string, value int")
    assert_rows_equal(
        lookup(df, lookup_df, ["key"]), [("a", 1), ("a", 1), ("", None), (None, 2)]
    )
    assert_rows_equal(semi_join(df, lookup_df, ["key"]), [("a",), ("a",), (None,)])
    assert_rows_equal(anti_join(df, lookup_df, ["key"]), [("",)])


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_lookup_against_aggregate_uses_skew_join(spark, how):
    df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) AS value"
    )
    min_by_key = df.groupBy("key").agg(F.min("value").alias("least"))
    with session_conf(spark, NO_BROADCAST_CONF):
        joined_df = lookup(df, min_by_key, ["key"], how)
        assert "skew=true" in get_final_plan(
            joined_df.groupBy("key").agg(F.max(F.hash(*joined_df.columns)))
        )


def test_ranks_match_brute_force(spark, either_way):
    rng = random.Random(3)
    rows = [
        (rng.choice("aaab"), rng.choice([0, 0, rng.randrange(40)]), rng.randrange(4))
        for _ in range(300)
    ]
    rows += [(None, value, 1) for value in range(9)] + [
        ("small", 1, 1),
        ("small", 1, 2),
    ]

    def brute_force_rank(group, value):
        values = [
            other
            for team, other, weight in rows
            if team == group
            for _ in range(weight)
        ]
        return (
            sum(other < value for other in values),
            values.count(value),
            sum(other > value for other in values),
        )

    df = make_dataframe(spark, rows, "team string, value int, weight int")
    ranked_df = ranking.with_ranks(df, ["team"], {"rank": ["value"]}, weight="weight")
    assert_rows_equal(
        ranked_df.select(*df.columns, "rank.*"),
        [(*row, *brute_force_rank(*row[:2])) for row in rows],
    )


@pytest.mark.parametrize("measure", [evaluate, evaluate_pooled])
def test_metrics_match_known_values(spark, either_way, measure):
    cases = {
        "tie": ([1.5, 2.5, 2.5, 3.0], 0.625, 0.9**0.5),
        "reversed": ([4.0, 3.0, 2.0, 1.0], 2.0, -1.0),
        "constant": ([2.0, 2.0, 2.0, 2.0], 1.0, None),
        "single": ([3.0], 2.0, None),
    }
    rows = [
        (name, *pair)
        for name, (predicted, *_) in cases.items()
        for pair in enumerate(predicted, 1)
    ]
    actual = measure(
        make_dataframe(spark, rows, f"name string, {SCORED_SCHEMA}"), ["name"]
    )
    assert_rows_equal(
        actual,
        [
            (name, len(predicted), *metrics)
            for name, (predicted, *metrics) in cases.items()
        ],
    )


def test_computes_only_supported_metrics_in_fixed_order(spark):
    scored_df = make_dataframe(spark, [(1, 2.0)], SCORED_SCHEMA)
    assert evaluate(scored_df, metrics=["spearman", "rmse", "mae"]).columns == [
        "n",
        "mae",
        "spearman",
    ]
    assert evaluate(scored_df, metrics=["MAE"]).columns == ["n"]


def test_metrics_are_null_for_empty_input(spark):
    assert_rows_equal(
        evaluate(make_dataframe(spark, [], SCORED_SCHEMA)), [(0, None, None)]
    )


def test_medians_are_exact(spark, either_way):
    groups = {
        "odd": [5, 1, 9, 7, 2],
        "even": [1, 2, 4, 8],
        "tied": [1, 3, 3, 3, 8, 9],
        "split": [1, 1, 6, 6],
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    rows += [("even", None)] * 5 + [("blank", None)]
    profile = profile_column(
        make_dataframe(spark, rows, "name string, value double"), ["name"]
    )
    expected = [
        (name, float(statistics.median(values))) for name, values in groups.items()
    ]
    assert_rows_equal(
        profile.select("name", "median_value"), [*expected, ("blank", None)]
    )


@pytest.mark.parametrize(
    ("errors", "margin"), [(range(1, 10), 8.0), (range(1, 5), 4.0), (range(1, 4), None)]
)
def test_prediction_interval_uses_conformal_quantile(spark, errors, margin):
    holdout_df = make_dataframe(
        spark, [(10, 10.0 + error * (-1) ** error) for error in errors], SCORED_SCHEMA
    )
    bounds = (20 - margin, 20 + margin) if margin else (None, None)
    assert_rows_equal(
        with_prediction_intervals(
            make_dataframe(spark, [(1, 20.0)], SCORED_SCHEMA), holdout_df, 0.8
        ),
        [(1, 20.0, *bounds)],
    )


def test_prediction_intervals_are_clipped_at_pole_position(spark):
    holdout_df = make_dataframe(spark, [(10, 13.0)] * 9, SCORED_SCHEMA)
    intervals = with_prediction_intervals(
        make_dataframe(spark, [(1, 2.5), (1, -4.0), (1, 4.5)], SCORED_SCHEMA),
        holdout_df,
        0.8,
    )
    assert_rows_equal(
        intervals, [(1, 2.5, 1.0, 5.5), (1, -4.0, 1.0, 1.0), (1, 4.5, 1.5, 7.5)]
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark):
    df = spark.range(3_000).selectExpr("id % 700 AS value")
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = ranking.with_row_numbers(df, [F.desc("value")], "number")
    assert len(numbered_df.inputFiles()) > 1
    sorted_values = sorted((i % 700 for i in range(3_000)), reverse=True)
    assert_rows_equal(
        numbered_df.select("number", "value"), list(enumerate(sorted_values, 1))
    )
    assert ranking.with_row_numbers(df.limit(0), ["value"], "number").isEmpty()


def test_connected_components_handles_long_chain_star_self_loop_and_null_endpoint(
    spark, monkeypatch
):
    chain = random.Random(5).sample(range(1000), 1000)
    edges = [
        *zip(chain, chain[1:]),
        *((2500, leaf) for leaf in range(2000, 3000)),
        (7000, 7000),
        (8000, None),
    ]
    iterations = []
    large_star = components._large_star
    monkeypatch.setattr(
        components, "_large_star", lambda df: iterations.append(1) or large_star(df)
    )

    actual = components.connected_components(
        make_dataframe(spark, edges, "one int, other int"), "one", "other"
    )
    assert_rows_equal(
        actual,
        [
            *((node, 0) for node in chain),
            *((node, 2000) for node in range(2000, 3000)),
            (7000, 7000),
        ],
    )
    assert len(iterations) <= 12
