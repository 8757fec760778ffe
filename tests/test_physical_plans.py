"""Tests for physical plan properties that matter at scale: pushdown, column pruning and no expensive operators."""

import re

import pytest

from polewright.queries import evaluation, features, loading, quality, timing
from tests.support import get_final_plan, session_conf

LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "1000",
}


@pytest.fixture
def plan_of(spark, sample_dir):
    with session_conf(spark, LARGE_SCALE_CONF):
        yield lambda query: get_final_plan(query(spark, sample_dir))


def find_lap_scans(plan):
    return re.findall(r"FileScan parquet .*/laps\.parquet.*", plan)


def test_training_rows_pushes_down_season_filter_and_prunes_columns(plan_of):
    scans = find_lap_scans(plan_of(features.training_rows))
    assert scans
    for scan in scans:
        assert "In(season, [2022,2023,2024])" in scan.partition("PushedFilters")[2]
        assert not re.search("remark|received_at|ended_at", scan)


@pytest.mark.parametrize(
    "query",
    [
        timing.gap_to_fastest,
        timing.practice_gaps,
        timing.teammate_gaps,
        timing.approx_distinct_drivers,
        features.training_rows,
        features.driver_mean_position,
    ],
)
def test_laps_are_scanned_once(plan_of, query):
    assert len(find_lap_scans(plan_of(query))) == 1


@pytest.mark.parametrize(
    "query",
    [
        loading.load_report,
        timing.gap_to_fastest,
        features.training_matrix,
        features.constructor_strength_backfill,
        features.config_target_matrices,
        evaluation.forecast_error_by_team,
        quality.check_run_configs,
    ],
)
def test_plan_has_no_cross_join_forced_broadcast_window_or_python_udf(plan_of, query):
    assert not re.search("Cartesian|Broadcast|Window|Python", plan_of(query))


def test_feed_deduplication_shuffles_only_on_delivery_id(plan_of):
    assert re.findall(
        r"hashpartitioning\((\w+)#\w+, \d+\)", plan_of(loading.parse_feed_laps)
    ) == ["delivery_id"]
