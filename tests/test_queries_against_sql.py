"""Test that every query with an exact expected result matches its reference SQL."""

import pytest

from polewright.queries import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    live,
    live_sql,
    loading,
    loading_sql,
    quality,
    quality_sql,
    timing,
    timing_sql,
    upkeep,
    upkeep_sql,
)
from polewright.relational import ranking
from tests.support import assert_matches_sql, session_conf

STATEMENTS = {
    loading.scan_schedule: loading_sql.SCHEDULED_EVENTS,
    loading.scan_history: loading_sql.HISTORY_LAPS_AND_RESULTS,
    loading.load_history: loading_sql.HISTORY_ROW_COUNTS,
    loading.load_target: loading_sql.TARGET_LAPS_AND_RESULTS,
    loading.load_report: loading_sql.SKIPPED_HISTORY,
    loading.parse_feed_laps: loading_sql.FEED_LAPS,
    loading.union_session_results: loading_sql.STORED_AND_DELIVERED_RESULTS,
    loading.validate_feed: loading_sql.DELIVERY_VERDICTS,
    loading.ingest_sessions: loading_sql.STORE_INVENTORY,
    loading.reconcile_session_store: loading_sql.STORED_AGAINST_LATEST,
    timing.best_lap: timing_sql.BEST_LAPS,
    timing.first_team: timing_sql.FIRST_TEAMS,
    timing.valid_results: timing_sql.VALID_RESULTS,
    timing.first_position: timing_sql.FIRST_POSITIONS,
    timing.driver_laps: timing_sql.TARGET_DRIVER_LAPS,
    timing.gap_to_fastest: timing_sql.GAPS_TO_FASTEST,
    timing.practice_gaps: timing_sql.PRACTICE_GAPS,
    timing.teammate_gaps: timing_sql.TEAMMATE_GAPS,
    features.join_results: features_sql.LABELLED_ENTRANTS,
    features.training_rows: features_sql.TRAINING_ROWS,
    features.driver_mean_position: features_sql.DRIVER_MEANS,
    features.constructor_season_mean: features_sql.TEAM_SEASON_MEANS,
    features.constructor_strength: features_sql.TEAM_STRENGTHS,
    features.constructor_strength_backfill: features_sql.STRENGTH_BACKFILL,
    features.team_lineage_strength: features_sql.LINEAGE_STRENGTHS,
    features.feature_fallbacks: features_sql.FALLBACKS,
    features.training_matrix: features_sql.TRAINING_MATRIX,
    features.target_matrix: features_sql.TARGET_MATRIX,
    features.build_features: features_sql.LONG_HISTORY_MATRICES,
    features.pre_qualifying_features: features_sql.PRE_QUALIFYING_FEATURES,
    features.config_target_matrices: features_sql.CONFIG_TARGET_MATRICES,
    evaluation.prediction_table: evaluation_sql.PREDICTED_GRIDS,
    evaluation.write_predictions: evaluation_sql.PUBLISHED_PREDICTIONS,
    evaluation.evaluate_forecasts: evaluation_sql.FORECASTER_METRICS,
    evaluation.event_metrics: evaluation_sql.GRID_METRICS,
    evaluation.forecaster_leaderboard: evaluation_sql.LEADERBOARD,
    evaluation.forecast_error_by_team: evaluation_sql.ERROR_BY_TEAM,
    evaluation.forecast_calibration: evaluation_sql.CALIBRATION,
    evaluation.late_tip_report: evaluation_sql.ERROR_BY_TIMING,
    evaluation.consensus_forecast: evaluation_sql.CONSENSUS,
    evaluation.baseline_backtest: evaluation_sql.PRIOR_FORM_METRICS,
    evaluation.practice_predictiveness: evaluation_sql.PRACTICE_PREDICTIVENESS,
    evaluation.feature_rank_correlation: evaluation_sql.FEATURE_RANK_CORRELATIONS,
    upkeep.apply_result_amendments: upkeep_sql.AMENDED_RESULTS,
    upkeep.refresh_constructor_strength: upkeep_sql.STRENGTHS_BEFORE_AND_AFTER,
    upkeep.refresh_training_rows: upkeep_sql.LATE_ROW_CHANGES,
    quality.validate_timing_rows: quality_sql.TIMING_ROW_COUNTS,
    quality.check_run_configs: quality_sql.CONFIG_CHECKS,
    quality.diagnose_runs: quality_sql.RUN_DIAGNOSES,
    quality.training_row_attrition: quality_sql.ENTRANT_ATTRITION,
    quality.team_name_mismatches: quality_sql.TEAM_NAME_MISMATCHES,
    quality.deleted_lap_impact: quality_sql.DELETED_LAP_IMPACT,
    quality.cold_start_report: quality_sql.COLD_STARTS,
    quality.feature_profile: quality_sql.FEATURE_PROFILE,
    live.stream_ingest_sessions: live_sql.INGESTED_ROWS,
    live.stream_gap_to_fastest: live_sql.TIMING_BOARD,
    live.stream_session_pace: live_sql.SESSION_PACE,
    live.stream_labelled_entrants: features_sql.LABELLED_ENTRANTS,
    live.stream_constructor_strength: live_sql.NEXT_SEASON_STRENGTHS,
    live.stream_training_matrix: features_sql.TRAINING_MATRIX,
    live.stream_result_amendments: live_sql.AMENDED_LABELS,
    live.stream_forecast_errors: live_sql.WEEKEND_FORECAST_ERRORS,
}

RANKING_QUERIES = [
    evaluation.prediction_table,
    evaluation.write_predictions,
    evaluation.evaluate_forecasts,
    evaluation.forecaster_leaderboard,
    evaluation.practice_predictiveness,
    quality.feature_profile,
    live.stream_gap_to_fastest,
]


@pytest.mark.parametrize("query", STATEMENTS)
def test_matches_sql_on_generated_tables(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, STATEMENTS[query])


@pytest.mark.parametrize("query", STATEMENTS)
def test_matches_sql_on_edge_cases(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, STATEMENTS[query])


@pytest.mark.parametrize("query", RANKING_QUERIES)
def test_matches_sql_when_groups_exceed_max_window_rows(
    spark, data_root, monkeypatch, query
):
    monkeypatch.setattr(ranking, "MAX_WINDOW_ROWS", 4)
    input_dir = str(data_root / "sf0.001")
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_matches_sql(query(spark, input_dir), input_dir, STATEMENTS[query])
