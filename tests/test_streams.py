"""Test that streaming jobs produce the same tables regardless of micro-batch boundaries and failure points."""

import os
import random
import re
import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from polewright.features.matrices import summarize_history
from polewright.models.parameters import TreeParameters
from polewright.models.store import PredictorStore
from polewright.queries import features_sql, live, live_sql
from polewright.queries.defaults import FINALE, FULL_MODEL, WHOLE_SEASON
from polewright.runtime import tasks
from polewright.runtime.files import SharedPath
from polewright.sources import merge_table
from polewright.sources.merge_table import MergeTable, partition_by_weekend_session
from polewright.sources.session_store import SessionStore
from polewright.sources.tables import (
    TIMING_TABLES,
    TimingTables,
    read_table,
    stream_table,
)
from polewright.streaming.history import LiveHistory
from polewright.streaming.predictions import Retraining
from polewright.streaming.timing import SessionPace
from tests import sample
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    executed_plans,
    count_file_scans,
    to_sorted_rows,
    session_conf,
    stop_at_call,
)

ANY_ORDER_STREAMS = {
    live.stream_gap_to_fastest: (["laps"], live_sql.TIMING_BOARD),
    live.stream_labelled_entrants: (
        ["laps", "session_results"],
        features_sql.LABELLED_ENTRANTS,
    ),
    live.stream_constructor_strength: (
        ["session_results"],
        live_sql.NEXT_SEASON_STRENGTHS,
    ),
    live.stream_training_matrix: (TIMING_TABLES, features_sql.TRAINING_MATRIX),
    live.stream_result_amendments: (["result_amendments"], live_sql.AMENDED_LABELS),
    live.stream_forecast_errors: (
        ["forecasts", "session_results"],
        live_sql.WEEKEND_FORECAST_ERRORS,
    ),
}
ARRIVAL_ORDER_STREAMS = {
    live.stream_ingest_sessions: (["session_feed"], live_sql.INGESTED_ROWS),
    live.stream_session_pace: (["laps"], live_sql.SESSION_PACE),
}
STREAMS = ANY_ORDER_STREAMS | ARRIVAL_ORDER_STREAMS
TWO_TREE_MODEL = FULL_MODEL.with_params(n_estimators=2, min_child_weight=1)
ARRIVAL_SORT_KEYS = {
    "session_feed": lambda row: (row[5], row[0]),
    "laps": lambda row: row[-1],
}


def batches(name, in_arrival_order=False, count=3):
    rows = random.Random(name).sample(sample.TABLES[name], len(sample.TABLES[name]))
    if in_arrival_order:
        rows.sort(key=ARRIVAL_SORT_KEYS[name])
    return [
        rows[len(rows) * n // count : len(rows) * (n + 1) // count]
        for n in range(count)
    ]


def make_dir_with_empty_tables(folder, table_names, **tables):
    """Create a sample data directory in which the named tables are empty."""
    return sample.write_tables(folder, **(tables | dict.fromkeys(table_names, [])))


@pytest.fixture
def two_trees(monkeypatch):
    monkeypatch.setattr(live, "QUICK_MODEL", TWO_TREE_MODEL)


@pytest.mark.parametrize("query", STREAMS)
def test_matches_sql_after_each_batch_and_restart(spark, tmp_path, monkeypatch, query):
    # Lower the limit so that these few batches trigger compaction.
    monkeypatch.setattr(merge_table, "MAX_FOLDERS", 2)
    table_names, reference_sql = STREAMS[query]
    input_dir = make_dir_with_empty_tables(tmp_path / "data", table_names)
    output_dir = tmp_path / "output"

    for batch_index in range(3):
        for name in table_names:
            sample.add_file(
                input_dir,
                name,
                batches(name, query in ARRIVAL_ORDER_STREAMS)[batch_index],
            )
        if batch_index == 1:
            # Simulate a failure when writing the batch's first journal record.
            with stop_at_call(SharedPath, "create"), pytest.raises(
                StreamingQueryException
            ):
                query(spark, input_dir, str(output_dir))
        assert_matches_sql(
            query(spark, input_dir, str(output_dir)), input_dir, reference_sql
        )

    # Spark replays a fully applied batch if the query stopped before committing it to the checkpoint.
    commits_dir = output_dir / "_checkpoints" / "batches" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink()
    assert_matches_sql(
        query(spark, input_dir, str(output_dir)), input_dir, reference_sql
    )


@pytest.mark.parametrize(
    "query",
    [
        live.stream_gap_to_fastest,
        live.stream_constructor_strength,
        live.stream_forecast_errors,
        *ARRIVAL_ORDER_STREAMS,
    ],
)
def test_recovers_from_failure_between_table_writes_in_batch(
    spark, sample_dir, tmp_path, query
):
    with stop_at_call(SharedPath, "create", number=2), pytest.raises(
        StreamingQueryException
    ):
        query(spark, sample_dir, str(tmp_path))
    assert_matches_sql(
        query(spark, sample_dir, str(tmp_path)), sample_dir, STREAMS[query][1]
    )


@pytest.mark.parametrize("query", STREAMS)
def test_source_without_files_returns_empty_table(spark, tmp_path, query):
    for name, rows in sample.TABLES.items():
        if name in STREAMS[query][0]:
            (tmp_path / f"{name}.parquet").mkdir()
        else:
            sample.add_file(tmp_path, name, [] if name == "session_results" else rows)
    assert query(spark, str(tmp_path)).count() == 0


def test_future_timestamp_does_not_make_other_laps_late(spark, tmp_path):
    for rows in batches("laps", in_arrival_order=True, count=4):
        sample.add_file(tmp_path, "laps", rows)
    for age_minutes, path in enumerate(
        sorted((tmp_path / "laps.parquet").iterdir(), reverse=True)
    ):
        os.utime(path, (path.stat().st_mtime - 60 * age_minutes,) * 2)

    output_dir = str(tmp_path / "output")
    windows = live.stream_session_pace(
        spark, str(tmp_path), output_dir, files_per_batch=1
    )
    assert_matches_sql(windows, tmp_path, live_sql.SESSION_PACE)
    quarantined_sql = (
        "FROM laps WHERE ended_at IS NULL OR received_at > ended_at + INTERVAL 24 HOURS"
    )
    assert_matches_sql(
        SessionPace(spark, output_dir).set_aside(), tmp_path, quarantined_sql
    )


def test_laps_behind_watermark_are_logged_and_can_be_backfilled(
    spark, tmp_path, caplog
):
    for hours in (500, 600, 0):
        lap = (
            1,
            2025,
            1,
            "Q",
            hours,
            "AAA",
            "Red",
            80000,
            False,
            None,
            sample.at(hours),
            sample.at(hours),
        )
        sample.add_file(tmp_path, "laps", [lap])
        assert "behind the watermark" not in caplog.text
        live.stream_session_pace(spark, str(tmp_path), str(tmp_path / "output"))
    assert "behind the watermark" in caplog.text

    job = SessionPace(spark, str(tmp_path / "output"))
    assert job.result().count() == 2
    assert_matches_sql(
        job.backfill(read_table(spark, str(tmp_path), "laps")),
        tmp_path,
        live_sql.SESSION_PACE,
    )
    lap = (
        1,
        2025,
        1,
        "Q",
        601,
        "BBB",
        "Red",
        79000,
        False,
        None,
        sample.at(600),
        sample.at(601),
    )
    sample.add_file(tmp_path, "laps", [lap])
    assert_matches_sql(
        job.catch_up(stream_table(spark, str(tmp_path), "laps")),
        tmp_path,
        live_sql.SESSION_PACE,
    )


def test_running_job_logs_laps_behind_watermark(spark, tmp_path, caplog):
    sample.add_file(tmp_path, "laps", [])
    job = SessionPace(spark, str(tmp_path / "output"))
    queries = job.start(
        stream_table(spark, str(tmp_path), "laps"), every="100 milliseconds"
    )
    try:
        for hours in (500, 600, 0):
            lap = (
                1,
                2025,
                1,
                "Q",
                hours,
                "AAA",
                "Red",
                80000,
                False,
                None,
                sample.at(hours),
                sample.at(hours),
            )
            sample.add_file(tmp_path, "laps", [lap])
            queries[0].processAllAvailable()
        deadline = time.monotonic() + 60
        while "behind the watermark" not in caplog.text and time.monotonic() < deadline:
            time.sleep(0.1)
    finally:
        for query in queries:
            query.stop()
    assert "behind the watermark" in caplog.text


def test_timing_board_file_scans_stay_bounded_after_many_events(spark, tmp_path):
    for round_number in range(1, merge_table.MAX_FOLDERS + 3):
        sample.add_file(
            tmp_path,
            "laps",
            sample.laps(
                (1, 2025, round_number, "Q"), ("AAA", "Red", 80000 + round_number)
            ),
        )
    board = live.stream_gap_to_fastest(spark, str(tmp_path), files_per_batch=1)
    assert count_file_scans(board) == 2
    assert_matches_sql(board, tmp_path, live_sql.TIMING_BOARD)


def test_late_lap_reads_and_rewrites_only_its_series_bucket(spark, tmp_path):
    entries = [("AAA", "Red", 80000), ("BBB", "Blue", 81000)]
    output_dir = tmp_path / "output"
    laps = [
        lap
        for series in range(640)
        for lap in sample.laps((series, 2025, 1, "Q"), *entries)
    ]
    sample.add_file(tmp_path, "laps", laps)
    # Disable coalescing to spread the table's partitions over several files, as in a large table.
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        live.stream_gap_to_fastest(spark, str(tmp_path), str(output_dir))
    lap_blocks = MergeTable(
        spark, f"{output_dir}/lap_blocks", partition_by_weekend_session()
    )
    existing_dirs = set(output_dir.glob("*/rows-*"))
    affected_partitions = lap_blocks.slices_of(lap_blocks.read().where("series_id = 7"))
    assert (
        len(lap_blocks.read(affected_partitions).inputFiles())
        == 1
        < len(lap_blocks.read().inputFiles())
    )

    sample.add_file(
        tmp_path,
        "laps",
        sample.laps((7, 2025, 1, "Q"), ("BBB", "Blue", 79000), first_seq=3),
    )
    assert_matches_sql(
        live.stream_gap_to_fastest(spark, str(tmp_path), str(output_dir)),
        tmp_path,
        live_sql.TIMING_BOARD,
    )
    rewritten_row_counts = [
        pq.read_table(folder).num_rows
        for folder in set(output_dir.glob("*/rows-*")) - existing_dirs
    ]
    assert len(rewritten_row_counts) == 2 and max(rewritten_row_counts) < 50


def test_ingest_quarantines_malformed_deliveries(spark, sample_dir, tmp_path):
    live.stream_ingest_sessions(spark, sample_dir, str(tmp_path))
    quarantined_df = SessionStore(spark, str(tmp_path)).quarantine.read()
    assert sorted(row.delivery_id for row in quarantined_df.collect()) == [
        4,
        6,
        11,
        *range(20, 38),
    ]


def test_incremental_predictions_match_single_run_and_reuse_model(
    spark, sample_dir, tmp_path, two_trees
):
    expected = to_sorted_rows(live.stream_predictions(spark, sample_dir))

    history = [lap for lap in sample.LAPS if lap[1] < 2025]
    input_dir = sample.write_tables(tmp_path / "data", laps=history)
    output_dir = str(tmp_path / "output")
    assert live.stream_predictions(spark, input_dir, output_dir).count() == 0
    for rows in batches("laps"):
        sample.add_file(input_dir, "laps", rows)
        streamed = live.stream_predictions(spark, input_dir, output_dir)
    assert_rows_equal(streamed, expected, tolerance=0)
    assert len(list(Path(output_dir, "predictor").glob("predictor-*"))) == 1


class TestLiveHistory:
    def test_defers_rows_until_event_is_scheduled_and_gaps_until_practice_is_loaded(
        self, spark, tmp_path
    ):
        event = (1, 2024, 5)
        input_dir = make_dir_with_empty_tables(tmp_path / "data", TIMING_TABLES)
        job = LiveHistory(spark, FINALE, str(tmp_path / "job"))

        def ingest_batch(**tables):
            for name, rows in tables.items():
                sample.add_file(input_dir, name, rows)
            job.catch_up(
                *(stream_table(spark, input_dir, name) for name in TIMING_TABLES)
            )
            return job.summary().rows.select(
                "driver", "best_qual_time", "fp1_gap", "qual_position"
            )

        def make_load_rows(load_id, session_type):
            return [(load_id, *event, session_type, True, sample.at(), None)]

        laps = sample.laps((*event, "Q"), ("AAA", "Red", 80000), ("BBB", "Red", 81000))
        laps += sample.laps((*event, "FP1"), ("AAA", "Red", 83500), (None, None, 82000))
        results = sample.make_results(
            (*event, "Q"), ("AAA", "Red", 1.0), ("BBB", "Red", 2.0)
        )
        assert ingest_batch(
            laps=laps,
            session_results=results + results[1:],
            session_loads=make_load_rows(1, "Q"),
        ).isEmpty()
        assert_rows_equal(job.waiting(), [(*event, 3, False, True)])

        rows = ingest_batch(event_schedule=[(*event, None, None, None)])
        assert_rows_equal(rows, [("AAA", 80.0, None, 1), ("BBB", 81.0, None, 2)])
        assert_rows_equal(
            ingest_batch(session_loads=make_load_rows(2, "FP1")),
            [("AAA", 80.0, 1.5, 1), ("BBB", 81.0, None, 2)],
        )
        assert_rows_equal(job.summary().team_totals, [("Red", 2024, 3, 5)])
        assert job.waiting().isEmpty()

    def test_failure_before_last_table_write_does_not_double_count_results(
        self, spark, sample_dir, tables, tmp_path
    ):
        with stop_at_call(SharedPath, "create", number=4), pytest.raises(
            StreamingQueryException
        ):
            live.stream_training_matrix(spark, sample_dir, str(tmp_path))
        live.stream_training_matrix(spark, sample_dir, str(tmp_path))
        streamed = LiveHistory(spark, FINALE, str(tmp_path)).summary()
        expected = summarize_history(tables, FINALE)
        assert_rows_equal(streamed.team_totals, expected.team_totals)
        assert_rows_equal(streamed.rows, expected.rows)


class TestRetraining:
    DRIVERS = ["A", "B", "C", "D"]
    SESSIONS = [
        (1, season, round_number, "Q")
        for season in (2024, 2025)
        for round_number in range(1, 21)
    ]

    def sheets(self, season, rounds, driver_order):
        entries = [
            (driver, "Team", float(place))
            for place, driver in enumerate(driver_order, 1)
        ]
        return [
            row
            for round_number in rounds
            for row in sample.make_results((1, season, round_number, "Q"), *entries)
        ]

    def tables(self, sessions):
        entries = [(driver, "Team", 80000) for driver in self.DRIVERS]
        return {
            "event_schedule": [
                (*session[:3], None, None, None) for session in sessions
            ],
            "session_loads": [
                (self.SESSIONS.index(session), *session, True, sample.at(), None)
                for session in sessions
            ],
            "laps": [
                lap for session in sessions for lap in sample.laps(session, *entries)
            ],
        }

    def write_tables(self, folder, sessions):
        history = self.sheets(2024, range(1, 5), self.DRIVERS)
        return sample.write_tables(
            folder, **self.tables(sessions), session_results=history
        )

    def test_running_job_picks_up_new_events_without_archived_laps(
        self, spark, tmp_path, caplog
    ):
        input_dir = self.write_tables(tmp_path / "data", self.SESSIONS[:4])
        read_tables = partial(TimingTables.read, spark, input_dir)
        job = Retraining(
            read_tables,
            WHOLE_SEASON,
            TreeParameters.of(TWO_TREE_MODEL),
            f"{tmp_path}/job",
        )
        Path(input_dir, "laps.parquet", "0000.parquet").unlink()
        (query,) = job.start(
            stream_table(spark, input_dir, "session_results"), every="1 second"
        )
        try:
            sample.add_file(
                input_dir, "session_results", self.sheets(2025, [1], self.DRIVERS)
            )
            query.processAllAvailable()
            assert job.result().isEmpty() and "[(2025, 1)] have no" in caplog.text

            for name, rows in self.tables(self.SESSIONS[20:26]).items():
                sample.add_file(input_dir, name, rows)
            sample.add_file(
                input_dir,
                "session_results",
                self.sheets(2025, range(2, 7), self.DRIVERS),
            )
            query.processAllAvailable()
        finally:
            query.stop()
        assert_rows_equal(
            job.result().select("holdout_round", "training_rows", "holdout_rows"),
            [(4, 28, 12)],
        )

    def test_replaces_saved_model_only_when_candidate_is_better(self, spark, tmp_path):
        input_dir = self.write_tables(tmp_path / "data", self.SESSIONS)
        output_dir = str(tmp_path / "output")
        retrain = partial(
            live.stream_retrain_model,
            spark,
            input_dir,
            output_dir,
            model=TWO_TREE_MODEL,
        )
        assert retrain().count() == 0

        # The candidate learns from three reversed rounds, but the holdout rounds revert to the original order.
        reversed_results = self.sheets(2025, range(1, 4), self.DRIVERS[::-1])
        sample.add_file(
            input_dir,
            "session_results",
            reversed_results + self.sheets(2025, range(4, 7), self.DRIVERS),
        )
        (rejected,) = retrain().collect()
        assert (
            rejected.holdout_round,
            rejected.training_rows,
            rejected.holdout_rows,
            rejected.replaced,
        ) == (4, 28, 12, False)
        assert PredictorStore(spark, f"{output_dir}/predictor").notes()[
            "trained_through"
        ] == [2024, 4]

        # Reverse the order for all remaining rounds. Fail after saving the candidate but before logging the decision.
        sample.add_file(
            input_dir,
            "session_results",
            self.sheets(2025, range(7, 21), self.DRIVERS[::-1]),
        )
        with stop_at_call(SharedPath, "create", number=5), pytest.raises(
            StreamingQueryException
        ):
            retrain()
        first_decision, promoted = retrain().collect()
        assert first_decision == rejected
        assert promoted.replaced and promoted.candidate_mae < promoted.saved_mae
        assert PredictorStore(spark, f"{output_dir}/predictor").notes()[
            "trained_through"
        ] == [2025, 17]


def test_timing_board_scales_shuffle_partitions_with_batch_size(
    spark, sample_dir, monkeypatch
):
    monkeypatch.setattr(tasks, "ROWS_PER_TASK", len(sample.LAPS) / 16)
    with executed_plans(spark) as plans:
        board = live.stream_gap_to_fastest(spark, sample_dir)
    assert set(
        re.findall(r"hashpartitioning\(.*, (\d+)\), ENSURE", "\n".join(plans))
    ) == {"16"}
    assert_matches_sql(board, sample_dir, live_sql.TIMING_BOARD)
