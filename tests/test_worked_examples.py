"""Test report queries on small synthetic datasets against hand-calculated results."""

import pytest

from polewright.queries import evaluation, loading, quality, timing, upkeep
from tests import sample
from tests.sample import at, laps, make_results
from tests.support import assert_rows_equal

FIRST, SECOND, THIRD = ((1, 2024, round_number, "Q") for round_number in (1, 2, 3))
PRACTICE_SESSION = (1, 2024, 1, "FP1")


def scheduled(*sessions):
    return [(*session[:3], None, None, None) for session in sessions]


def loaded(*sessions):
    return [
        (load_id, *session, True, at(), None)
        for load_id, session in enumerate(sessions)
    ]


def tips(session, forecaster, position_a, position_b, hours=-1):
    return [
        (*session[:3], forecaster, driver, position, at(hours))
        for driver, position in (("A", position_a), ("B", position_b))
    ]


def make_forecast_season(folder, second_result=(1.0, 2.0)):
    """Write two events where A beats B. ``sharp`` is exact, then off by 0.4; ``blunt`` predicts the wrong order, then submits late."""
    return sample.write_tables(
        folder,
        laps=laps(SECOND, ("A", "Red", 80000)),
        session_results=make_results(FIRST, *zip("AB", "RR", (1.0, 2.0)))
        + make_results(SECOND, *zip("AB", "RR", second_result)),
        forecasts=[
            *tips(FIRST, "sharp", 1.0, 2.0),
            *tips(FIRST, "blunt", 5.0, -1.0) * 2,
            *tips(SECOND, "sharp", 1.4, 1.6),
            *tips(SECOND, "blunt", 2.0, 5.2, hours=0),
        ],
    )


@pytest.fixture(scope="module")
def season(tmp_path_factory):
    return make_forecast_season(tmp_path_factory.mktemp("season"))


def test_leaderboard(spark, season):
    expected = [
        (2024, "sharp", 2, 0.2, 1.0, 2, 1),
        (2024, "blunt", 2, (3.5 + 2.1) / 2, 0.0, 1, 2),
    ]
    assert_rows_equal(evaluation.forecaster_leaderboard(spark, season), expected)


def test_calibration(spark, season):
    expected = [
        ("sharp", 1.0, 2, 1.2, 1.0, 2),
        ("sharp", 2.0, 2, 1.8, 2.0, 2),
        ("blunt", -1.0, 1, -1.0, 2.0, 0),
        ("blunt", 2.0, 1, 2.0, 1.0, 0),
        ("blunt", 5.0, 2, 5.1, 1.5, 0),
    ]
    assert_rows_equal(evaluation.forecast_calibration(spark, season), expected)


def test_forecast_submitted_at_end_of_first_lap_is_late(spark, season):
    expected = [
        ("sharp", "unknown", 2, 0.0),
        ("sharp", "before", 2, 0.4),
        ("blunt", "unknown", 2, 3.5),
        ("blunt", "after", 2, 2.1),
    ]
    assert_rows_equal(evaluation.late_tip_report(spark, season), expected)


@pytest.mark.parametrize("second_result", [(1.0, 2.0), (2.0, 5.0)])
def test_consensus_weights_use_only_prior_results(spark, tmp_path, second_result):
    # At the second event, the cumulative squared errors are 25 + 0 and 25 + 16 + 9, giving a 2:1 weight ratio.
    expected = [
        (1, "A", 3.0),
        (1, "B", 0.5),
        (2, "A", (2 * 1.4 + 2.0) / 3),
        (2, "B", (2 * 1.6 + 5.2) / 3),
    ]
    result_df = evaluation.consensus_forecast(
        spark, make_forecast_season(tmp_path, second_result)
    )
    assert_rows_equal(
        result_df.select("round", "driver", "predicted_position"), expected
    )


def test_deleted_laps(spark, tmp_path):
    deleted_laps = [
        ("A", "Red", 79000, True),
        ("B", "Red", 81000, True),
        ("C", "Red", 83000, True),
        ("D", "Red", None, True),
    ]
    valid_laps = [("A", "Red", 80500, False), ("C", "Red", 82000, None)]
    lap_rows = [
        (*FIRST, seq, *lap, None, at(), at())
        for seq, lap in enumerate(deleted_laps + valid_laps)
    ]
    folder = sample.write_tables(tmp_path, laps=lap_rows)
    assert_rows_equal(
        quality.deleted_lap_impact(spark, folder), [(2024, "Q", 3, 1, 1, 1.5)]
    )


def test_teammate_gaps_require_both_lap_times_in_a_loaded_session(spark, tmp_path):
    lap_rows = [
        *laps(
            FIRST,
            ("A", "Red", 80000),
            ("B", "Red", 80600),
            ("C", "Blue", 70000),
            ("D", "Blue", None),
        ),
        *laps(SECOND, ("A", "Red", 80200), ("B", "Red", 85000), ("B", "Blue", 80000)),
        *laps(THIRD, ("A", "Red", 60000), ("B", "Red", 90000)),
    ]
    folder = sample.write_tables(
        tmp_path, laps=lap_rows, session_loads=loaded(FIRST, SECOND)
    )
    assert_rows_equal(
        timing.teammate_gaps(spark, folder),
        [(2024, "Red", "A", 2, 1, 0.1), (2024, "Red", "B", 2, 1, 0.3)],
    )


def test_attrition_counts_each_dropped_entrant_under_first_matching_reason(
    spark, tmp_path
):
    driver_laps = [
        ("kept", "Red", None),
        ("no_result", None, 1),
        ("no_position", None, 1),
        ("no_team", None, 1),
    ]
    driver_results = [
        ("kept", None, 1.0),
        ("no_laps", "Red", None),
        ("no_position", "Red", sample.NAN),
        ("no_team", "Red", 2.0),
    ]
    folder = sample.write_tables(
        tmp_path,
        event_schedule=scheduled(FIRST, SECOND),
        session_loads=loaded(FIRST),
        laps=laps(FIRST, *driver_laps)
        + laps(SECOND, ("A", "Red", 1))
        + laps(THIRD, ("A", "Red", 1), ("B", "Red", 1)),
        session_results=make_results(FIRST, *driver_results),
    )
    single_entrant_outcomes = (
        "kept",
        "no_laps",
        "no_result",
        "no_position",
        "no_team",
        "not_loaded",
    )
    expected = [
        (2024, "unscheduled", 2),
        *((2024, outcome, 1) for outcome in single_entrant_outcomes),
    ]
    assert_rows_equal(quality.training_row_attrition(spark, folder), expected)


def test_late_arriving_fastest_lap_updates_training_rows_of_other_drivers(
    spark, tmp_path
):
    lap_rows = [
        *laps(
            FIRST,
            ("A", "Red", 80000),
            ("B", "Red", 81000),
            ("C", "Red", 82000),
            ("D", "Red", 83000),
        ),
        *laps(FIRST, ("D", None, None), first_seq=0, received=9),
        *laps(PRACTICE_SESSION, ("A", "Red", 85000)),
        *laps(PRACTICE_SESSION, ("X", "Red", 84000), first_seq=2, received=9),
    ]
    result_rows = make_results(
        FIRST, *zip("ABD", "RRR", (1.0, 2.0, 4.0))
    ) + make_results(FIRST, ("C", "R", 3.0), first_seq=4, received=9)
    tables = {
        "event_schedule": scheduled(FIRST),
        "session_loads": loaded(FIRST, PRACTICE_SESSION),
    }
    folder = sample.write_tables(
        tmp_path, laps=lap_rows, session_results=result_rows, **tables
    )
    changes_df = upkeep.refresh_training_rows(spark, folder)
    expected = [
        ("A", "updated", 1.0),
        ("B", "unchanged", None),
        ("C", "inserted", None),
        ("D", "deleted", None),
    ]
    assert_rows_equal(changes_df.select("driver", "outcome", "fp1_gap"), expected)


def test_failure_reasons_are_grouped_by_first_line_and_ranked(spark, tmp_path):
    target_session = (2, 2025, 24, "Q")
    errors = [
        (SECOND, "old"),
        (SECOND, "busy\nat 10:00"),
        (THIRD, "busy\nat 11:00"),
        (PRACTICE_SESSION, "gone"),
        (target_session, ""),
    ]
    failed_loads = [
        (10 + hour, *session, False, at(hour), message)
        for hour, (session, message) in enumerate(errors)
    ]
    folder = sample.write_tables(
        tmp_path,
        event_schedule=scheduled(FIRST, SECOND, THIRD),
        session_loads=loaded(FIRST) + failed_loads,
        run_configs=[
            sample.config(
                1, history_seasons=[2024, 2024, None], use_fp2=None, use_fp3=False
            )
        ],
    )
    single_occurrence_reasons = [
        ("practice", "gone", 1),
        ("season", None, 0),
        ("target", "", 1),
        ("target", None, 0),
    ]
    expected = [
        ("event", "busy", 2, 3, 1),
        *(
            (kind, reason, 1, attempts, 2)
            for kind, reason, attempts in single_occurrence_reasons
        ),
    ]
    assert_rows_equal(
        quality.diagnose_runs(spark, folder),
        [(1, "no_target", *row) for row in expected],
    )


def test_stored_sessions_are_reconciled_with_latest_parseable_payload(spark, tmp_path):
    latest_laps = [("A", "Red", "1:20.000"), ("B", "Red", "1:21.000")]
    latest_payload = sample.payload(
        latest_laps, [("B", "Red", "1"), ("D", "Red", "NC")]
    )
    folder = sample.write_tables(
        tmp_path,
        session_loads=loaded(FIRST, SECOND),
        laps=laps(FIRST, ("A", "Red", 80000), ("B", "Red", 81000), ("C", None, None))
        + laps(SECOND, ("A", "Red", 1)),
        session_results=make_results(FIRST, ("B", "Red", None), ("B", "Red", 2.0)),
        session_feed=[
            (9, *FIRST, at(1), sample.payload()),
            (5, *FIRST, at(2), latest_payload),
            (7, *FIRST, at(3), ""),
        ],
    )
    expected = [
        ("A", 5, "same", 80000, 80000, "Red", "Red", None, None),
        ("B", 5, "changed", 81000, 81000, "Red", "Red", 2, 1),
        ("C", 5, "only_stored", *[None] * 6),
        ("D", 5, "only_latest", *[None] * 6),
    ]
    assert_rows_equal(
        loading.reconcile_session_store(spark, folder),
        [(*FIRST, *row) for row in expected],
    )
