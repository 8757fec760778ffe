"""Tests that event files published by the streaming job match batch output and are overwritten only on change."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from polewright.columns import EVENT_KEYS
from polewright.features.entrants import target_rows
from polewright.features.matrices import summarize_history
from polewright.models.parameters import TreeParameters
from polewright.models.store import Predictor, PredictorStore
from polewright.operators.sessions import select_target
from polewright.queries import live_sql
from polewright.queries.defaults import WHOLE_SEASON
from polewright.runtime.files import SharedPath
from polewright.sources.csv_files import BACKUP_DIR
from polewright.sources.event_files import EventFiles
from polewright.sources.tables import TimingTables, stream_table
from polewright.streaming.publishing import LiveEventFiles
from tests import sample
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    compute_mae,
    read_output,
    to_sorted_rows,
    compute_spearman,
    stop_at_call,
)

STREAMED_TABLES = ("session_loads", "laps", "session_results")


@pytest.fixture(scope="module")
def predictors(tables):
    history = summarize_history(tables, WHOLE_SEASON)
    season = WHOLE_SEASON.target_season
    return [
        Predictor.fit(history, season, TreeParameters(n_estimators=2, max_depth=depth))
        for depth in (3, 1)
    ]


class PublishingHarness:
    """Sets up empty source tables and a saved predictor, and restarts the streaming job for each input batch."""

    def __init__(self, spark, folder, predictor):
        self.spark, self.folder = spark, folder
        self.data = sample.write_tables(
            folder / "data", **dict.fromkeys(STREAMED_TABLES, [])
        )
        self.predictors = PredictorStore(spark, str(folder / "predictor"))
        self.predictors.save(predictor)

    def deliver(self, **tables):
        for name, rows in tables.items():
            sample.add_file(self.data, name, rows)
        files = EventFiles(self.spark, str(self.folder / "files"))
        job = LiveEventFiles(
            self.predictors, WHOLE_SEASON, files, str(self.folder / "job")
        )
        return job.catch_up(
            *(stream_table(self.spark, self.data, name) for name in STREAMED_TABLES)
        )

    def in_one_go(self, version=0):
        target_df = target_rows(
            select_target(TimingTables.read(self.spark, self.data), WHOLE_SEASON)
        )
        return (
            self.predictors.load(version)
            .score(target_df)
            .withColumn("predictor", F.lit(version))
        )

    def replaced_rounds(self):
        return sorted(
            path.parent.name
            for path in (self.folder / "files" / BACKUP_DIR).rglob("predictions.csv")
        )

    def assert_files_hold(self, predictions):
        events = (
            predictions.toPandas()
            .sort_values(["predicted_position", "driver"])
            .groupby(list(EVENT_KEYS))
        )
        assert len(list(self.folder.glob("files/series_id=*/*/*/[!.]*"))) == 2 * len(
            events
        )
        for (series_id, season, round_number), rows in events:
            folder = (
                self.folder
                / f"files/series_id={series_id}/season={season}/round={round_number}"
            )
            expected = rows[["driver", "predicted_position", "actual_position"]]
            assert read_output(folder / "predictions.csv").to_dict(
                "list"
            ) == expected.to_dict("list")
            ((mae, spearman),) = read_output(folder / "metrics.csv").values
            assert (mae, None if spearman == "" else spearman) == pytest.approx(
                (compute_mae(rows), compute_spearman(rows))
            )


@pytest.fixture
def site(spark, tmp_path, predictors):
    return PublishingHarness(spark, tmp_path, predictors[0])


def make_weekend_tables(round_number):
    session = (1, 2025, round_number, "Q")
    return {
        "session_loads": [(round_number, *session, True, sample.at(), None)],
        "laps": sample.laps(
            session, ("AAA", "Red", 80000), ("BBB", "Blue", 81000), ("CCC", None, None)
        ),
        "session_results": sample.make_results(
            session, ("AAA", "Red", 1.0), ("BBB", "Blue", 2.0)
        ),
    }


def test_publishes_only_loaded_events_and_recovers_from_partial_write(site):
    assert site.deliver(
        laps=sample.LAPS[1::2], session_results=sample.RESULTS[1::2]
    ).isEmpty()
    assert not list(site.folder.glob("files/series_id=*"))

    with stop_at_call(SharedPath, "move_to", number=2), pytest.raises(
        StreamingQueryException
    ):
        site.deliver(
            laps=sample.LAPS[::2],
            session_results=sample.RESULTS[::2],
            session_loads=sample.LOADS,
        )
    published_df = site.deliver()
    assert_rows_equal(published_df, site.in_one_go(), tolerance=0)
    assert_matches_sql(
        published_df.drop("predicted_position", "predictor"),
        site.data,
        live_sql.PUBLISHED_ENTRANTS,
    )
    assert published_df.select(*EVENT_KEYS).distinct().count() > 1
    site.assert_files_hold(published_df)


def test_overwrites_only_changed_events_and_pins_predictor_version(site, predictors):
    site.deliver(
        **{
            name: rows + make_weekend_tables(2)[name]
            for name, rows in make_weekend_tables(1).items()
        }
    )
    site.predictors.save(predictors[1])

    # Round 1 gets a new result, round 2 gets only duplicates and a slower lap, and round 3 is new.
    next_batch = {
        name: rows + make_weekend_tables(3)[name]
        for name, rows in make_weekend_tables(2).items()
    }
    next_batch["laps"] += sample.laps(
        (1, 2025, 2, "Q"), ("AAA", "Red", 99000), first_seq=4
    )
    next_batch["session_results"] += sample.make_results(
        (1, 2025, 1, "Q"), ("CCC", None, 3.0), first_seq=3
    )
    published_df = site.deliver(**next_batch)

    expected_v0 = site.in_one_go(0)
    expected_v1 = site.in_one_go(1)
    assert to_sorted_rows(expected_v0.drop("predictor")) != to_sorted_rows(
        expected_v1.drop("predictor")
    )
    assert_rows_equal(
        published_df,
        expected_v0.where("round < 3").union(expected_v1.where("round = 3")),
        tolerance=0,
    )
    assert site.replaced_rounds() == ["round=1"]
    site.assert_files_hold(published_df)
