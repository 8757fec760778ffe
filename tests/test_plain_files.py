"""Tests for plain CSV outputs: one predictions file and one metrics file per event, for one or many events."""

import csv
from dataclasses import replace
from unittest import mock

import pandas as pd
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from polewright.columns import EVENT_KEYS
from polewright.errors import SettingsError
from polewright.operators.metrics import evaluate
from polewright.plans.predict import validate_output_paths, run_pipeline
from polewright.queries.defaults import FINALE
from polewright.runtime.files import SharedPath
from polewright.settings import ModelSettings, RunSettings
from polewright.sources import event_files, event_folders
from polewright.sources.csv_files import BACKUP_DIR, write_csv, write_csv_file
from polewright.sources.event_files import EventFiles
from tests.support import (
    SimulatedShutdown,
    assert_rows_equal,
    make_dataframe,
    read_output,
    session_conf,
    stop_at_call,
)

SCORED_SCHEMA = "series_id bigint, season int, round int, driver string, predicted_position double, actual_position int"
TWO_TREE_MODEL = ModelSettings(params={"n_estimators": 2, "max_depth": 2})


def write(files, rows, metrics=("mae", "spearman")):
    predictions = make_dataframe(files.spark, rows, SCORED_SCHEMA).repartition(3)
    files.write(predictions, evaluate(predictions, EVENT_KEYS, metrics).drop("n"))


def read_csv_rows(path):
    with open(path, encoding="utf-8", newline="") as file:
        return list(csv.reader(file))


class TestSingleFiles:
    def test_single_event_writes_two_pandas_readable_files_on_each_run(
        self, tables, tmp_path
    ):
        paths = str(tmp_path / "predictions.csv"), str(tmp_path / "metrics.csv")
        settings = RunSettings(
            replace(FINALE, target_series=1), TWO_TREE_MODEL, *paths, single_files=True
        )
        for metrics in (("mae", "spearman"), ("mae",)):
            run = run_pipeline(tables, replace(settings, metrics=metrics))
            predictions, scores = map(pd.read_csv, paths)
            assert list(predictions) == [
                "driver",
                "predicted_position",
                "actual_position",
            ]
            assert (
                len(predictions) == 4
                and predictions.predicted_position.is_monotonic_increasing
            )
            assert list(scores) == list(metrics) and list(scores.mae) == [
                pytest.approx(run.scores.mae)
            ]
        assert len(list((tmp_path / BACKUP_DIR).glob("[!.]*"))) == 2

    @pytest.mark.parametrize(
        "target", [FINALE, replace(FINALE, target_series=1).whole_season()]
    )
    def test_rejects_multiple_events(self, target):
        with pytest.raises(SettingsError, match="one event"):
            RunSettings(target, TWO_TREE_MODEL, "p.csv", "m.csv", single_files=True)

    def test_file_and_directory_outputs_overwrite_each_other(self, spark, tmp_path):
        df = spark.range(0, 500, 1, 5).selectExpr("id * 7 % 500 AS predicted_position")
        path = tmp_path / "out.csv"
        write_csv(df, str(path))
        with session_conf(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
            write_csv_file(df, str(path), ["predicted_position"])
        assert list(pd.read_csv(path).predicted_position) == list(range(500))
        write_csv_file(df.limit(0), str(path))
        assert path.read_text() == "predicted_position\n"
        write_csv_file(df.select(), str(path))
        write_csv(df, str(path))
        assert len(read_output(path)) == 500

    @pytest.mark.parametrize("text", ["driver,salary\nAAA,1\n", "\nmae"])
    def test_does_not_overwrite_unrelated_file(self, spark, tmp_path, text):
        (tmp_path / "out.csv").write_text(text)
        with pytest.raises(SettingsError):
            write_csv_file(spark.range(1).toDF("mae"), str(tmp_path / "out.csv"))


class TestEventFiles:
    @pytest.fixture
    def files(self, spark, tmp_path):
        return EventFiles(spark, str(tmp_path), "grid (final).csv", "scores.txt")

    def test_round_trips_special_characters_and_floats(self, files, tmp_path):
        drivers = [
            "a,b",
            'say "hi"',
            "two\nlines",
            "\r\n",
            " padded ",
            "",
            "Éclair",
            "Éclair",
            "#1",
            "null",
        ]
        rows = [
            (-1, 2025, 24, driver, place / 3, 1)
            for place, driver in enumerate(drivers, 1)
        ]
        write(
            files,
            [*reversed(rows), (2, 2025, 3, "B", 2.0, 2), (2, 2025, 3, "A", 1e-30, 1)],
        )

        mae = sum(abs(row[4] - 1) for row in rows) / len(rows)
        expected = [
            (*row[:4], place, *row[4:], mae, None) for place, row in enumerate(rows, 1)
        ]
        expected += [
            (2, 2025, 3, "A", 1, 1e-30, 1, 0.5, 1.0),
            (2, 2025, 3, "B", 2, 2.0, 2, 0.5, 1.0),
        ]
        assert_rows_equal(files.read(), expected, tolerance=1e-15)
        header, *csv_rows = read_csv_rows(
            tmp_path / "series_id=-1/season=2025/round=24/grid (final).csv"
        )
        assert header == ["driver", "predicted_position", "actual_position"]
        assert [(driver, float(predicted)) for driver, predicted, _ in csv_rows] == [
            row[3:5] for row in rows
        ]
        header, (_, spearman) = read_csv_rows(
            tmp_path / "series_id=-1/season=2025/round=24/scores.txt"
        )
        assert (header, spearman) == (["mae", "spearman"], "")

    def test_handles_empty_input_and_single_null_metric(self, files):
        write(files, [])
        assert files.read().isEmpty()
        write(files, [(1, 2025, 24, "A", 1.0, 1)], ["spearman"])
        assert_rows_equal(
            files.read(["spearman"]), [(1, 2025, 24, "A", 1, 1.0, 1, None)]
        )

    def test_writes_large_event_to_single_sorted_file(self, spark, files):
        columns = [
            "if(id % 3 = 0, 0, 1 + id % 40)",
            "2025",
            "24",
            "string(id)",
            "double(id * 7919 % 30000)",
            "1",
        ]
        df = (
            spark.range(30_000)
            .selectExpr(*columns)
            .toDF(*make_dataframe(spark, [], SCORED_SCHEMA).columns)
        )
        files.write(df, evaluate(df, EVENT_KEYS).drop("n"))
        hot_key_df = files.read().where("series_id = 0")
        assert (
            hot_key_df.count() == 10_000
            and hot_key_df.where(
                F.col("predicted_position") != 3 * (F.col("place") - 1)
            ).isEmpty()
        )

    @pytest.mark.parametrize("rename", [1, 2, 3, 4])
    def test_interrupted_write_does_not_mix_runs_and_rerun_overwrites_both_files(
        self, files, tmp_path, rename
    ):
        write(files, [(1, 2025, 23, "A", 5.0, 5), (1, 2025, 24, "A", 1.0, 0)], ["mae"])
        with stop_at_call(SharedPath, "move_to", rename), pytest.raises(
            SimulatedShutdown
        ):
            write(files, [(1, 2025, 24, "A", 2.0, 0)], ["mae"])
        contents = [
            path.read_text()
            for path in tmp_path.glob("series_id=1/season=2025/round=24/[!.]*")
        ]
        assert len({"2.0" in text for text in contents}) <= 1

        write(files, [(1, 2025, 24, "A", 3.0, 0)], ["mae"])
        assert_rows_equal(
            files.read(["mae"]),
            [(1, 2025, 23, "A", 1, 5.0, 5, 0.0), (1, 2025, 24, "A", 1, 3.0, 0, 3.0)],
        )
        assert sorted(path.name for path in tmp_path.iterdir()) == [
            BACKUP_DIR,
            "series_id=1",
        ]

    @pytest.mark.parametrize(
        "name",
        ["m.csv", "../p.csv", "a/b.csv", "_p.csv", ".p", "p*.csv", "p.csv.gz", ""],
    )
    def test_rejects_invalid_file_names_before_run(self, spark, tmp_path, name):
        with pytest.raises(SettingsError):
            validate_output_paths(
                spark,
                RunSettings(
                    FINALE, TWO_TREE_MODEL, name, "m.csv", event_folder=str(tmp_path)
                ),
            )


class TestManyEvents:
    DRIVERS = [
        "a,b",
        '"hi"',
        "a\nb",
        "\r\n",
        "\r",
        " padded ",
        "",
        None,
        "Éclair",
        "#1",
        "null",
        'a\\"\0',
        "\ufeff",
    ]

    def rows(self, offset=0.0):
        return [
            (
                series - 1,
                2025,
                round_number,
                driver,
                offset + 10.0 ** (4 * place - 30) / 3,
                1 + place * series,
            )
            for series in range(event_files.SMALL_BATCH_MAX_EVENTS)
            for round_number in (1, 2)
            for place, driver in enumerate(self.DRIVERS)
        ]

    def contents(self, folder):
        return {
            path.relative_to(folder): path.read_bytes()
            for path in folder.glob("series_id=*/*/*/[!.]*")
        }

    @pytest.mark.parametrize("metrics", [["mae", "spearman"], ["spearman"]])
    def test_direct_task_io_matches_spark_csv_source(self, spark, tmp_path, metrics):
        task_files, spark_files = (
            EventFiles(spark, str(tmp_path / name))
            for name in ("by tasks %41", "by_spark")
        )
        with stop_at_call(SharedPath, "move_to"), stop_at_call(event_files, "read_csv"):
            write(task_files, self.rows(), metrics)
            actual_df = task_files.read(metrics)
        with mock.patch.object(event_folders, "is_reachable", return_value=False):
            write(spark_files, self.rows(), metrics)
            assert_rows_equal(actual_df, spark_files.read(metrics), tolerance=0)
        assert_rows_equal(actual_df.drop("place", *metrics), self.rows(), tolerance=0)
        assert self.contents(tmp_path / "by tasks %41") == self.contents(
            tmp_path / "by_spark"
        )

    def test_rerun_overwrites_files_and_backs_up_previous_versions(
        self, spark, tmp_path
    ):
        files = EventFiles(spark, str(tmp_path))
        write(files, [(1, 2025, 1, "A", 5.0, 5), (1, 2024, 1, "A", 5.0, 5)])
        (tmp_path / "series_id=1/season=2025/round=1/metrics.csv").unlink()
        write(files, self.rows(1.0))

        (backup_path,) = (tmp_path / BACKUP_DIR).rglob("predictions.csv")
        assert read_csv_rows(backup_path)[1:] == [["A", "5.0", "5"]] and not list(
            tmp_path.glob("_draft*")
        )
        with mock.patch.object(event_folders, "is_reachable", return_value=False):
            assert_rows_equal(
                files.read().drop("place", "mae", "spearman"),
                [*self.rows(1.0), (1, 2024, 1, "A", 5.0, 5)],
            )
        with pytest.raises(PythonException, match="has the columns"):
            files.read(["spearman", "mae"])
