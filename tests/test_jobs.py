"""Tests for batch job outputs, input validation and rerun behaviour."""

import json
from dataclasses import replace

import pytest

from polewright import cli
from polewright.errors import MissingDataError, SettingsError
from polewright.operators.results import results_to_versions
from polewright.operators.sessions import select_history
from polewright.plans import experiments, refresh
from polewright.plans.predict import run_from_feed, run_pipeline
from polewright.queries import catalog, evaluation, prediction, upkeep, upkeep_sql
from polewright.queries.defaults import FINALE
from polewright.runtime.files import SharedPath
from polewright.settings import ModelSettings, RunSettings
from polewright.sources.merge_table import MergeTable, partition_by_hash
from polewright.sources.session_store import SessionStore
from polewright.sources.tables import SCHEMAS, read_table
from tests import sample
from tests.support import (
    SimulatedShutdown,
    assert_matches_sql,
    assert_rows_equal,
    make_dataframe,
    read_output,
    stop_at_call,
)


@pytest.fixture
def settings(tmp_path):
    model = ModelSettings(params={"n_estimators": 2, "max_depth": 2})
    return RunSettings(
        FINALE, model, str(tmp_path / "predictions.csv"), str(tmp_path / "metrics.csv")
    )


class TestPredictionJob:
    def test_rerun_overwrites_both_outputs(
        self, tables, first_series, settings, caplog
    ):
        run_pipeline(tables, settings)
        assert "skips 4 seasons of a series, 2 events" in caplog.text
        assert len(read_output(settings.predictions_path)) == 6

        run = run_pipeline(
            first_series,
            replace(settings, metrics=("mae",), features=FINALE.without_practice()),
        )
        assert sorted(read_output(settings.predictions_path).driver) == [
            "AAA",
            "BBB",
            "DDD",
            "NEW",
        ]
        assert read_output(settings.metrics_path).to_dict("list") == {
            "mae": [run.scores.mae]
        }

    @pytest.mark.parametrize(
        "change",
        [
            {"target_round": 31},
            {"target_series": 3},
            {"history_seasons": (2011,)},
            {"history_seasons": (2020,)},
        ],
    )
    def test_writes_nothing_when_target_or_history_is_missing(
        self, tables, settings, tmp_path, change
    ):
        with pytest.raises(MissingDataError):
            run_pipeline(tables, replace(settings, features=replace(FINALE, **change)))
        assert not list(tmp_path.iterdir())

    def test_logs_session_load_errors_before_failing(self, tables, settings, caplog):
        missing_target = replace(
            FINALE, target_series=3, target_season=2019, target_round=1
        )
        with pytest.raises(MissingDataError, match="series_id 3, season 2019, round 1"):
            run_pipeline(tables, replace(settings, features=missing_target))
        assert (
            "1 skipped (target) after the error: a series without a schedule"
            in caplog.messages
        )
        assert "1 skipped (event) after the error: latest" in caplog.messages

    def test_rejects_overlapping_output_paths(self, tables, settings):
        with pytest.raises(SettingsError):
            run_pipeline(
                tables,
                replace(
                    settings, metrics_path=f"file:{settings.predictions_path}/metrics"
                ),
            )

    def test_includes_feed_sessions_in_training(
        self, spark, sample_dir, tables, settings, tmp_path
    ):
        feed = read_table(spark, sample_dir, "session_feed")
        store = SessionStore(spark, str(tmp_path / "store"))
        first, second = (
            run_from_feed(tables, feed, store, settings).scores for _ in range(2)
        )
        assert first == second
        assert (
            first.training_rows
            == run_pipeline(tables, settings).scores.training_rows + 1
        )


class TestExperiments:
    def run(self, tables, folder, *configs):
        configs_df = make_dataframe(tables.spark, list(configs), SCHEMAS["run_configs"])
        return {
            row.config_id: row
            for row in experiments.run_experiments(
                configs_df, tables, str(folder)
            ).collect()
        }

    def test_failing_config_does_not_block_other_configs(self, tables, tmp_path):
        outcomes = self.run(
            tables,
            tmp_path,
            *sample.CONFIGS,
            sample.config(9, model_params={"max_depth": -1}),
        )
        statuses = [
            "ok",
            "ok",
            "ok",
            "no_target",
            "no_history",
            "unknown_model",
            "no_rows",
            "no_rows",
            "failed",
        ]
        assert [outcomes[config_id].status for config_id in range(1, 10)] == statuses
        assert sorted(path.name for path in tmp_path.glob("config_*")) == [
            "config_1",
            "config_2",
            "config_3",
        ]
        assert outcomes[1].mae is not None and outcomes[2].mae is None

    def test_reruns_only_incomplete_or_changed_configs(self, tables, tmp_path):
        def list_part_files(config_id):
            return set((tmp_path / f"config_{config_id}").rglob("part-*"))

        first = self.run(tables, tmp_path, sample.config(1), sample.config(2))
        original_files = list_part_files(1), list_part_files(2)
        second = self.run(
            tables,
            tmp_path,
            sample.config(1),
            sample.config(2, use_fp1=False),
            sample.config(3),
        )
        assert second[1] == first[1] and list_part_files(1) == original_files[0]
        assert list_part_files(2).isdisjoint(original_files[1]) and list_part_files(3)

    @pytest.mark.parametrize(
        ("predictions", "metrics", "expected"),
        [
            ("../../p.csv", "/etc/m.csv", ("run/p.csv", "run/etc/m.csv")),
            (None, "m.csv", ("run/predictions.csv", "run/metrics.csv")),
            ("out", "out/m.csv", ("run/predictions.csv", "run/metrics.csv")),
        ],
    )
    def test_output_paths_are_confined_to_run_directory(
        self, spark, predictions, metrics, expected
    ):
        row = sample.config(1, predictions_file=predictions, metrics_file=metrics)
        settings = experiments.build_run_settings(
            sample.make_arrow_table("run_configs", [row]).to_pylist()[0], "run"
        )
        assert (settings.predictions_path, settings.metrics_path) == expected


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (upkeep.apply_result_amendments, upkeep_sql.AMENDED_RESULTS),
        (upkeep.refresh_constructor_strength, upkeep_sql.STRENGTHS_BEFORE_AND_AFTER),
        (upkeep.refresh_training_rows, upkeep_sql.LATE_ROW_CHANGES),
    ],
    ids=["amendments", "strengths", "training_rows"],
)
def test_incremental_updates_are_idempotent_after_interruption(
    spark, sample_dir, tmp_path, query, statement
):
    with stop_at_call(SharedPath, "create", number=2), pytest.raises(SimulatedShutdown):
        query(spark, sample_dir, str(tmp_path))
    for _ in range(2):
        assert_matches_sql(
            query(spark, sample_dir, str(tmp_path)), sample_dir, statement
        )


def test_strength_refresh_updates_only_teams_affected_by_amendments(
    spark, sample_dir, tables, tmp_path
):
    table = MergeTable(spark, str(tmp_path), partition_by_hash("constructor", slices=2))
    stale_rows = [(team, -1.0) for team in ("Red", "Blue", "Gone", "Untouched")]
    table.replace(
        make_dataframe(
            spark, stale_rows, "constructor string, constructor_strength double"
        )
    )
    amendments = read_table(spark, sample_dir, "result_amendments").where(
        "amendment_id IN (5, 6, 8)"
    )
    events = select_history(tables, FINALE.history_seasons).events

    for _ in range(2):
        refresh.refresh_strengths(
            table, results_to_versions(tables.results), amendments, events, FINALE
        )
        red_strength = (1.0 * 5 + 0.8 * 1 + 0.6 * 2) / 2.4
        assert_rows_equal(
            table.read(),
            [("Red", red_strength), ("Blue", 2.5), ("Fresh", 4.0), ("Untouched", -1.0)],
        )


def test_metrics_file_contains_only_requested_metrics(spark, sample_dir, tmp_path):
    evaluation.evaluate_forecasts(spark, sample_dir, str(tmp_path))
    evaluation.evaluate_forecasts(
        spark, sample_dir, str(tmp_path), metrics=["rmse", "spearman"]
    )
    metrics = read_output(tmp_path / "metrics.csv").set_index("forecaster")
    assert list(metrics) == ["n", "spearman"]
    assert metrics.spearman[sample.SPECIAL_CHARS_NAME] == ""


def test_reports_empty_series_as_skipped(
    spark, sample_dir, settings, tmp_path, monkeypatch
):
    monkeypatch.setattr(prediction, "QUICK_MODEL", settings.model)
    assert prediction.per_series_models(spark, sample_dir, str(tmp_path)).count() == 6
    assert read_output(tmp_path / "skipped_series.csv").values.tolist() == [[3, 0, 0]]


class TestCommandLine:
    def write_settings(self, folder, model_type):
        config = {
            "target_session": {"season": 2025, "round": None},
            "history": {"seasons": [2023, 2024]},
            "model": {"type": model_type, "params": {"n_estimators": 1}},
            "evaluation": {"metrics": ["mae"]},
            "output": {
                "predictions_file": f"{folder}/p.csv",
                "metrics_file": f"{folder}/m.csv",
            },
        }
        (folder / "settings.json").write_text(json.dumps(config))
        return str(folder / "settings.json")

    def test_predict(self, sample_dir, tmp_path, capsys):
        assert (
            cli.main(
                [
                    "predict",
                    self.write_settings(tmp_path, "xgboost"),
                    "--data",
                    sample_dir,
                ]
            )
            == 0
        )
        predictions = read_output(tmp_path / "p.csv")
        assert json.loads(capsys.readouterr().out)["target_rows"] == len(predictions)
        assert set(predictions["round"]) == {3, 24}

    def test_invalid_settings_exit_with_error_message(
        self, sample_dir, tmp_path, capsys
    ):
        assert (
            cli.main(
                [
                    "predict",
                    self.write_settings(tmp_path, "forest"),
                    "--data",
                    sample_dir,
                ]
            )
            == 1
        )
        assert "forest" in capsys.readouterr().err

    def test_query(self, spark, sample_dir, tmp_path):
        assert (
            cli.main(
                [
                    "query",
                    "best_lap",
                    "--data",
                    sample_dir,
                    "--result",
                    f"{tmp_path}/rows",
                ]
            )
            == 0
        )
        assert_rows_equal(
            spark.read.parquet(f"{tmp_path}/rows"),
            catalog()["best_lap"](spark, sample_dir),
        )

    def test_list(self, capsys):
        assert cli.main(["list"]) == 0
        assert len(capsys.readouterr().out.splitlines()) == len(catalog())
