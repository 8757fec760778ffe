"""Run the prediction job for each submitted config."""

from __future__ import annotations

import json
import logging
import re
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame

from polewright.features.configs import STATUS_OK, check_configs, build_shared_inputs
from polewright.features.matrices import HistorySummary, warn_on_leakage
from polewright.models.parameters import TreeParameters
from polewright.operators.sessions import is_target
from polewright.plans.predict import validate_output_paths, fit_and_score, publish
from polewright.runtime.files import Journal
from polewright.runtime.scratch import materialize
from polewright.runtime.session import run_concurrently, records_to_dataframe
from polewright.settings import (
    FeatureSettings,
    ModelSettings,
    RunSettings,
    get_enabled_practice_sessions,
    filter_supported_metrics,
    normalize_seasons,
)
from polewright.sources.tables import TimingTables

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = """
    config_id bigint, status string, training_rows bigint, target_rows bigint,
    baseline_mae double, mae double, spearman double"""

Record = dict[str, Any]


def run_experiments(
    configs: DataFrame, tables: TimingTables, output_dir: str
) -> DataFrame:
    """Run each config that passes validation and return one outcome per config.

    Each run writes to ``<output_dir>/config_<id>``. A run that raises an exception gets the status
    ``failed`` without affecting the others. Runs already completed with the same settings are
    skipped, so an interrupted job resumes where it left off. Configs are user-submitted settings
    and are collected into memory; the laps are aggregated once and shared across all runs.
    """
    statuses = check_configs(configs, tables).select("config_id", "status")
    config_records = [
        row.asDict(recursive=True)
        for row in configs.join(statuses, "config_id").collect()
    ]
    experiments = [_Experiment(tables, config, output_dir) for config in config_records]

    outcomes = {experiment.id: experiment.known_outcome() for experiment in experiments}
    if pending := [
        experiment for experiment in experiments if outcomes[experiment.id] is None
    ]:
        pending_ids = [experiment.id for experiment in pending]
        history, targets = build_shared_inputs(
            configs.where(configs["config_id"].isin(pending_ids)), tables
        )
        targets = materialize(targets)
        outcomes |= zip(
            pending_ids,
            run_concurrently(
                tables.spark,
                lambda experiment: experiment.run(history, targets),
                pending,
            ),
        )
    records = (
        {"config_id": config_id, **outcomes[config_id]}
        for config_id in sorted(outcomes)
    )
    return records_to_dataframe(tables.spark, records, OUTCOME_SCHEMA)


def build_run_settings(config: Record, folder: str) -> RunSettings:
    """Build run settings from a row of the configs table, keeping both outputs inside ``folder``.

    Default file names are used if either path is missing or the two paths overlap.
    """
    predictions_parts, metrics_parts = (
        _sanitize_path_parts(config[key])
        for key in ("predictions_file", "metrics_file")
    )
    if all(left == right for left, right in zip(predictions_parts, metrics_parts)):
        predictions_parts, metrics_parts = ["predictions.csv"], ["metrics.csv"]
    return RunSettings(
        features=FeatureSettings(
            normalize_seasons(config["history_seasons"]),
            config["target_season"],
            config["target_round"],
            get_enabled_practice_sessions(config),
        ),
        model=ModelSettings(config["model_type"], config["model_params"] or {}),
        predictions_path="/".join([folder, *predictions_parts]),
        metrics_path="/".join([folder, *metrics_parts]),
        metrics=filter_supported_metrics(config["metrics"]),
    )


def _sanitize_path_parts(path: str | None) -> list[str]:
    """Split a user-supplied path into components, dropping any that could allow path traversal."""
    return [part for part in re.split(r"[/\\:]", path or "") if part.strip(". ")]


class _Experiment:
    def __init__(self, tables: TimingTables, config: Record, output_dir: str) -> None:
        self.id = config["config_id"]
        self._config = config
        self._fingerprint = json.dumps(config, sort_keys=True)
        self._folder = f"{output_dir}/config_{self.id}"
        self._finished = Journal(
            tables.spark, f"{output_dir}/_finished/config_{self.id}"
        )

    def known_outcome(self) -> Record | None:
        """Return the outcome if the config was rejected or has already completed, otherwise ``None``."""
        if self._config["status"] != STATUS_OK:
            return {"status": self._config["status"]}
        record = self._finished.latest()
        return (
            record["outcome"]
            if record and record["config"] == self._fingerprint
            else None
        )

    def run(self, history: HistorySummary, targets: DataFrame) -> Record:
        try:
            return self._run(history, targets)
        except Exception:
            log.exception("Config %s failed", self.id)
            return {"status": "failed"}

    def _run(self, history: HistorySummary, targets: DataFrame) -> Record:
        settings = build_run_settings(self._config, self._folder)
        feature_settings = settings.features
        features = history.narrowed(feature_settings).features(
            feature_settings.target_season, targets.where(is_target(feature_settings))
        )
        if features.training_rows.isEmpty() or features.target_rows.isEmpty():
            return {"status": "no_rows"}
        validate_output_paths(targets.sparkSession, settings)
        warn_on_leakage(feature_settings)
        run = fit_and_score(
            features, TreeParameters.of(settings.model), settings.metrics
        )
        publish(run, settings)
        outcome = {"status": STATUS_OK, **asdict(run.scores)}
        self._finished.append({"config": self._fingerprint, "outcome": outcome})
        return outcome
