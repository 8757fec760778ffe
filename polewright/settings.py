"""Run configuration: the target event, the training seasons and the model."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from pathlib import Path
from typing import Any

from polewright.columns import PRACTICE_SESSIONS
from polewright.errors import SettingsError

# The only supported model type. It selects boosted regression trees.
BOOSTED_TREES = "xgboost"
METRICS = ("mae", "spearman")


def get_practice_flag_name(session_type: str) -> str:
    """Return the name of the flag that enables a practice session, such as ``use_fp1``."""
    return f"use_{session_type.lower()}"


def get_enabled_practice_sessions(flags: Mapping[str, Any]) -> tuple[str, ...]:
    """Return the enabled practice sessions. A missing or null flag counts as disabled."""
    return tuple(
        session
        for session in PRACTICE_SESSIONS
        if flags.get(get_practice_flag_name(session))
    )


def normalize_seasons(seasons: Iterable[int | None] | None) -> tuple[int, ...]:
    """Deduplicate and sort the seasons, dropping nulls."""
    return tuple(sorted({season for season in seasons or () if season is not None}))


def filter_supported_metrics(names: Iterable[str | None] | None) -> tuple[str, ...]:
    """Return the requested metrics that are supported, in ``METRICS`` order."""
    requested = set(names or ())
    return tuple(metric for metric in METRICS if metric in requested)


@dataclass(frozen=True)
class FeatureSettings:
    """The training history and the target to score.

    Omit ``target_round`` to score the whole season, and ``target_series`` to score every series. The history
    always includes all series.
    """

    history_seasons: tuple[int, ...]
    target_season: int
    target_round: int | None = None
    practice: tuple[str, ...] = ()
    target_series: int | None = None

    def __post_init__(self) -> None:
        if unknown := set(self.practice) - set(PRACTICE_SESSIONS):
            raise SettingsError(f"Unknown practice sessions: {sorted(unknown)}")

    def whole_season(self) -> FeatureSettings:
        return replace(self, target_round=None)

    def without_practice(self) -> FeatureSettings:
        return replace(self, practice=())


@dataclass(frozen=True)
class ModelSettings:
    """The model type and its hyperparameters. See ``polewright.models.parameters`` for details."""

    type: str = BOOSTED_TREES
    params: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.type != BOOSTED_TREES:
            raise SettingsError(
                f"Model type {self.type!r} is unknown; use {BOOSTED_TREES!r}"
            )

    def with_params(self, **params: Any) -> ModelSettings:
        return replace(self, params={**self.params, **params})


@dataclass(frozen=True)
class RunSettings:
    """Configuration for one prediction run, excluding its input tables.

    By default, each output is a directory of CSV files. With ``single_files``, predictions and metrics are each
    written as a single file, which requires a single target event. With ``event_folder``, both files are written
    to a separate subdirectory for each target event, and the two output paths are used as file names.

    If ``skipped_path`` is set, the run also reports the seasons, events and sessions that it skipped.
    """

    features: FeatureSettings
    model: ModelSettings
    predictions_path: str
    metrics_path: str
    metrics: tuple[str, ...] = METRICS
    skipped_path: str | None = None
    single_files: bool = False
    event_folder: str | None = None

    def __post_init__(self) -> None:
        is_single_event = (
            self.features.target_series is not None
            and self.features.target_round is not None
        )
        if self.single_files and not (is_single_event or self.event_folder):
            raise SettingsError(
                "Single files hold one event; name its series and round, or an event_folder"
            )
        if self.event_folder and not filter_supported_metrics(self.metrics):
            raise SettingsError(
                f"The files of an event need at least one of the metrics {METRICS}"
            )

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> RunSettings:
        """Build settings from a nested mapping with the structure of ``settings.example.yaml``."""
        try:
            target = config["target_session"]
            model = config["model"]
            output = config["output"]
            return cls(
                features=FeatureSettings(
                    history_seasons=normalize_seasons(config["history"]["seasons"]),
                    target_season=target["season"],
                    target_round=target["round"],
                    practice=get_enabled_practice_sessions(
                        config.get("features") or {}
                    ),
                    target_series=target.get("series_id"),
                ),
                model=ModelSettings(model["type"], model.get("params") or {}),
                predictions_path=output["predictions_file"],
                metrics_path=output["metrics_file"],
                metrics=filter_supported_metrics(config["evaluation"]["metrics"]),
                skipped_path=output.get("skipped_file"),
                single_files=bool(output.get("single_files")),
                event_folder=output.get("event_folder"),
            )
        except KeyError as missing:
            raise SettingsError(f"The settings lack the key {missing}") from missing

    @classmethod
    def from_file(cls, path: str | Path) -> RunSettings:
        """Load settings from a local JSON or YAML file. YAML requires the optional PyYAML package."""
        path = Path(path)
        text = path.read_text(encoding="utf-8")
        if path.suffix == ".json":
            return cls.from_mapping(json.loads(text))
        try:
            import yaml
        except ImportError as error:
            raise SettingsError(
                "Reading YAML needs PyYAML; install it or use a .json file"
            ) from error
        return cls.from_mapping(yaml.safe_load(text))
