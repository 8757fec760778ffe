"""Hyperparameters of the gradient-boosted tree model, named as in the settings."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass, fields

from polewright.errors import SettingsError
from polewright.settings import ModelSettings

log = logging.getLogger(__name__)

# MLlib's maximum tree depth.
MAX_SUPPORTED_DEPTH = 30

SQUARED_ERROR = "reg:squarederror"
ABSOLUTE_ERROR = "reg:absoluteerror"

# Unsupported parameters, mapped to the value at which each is a no-op.
NEUTRAL_VALUES = {"reg_alpha": 0, "reg_lambda": 0}


@dataclass(frozen=True)
class TreeParameters:
    """Gradient boosting hyperparameters. ``objective`` selects squared or absolute error loss.

    The model has ``n_estimators`` trees, limited to ``max_depth`` (0 for the maximum supported depth) and with
    at least ``min_child_weight`` rows per leaf. Each feature is discretised into at most ``max_bin`` bins.
    ``learning_rate`` scales every tree after the first: it is the fraction of the residual corrected or, for
    absolute error, the maximum step in positions. ``subsample`` and ``colsample_bytree`` are the row and
    feature sampling fractions, and ``random_state`` is the sampling seed.
    """

    n_estimators: int = 100
    max_depth: int = 6
    learning_rate: float = 0.3
    min_child_weight: float = 1
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    random_state: int = 0
    objective: str = SQUARED_ERROR
    max_bin: int = 128

    def __post_init__(self) -> None:
        range_checks = {
            "n_estimators": self.n_estimators >= 1,
            "max_depth": 0 <= self.max_depth <= MAX_SUPPORTED_DEPTH,
            "learning_rate": 0 < self.learning_rate <= (1 if self.absolute else 2),
            "min_child_weight": self.min_child_weight >= 0,
            "subsample": 0 < self.subsample <= 1,
            "colsample_bytree": 0 < self.colsample_bytree <= 1,
            "objective": self.objective in (SQUARED_ERROR, ABSOLUTE_ERROR),
            "max_bin": self.max_bin >= 2,
        }
        if invalid := [
            f"{name}={getattr(self, name)}"
            for name, is_valid in range_checks.items()
            if not is_valid
        ]:
            raise SettingsError(
                f"Model parameters are out of range: {', '.join(invalid)}"
            )

    @classmethod
    def of(cls, settings: ModelSettings) -> TreeParameters:
        """Build parameters from the settings, warning about any that are unsupported or partially supported."""
        unsupported = find_unsupported_parameters(settings)
        for name in unsupported:
            log.warning(
                "Model parameter %s=%r is not supported and has no effect",
                name,
                settings.params[name],
            )
        configured = {
            field.name: settings.params.get(field.name)
            for field in fields(cls)
            if field.name not in unsupported
        }
        parameters = cls(
            **{name: value for name, value in configured.items() if value is not None}
        )
        for name, caveat in parameters.departures().items():
            log.warning(
                "Model parameter %s=%r is honoured only in part: %s",
                name,
                getattr(parameters, name),
                caveat,
            )
        return parameters

    @property
    def absolute(self) -> bool:
        return self.objective == ABSOLUTE_ERROR

    @property
    def depth(self) -> int:
        return self.max_depth or MAX_SUPPORTED_DEPTH

    @property
    def leaf_rows(self) -> int:
        return max(1, math.ceil(self.min_child_weight))

    def departures(self) -> dict[str, str]:
        """Map each partially supported parameter to how its behaviour differs from what its name suggests."""
        cases = [
            (
                "max_depth",
                self.max_depth == 0,
                f"no tree grows deeper than {MAX_SUPPORTED_DEPTH}",
            ),
            (
                "learning_rate",
                self.learning_rate != 1,
                "the first tree has full weight",
            ),
            (
                "colsample_bytree",
                self.colsample_bytree < 1,
                "features are drawn for each node, not for each tree",
            ),
            (
                "objective",
                self.absolute,
                "the first tree, which the others correct, is fitted by squared error",
            ),
        ]
        return {name: caveat for name, applies, caveat in cases if applies}


def find_unsupported_parameters(settings: ModelSettings) -> list[str]:
    """Return the names of configured parameters that training does not support."""
    supported = {field.name for field in fields(TreeParameters)}
    if settings.params.get("objective") not in (SQUARED_ERROR, ABSOLUTE_ERROR):
        supported.remove("objective")
    return sorted(
        name
        for name, value in settings.params.items()
        if name not in supported
        and value is not None
        and value != NEUTRAL_VALUES.get(name)
    )
