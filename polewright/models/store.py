"""Persistence for a model and the statistics used to encode its features."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from polewright.errors import MissingDataError
from polewright.features.matrices import HistorySummary
from polewright.features.statistics import FeatureStatistics
from polewright.models.boosted import fit_trees, score
from polewright.models.parameters import TreeParameters
from polewright.runtime.files import Journal, unique_name
from polewright.runtime.session import run_concurrently

_STATISTICS = ("drivers", "teams", "fallbacks")


@dataclass(frozen=True)
class Predictor:
    """A fitted model and its feature statistics, which must be used together for scoring."""

    statistics: FeatureStatistics
    model: PipelineModel

    @classmethod
    def fit(
        cls, history: HistorySummary, target_season: int, parameters: TreeParameters
    ) -> Predictor:
        statistics = history.statistics(target_season)
        return cls(
            statistics, fit_trees(statistics.training_matrix(history.rows), parameters)
        )

    def score(self, target_df: DataFrame) -> DataFrame:
        """Encode the target rows with the statistics and return predicted and actual positions."""
        return score(self.model, self.statistics.target_matrix(target_df))


class PredictorStore:
    """Versioned predictor storage under ``path``. The latest fully saved version is the current one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._journal = Journal(spark, f"{path}/_journal")

    def exists(self) -> bool:
        return len(self._journal) > 0

    def save(self, predictor: Predictor, **notes: Any) -> None:
        """Save ``predictor`` as the current version, keeping earlier ones. ``notes`` must be JSON-serialisable."""
        name = unique_name("predictor")
        self._write_statistics(name, predictor.statistics)
        self._complete(name, predictor.model, notes)

    def fit(
        self,
        history: HistorySummary,
        target_season: int,
        parameters: TreeParameters,
        **notes: Any,
    ) -> Predictor:
        """Fit and save a predictor. Training reads the saved statistics tables to avoid recomputing them."""
        name = unique_name("predictor")
        self._write_statistics(name, history.statistics(target_season))
        statistics = self._read_statistics(name)
        model = fit_trees(statistics.training_matrix(history.rows), parameters)
        self._complete(name, model, notes)
        return Predictor(statistics, model)

    def version(self) -> int:
        """Return the current version number. Versions are numbered from 0 in save order."""
        if not self.exists():
            raise MissingDataError(f"No predictor has been saved at {self._path}")
        return len(self._journal) - 1

    def load(self, version: int | None = None) -> Predictor:
        """Load the given version, or the current one by default. Statistics are read lazily at scoring time."""
        name = self._record(version)["name"]
        return Predictor(
            self._read_statistics(name),
            PipelineModel.load(f"{self._path}/{name}/model"),
        )

    def notes(self) -> dict[str, Any]:
        return self._record()["notes"]

    def _write_statistics(self, name: str, statistics: FeatureStatistics) -> None:
        def write_table(table: str) -> None:
            getattr(statistics, table).write.parquet(f"{self._path}/{name}/{table}")

        run_concurrently(self._spark, write_table, _STATISTICS)

    def _read_statistics(self, name: str) -> FeatureStatistics:
        return FeatureStatistics(
            *(
                self._spark.read.parquet(f"{self._path}/{name}/{table}")
                for table in _STATISTICS
            )
        )

    def _complete(self, name: str, model: PipelineModel, notes: dict[str, Any]) -> None:
        model.save(f"{self._path}/{name}/model")
        self._journal.append({"name": name, "notes": notes})

    def _record(self, version: int | None = None) -> dict[str, Any]:
        current_version = self.version()
        if version is not None and not 0 <= version <= current_version:
            raise MissingDataError(
                f"{self._path} holds the predictors 0 to {current_version}, not {version}"
            )
        return self._journal[current_version if version is None else version]
