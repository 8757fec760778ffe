"""Streaming jobs that score incoming laps with a saved model and retrain that model as results arrive."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polewright.columns import ENTRANT_KEYS, PREDICTED_COLUMN
from polewright.features.entrants import (
    combine_entries,
    build_lap_entries,
    target_rows,
    training_rows,
    with_best_qual_time,
)
from polewright.features.matrices import HistorySummary
from polewright.features.statistics import attach_training_means
from polewright.features.teams import sum_team_totals, team_totals
from polewright.models.boosted import predict
from polewright.models.parameters import TreeParameters
from polewright.models.store import Predictor, PredictorStore
from polewright.operators.laps import drop_null_drivers
from polewright.operators.metrics import compute_mae
from polewright.operators.sessions import (
    EventSelection,
    in_weekends,
    is_target,
    load_history,
    filter_qualifying,
    select_history,
    select_qualifying,
    collect_weekends,
)
from polewright.relational.joins import union_by_name
from polewright.runtime.scratch import materialize
from polewright.runtime.session import records_to_dataframe, run_jobs_concurrently
from polewright.settings import FeatureSettings
from polewright.sources.merge_table import WEEKEND_PARTITION_EXPR
from polewright.sources.tables import TimingTables
from polewright.streaming.job import StreamJob

log = logging.getLogger(__name__)

Weekend = tuple[int, int]


class LivePredictions(StreamJob):
    """Scores every driver with a lap in a target qualifying session and updates the predictions as laps arrive."""

    _ENTRY = (*ENTRANT_KEYS, "constructor", "first_lap_seq", "q_best_ms")
    _SCORED = (
        "best_qual_time",
        "driver_avg_qual_pos",
        "constructor_strength",
        PREDICTED_COLUMN,
    )

    def __init__(
        self, spark: SparkSession, settings: FeatureSettings, folder: str
    ) -> None:
        """A predictor must be saved to ``predictors`` before the first start; it is reused on every restart."""
        super().__init__(spark, folder)
        self.predictors = PredictorStore(spark, f"{folder}/predictor")
        self._settings = settings
        self._predictions = self.table("predictions")
        self._predictor: Predictor | None = None

    def prepare(self, laps: DataFrame) -> DataFrame:
        self._predictor = self._predictor or self.predictors.load()
        target_laps = drop_null_drivers(filter_qualifying(laps)).where(
            is_target(self._settings)
        )
        return target_laps.select(
            *ENTRANT_KEYS, "session_type", "lap_seq", "team", "lap_time_ms"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._predictions.fold(build_lap_entries(batch_df), self._rescore)

    def result(self) -> DataFrame:
        return self._predictions.read().select(*ENTRANT_KEYS, *self._SCORED)

    def _rescore(self, df: DataFrame) -> DataFrame:
        entries = with_best_qual_time(combine_entries(df.select(*self._ENTRY)))
        features = attach_training_means(self._predictor.statistics.encode(entries))
        return predict(self._predictor.model, features).select(
            *self._ENTRY, *self._SCORED
        )


class Retraining(StreamJob):
    """Retrains as results arrive and replaces the saved predictor only if the candidate has a lower holdout MAE.

    The history seasons are aggregated once into tables of training rows and team totals. Results for the target
    season and later come from the stream. Each micro-batch adds its weekends to those tables using the current
    schedule, loads and laps, without rescanning historical laps.

    The latest weekends then form the holdout set: a candidate is fitted on all earlier data, and both predictors
    are evaluated on the holdout. To avoid data leakage, weekends that the saved predictor was trained on are
    never held out.
    """

    DECISION_SCHEMA = """
        batch_id bigint, holdout_season int, holdout_round int, training_rows bigint, holdout_rows bigint,
        saved_mae double, candidate_mae double, replaced boolean"""

    def __init__(
        self,
        read_tables: Callable[[], TimingTables],
        settings: FeatureSettings,
        parameters: TreeParameters,
        folder: str,
        holdout_weekends: int = 3,
        defer_first_fit: bool = False,
    ) -> None:
        """Initialize the job. For a new folder, aggregate the history and save an initial predictor.

        With ``defer_first_fit``, the initial predictor is fitted concurrently with the first candidate, or at the
        end of ``catch_up`` if there is none. This is faster when there is already a backlog of results.
        """
        tables = read_tables()
        super().__init__(tables.spark, folder)
        self.predictors = PredictorStore(self.spark, f"{folder}/predictor")
        self._read_tables = read_tables
        self._settings = settings
        self._parameters = parameters
        self._holdout_weekends = holdout_weekends
        self._arrived = self.table("results")
        self._rows = self.table("training_rows", WEEKEND_PARTITION_EXPR)
        self._totals = self.table("team_totals", WEEKEND_PARTITION_EXPR)
        self._decisions = self.table("decisions", "batch_id DIV 1000")
        # Metadata for the initial predictor; set only while its fit is pending.
        self._first_notes: dict | None = None
        if not self.predictors.exists():
            self._start_from_history(tables, defer_first_fit)

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        decisions = super().catch_up(*streams)
        self._fit_first()
        return decisions

    def prepare(self, results: DataFrame) -> DataFrame:
        return filter_qualifying(results).where(
            F.col("season") >= self._settings.target_season
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if (
            batch_df.isEmpty()
            or not self.result().where(F.col("batch_id") == batch_id).isEmpty()
        ):
            return
        # If the job stopped after saving a candidate but before logging the decision, recover it from the metadata.
        decision = self._notes().get("decision")
        if not decision or decision["batch_id"] != batch_id:
            self._arrived.merge(
                batch_df.withColumn("batch_id", F.lit(batch_id).cast("long")),
                lambda stored, new: union_by_name(
                    stored.where(F.col("batch_id") != batch_id), new
                ),
            )
            tables = replace(
                self._read_tables(), results=self._arrived.read().drop("batch_id")
            )
            decision = self._challenge(
                tables, self._summarize(tables, collect_weekends(batch_df)), batch_id
            )
        if decision:
            self._decisions.upsert(
                records_to_dataframe(self.spark, [decision], self.DECISION_SCHEMA),
                ["batch_id"],
            )

    def result(self) -> DataFrame:
        """Return one row per model comparison. The holdout starts at ``holdout_season`` and ``holdout_round``."""
        if not self._decisions.exists():
            return records_to_dataframe(self.spark, [], self.DECISION_SCHEMA)
        return self._decisions.read().orderBy("batch_id")

    def _start_from_history(self, tables: TimingTables, defer_fit: bool) -> None:
        target_season = self._settings.target_season
        prior_seasons = tuple(
            season
            for season in self._settings.history_seasons
            if season < target_season
        )
        self._store_summary(
            load_history(tables, replace(self._settings, history_seasons=prior_seasons))
        )
        last_weekend = self._history_before(target_season, 0).last_weekend()
        self._first_notes = {"trained_through": last_weekend}
        # Fail fast on an empty history, before any stream has started.
        if not defer_fit or last_weekend is None:
            self._fit_first()

    def _fit_first(self) -> None:
        if self._first_notes:
            season = self._settings.target_season
            self.predictors.fit(
                self._history_before(season, 0),
                season,
                self._parameters,
                **self._first_notes,
            )
            self._first_notes = None

    def _notes(self) -> dict:
        return self._first_notes or self.predictors.notes()

    def _store_summary(
        self, history: EventSelection, partitions: set[int] | None = None
    ) -> None:
        self._rows.replace(training_rows(history), partitions)
        self._totals.replace(
            team_totals(history.result_scan, history.events, ["round"]), partitions
        )

    def _summarize(
        self, tables: TimingTables, batch_weekends: list[Weekend]
    ) -> list[Weekend]:
        """Refresh the summary tables and return the streamed weekends that have training rows.

        Laps may arrive after their results, so the latest weekends and those still without rows are recomputed.
        """
        streamed, summarized = collect_weekends(tables.results), collect_weekends(
            self._rows.read()
        )
        recent = [weekend for weekend in streamed if weekend in summarized][
            -self._holdout_weekends :
        ]
        refresh_filter = in_weekends(
            {*batch_weekends, *recent, *set(streamed).difference(summarized)}
        )
        history = select_history(tables, practice=self._settings.practice).where(
            refresh_filter
        )
        self._store_summary(history, self._rows.slices_of(history.result_scan))

        summarized = collect_weekends(self._rows.read())
        if pending := [weekend for weekend in streamed if weekend not in summarized]:
            log.warning(
                "The results of the weekends %s have no scheduled, loaded qualifying with laps yet",
                pending,
            )
        return [weekend for weekend in streamed if weekend in summarized]

    def _challenge(
        self, tables: TimingTables, weekends: list[Weekend], batch_id: int
    ) -> dict | None:
        trained_through = tuple(self._notes()["trained_through"])
        holdout_weekends = [
            weekend for weekend in weekends if weekend > trained_through
        ][-self._holdout_weekends :]
        if not holdout_weekends:
            return None

        season, first_round = holdout_weekends[0]
        history = self._history_before(season, first_round)
        _, candidate, holdout_df = run_jobs_concurrently(
            self.spark,
            self._fit_first,
            lambda: Predictor.fit(history, season, self._parameters),
            lambda: materialize(
                target_rows(
                    select_qualifying(tables).where(in_weekends(holdout_weekends))
                )
            ),
        )
        saved_mae, candidate_mae = run_jobs_concurrently(
            self.spark,
            lambda: compute_mae(self.predictors.load().score(holdout_df)),
            lambda: compute_mae(candidate.score(holdout_df)),
        )
        decision = {
            "batch_id": batch_id,
            "holdout_season": season,
            "holdout_round": first_round,
            "training_rows": history.rows.count(),
            "holdout_rows": holdout_df.count(),
            "saved_mae": saved_mae,
            "candidate_mae": candidate_mae,
            "replaced": candidate_mae < saved_mae,
        }
        if decision["replaced"]:
            self.predictors.save(
                candidate, trained_through=history.last_weekend(), decision=decision
            )
        return decision

    def _history_before(self, season: int, first_round: int) -> HistorySummary:
        before_cutoff = (F.col("season") < season) | (
            (F.col("season") == season) & (F.col("round") < first_round)
        )
        return HistorySummary(
            self._rows.read().where(before_cutoff),
            sum_team_totals(self._totals.read().where(before_cutoff)),
        )
