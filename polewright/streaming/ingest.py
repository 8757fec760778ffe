"""Streaming ingestion of session downloads into the session store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from polewright.operators.sessions import union_laps_and_results
from polewright.plans.ingest import ingest_feed
from polewright.sources.session_store import SessionStore
from polewright.streaming.job import StreamJob


class FeedIngest(StreamJob):
    """Ingests each session from its first readable delivery. The feed must be in arrival order.

    ``folder`` is the session store path. Sessions in ``external_sessions`` are treated as already stored and skipped.
    """

    def __init__(self, external_sessions: DataFrame, folder: str) -> None:
        super().__init__(external_sessions.sparkSession, folder)
        self.store = SessionStore(self.spark, folder)
        self._stored_elsewhere = external_sessions

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        ingest_feed(self.store, batch_df, self._stored_elsewhere)

    def result(self) -> DataFrame:
        """Return the stored laps and results that were ingested from the feed."""
        stored_df = union_laps_and_results(
            self.store.laps, self.store.results, also=["delivery_id"]
        )
        return stored_df.dropna(subset=["delivery_id"])
