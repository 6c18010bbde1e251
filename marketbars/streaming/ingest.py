"""End-to-end streaming ingestion: validate, land, quality-check, load and refresh the marts."""

from pyspark.sql import DataFrame

from marketbars.marts.refresh import refresh_changes
from marketbars.plans.load import due_batches, gate_landed, load_landed
from marketbars.quality.gate import LOADED
from marketbars.runtime import cached, run_concurrently, materialize
from marketbars.schemas import BAR_SCHEMA
from marketbars.sources import extracts
from marketbars.storage.landing import write_landing
from marketbars.storage.warehouse import Warehouse
from marketbars.streaming.job import StreamJob, append_idempotent


class FetchIngest(StreamJob):
    """Ingests streams of vendor responses. Fetches may arrive in any order but must not be split.

    A day's fetches may span many micro-batches, so the quality gate runs on the landing zone for
    each affected day. A day is loaded only once every due source passes, and a later fetch
    triggers a reload. Late data is never dropped.
    """

    name = "fetch_ingest"

    def __init__(
        self,
        warehouse: Warehouse,
        streams: extracts.Extracts,
        watched: DataFrame,
        holidays: DataFrame,
    ):
        super().__init__(warehouse, extracts.validate_rows(streams).drop("original"))
        self.sources = [vendor.source for vendor in streams]
        self.watched = materialize(watched)
        self.holidays = holidays
        self.rejected = self.batch_log(
            "stream_rejected_fetches", extracts.REJECTED_FETCH_SCHEMA
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        landing = self.warehouse.landing
        with cached(batch_df) as validated_df:
            extraction = extracts.split_fetches_by_validity(validated_df)
            landed_keys_df, _ = run_concurrently(
                self.warehouse.spark,
                [
                    lambda: write_landing(landing, extraction.records, keep_newer=True),
                    lambda: append_idempotent(
                        self.rejected, extraction.rejected, batch_id
                    ),
                ],
            )
        candidate_batches = due_batches(
            self.sources, landing.periods_of(landed_keys_df), self.holidays
        )
        gate_results = gate_landed(self.warehouse, self.watched, candidate_batches)
        blocked_dates = {
            result.date for result in gate_results.values() if result.status != LOADED
        }
        ready_batches = [
            batch for batch in candidate_batches if batch.date not in blocked_dates
        ]
        if ready_batches:
            load_landed(self.warehouse, self.watched, ready_batches)
            refresh_changes(self.warehouse)

    def result(self) -> DataFrame:
        return self.warehouse.raw.read().select(*BAR_SCHEMA)
