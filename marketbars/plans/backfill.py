"""Backfill job: re-ingest a historical date range in chunks, leaving other dates unchanged.

Marts are not updated here. Each load records its changes as pending for the next refresh.
"""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.joins import allow_skew_split
from marketbars.operators.ordering import filter_latest_version
from marketbars.plans.load import due_batches, gate_landed, load_landed
from marketbars.quality.coverage import CHUNK_DAYS
from marketbars.quality.gate import LOADED, describe_verdict
from marketbars.runtime import run_concurrently, materialize, create_literal_df
from marketbars.schemas import BATCH_KEY, RAW_KEY
from marketbars.sources.contract import violates_contract
from marketbars.sources.extracts import Extracts, validate_rows_in_range
from marketbars.sources.watchlist import filter_watched
from marketbars.storage.landing import FETCH_ORDER, write_landing
from marketbars.storage.raw import Batch, compute_batch_totals
from marketbars.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

FAILED = "failed"
SKIPPED = "skipped"
NOT_REACHED = "not_reached"

DAY_STATUS_SCHEMA = {
    "source": "string",
    "date": "date",
    "chunk_no": "int",
    "status": "string",
}
REPORT_SCHEMA = {**DAY_STATUS_SCHEMA, "row_count": "bigint", "total_volume": "bigint"}

_DROPPED_SCHEMA = {
    "source": "string",
    "symbol": "string",
    "chunk_no": "int",
    "reason": "string",
}
_PROGRESS_SCHEMA = {"next_chunk": "int"}
_SYMBOL_KEY = ["source", "symbol"]


@dataclass(frozen=True)
class Chunk:
    """An inclusive date range. Symbols are dropped and progress is checkpointed per chunk."""

    number: int
    start: date
    end: date

    def days(self) -> list[date]:
        """Return every calendar day in the chunk."""
        return [
            self.start + timedelta(offset)
            for offset in range((self.end - self.start).days + 1)
        ]


def split_into_chunks(start: date, end: date, chunk_days: int) -> list[Chunk]:
    """Split an inclusive date range into chunks of ``chunk_days`` days; the last may be shorter."""
    if chunk_days < 1:
        raise ValueError("a chunk must be at least one day long")
    chunk_starts = (
        start + timedelta(offset)
        for offset in range(0, (end - start).days + 1, chunk_days)
    )
    return [
        Chunk(chunk_no, chunk_start, min(chunk_start + timedelta(chunk_days - 1), end))
        for chunk_no, chunk_start in enumerate(chunk_starts, 1)
    ]


class Backfill:
    """A resumable backfill of one date range, with progress and reports stored in the warehouse."""

    def __init__(
        self,
        warehouse: Warehouse,
        extracts: Extracts,
        watched: DataFrame,
        holidays: DataFrame,
        start: date,
        end: date,
        chunk_days: int = CHUNK_DAYS,
    ):
        self.warehouse = warehouse
        self.watched = materialize(watched)
        self.holidays = holidays
        self.sources = [vendor.source for vendor in extracts]
        self.extracts = extracts
        self.start = start
        self.chunks = split_into_chunks(start, end, chunk_days)

        state_dir = f"backfills/{start}_{end}_{chunk_days}"
        self.progress = warehouse.table(f"{state_dir}/progress", _PROGRESS_SCHEMA)
        self.day_statuses = warehouse.table(
            f"{state_dir}/days", DAY_STATUS_SCHEMA, then_by=["chunk_no"]
        )
        self.dropped_symbols = warehouse.table(
            f"{state_dir}/dropped", _DROPPED_SCHEMA, then_by=["chunk_no"]
        )

    def run(self) -> DataFrame:
        """Process chunks in order, stop at the first quality gate failure, and return ``report()``.

        An interrupted run resumes from its unfinished chunk. Once a run finishes, whether it
        passed or failed the gate, the next run starts from the first chunk.
        """
        checkpoint = self.progress.read().first()
        for chunk in self.chunks[checkpoint.next_chunk - 1 if checkpoint else 0 :]:
            if not self.load(chunk, self.land(chunk)):
                break
        self.progress.overwrite_with([{"next_chunk": 1}])
        return self.report()

    def land(self, chunk: Chunk) -> set[str]:
        """Write a chunk's latest rows to the landing zone and return the sources that landed any.

        If any of a symbol's latest rows is invalid, the symbol is dropped for the whole chunk.
        There is no fallback to older fetches, because the latest fetch is authoritative.
        """
        validated_df = validate_rows_in_range(self.extracts, chunk.start, chunk.end)
        watched_rows_df = materialize(filter_watched(validated_df, self.watched))
        latest_df = materialize(
            filter_latest_version(watched_rows_df, RAW_KEY, FETCH_ORDER)
        )
        first_error = F.min(F.concat_ws(": ", "date", "errors"))
        reason = F.format_string(
            "%d invalid rows, the first on %s", F.count("*"), first_error
        )
        invalid_symbols_df = (
            latest_df.filter(violates_contract())
            .groupBy(*_SYMBOL_KEY)
            .agg(reason.alias("reason"))
        )
        missing_symbols_df = self.watched.join(
            latest_df.select(*_SYMBOL_KEY).distinct(), _SYMBOL_KEY, "left_anti"
        )
        dropped_symbols_df = invalid_symbols_df.union(
            missing_symbols_df.select(*_SYMBOL_KEY, F.lit("no rows"))
        )
        valid_df = latest_df.join(
            allow_skew_split(invalid_symbols_df), _SYMBOL_KEY, "left_anti"
        )

        *_, source_rows = run_concurrently(
            self.warehouse.spark,
            [
                lambda: write_landing(self.warehouse.landing, valid_df),
                lambda: self.dropped_symbols.overwrite_partition(
                    chunk.number, dropped_symbols_df
                ),
                valid_df.select("source").distinct().collect,
            ],
        )
        return {row.source for row in source_rows}

    def load(self, chunk: Chunk, landed_sources: set[str]) -> bool:
        """Run the quality gate on a landed chunk and load its batches up to the first failure.

        Returns True if no batch failed. Batches are processed by source, then by date, and sources
        that landed no rows are skipped. Symbols dropped from this chunk are excluded from both the
        gate and the load, even if an earlier run landed rows for them.
        """
        batches = self._sessions(chunk)
        dropped_symbols_df = self.dropped_symbols.read().filter(
            F.col("chunk_no") == chunk.number
        )
        gate_results = gate_landed(
            self.warehouse, self.watched, batches, dropped_symbols_df
        )
        statuses = dict.fromkeys(batches, NOT_REACHED)
        for batch in batches:
            if batch.source not in landed_sources:
                statuses[batch] = SKIPPED
            elif gate_results[batch].status == LOADED:
                statuses[batch] = LOADED
            else:
                statuses[batch] = FAILED
                log.error(
                    "the backfill stops at %s", describe_verdict(gate_results[batch])
                )
                break

        passed_batches = [batch for batch in batches if statuses[batch] == LOADED]
        load_landed(self.warehouse, self.watched, passed_batches, dropped_symbols_df)
        self._save_statuses(chunk, statuses)
        if FAILED in statuses.values():
            for remaining_chunk in self.chunks[chunk.number :]:
                self._save_statuses(
                    remaining_chunk,
                    dict.fromkeys(self._sessions(remaining_chunk), NOT_REACHED),
                )
            return False
        self.progress.overwrite_with([{"next_chunk": chunk.number + 1}])
        return True

    def report(self) -> DataFrame:
        """Return each trading session's status and its current raw table row count and volume."""
        days = [day for chunk in self.chunks for day in chunk.days()]
        totals_df = compute_batch_totals(self.warehouse.raw.read(days))
        return (
            self.day_statuses.read()
            .join(totals_df, BATCH_KEY, "left")
            .fillna(0)
            .select(*REPORT_SCHEMA)
        )

    def _sessions(self, chunk: Chunk) -> list[Batch]:
        return due_batches(self.sources, chunk.days(), self.holidays)

    def _save_statuses(self, chunk: Chunk, statuses: dict[Batch, str]) -> None:
        rows = (
            batch._asdict() | {"status": status} for batch, status in statuses.items()
        )
        statuses_df = create_literal_df(self.warehouse.spark, rows, DAY_STATUS_SCHEMA)
        self.day_statuses.overwrite_partition(chunk.number, statuses_df.coalesce(1))


def parse_date_range(
    start: date | str | None, end: date | str | None
) -> tuple[date, date] | None:
    """Parse a date range from scheduler arguments. Return None to skip the run if either is blank."""
    start_str, end_str = (str(value or "").strip() for value in (start, end))
    if not (start_str and end_str):
        log.warning("no backfill: both a start and an end are needed")
        return None
    return date.fromisoformat(start_str), date.fromisoformat(end_str)
