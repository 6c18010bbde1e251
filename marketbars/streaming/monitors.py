"""Streaming monitors for symbol freshness, coverage gate readiness and feed health."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.dates import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    from_micros,
    to_micros,
)
from marketbars.operators.joins import broadcast_if_small
from marketbars.operators.ordering import with_position
from marketbars.quality.coverage import is_outage
from marketbars.quality.freshness import DAILY_RUN_TIME, with_freshness
from marketbars.runtime import cached, materialize
from marketbars.schemas import BATCH_KEY, RAW_KEY
from marketbars.sources.contract import violates_contract
from marketbars.sources.extracts import Extracts, validate_rows
from marketbars.sources.watchlist import count_expected_symbols, filter_watched
from marketbars.storage.landing import select_with_path_key
from marketbars.storage.warehouse import Warehouse
from marketbars.streaming.job import StreamJob, append_idempotent

_LATEST_BAR_SCHEMA = {
    "source": "string",
    "symbol": "string",
    "newest_date": "date",
    "close": "double",
    "last_loaded_at": "timestamp_ntz",
}
_ARRIVAL_SCHEMA = {
    "source": "string",
    "symbol": "string",
    "date": "date",
    "written_at": "timestamp_ntz",
}
_READINESS_SCHEMA = {
    "source": "string",
    "date": "date",
    "expected": "bigint",
    "found": "bigint",
    "ready_at": "timestamp_ntz",
    "last_arrival_at": "timestamp_ntz",
}
_QUARTER_HOUR_MICROS = 15 * MICROS_PER_MINUTE
_FEED_COUNT_COLUMNS = ["row_count", "bad_rows", "late_rows"]
_FEED_QUARTER_HOUR_SCHEMA = {
    "source": "string",
    "quarter": "bigint",
    **dict.fromkeys(_FEED_COUNT_COLUMNS, "bigint"),
    "day": "date",
}
_FEED_HOUR_SCHEMA = {
    "source": "string",
    "window_start": "timestamp_ntz",
    "row_count": "bigint",
    "bad_rows": "bigint",
    "bad_share": "double",
    "late_rows": "bigint",
    "day": "date",
}


class SymbolFreshness(StreamJob):
    """Tracks the latest bar per source and symbol, keeping one state row for each.

    Raw rows may arrive out of order. The result reports each symbol's freshness as of the daily
    run on the latest date across all symbols.
    """

    name = "symbol_freshness"
    output_mode = "update"

    def __init__(self, warehouse: Warehouse, raw_stream: DataFrame):
        date_desc_close_asc = F.struct(-F.unix_date("date"), "close")
        latest_bars_df = raw_stream.groupBy("source", "symbol").agg(
            F.max("date").alias("newest_date"),
            F.min(date_desc_close_asc)["close"].alias("close"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        super().__init__(warehouse, latest_bars_df)
        self.newest_bars = warehouse.table("newest_bars", _LATEST_BAR_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.newest_bars.upsert(batch_df, ["source", "symbol"])

    def result(self) -> DataFrame:
        bars_df = self.newest_bars.read()
        as_of_date = bars_df.agg(F.max("newest_date")).scalar().cast("timestamp_ntz")
        return with_freshness(
            bars_df, as_of_date + F.expr(f"INTERVAL '{DAILY_RUN_TIME}' HOUR TO SECOND")
        )


class GateReadiness(StreamJob):
    """Reports when enough watched symbols landed to pass the coverage gate, per source and date.

    Objects may arrive out of order and arbitrarily late, so arrivals are stored in a
    date-partitioned table and only the days affected by a micro-batch are recomputed.
    """

    name = "gate_readiness"

    def __init__(
        self, warehouse: Warehouse, landed_stream: DataFrame, watched: DataFrame
    ):
        super().__init__(warehouse, select_with_path_key(landed_stream, "written_at"))
        self.watched = materialize(watched)
        self.expected = broadcast_if_small(
            materialize(count_expected_symbols(self.watched))
        )
        self.arrivals = warehouse.table(
            "landing_arrivals", _ARRIVAL_SCHEMA, by_day="date"
        )
        self.readiness = warehouse.table(
            "gate_readiness", _READINESS_SCHEMA, by_day="date"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            filter_watched(_get_earliest_arrivals(batch_df), self.watched)
        ) as new_arrivals_df:
            days = self.arrivals.periods_of(new_arrivals_df)
            self.arrivals.merge(
                lambda stored_df: _get_earliest_arrivals(
                    stored_df.unionByName(new_arrivals_df)
                ),
                days,
            )

        meets_coverage = ~is_outage(F.col("expected"), F.col("position"))
        self.readiness.replace_partitions(
            with_position(self.arrivals.read(days), BATCH_KEY, ["written_at", "symbol"])
            .join(self.expected, "source")
            .groupBy(*BATCH_KEY, "expected")
            .agg(
                F.count("*").alias("found"),
                F.min(F.when(meets_coverage, F.col("written_at"))).alias("ready_at"),
                F.max("written_at").alias("last_arrival_at"),
            )
        )

    def result(self) -> DataFrame:
        return self.readiness.read()


class FeedHealth(StreamJob):
    """Counts each vendor's rows, contract violations and late rows over a one-hour sliding window.

    There is no watermark, so late rows are always counted. Each micro-batch stores its counts in
    15-minute buckets, and the affected windows are re-aggregated from those buckets.
    """

    name = "feed_health"

    def __init__(self, warehouse: Warehouse, streams: Extracts):
        super().__init__(warehouse, validate_rows(streams).drop("original"))
        self.quarters = self.batch_log(
            "feed_quarters", _FEED_QUARTER_HOUR_SCHEMA, by_day="day"
        )
        self.hours = warehouse.table("feed_health", _FEED_HOUR_SCHEMA, by_day="day")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        fetch_date = F.col("fetched_at").cast("date")
        quarter_hour = F.floor(to_micros(F.col("fetched_at")) / _QUARTER_HOUR_MICROS)
        counts_df = batch_df.groupBy(
            "source", quarter_hour.alias("quarter"), fetch_date.alias("day")
        ).agg(
            F.count("*").alias("row_count"),
            F.count_if(violates_contract()).alias("bad_rows"),
            F.count_if(F.col("date") < fetch_date).alias("late_rows"),
        )
        new_counts_df = materialize(counts_df)
        append_idempotent(self.quarters, new_counts_df, batch_id)

        # A window can span midnight, so read the adjacent days too.
        batch_days = self.quarters.periods_of(new_counts_df)
        days_to_read = [
            day + timedelta(offset) for day in batch_days for offset in (-1, 0, 1)
        ]
        window_key = ["source", "day", "window_start"]
        hourly_df = (
            _explode_sliding_windows(self.quarters.read(days_to_read))
            .join(_explode_sliding_windows(new_counts_df), window_key, "left_semi")
            .groupBy(window_key)
            .agg(*(F.sum(name).alias(name) for name in _FEED_COUNT_COLUMNS))
        )
        self.hours.upsert(
            hourly_df.withColumn("bad_share", F.expr("bad_rows / row_count")),
            window_key,
        )

    def result(self) -> DataFrame:
        return self.hours.read().drop("day")


def _explode_sliding_windows(buckets_df: DataFrame) -> DataFrame:
    """Explode each 15-minute bucket into its windows, setting ``window_start`` and ``day``."""
    lags = F.explode(F.lit(list(range(MICROS_PER_HOUR // _QUARTER_HOUR_MICROS))))
    window_start = from_micros((F.col("quarter") - F.col("lag")) * _QUARTER_HOUR_MICROS)
    return buckets_df.withColumn("lag", lags).withColumns(
        {"window_start": window_start, "day": window_start.cast("date")}
    )


def _get_earliest_arrivals(arrivals_df: DataFrame) -> DataFrame:
    return arrivals_df.groupBy(*RAW_KEY).agg(F.min("written_at").alias("written_at"))
