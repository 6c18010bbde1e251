"""Detect bursts of repeated fetches per symbol, such as retries and polling, that use up rate limits.

A session window would send all rows of a polled symbol to a single task, could not count distinct
fetches, and would not emit bursts that are still open. Instead, rows are pre-aggregated into time
slots as long as the session gap. A slot never spans two bursts, so only slots need to be sorted.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.dates import to_micros
from marketbars.operators.joins import broadcast_if_small
from marketbars.runtime import cached, materialize
from marketbars.sources.extracts import Extracts, validate_rows
from marketbars.storage.warehouse import Warehouse
from marketbars.streaming.job import StreamJob, append_idempotent

# Inactivity longer than this starts a new burst.
SESSION_GAP = timedelta(minutes=30)

_SYMBOL_KEY = ["source", "symbol"]
_TIME_RANGE_SCHEMA = {
    "source": "string",
    "symbol": "string",
    "first_at": "timestamp_ntz",
    "last_at": "timestamp_ntz",
}
_ACTIVITY_SCHEMA = {
    **_TIME_RANGE_SCHEMA,
    "slot": "bigint",
    "fetch_id": "bigint",
    "row_count": "bigint",
    "day": "date",
}
_BURST_SCHEMA = {
    **_TIME_RANGE_SCHEMA,
    "fetches": "bigint",
    "row_count": "bigint",
    "day": "date",
}


class FetchBursts(StreamJob):
    """Persists all bursts and recomputes those that a micro-batch may extend or merge."""

    name = "fetch_bursts"

    def __init__(self, warehouse: Warehouse, streams: Extracts):
        validated_df = validate_rows(streams).filter(F.col("symbol").isNotNull())
        super().__init__(
            warehouse, validated_df.select(*_SYMBOL_KEY, "fetch_id", "fetched_at")
        )
        self.activity = self.batch_log("fetch_activity", _ACTIVITY_SCHEMA, by_day="day")
        self.bursts = warehouse.table(
            "fetch_bursts", _BURST_SCHEMA, by_day="day", sorted_by=["symbol"]
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(_aggregate_into_slots(batch_df)) as new_activity_df:
            first_affected_day = new_activity_df.agg(
                (F.min("first_at") - SESSION_GAP).cast("date")
            ).first()[0]
            if first_affected_day is None:
                return
            append_idempotent(self.activity, new_activity_df, batch_id)
            # Bursts are partitioned by their end date.
            affected_days = self.activity.periods(first=first_affected_day)
            rebuild_points_df = broadcast_if_small(
                self._rebuild_points(new_activity_df, affected_days)
            )

        def join_rebuild_points(df: DataFrame, how: str) -> DataFrame:
            cutoffs_df = rebuild_points_df.toDF("own_source", "own_symbol", "since")
            join_condition = (
                "source = own_source AND symbol = own_symbol AND first_at >= since"
            )
            return df.join(cutoffs_df, F.expr(join_condition), how)

        first_rebuild_day = rebuild_points_df.agg(F.min("since").cast("date")).first()[
            0
        ]
        activity_df = self.activity.read(self.activity.periods(first=first_rebuild_day))
        rebuilt_df = materialize(
            _sessionize(join_rebuild_points(activity_df, "left_semi"))
        )
        self.bursts.replace_matching(join_rebuild_points, rebuilt_df, affected_days)

    def result(self) -> DataFrame:
        return self.bursts.read().filter("fetches >= 2").drop("day")

    def _rebuild_points(
        self, new_activity_df: DataFrame, affected_days: list[date]
    ) -> DataFrame:
        """Return, per symbol with new rows, the time (``since``) to recompute its bursts from."""
        self.bursts.recover()
        affected_symbols_df = new_activity_df.groupBy(*_SYMBOL_KEY).agg(
            F.min("first_at").alias("new_from")
        )
        affected_burst_start = F.when(
            F.col("last_at") >= F.col("new_from") - SESSION_GAP, F.col("first_at")
        )
        return materialize(
            self.bursts.read(affected_days)
            .join(affected_symbols_df, _SYMBOL_KEY, "right")
            .groupBy(*_SYMBOL_KEY)
            .agg(F.min(F.least("new_from", affected_burst_start)).alias("since"))
        )


def _aggregate_into_slots(df: DataFrame) -> DataFrame:
    slot = F.floor(
        to_micros(F.col("fetched_at")) / (SESSION_GAP // timedelta(microseconds=1))
    )
    return df.groupBy(*_SYMBOL_KEY, slot.alias("slot"), "fetch_id").agg(
        F.min("fetched_at").alias("first_at"),
        F.max("fetched_at").alias("last_at"),
        F.count("*").alias("row_count"),
        F.max("fetched_at").cast("date").alias("day"),
    )


def _sessionize(activity_df: DataFrame) -> DataFrame:
    """Aggregate slot activity into bursts.

    To avoid skew, activity is partitioned by fetch and only slot totals are shuffled by symbol.
    A fetch is counted once per burst, in its first slot: the one whose ``earlier_slot`` for the
    same fetch is null or precedes the burst.
    """
    earlier_slot = F.lag("slot").over(
        Window.partitionBy("fetch_id", *_SYMBOL_KEY).orderBy("slot")
    )
    slot_window = Window.partitionBy(*_SYMBOL_KEY).orderBy("slot")
    prev_last_at = F.max("last_at").over(
        slot_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_burst_start = F.coalesce(
        F.col("first_at") > prev_last_at + SESSION_GAP, F.lit(True)
    )
    is_new_fetch = F.coalesce(F.col("earlier_slot") < F.col("first_slot"), F.lit(True))
    agg_exprs = [
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("row_count").alias("row_count"),
        F.max("day").alias("day"),
    ]
    return (
        activity_df.withColumn("earlier_slot", earlier_slot)
        .groupBy(*_SYMBOL_KEY, "slot", "earlier_slot")
        .agg(*agg_exprs, F.count("*").alias("fetches"))
        .withColumn("first_at", F.min("first_at").over(slot_window.rangeBetween(0, 0)))
        .withColumn("first_slot", F.when(is_burst_start, F.col("slot")))
        .withColumn("first_slot", F.max("first_slot").over(slot_window))
        .groupBy(*_SYMBOL_KEY, "first_slot")
        .agg(*agg_exprs, F.sum(F.when(is_new_fetch, F.col("fetches"))).alias("fetches"))
    )
