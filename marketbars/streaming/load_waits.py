"""Measure the landing-to-load latency of each landed object.

A stream-stream join would pair every write of a bar with every load of it, and would emit an
unloaded object only after a later row advanced the watermark. Instead, both streams are appended
to one event log, and each micro-batch recomputes the matches for the objects it may affect.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.asof import with_next_match
from marketbars.operators.joins import allow_skew_split
from marketbars.runtime import cached
from marketbars.schemas import PATH_KEY, RAW_KEY
from marketbars.storage.landing import select_with_path_key
from marketbars.storage.warehouse import Warehouse
from marketbars.streaming.job import StreamJob, append_idempotent

MAX_WAIT = timedelta(hours=24)

_EVENT_SCHEMA = {
    "source": "string",
    "symbol": "string",
    "date": "date",
    "at": "timestamp_ntz",
    "is_load": "boolean",
    "day": "date",
}
_WAIT_SCHEMA = {
    "path_source": "string",
    "path_symbol": "string",
    "path_date": "date",
    "written_at": "timestamp_ntz",
    "loaded_at": "timestamp_ntz",
    "wait_seconds": "double",
    "overdue": "boolean",
    "day": "date",
}


class LoadWaits(StreamJob):
    """Matches each write of an object with the first load of its bar within ``MAX_WAIT``.

    An object is flagged as overdue until that load arrives. Either stream may lag the other.
    """

    name = "load_waits"

    def __init__(
        self, warehouse: Warehouse, landed_stream: DataFrame, raw_stream: DataFrame
    ):
        writes_df = select_with_path_key(landed_stream, "written_at").withColumn(
            "is_load", F.lit(False)
        )
        loads_df = raw_stream.select(*RAW_KEY, "loaded_at", F.lit(True))
        events_df = writes_df.union(loads_df).withColumnRenamed("written_at", "at")
        super().__init__(
            warehouse, events_df.withColumn("day", F.col("at").cast("date"))
        )
        self.events = self.batch_log(
            "landing_and_load_events", _EVENT_SCHEMA, by_day="day"
        )
        self.waits = warehouse.table("load_waits", _WAIT_SCHEMA, by_day="day")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as new_events_df:
            batch_days = self.events.periods_of(new_events_df)
            if not batch_days:
                return
            append_idempotent(self.events, new_events_df, batch_id)

            write_days = {*batch_days, *(day - MAX_WAIT for day in batch_days)}
            load_days = {*write_days, *(day + MAX_WAIT for day in batch_days)}
            candidates_df = self.events.read(load_days).select(*_EVENT_SCHEMA)
            writes_df = candidates_df.filter(
                ~F.col("is_load") & F.col("day").isin(write_days)
            )
            # Loads for other dates cannot match. Distinct dates are few enough to collect.
            landed_dates = [
                row.date for row in writes_df.select("date").distinct().collect()
            ]
            is_landed_date = F.col("date").isin(landed_dates)
            affected_writes_df = _semi_join_on_raw_key(
                writes_df, new_events_df.filter(is_landed_date)
            )
            loads_df = candidates_df.filter(F.col("is_load") & is_landed_date)
            events_df = affected_writes_df.unionByName(
                _semi_join_on_raw_key(loads_df, affected_writes_df)
            )
            self.waits.upsert(
                _compute_load_waits(events_df.distinct()),
                [*PATH_KEY, "day", "written_at"],
            )

    def result(self) -> DataFrame:
        return self.waits.read().drop("day")


def _semi_join_on_raw_key(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    return left_df.join(
        allow_skew_split(right_df.select(*RAW_KEY).distinct()), RAW_KEY, "left_semi"
    )


def _compute_load_waits(events_df: DataFrame) -> DataFrame:
    matched_df = with_next_match(
        events_df, RAW_KEY, "at", F.col("is_load"), "next_load"
    )
    loaded_at = F.when(F.col("next_load") <= F.col("at") + MAX_WAIT, F.col("next_load"))
    wait_seconds = (loaded_at - F.col("at")).cast("decimal(20, 6)").cast("double")
    return (
        matched_df.filter(~F.col("is_load"))
        .select(*RAW_KEY, "at", loaded_at, wait_seconds, loaded_at.isNull(), "day")
        .toDF(*_WAIT_SCHEMA)
    )
