"""Replay stored tables as file streams to run a streaming job over historical data."""

from functools import partial
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.dates import to_micros
from marketbars.runtime import run_concurrently, new_work_dir
from marketbars.schemas import Schema, enforce_schema, to_ddl
from marketbars.storage.folders import Folder
from marketbars.streaming.job import StreamJob

NUM_DELIVERIES = 3


def read_file_stream(spark: SparkSession, path: str, schema: Schema) -> DataFrame:
    """Read a directory of Parquet files as a stream with an explicit schema."""
    return spark.readStream.schema(to_ddl(schema)).parquet(path)


class _Feed(NamedTuple):
    rows: DataFrame
    schema: Schema
    arrival: str
    inbox: str

    def deliver(self, after: int | None, until: int | None) -> None:
        df = self.rows
        arrival_micros = to_micros(F.col(self.arrival))
        if after is not None:
            df = df.filter(arrival_micros > after)
        if until is not None:
            df = df.filter(arrival_micros <= until)
        enforce_schema(df, self.schema, self.inbox).write.mode("append").parquet(
            self.inbox
        )


class Replay:
    """Writes tables to streaming input directories in arrival-time order.

    All feeds are split at the same timestamps, the approximate quantiles of the first feed, so
    rows with equal timestamps arrive together. The job is stopped after each delivery and resumed
    from its checkpoint for the next.
    """

    def __init__(self, spark: SparkSession, deliveries: int = NUM_DELIVERIES):
        self.spark = spark
        self.deliveries = deliveries
        self.feeds: list[_Feed] = []

    def stream(self, df: DataFrame, schema: Schema, arrival_col: str) -> DataFrame:
        """Register ``df`` for replay and return its file stream.

        ``arrival_col`` must name a non-null timestamp column.
        """
        input_dir = Folder(self.spark, new_work_dir(self.spark, "inbox"))
        input_dir.create()
        self.feeds.append(_Feed(df, schema, arrival_col, input_dir.path))
        return read_file_stream(self.spark, input_dir.path, schema)

    def run(self, job: StreamJob) -> DataFrame:
        """Replay all deliveries through a job that reads these streams and return its result."""
        for after, until in pairwise([None, *self._cuts(), None]):
            run_concurrently(
                self.spark, [partial(feed.deliver, after, until) for feed in self.feeds]
            )
            job.catch_up()
        return job.result()

    def _cuts(self) -> list[int]:
        quantiles = [i / self.deliveries for i in range(1, self.deliveries)]
        if not quantiles:
            return []
        first_feed = self.feeds[0]
        boundaries_df = first_feed.rows.agg(
            F.percentile_approx(to_micros(F.col(first_feed.arrival)), quantiles)
        )
        return sorted(set(boundaries_df.first()[0] or []))
