"""Entry points that run each streaming job over a replay of a directory of input tables.

Each table is split into several file deliveries, and the job restarts for each delivery.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.joins import allow_skew_split
from marketbars.schemas import LANDED_SCHEMA, RAW_SCHEMA
from marketbars.sources.extracts import Extracts
from marketbars.sources.inputs import Inputs
from marketbars.storage.warehouse import Warehouse
from marketbars.streaming.alerts import VolumeAlerts
from marketbars.streaming.bursts import FetchBursts
from marketbars.streaming.ingest import FetchIngest
from marketbars.streaming.load_waits import LoadWaits
from marketbars.streaming.marts import MartStream
from marketbars.streaming.monitors import FeedHealth, GateReadiness, SymbolFreshness
from marketbars.streaming.replay import NUM_DELIVERIES, Replay


class InputReplay(Replay):
    """Replays the input tables into a new warehouse."""

    def __init__(self, spark: SparkSession, data_dir: str, deliveries: int):
        super().__init__(spark, deliveries)
        self.inputs = Inputs(spark, data_dir)
        self.warehouse = Warehouse.in_work_folder(spark, "stream")

    def raw(self) -> DataFrame:
        """Return a stream of the raw rows, replayed by ``loaded_at``."""
        return self.stream(self.inputs.raw(), RAW_SCHEMA, "loaded_at")

    def landed(self) -> DataFrame:
        """Return a stream of the landed rows, replayed by ``written_at``."""
        return self.stream(self.inputs.landed(), LANDED_SCHEMA, "written_at")

    def extracts(self, whole_fetches: bool = False) -> Extracts:
        """Return one stream per vendor, replayed by ``fetched_at``.

        With ``whole_fetches``, all rows of a fetch arrive together at the time of its last row.
        """
        streams = {}
        for vendor, df in self.inputs.extracts().items():
            arrival_col = "completed_at" if whole_fetches else "fetched_at"
            if whole_fetches:
                completion_times_df = df.groupBy("fetch_id").agg(
                    F.max("fetched_at").alias(arrival_col)
                )
                df = df.join(allow_skew_split(completion_times_df), "fetch_id")
            streams[vendor] = self.stream(df, vendor.extract_schema, arrival_col)
        return streams


def ingest_new_fetches(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Stream all fetches into an empty warehouse and return the resulting raw table."""
    replay = InputReplay(spark, data_dir, deliveries)
    streams = replay.extracts(whole_fetches=True)
    inputs = replay.inputs
    return replay.run(
        FetchIngest(replay.warehouse, streams, inputs.watched(), inputs.holidays())
    )


def stream_marts(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Update the marts from the raw stream and return each bar joined with its mart values."""
    replay = InputReplay(spark, data_dir, deliveries)
    return replay.run(MartStream(replay.warehouse, replay.raw()))


def stream_volume_alerts(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Return the volume alerts, each evaluated as of its bar's first load."""
    replay = InputReplay(spark, data_dir, deliveries)
    return replay.run(VolumeAlerts(replay.warehouse, replay.raw()))


def stream_symbol_freshness(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Return each symbol's latest close and freshness status."""
    replay = InputReplay(spark, data_dir, deliveries)
    return replay.run(SymbolFreshness(replay.warehouse, replay.raw()))


def stream_gate_readiness(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Return when each source and date had enough symbols to pass the coverage gate."""
    replay = InputReplay(spark, data_dir, deliveries)
    return replay.run(
        GateReadiness(replay.warehouse, replay.landed(), replay.inputs.watched())
    )


def stream_feed_health(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Return each vendor's total, invalid and late row counts over a one-hour sliding window."""
    replay = InputReplay(spark, data_dir, deliveries)
    return replay.run(FeedHealth(replay.warehouse, replay.extracts()))


def stream_fetch_bursts(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Return bursts of two or more fetches of a symbol with gaps of at most 30 minutes."""
    replay = InputReplay(spark, data_dir, deliveries)
    return replay.run(FetchBursts(replay.warehouse, replay.extracts()))


def stream_landing_to_load(
    spark: SparkSession, data_dir: str, deliveries: int = NUM_DELIVERIES
) -> DataFrame:
    """Return each landed object's load latency, flagging those not loaded within 24 hours."""
    replay = InputReplay(spark, data_dir, deliveries)
    return replay.run(LoadWaits(replay.warehouse, replay.landed(), replay.raw()))
