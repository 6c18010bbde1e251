"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketbars.schemas import Schema
from marketbars.storage.table import Table
from marketbars.storage.warehouse import Warehouse

BATCH_ID = "batch_id"


class StreamJob(ABC):
    """Base class for streaming jobs that update warehouse tables with ``foreachBatch``.

    On restart, Spark retries the unfinished micro-batch with the same batch id. ``process`` must
    therefore be idempotent: it should either upsert or overwrite the partition for its batch id.
    """

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"

    def __init__(self, warehouse: Warehouse, stream: DataFrame):
        self.warehouse = warehouse
        self.stream = stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    def start(self, **trigger) -> StreamingQuery:
        """Start or resume the stream. ``trigger`` is passed to ``DataStreamWriter.trigger``."""
        writer = (
            self.stream.writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation", f"{self.warehouse.root}/checkpoints/{self.name}"
            )
            .foreachBatch(self.process)
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def batch_log(self, name: str, schema: Schema, by_day: str | None = None) -> Table:
        """Return an append-only table partitioned by batch id, for ``append_idempotent``."""
        return self.warehouse.table(
            name, {**schema, BATCH_ID: "bigint"}, by_day=by_day, then_by=[BATCH_ID]
        )


def append_idempotent(log_table: Table, df: DataFrame, batch_id: int) -> None:
    """Append a micro-batch to a batch log. A retried batch overwrites its own partitions."""
    log_table.replace_partitions(
        df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
    )
