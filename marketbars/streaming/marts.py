"""Incrementally update the staged bars and the four marts from a stream of raw rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.marts.refresh import join_bars_with_marts, refresh_changes
from marketbars.marts.staging import deduplicate_bars, dedup_sort_key
from marketbars.runtime import materialize
from marketbars.schemas import BAR_SCHEMA, RAW_KEY
from marketbars.storage.raw import compute_changed_ranges
from marketbars.storage.table import Table
from marketbars.storage.warehouse import Warehouse
from marketbars.streaming.job import StreamJob
from marketbars.vendors import SOURCES


class MartStream(StreamJob):
    """Updates the marts after each micro-batch to match a full rebuild of all rows seen so far.

    A row may correct any historical bar, so state is kept in a table of staged bars rather than
    in a state store, which would need watermark-based eviction.
    """

    name = "marts"

    def __init__(self, warehouse: Warehouse, raw_stream: DataFrame):
        self.bars = get_bar_table(warehouse, "staged_bars")
        super().__init__(
            Warehouse(warehouse.spark, warehouse.root, raw=self.bars),
            raw_stream.filter(F.col("source").isin(SOURCES)),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        changed_df = find_bars_to_upsert(self.bars, batch_df)
        self.warehouse.pending_changes.append(compute_changed_ranges(changed_df))
        self.bars.upsert(changed_df, RAW_KEY)
        refresh_changes(self.warehouse)

    def result(self) -> DataFrame:
        return join_bars_with_marts(self.warehouse)


def get_bar_table(warehouse: Warehouse, name: str) -> Table:
    """Return a table of deduplicated bars, with one row per source, symbol and date."""
    return warehouse.table(
        name, BAR_SCHEMA, by_day="date", sorted_by=["symbol"], unique_by=RAW_KEY
    )


def find_bars_to_upsert(bar_table: Table, incoming_df: DataFrame) -> DataFrame:
    """Return incoming bars that are new or rank ahead of the stored row in deduplication order."""
    bar_table.recover()
    stored_df = bar_table.read(bar_table.periods_of(incoming_df)).select(
        *RAW_KEY, dedup_sort_key().alias("stored")
    )
    return materialize(
        stored_df.join(deduplicate_bars(incoming_df, RAW_KEY), RAW_KEY, "right")
        .filter(F.isnull("stored") | (dedup_sort_key() < F.col("stored")))
        .select(*BAR_SCHEMA)
    )
