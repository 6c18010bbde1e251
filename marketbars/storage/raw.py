"""Loading of the raw table in batches, one per source and date."""

from collections import defaultdict
from collections.abc import Callable, Collection
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.operators.joins import broadcast_if_small
from marketbars.schemas import BAR_SCHEMA, BATCH_KEY, OHLCV_COLUMNS
from marketbars.sources.watchlist import filter_watched
from marketbars.storage.landing import select_with_path_key
from marketbars.storage.warehouse import Warehouse


class Batch(NamedTuple):
    """A (source, date) pair: the unit of quality gating and loading."""

    source: str
    date: date


def load_batches(
    warehouse: Warehouse,
    landed_df: DataFrame,
    watch_list_df: DataFrame,
    batches: Collection[Batch],
) -> None:
    """Overwrite the raw partitions of batches that passed the quality gate with landed rows.

    Only symbols on the watch list are loaded. All other partitions are left unchanged, including
    those of other sources on the same date. ``loaded_at`` is set to the row's landing time, so the
    load is idempotent.
    """
    if not batches:
        return
    in_batches = _batch_predicate(batches)
    bars_df = select_with_path_key(
        landed_df, *OHLCV_COLUMNS, "written_at"
    ).withColumnRenamed("written_at", "loaded_at")
    incoming_df = filter_watched(bars_df.filter(in_batches), watch_list_df)
    existing_df = warehouse.raw.read(batch.date for batch in batches).filter(in_batches)
    warehouse.pending_changes.append(
        compute_changed_ranges(_symmetric_difference(existing_df, incoming_df))
    )
    warehouse.raw.replace_partitions(incoming_df)


def compute_changed_ranges(changed_df: DataFrame) -> DataFrame:
    """Return the first and last changed date for each symbol."""
    return changed_df.groupBy("symbol").agg(
        F.min("date").alias("first_changed"), F.max("date").alias("last_changed")
    )


def make_range_joiner(ranges_df: DataFrame) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that range-joins rows to materialized ``compute_changed_ranges`` output."""
    right_df = broadcast_if_small(
        ranges_df.withColumnRenamed("symbol", "changed_symbol")
    )
    join_condition = F.expr(
        "symbol = changed_symbol AND date BETWEEN first_changed AND last_changed"
    )
    return lambda df, how: df.join(right_df, join_condition, how)


def compute_batch_totals(raw_df: DataFrame) -> DataFrame:
    """Return ``row_count`` and ``total_volume`` for each source and date that has rows."""
    return raw_df.groupBy(*BATCH_KEY).agg(
        F.count("*").alias("row_count"), F.sum("volume").alias("total_volume")
    )


def filter_loaded_before(raw_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Keep the raw rows loaded before the start of ``cutoff_date``."""
    return raw_df.filter(F.col("loaded_at") < F.lit(cutoff_date).cast("timestamp_ntz"))


def _batch_predicate(batches: Collection[Batch]) -> Column:
    """Build a predicate from literals so that Spark can prune partitions at planning time."""
    dates_by_source = defaultdict(list)
    for batch in batches:
        dates_by_source[batch.source].append(batch.date)
    return reduce(
        or_,
        (
            (F.col("source") == source) & F.col("date").isin(dates_by_source[source])
            for source in dates_by_source
        ),
    )


def _symmetric_difference(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    tagged_df = old_df.select(*BAR_SCHEMA, F.lit(0).alias("side")).union(
        new_df.select(*BAR_SCHEMA, F.lit(1))
    )
    return (
        tagged_df.groupBy(*BAR_SCHEMA)
        .agg((F.min("side") == F.max("side")).alias("alone"))
        .filter("alone")
    )
