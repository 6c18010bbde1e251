"""Exact ranks, medians and lag/lead values for arbitrarily large groups.

A window function processes each group in one task, and Spark's exact ``median`` buffers the whole
group. That works for one symbol's history, but not for all symbols on a day. These operators
range-partition the rows into balanced slices, so a group may span several slices. They compute
within each slice and exchange only small summaries across slice boundaries.

``order_cols`` must be unique within a group, because range partitioning cannot split ties.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.operators.joins import allow_skew_split
from marketbars.runtime import materialize
from marketbars.schemas import symbol_first

SLICE_COLUMN = "_slice"
_SLOT_COLUMN = "_slot"


def sort_into_slices(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Sort ascending by the group and order columns, and tag each row with its slice (partition) ID.

    Range boundaries are sampled, so ``df`` is scanned twice. They could change on recomputation,
    so the result is checkpointed before anything depends on them.
    """
    sorted_df = df.repartitionByRange(*group_cols, *order_cols).sortWithinPartitions(
        *group_cols, *order_cols
    )
    return materialize(
        sorted_df.withColumns(
            {
                SLICE_COLUMN: F.spark_partition_id(),
                _SLOT_COLUMN: F.monotonically_increasing_id(),
            }
        )
    )


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's 1-based ``position`` within its group, and the ``group_size``.

    Intended for a few large groups whose number does not grow with data volume, such as a market's
    days. If ``group_cols`` is empty, rows are numbered globally.
    """
    sliced_df = sort_into_slices(df, group_cols, order_cols)
    group_window = Window.partitionBy(*group_cols)
    slice_stats_df = sliced_df.groupBy(SLICE_COLUMN, *group_cols).agg(
        F.count("*").alias("rows"), F.max(_SLOT_COLUMN).alias("last_slot")
    )
    offsets_df = slice_stats_df.select(
        SLICE_COLUMN,
        *group_cols,
        (
            F.sum("rows").over(group_window.orderBy(SLICE_COLUMN)) - F.col("last_slot")
        ).alias("_offset"),
        F.sum("rows").over(group_window).alias("group_size"),
    )
    # Safe to broadcast: one row per group, plus at most one per slice boundary.
    return sliced_df.join(F.broadcast(offsets_df), [SLICE_COLUMN, *group_cols]).select(
        *df.columns,
        (F.col(_SLOT_COLUMN) + F.col("_offset")).alias("position"),
        "group_size",
    )


def median_by_position(value_col: str) -> Column:
    """Return an exact median aggregate for groups that ``with_position`` ordered by ``value_col``.

    For an even row count, the median is the mean of the two middle values.
    """
    is_middle_row = F.abs(2 * F.col("position") - F.col("group_size") - 1) <= 1
    return F.avg(F.when(is_middle_row, F.col(value_col)))


def with_lag_and_lead(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
) -> DataFrame:
    """Add ``previous`` (lag) and ``following`` (lead) values, ``position`` and ``group_size``.

    ``sliced_df`` is the output of ``sort_into_slices``, optionally filtered. ``value`` must not be
    null.
    """
    sort_key = F.struct(*order_cols)
    slice_stats_df = sliced_df.groupBy(SLICE_COLUMN, *group_cols).agg(
        F.count("*").alias("rows"),
        F.min_by(value, sort_key).alias("head"),
        F.max_by(value, sort_key).alias("tail"),
    )
    cross_slice_window = Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN)
    preceding_window = cross_slice_window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = cross_slice_window.rowsBetween(1, Window.unboundedFollowing)
    boundaries_df = slice_stats_df.select(
        SLICE_COLUMN,
        *group_cols,
        F.sum("rows").over(preceding_window).alias("_rows_before"),
        F.sum("rows").over(following_window).alias("_rows_after"),
        F.lag("tail").over(cross_slice_window).alias("_value_before"),
        F.lead("head").over(cross_slice_window).alias("_value_after"),
    ).filter(F.coalesce("_rows_before", "_rows_after").isNotNull())

    slice_window = Window.partitionBy(SLICE_COLUMN, *group_cols)
    ordered_slice_window = slice_window.orderBy(*order_cols)
    rows_before = F.zeroifnull("_rows_before")
    rows_after = F.zeroifnull("_rows_after")
    # Safe to broadcast: at most two rows per slice, as only its first and last groups can span slices.
    return sliced_df.join(
        F.broadcast(boundaries_df), [SLICE_COLUMN, *group_cols], "left"
    ).select(
        *sliced_df.columns,
        F.coalesce(F.lag(value).over(ordered_slice_window), "_value_before").alias(
            "previous"
        ),
        F.coalesce(F.lead(value).over(ordered_slice_window), "_value_after").alias(
            "following"
        ),
        (rows_before + F.row_number().over(ordered_slice_window)).alias("position"),
        (rows_before + F.count("*").over(slice_window) + rows_after).alias(
            "group_size"
        ),
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    count: int,
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their 1-based rank as ``place``.

    Spark also applies the limit before the shuffle, so a large group is never shuffled in full.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn("place", row_number).filter(F.col("place") <= count)


def filter_latest_version(
    df: DataFrame, group_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Keep all rows with the latest version in their group, including duplicates."""
    group_cols = symbol_first(group_cols)
    max_version = F.max(F.struct(*version_cols)).alias("newest")
    latest_versions_df = (
        df.groupBy(group_cols).agg(max_version).select(*group_cols, "newest.*")
    )
    return df.join(
        allow_skew_split(latest_versions_df), [*group_cols, *version_cols], "left_semi"
    )
