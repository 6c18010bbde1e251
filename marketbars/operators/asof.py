"""Forward as-of matching between two event types, without a range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.dates import MICROS_PER_SECOND, to_micros


def with_next_match(
    events_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    is_match: Column,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the time of the first same-key match at or after each event.

    ``events_df`` must be deduplicated, so that timestamp resolution bounds the number of rows per
    key and second. The lookup checks the event's own one-second bucket first, then falls back to
    one aggregated row per later bucket. A range join would instead pair each event with every
    match for its key.
    """
    bucket_key = [*keys, "_second"]
    bucketed_df = (
        events_df.withColumn(
            "_second", F.floor(to_micros(F.col(time_col)) / MICROS_PER_SECOND)
        )
        .withColumn("_match", F.when(is_match, F.col(time_col)))
        .repartition(*bucket_key)
    )
    later_buckets_window = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("_second"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    later_matches_df = (
        bucketed_df.groupBy(*bucket_key)
        .agg(F.min("_match").alias("_match"))
        .select(
            *bucket_key,
            F.min("_match").over(later_buckets_window).alias("_later_match")
        )
    )
    same_bucket_match = F.min("_match").over(
        Window.partitionBy(*bucket_key).orderBy(F.desc(time_col))
    )
    return bucketed_df.join(later_matches_df, bucket_key).select(
        *events_df.columns, F.coalesce(same_bucket_match, "_later_match").alias(name)
    )
