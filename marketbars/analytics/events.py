"""Event analytics on the marts: moving average crossovers, volume episodes and event studies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.numbers import TOLERANCE, is_finite
from marketbars.marts.listings import ordered_listing_window
from marketbars.operators.ordering import median_by_position, with_position
from marketbars.runtime import materialize
from marketbars.schemas import BAR_KEY, LISTING_KEY

EVENT_HORIZON = 5


def detect_crossovers(averages_mart: DataFrame) -> DataFrame:
    """Return the bars where the short moving average crosses the long one, not just touches it."""
    short_ma, long_ma = F.col("ma_20"), F.col("ma_50")
    averages_differ = (
        is_finite(short_ma)
        & is_finite(long_ma)
        & (F.abs(short_ma - long_ma) > TOLERANCE * F.abs(long_ma))
    )
    days_since_previous = F.datediff(
        "date", F.lag("date").over(ordered_listing_window())
    )
    return (
        averages_mart.filter(averages_differ)
        .withColumn("direction", F.when(short_ma > long_ma, "up").otherwise("down"))
        .withColumn(
            "crossed",
            F.col("direction") != F.lag("direction").over(ordered_listing_window()),
        )
        .filter("crossed")
        .select(
            *BAR_KEY,
            "direction",
            "close",
            short_ma,
            long_ma,
            days_since_previous.alias("days_since_previous")
        )
    )


def group_volume_episodes(volume_mart: DataFrame) -> DataFrame:
    """Collapse each run of consecutive anomalous bars into one row, so an event alerts only once."""
    episode_id = F.count_if(~F.col("is_volume_anomaly")).over(ordered_listing_window())
    return (
        volume_mart.withColumn("episode", episode_id)
        .filter("is_volume_anomaly")
        .groupBy(*LISTING_KEY, "episode")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            F.count("*").alias("bars"),
            F.sum("volume").alias("total_volume"),
            F.max("volume").alias("peak_volume"),
            F.max_by("date", F.struct("volume", -F.unix_date("date"))).alias(
                "peak_date"
            ),
            F.min_by("avg_volume_20d_prior", "date").alias("baseline_volume"),
        )
        .drop("episode")
    )


def compute_event_study(
    indicators_df: DataFrame, horizon: int = EVENT_HORIZON
) -> DataFrame:
    """Summarise returns by market and bar offset from a volume anomaly.

    ``indicators_df`` is the output of ``facts.with_indicators``. Overlapping events are counted
    separately.
    """
    offsets = range(-horizon, horizon + 1)
    window_returns = F.array(
        *(
            F.lead("daily_return", offset).over(ordered_listing_window())
            for offset in offsets
        )
    )
    event_return = F.col("move")
    event_returns_df = materialize(
        indicators_df.withColumn("nearby", window_returns)
        .filter("is_volume_anomaly")
        .select(*BAR_KEY, F.posexplode("nearby").alias("index", "move"))
        .filter(is_finite(event_return))
        .withColumns(
            {"bar_offset": F.col("index") - horizon, "size": F.abs(event_return)}
        )
    )
    group_key = ["market", "bar_offset"]
    return (
        with_position(event_returns_df, group_key, ["size", "symbol", "date"])
        .groupBy(*group_key)
        .agg(
            F.count("*").alias("events"),
            F.avg(event_return).alias("mean_return"),
            median_by_position("size").alias("median_abs_return"),
            (F.count_if(event_return > 0) / F.count("*")).alias("share_up"),
        )
    )
