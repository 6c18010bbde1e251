"""Cross-sectional summaries over all symbols in a market.

Each (market, date) group has one row per symbol, so no group is ever collected into a single task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.numbers import TOLERANCE, finite_or_null, is_finite
from marketbars.marts.listings import listing_returns
from marketbars.operators.ordering import (
    top_n_per_group,
    median_by_position,
    with_position,
)
from marketbars.runtime import materialize
from marketbars.schemas import BAR_KEY, LISTING_KEY

TOP_MOVERS = 10
QUINTILES = 5

_MARKET_DAY_KEY = ["market", "date"]


def top_movers(indicators_df: DataFrame, count: int = TOP_MOVERS) -> DataFrame:
    """Return the top gainers and losers per market and date from ``facts.with_indicators`` output."""
    daily_return = F.col("daily_return")
    movers = indicators_df.filter(
        is_finite(daily_return) & (daily_return != 0)
    ).withColumn("side", F.when(daily_return > 0, "gainer").otherwise("loser"))
    return top_n_per_group(
        movers,
        [*_MARKET_DAY_KEY, "side"],
        [F.abs(daily_return).desc(), "symbol"],
        count,
    ).select(
        *_MARKET_DAY_KEY,
        "side",
        "place",
        "symbol",
        "close",
        "daily_return",
        "is_volume_anomaly",
    )


def compute_market_breadth(indicators_df: DataFrame) -> DataFrame:
    """Compute daily counts and exact medians per market from ``facts.with_indicators`` output."""
    ma_50 = finite_or_null(F.col("ma_50"))
    bars = materialize(
        indicators_df.select(
            *BAR_KEY,
            "volume",
            "is_volume_anomaly",
            (F.col("close") - ma_50 > TOLERANCE * F.abs(ma_50)).alias("above_trend"),
            finite_or_null(F.col("daily_return")).alias("return"),
            finite_or_null(F.col("volatility_20d_annualized")).alias("volatility"),
        )
    )
    counts = bars.groupBy(*_MARKET_DAY_KEY).agg(
        F.count("*").alias("bars"),
        F.sum("volume").alias("total_volume"),
        F.count_if(F.col("return") > 0).alias("advancers"),
        F.count_if(F.col("return") < 0).alias("decliners"),
        F.count_if(F.col("return") == 0).alias("unchanged"),
        F.count_if("above_trend").alias("above_ma_50"),
        F.count_if("is_volume_anomaly").alias("volume_anomalies"),
    )
    measures = ["return", "volatility"]
    unpivoted = bars.unpivot(BAR_KEY, measures, "measure", "value").filter(
        "value IS NOT NULL"
    )
    medians = (
        with_position(unpivoted, [*_MARKET_DAY_KEY, "measure"], ["value", "symbol"])
        .groupBy(*_MARKET_DAY_KEY)
        .pivot("measure", measures)
        .agg(median_by_position("value"))
        .withColumnsRenamed({name: f"median_{name}" for name in measures})
    )
    return counts.join(medians, _MARKET_DAY_KEY, "left")


def compute_equal_weight_index(bars: DataFrame, base_level: float = 100.0) -> DataFrame:
    """Compound the geometric mean of each day's price ratios into an index per market."""
    daily_factors = (
        listing_returns(bars)
        .groupBy(*_MARKET_DAY_KEY)
        .agg(
            F.count("*").alias("members"),
            F.avg(F.log(F.col("close") / F.col("prev_close"))).alias("log_factor"),
        )
    )
    cumulative_growth = F.exp(
        F.sum("log_factor").over(Window.partitionBy("market").orderBy("date"))
    )
    return daily_factors.select(
        *_MARKET_DAY_KEY,
        "members",
        F.exp("log_factor").alias("day_factor"),
        (base_level * cumulative_growth).alias("index_level"),
    )


def compute_quintile_transitions(volatility_mart: DataFrame) -> DataFrame:
    """Compute each market's month-over-month transition matrix between volatility quintiles.

    Each month uses the listing's last finite volatility, rounded to nine decimals so that
    floating-point noise does not break ties.
    """
    monthly_volatility = materialize(
        volatility_mart.filter(is_finite(F.col("volatility_20d")))
        .groupBy(*LISTING_KEY, F.trunc("date", "month").alias("month"))
        .agg(F.round(F.max_by("volatility_20d", "date"), 9).alias("value"))
    )
    quintile = F.expr(f"CAST(1 + {QUINTILES} * (position - 1) DIV group_size AS int)")
    month_window = Window.partitionBy(*LISTING_KEY).orderBy("month")
    from_quintile_window = Window.partitionBy("market", "from_quintile")
    return (
        with_position(monthly_volatility, ["market", "month"], ["value", "symbol"])
        .withColumn("to_quintile", quintile)
        .withColumns(
            {
                "from_quintile": F.lag("to_quintile").over(month_window),
                "adjacent": F.lag("month").over(month_window)
                == F.add_months("month", -1),
            }
        )
        .filter("adjacent")
        .groupBy("market", "from_quintile", "to_quintile")
        .agg(F.count("*").alias("moves"))
        .withColumn("share", F.col("moves") / F.sum("moves").over(from_quintile_window))
    )
