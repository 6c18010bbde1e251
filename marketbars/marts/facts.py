"""The four marts: daily returns, moving averages, volatility and volume anomalies.

A series is one symbol's bars across markets, ordered by date and then market. Window frames count
bars, not days, so a missing session extends a frame further back. Frames are not derived from
running totals, so a NaN or infinite close affects only the frames that contain it.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from marketbars.functions.numbers import annualize_volatility, relative_change
from marketbars.schemas import BAR_KEY, Schema, symbol_first

SHORT_WINDOW_BARS = 20
LONG_WINDOW_BARS = 50
ANOMALY_FACTOR = 2

_KEY_SCHEMA = {"market": "string", "symbol": "string", "date": "date"}
_BAR_COLUMNS = [*BAR_KEY, "close", "volume"]


@dataclass(frozen=True, eq=False)
class Mart:
    """The definition of one mart.

    Attributes:
        add_measures: Function that adds the mart's computed columns to its input rows.
        warm_up: Number of leading input rows per series that produce no output row.
        lookback_days: Number of days before the latest stored date that a lookback refresh reads.
        upstream: The mart this one is computed from, or None if it reads the staged bars.
        required: Computed columns that the model tests check for nulls.
    """

    name: str
    schema: Schema
    add_measures: Callable[[DataFrame], DataFrame]
    warm_up: int
    lookback_days: int
    upstream: "Mart | None" = None
    required: tuple[str, ...] = ()

    @property
    def relation(self) -> str:
        """The mart's table name."""
        return f"fct_{self.name}"

    @property
    def measures(self) -> list[str]:
        """The names of the mart's computed columns."""
        return [name for name in self.schema if name not in _BAR_COLUMNS]

    @property
    def warm_up_bars(self) -> int:
        """The number of leading bars per series with no output row, including upstream warm-up."""
        return self.warm_up + (self.upstream.warm_up_bars if self.upstream else 0)

    def build(self, df: DataFrame) -> DataFrame:
        """Compute the mart from staged bars, or from the rows of its upstream mart."""
        with_measures = self.add_measures(
            df.withColumn("row_no", F.row_number().over(series()))
        )
        return with_measures.filter(F.col("row_no") > self.warm_up).select(*self.schema)

    def pick(self, indicators: DataFrame) -> DataFrame:
        """Select the mart's rows and columns from the output of ``with_indicators``."""
        return indicators.filter(F.col("bar_no") > self.warm_up_bars).select(
            *self.schema
        )


def series() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date and market."""
    return Window.partitionBy("symbol").orderBy("date", "market")


def is_anomalous_volume(volume: Column, baseline: Column) -> Column:
    """Return whether the volume is strictly greater than twice the baseline."""
    return volume > ANOMALY_FACTOR * baseline


def _trailing_window(count: int) -> WindowSpec:
    return series().rowsBetween(1 - count, Window.currentRow)


def _rolling_mean_from_block_sums(
    block_sum_col: str, block_size: int, frame: int
) -> Column:
    """Compute the mean of the last ``frame`` bars from rolling sums over ``block_size`` bars.

    Spark re-aggregates a sliding frame for every row, so it is much cheaper to sum a short frame
    once and reuse it at several lags.
    """
    block_sums = (
        F.lag(block_sum_col, offset).over(series())
        for offset in range(0, frame, block_size)
    )
    return reduce(add, block_sums) / frame


def _add_returns(bars: DataFrame) -> DataFrame:
    return bars.withColumn("prev_close", F.lag("close").over(series())).withColumn(
        "daily_return", relative_change(F.col("close"), F.col("prev_close"))
    )


def _add_moving_averages(bars: DataFrame) -> DataFrame:
    window_sizes = {"ma_20": SHORT_WINDOW_BARS, "ma_50": LONG_WINDOW_BARS}
    return (
        bars.withColumn("ten_closes", F.sum("close").over(_trailing_window(10)))
        .withColumns(
            {
                name: _rolling_mean_from_block_sums(
                    "ten_closes", 10, window_sizes[name]
                )
                for name in window_sizes
            }
        )
        .drop("ten_closes")
    )


def _add_volatility(returns: DataFrame) -> DataFrame:
    rolling_stddev = F.stddev_samp("daily_return").over(
        _trailing_window(SHORT_WINDOW_BARS)
    )
    return returns.withColumn("volatility_20d", rolling_stddev).withColumn(
        "volatility_20d_annualized", annualize_volatility(F.col("volatility_20d"))
    )


def _add_volume_flags(bars: DataFrame) -> DataFrame:
    baseline = F.avg("volume").over(series().rowsBetween(-SHORT_WINDOW_BARS, -1))
    return bars.withColumn("avg_volume_20d_prior", baseline).withColumn(
        "is_volume_anomaly",
        is_anomalous_volume(F.col("volume"), F.col("avg_volume_20d_prior")),
    )


RETURNS = Mart(
    name="daily_returns",
    schema={
        **_KEY_SCHEMA,
        "close": "double",
        "prev_close": "double",
        "daily_return": "double",
    },
    add_measures=_add_returns,
    warm_up=1,
    lookback_days=10,
)
MOVING_AVERAGES = Mart(
    name="moving_averages",
    schema={**_KEY_SCHEMA, "close": "double", "ma_20": "double", "ma_50": "double"},
    add_measures=_add_moving_averages,
    warm_up=LONG_WINDOW_BARS,
    lookback_days=60,
)
VOLATILITY = Mart(
    name="volatility",
    schema={
        **_KEY_SCHEMA,
        "volatility_20d": "double",
        "volatility_20d_annualized": "double",
    },
    add_measures=_add_volatility,
    warm_up=SHORT_WINDOW_BARS,
    lookback_days=30,
    upstream=RETURNS,
)
VOLUME_ANOMALY = Mart(
    name="volume_anomaly",
    schema={
        **_KEY_SCHEMA,
        "volume": "bigint",
        "avg_volume_20d_prior": "double",
        "is_volume_anomaly": "boolean",
    },
    add_measures=_add_volume_flags,
    warm_up=SHORT_WINDOW_BARS,
    lookback_days=30,
    required=("is_volume_anomaly",),
)

# Listed in dependency order: each mart comes after its upstream mart.
MARTS = (RETURNS, MOVING_AVERAGES, VOLATILITY, VOLUME_ANOMALY)

# Maximum number of preceding bars that a mart row depends on, through a window frame or warm-up.
MAX_WARM_UP_BARS = max(mart.warm_up_bars for mart in MARTS)


def with_indicators(bars: DataFrame, marts: Sequence[Mart] = MARTS) -> DataFrame:
    """Add ``bar_no`` and the marts' measures to each bar, using a single shuffle and sort.

    A measure is null during its mart's warm-up.
    """
    indicators = bars.withColumn("bar_no", F.row_number().over(series()))
    masked_measures = {}
    for mart in marts:
        indicators = mart.add_measures(indicators)
        for name in mart.measures:
            masked_measures[name] = F.expr(
                f"IF(bar_no > {mart.warm_up_bars}, {name}, NULL)"
            )
    return indicators.withColumns(masked_measures)


def join_marts(bars: DataFrame, marts: Mapping[Mart, DataFrame]) -> DataFrame:
    """Left join each bar's close and volume to the marts' measures, which are null if unmatched."""
    joined, columns = bars, list(_BAR_COLUMNS)
    for mart, mart_df in marts.items():
        joined = joined.join(
            mart_df.select(*BAR_KEY, *mart.measures), symbol_first(BAR_KEY), "left"
        )
        columns += mart.measures
    return joined.select(columns)
