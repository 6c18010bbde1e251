"""Back-adjust bars for vendor-declared splits and dividends.

Each listing's corporate actions and bars are unioned and ordered so that an action sorts just before
its ex-date bar. Window functions then find each action's previous close and each bar's subsequent
actions, which avoids a range join. Actions are deduplicated before the shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.numbers import is_valid_price
from marketbars.functions.text import normalize_symbol
from marketbars.marts.listings import listing_window
from marketbars.runtime import run_concurrently, materialize
from marketbars.schemas import BAR_KEY, LISTING_KEY, PRICE_COLUMNS, symbol_first
from marketbars.storage.table import Table, store
from marketbars.vendors import market_of_source

REASON_NOT_YET_EFFECTIVE = "no bar on or after the ex-date"


@dataclass(frozen=True)
class AdjustmentResult:
    """The result of ``adjust_bars``.

    Attributes:
        bars: All bars, back-adjusted, with ``adj_close`` and the split and dividend factors.
        verdicts: The latest action per listing and ex-date. ``reason`` says why it was not applied
            (null if it was), and ``falls_on`` is the date of the first bar with a valid close on or
            after the ex-date.
        unapplied: All unapplied actions, including superseded and invalid ones, with a reason.
    """

    bars: DataFrame
    verdicts: DataFrame
    unapplied: DataFrame

    def store(self, root: str) -> DataFrame:
        """Write ``adjusted_bars`` and ``unapplied_notices`` under ``root``; return the stored bars."""
        table = Table(
            self.bars.sparkSession,
            root,
            "adjusted_bars",
            dict(self.bars.dtypes),
            by_month="date",
            sorted_by=["symbol", "date"],
        )
        run_concurrently(
            table.spark,
            [
                lambda: table.overwrite(self.bars),
                lambda: store(self.unapplied, root, "unapplied_notices"),
            ],
        )
        return table.read()


def normalize_corporate_actions(actions: DataFrame) -> DataFrame:
    """Add ``market`` and normalize ``symbol``; each is null if it cannot be resolved."""
    symbol = normalize_symbol(F.col("symbol"))
    return actions.withColumns({"market": market_of_source(), "symbol": symbol})


def adjust_bars(bars: DataFrame, actions: DataFrame) -> AdjustmentResult:
    """Divide prices and multiply volumes by the cumulative ratio of all later splits.

    ``adj_close`` is also reduced by each later dividend as a fraction of the last valid close before
    it. Only the latest action per listing and ex-date is used. Bars with invalid prices are kept,
    and splits are never inferred from prices.
    """
    normalized_actions = normalize_corporate_actions(actions)
    events = materialize(
        _add_adjustment_factors(_union_bars_and_actions(bars, normalized_actions))
    )
    split_factor = F.col("split_factor")
    adjusted = events.filter("is_bar").select(
        *BAR_KEY,
        *(F.try_divide(name, split_factor).alias(name) for name in PRICE_COLUMNS),
        (F.col("volume") * split_factor).alias("volume"),
        (F.try_divide("close", split_factor) * F.col("dividend_factor")).alias(
            "adj_close"
        ),
        split_factor,
        "dividend_factor",
    )
    action_statuses = events.filter("NOT is_bar").select(
        "action_id",
        *LISTING_KEY,
        F.col("date").alias("ex_date"),
        "split_ratio",
        "falls_on",
        "reason",
    )
    return AdjustmentResult(
        adjusted,
        action_statuses,
        _find_unapplied_actions(normalized_actions, action_statuses),
    )


def _union_bars_and_actions(bars: DataFrame, actions: DataFrame) -> DataFrame:
    terms = F.struct(
        "announced_at",
        "action_id",
        F.coalesce("split_ratio", F.lit(1.0)).alias("split_ratio"),
        F.coalesce("dividend", F.lit(0.0)).alias("dividend"),
    )
    keyed_actions = actions.withColumnRenamed("ex_date", "date").dropna(subset=BAR_KEY)
    latest_actions = keyed_actions.groupBy(symbol_first(BAR_KEY)).agg(
        F.max(terms).alias("terms")
    )
    return bars.withColumn("is_bar", F.lit(True)).unionByName(
        latest_actions.select(*BAR_KEY, "terms.*", F.lit(False).alias("is_bar")),
        allowMissingColumns=True,
    )


def _add_adjustment_factors(events: DataFrame) -> DataFrame:
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_window = (
        listing_window().orderBy("date", "is_bar").rowsBetween(*frame_bounds)
    )
    following_window = (
        listing_window()
        .orderBy(F.desc("date"), F.desc("is_bar"))
        .rowsBetween(*frame_bounds)
    )
    has_valid_close = is_valid_price(F.col("close"))
    prev_close = F.col("last_price")
    reason = (
        F.when(
            F.count_if("is_bar").over(following_window) == 0, REASON_NOT_YET_EFFECTIVE
        )
        .when(prev_close.isNull(), "no price before the ex-date")
        .when(
            ~is_valid_price(F.col("split_ratio")),
            "the split ratio is not finite and positive",
        )
        .when(
            ~F.expr("dividend >= 0 AND dividend < last_price"),
            "the dividend is out of range",
        )
    )

    def compute_cumulative_factor(factor: Column) -> Column:
        is_applicable = ~F.col("is_bar") & F.col("reason").isNull()
        return F.coalesce(
            F.product(F.when(is_applicable, factor)).over(following_window), F.lit(1.0)
        )

    last_price = F.last(F.when(has_valid_close, F.col("close")), ignorenulls=True).over(
        preceding_window
    )
    effective_date = F.min(F.when(has_valid_close, F.col("date"))).over(
        following_window
    )
    return (
        events.withColumn("last_price", last_price)
        .withColumns({"reason": reason, "falls_on": effective_date})
        .withColumns(
            {
                "split_factor": compute_cumulative_factor(F.col("split_ratio")),
                "dividend_factor": compute_cumulative_factor(
                    1 - F.col("dividend") / prev_close
                ),
            }
        )
    )


def _find_unapplied_actions(
    actions: DataFrame, action_statuses: DataFrame
) -> DataFrame:
    reason = (
        F.when(F.isnull("market"), "no vendor has this source name")
        .when(F.isnull("symbol"), "no symbol")
        .when(F.isnull("ex_date"), "no ex-date")
        .when(F.isnull("counts"), "superseded by a later notice")
        .otherwise(F.col("reason"))
    )
    latest_actions = action_statuses.select(
        "action_id", "reason", F.lit(True).alias("counts")
    )
    classified = actions.join(latest_actions, "action_id", "left").withColumn(
        "reason", reason
    )
    return classified.filter(F.isnotnull("reason")).drop("counts")
