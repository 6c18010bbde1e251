"""Audits of staged bars for price anomalies that the bar contract does not catch."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.dates import is_weekday
from marketbars.functions.numbers import is_valid_price
from marketbars.marts.listings import ordered_listing_window, with_returns
from marketbars.schemas import BAR_KEY, LISTING_KEY, PRICE_COLUMNS

MIN_STALE_BARS = 5
JUMP_RATIO = 1.75


def find_invalid_bars(bars: DataFrame) -> DataFrame:
    """Return one row per bar and failed consistency check, named in ``problem``."""
    checks = {
        "bad_price": ~F.least(*(is_valid_price(F.col(name)) for name in PRICE_COLUMNS)),
        "low_above_high": F.expr("low > high"),
        "open_outside": F.expr("open < low OR open > high"),
        "close_outside": F.expr("close < low OR close > high"),
        "negative_volume": F.expr("volume < 0"),
        "weekend": ~is_weekday(F.col("date")),
    }
    failed_checks = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    return bars.select(*BAR_KEY, F.explode(failed_checks).alias("problem")).filter(
        "problem IS NOT NULL"
    )


def find_stale_runs(bars: DataFrame, min_bars: int = MIN_STALE_BARS) -> DataFrame:
    """Find runs of consecutive bars with an identical close, a sign of a stale feed or no trading.

    Most runs are one bar long, so grouping by run would put nearly every bar in a hash table.
    Run statistics are instead derived from the running counts at each run's first and last bar.
    """
    running_window = ordered_listing_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    close_changed = ~F.col("close").eqNullSafe(
        F.lag("close").over(ordered_listing_window())
    )
    with_run_bounds = bars.withColumns(
        {
            "bar_no": F.row_number().over(ordered_listing_window()),
            "idle": F.count_if(F.col("volume") == 0).over(running_window),
            "next_date": F.lead("date").over(ordered_listing_window()),
            "moved": close_changed,
        }
    ).withColumns(
        {
            "starts": F.expr("moved OR bar_no = 1"),
            "ends": F.lead("moved", 1, True).over(ordered_listing_window()),
        }
    )
    run_start = F.struct(
        F.coalesce("date", F.when(~F.col("ends"), F.col("next_date"))).alias("date"),
        "close",
        (F.col("bar_no") - 1).alias("bars_before"),
        (F.col("idle") - F.col("volume").eqNullSafe(0).cast("int")).alias(
            "idle_before"
        ),
    )
    return (
        with_run_bounds.withColumn(
            "run", F.last(F.when(F.col("starts"), run_start), True).over(running_window)
        )
        .filter("ends")
        .select(
            *LISTING_KEY,
            F.col("run.date").alias("start_date"),
            F.col("date").alias("end_date"),
            (F.col("bar_no") - F.col("run.bars_before")).cast("bigint").alias("bars"),
            "run.close",
            (F.col("idle") - F.col("run.idle_before")).alias("zero_volume_bars"),
        )
        .filter(F.col("bars") >= min_bars)
    )


def null_if_jump(log_return: Column) -> Column:
    """Return the log return, or null if its magnitude reaches the jump threshold."""
    return F.when(F.abs(log_return) < math.log(JUMP_RATIO), log_return)


def with_jumps(bars: DataFrame, min_ratio: float = JUMP_RATIO) -> DataFrame:
    """Return priced bars with the ``ratio`` to the previous close and, for jumps, their ``kind``.

    A jump that reverses on the next bar is a ``spike`` (a bad print), and the reversal is a
    ``recovery``. Any other jump is a ``level_shift``, such as a split.
    """
    direction = F.col("direction")
    jump_kind = (
        F.when(F.lead(direction).over(ordered_listing_window()) == -direction, "spike")
        .when(F.lag(direction).over(ordered_listing_window()) == -direction, "recovery")
        .when(direction.isNotNull(), "level_shift")
    )
    up_ratio = F.col("close") / F.col("prev_close")
    down_ratio = F.col("prev_close") / F.col("close")
    return (
        with_returns(bars)
        .withColumn("ratio", up_ratio)
        .withColumn(
            "direction",
            F.when(up_ratio >= min_ratio, 1).when(down_ratio >= min_ratio, -1),
        )
        .withColumn("kind", jump_kind)
        .drop("direction")
    )


def find_price_jumps(bars: DataFrame, min_ratio: float = JUMP_RATIO) -> DataFrame:
    """Return the bars that ``with_jumps`` classifies as jumps."""
    jumps = with_jumps(bars, min_ratio).filter(F.col("kind").isNotNull())
    return jumps.select(*BAR_KEY, "close", "prev_close", "ratio", "kind")


def reconcile_jumps_with_splits(
    bars: DataFrame, action_verdicts: DataFrame
) -> DataFrame:
    """Assign a reconciliation ``status`` to each bar with a price jump or a declared split.

    ``action_verdicts`` comes from ``adjust_bars``. A split is ``contradicted`` if the adjusted
    price still jumps, ``confirmed`` if it matches a level shift, and otherwise ``undetected``.
    A level shift without a split is ``undeclared``, and any other jump is ``transient``.
    """
    splits = action_verdicts.filter("reason IS NULL AND split_ratio != 1")
    declared_splits = splits.groupBy(*LISTING_KEY, F.col("falls_on").alias("date")).agg(
        F.product("split_ratio").alias("declared_ratio")
    )
    adjusted_close = F.col("close") * F.col("declared_ratio")
    prev_close = F.col("prev_close")
    residual_ratio = F.try_divide(
        F.greatest(adjusted_close, prev_close), F.least(adjusted_close, prev_close)
    )
    is_shift = F.col("kind") == "level_shift"
    status = (
        F.when(
            F.isnull("declared_ratio"),
            F.when(is_shift, "undeclared").otherwise("transient"),
        )
        .when(
            residual_ratio < JUMP_RATIO,
            F.when(is_shift, "confirmed").otherwise("undetected"),
        )
        .otherwise("contradicted")
    )
    return (
        with_jumps(bars)
        .join(declared_splits, BAR_KEY, "left")
        .filter("kind IS NOT NULL OR declared_ratio IS NOT NULL")
        .select(
            *BAR_KEY,
            "close",
            "prev_close",
            "kind",
            "declared_ratio",
            status.alias("status"),
        )
    )
