"""Exact search for listings with correlated returns.

Correlations are computed as matrix products over fixed-size tiles, and only linked pairs (those
that meet the criteria) are emitted as rows.

For series with identical dates, the correlation is the cosine of the angle between the centred
series, and angles satisfy the triangle inequality. Two series therefore cannot be linked if their
angles to the market differ by more than ``acos(min_correlation)``. Series are sorted into blocks by
calendar and angle, and tiles containing only such pairs are pruned. Series with different dates are
correlated over their common dates. The bound does not apply to them, so their tiles are never
pruned.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.numbers import is_finite
from marketbars.marts.listings import MIN_RETURNS, with_returns
from marketbars.operators.arrays import collect_series
from marketbars.operators.components import find_connected_components
from marketbars.operators.joins import broadcast_if_small, allow_skew_split
from marketbars.operators.ordering import with_position
from marketbars.operators.tiles import BLOCK_SIZE, Block, compare_stored_blocks
from marketbars.runtime import materialize
from marketbars.schemas import LISTING_KEY

# Below this fraction of the mean square, a one-pass variance suffers catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4
# Margin for rounding error, in radians, when pruning pairs by angle.
_ANGLE_TOLERANCE = 1e-4


@dataclass(frozen=True)
class LinkRule:
    """Thresholds that two listings in the same market must meet to be linked."""

    min_correlation: float = 0.8
    min_common_days: int = MIN_RETURNS

    def pairs(self, left: Block, right: Block) -> dict[str, np.ndarray]:
        """Return the linked pairs in a tile."""
        rows, columns, common_days, correlations = self._links(left, right)
        left_symbols = left.symbols[rows]
        right_symbols = right.symbols[columns]
        return {
            "symbol_a": np.minimum(left_symbols, right_symbols),
            "symbol_b": np.maximum(left_symbols, right_symbols),
            "common_days": common_days.astype("int64"),
            "correlation": correlations,
        }

    def local_groups(self, left: Block, right: Block) -> dict[str, np.ndarray]:
        """Return each linked symbol's degree and component root (``hub``) within a tile."""
        rows, columns, _, _ = self._links(left, right)
        symbols = left.symbols
        if right is not left:
            symbols, columns = np.append(symbols, right.symbols), columns + len(symbols)
        degrees = np.bincount(np.append(rows, columns), minlength=len(symbols))
        roots = _label_connected_components(len(symbols), rows, columns)
        is_linked = degrees > 0
        return {
            "symbol": symbols[is_linked],
            "hub": symbols[roots[is_linked]],
            "links": degrees[is_linked],
        }

    def _links(self, left: Block, right: Block) -> list[np.ndarray]:
        """Return the row index, column index, common day count and correlation of each link."""
        strip_links = []
        for strip in left.strips():
            common_days, correlations = _correlate(
                left, strip, right, self.min_common_days
            )
            rows, columns = np.nonzero(correlations >= self.min_correlation)
            if right is left:
                upper_triangle = rows + strip.start < columns
                rows = rows[upper_triangle]
                columns = columns[upper_triangle]
            strip_links.append(
                (
                    rows + strip.start,
                    columns,
                    common_days[rows, columns],
                    correlations[rows, columns],
                )
            )
        return [np.concatenate(arrays) for arrays in zip(*strip_links)]


def correlated_pairs(
    bars: DataFrame, rule: LinkRule = LinkRule(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return all linked pairs within each market, ordered so that ``symbol_a < symbol_b``."""
    pair_schema = {
        "symbol_a": "string",
        "symbol_b": "string",
        "common_days": "bigint",
        "correlation": "double",
    }
    series = assign_blocks_by_angle(bars, rule, block_size)
    return compare_stored_blocks(
        series, ["market"], "daily_return", rule.pairs, pair_schema
    )


def comovement_groups(
    bars: DataFrame, rule: LinkRule = LinkRule(), block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Assign each listing to its connected component of links, identified by the lowest symbol.

    Each tile emits one row per linked symbol rather than one per link, so even a very large group
    of near-identical series does not produce a row per pair.
    """
    member_schema = {"symbol": "string", "hub": "string", "links": "bigint"}
    listings = _collect_return_series(bars)
    series = _assign_blocks(listings, rule, block_size)
    tile_components = materialize(
        compare_stored_blocks(
            series, ["market"], "daily_return", rule.local_groups, member_schema
        )
    )
    edges = tile_components.select(
        "market", F.col("symbol").alias("a"), F.col("hub").alias("b")
    )
    roots = find_connected_components(edges, ["market"]).toDF(
        *LISTING_KEY, "group_symbol"
    )
    group_key = ["market", "group_symbol"]
    member_counts = roots.groupBy(*group_key).agg(F.count("*").alias("others"))
    return (
        listings.select(*LISTING_KEY)
        .join(
            tile_components.groupBy(*LISTING_KEY).agg(F.sum("links").alias("links")),
            LISTING_KEY,
            "left",
        )
        .join(roots, LISTING_KEY, "left")
        .withColumn("group_symbol", F.coalesce("group_symbol", "symbol"))
        .join(allow_skew_split(member_counts), group_key, "left")
        .select(
            *LISTING_KEY,
            "group_symbol",
            (F.zeroifnull("others") + 1).alias("group_size"),
            F.zeroifnull("links").alias("links"),
        )
    )


def assign_blocks_by_angle(
    bars: DataFrame, rule: LinkRule, block_size: int
) -> DataFrame:
    """Return the candidate series with their ``block`` and blocks to compare (``partners``)."""
    return _assign_blocks(_collect_return_series(bars), rule, block_size)


def _collect_return_series(bars: DataFrame) -> DataFrame:
    """Collect each priced listing's returns into arrays, which are empty if it has only one bar."""
    series = collect_series(with_returns(bars), "daily_return")
    without_first_bar = {
        name: F.slice(name, 2, F.size(name)) for name in ("date", "daily_return")
    }
    return materialize(series.withColumns(without_first_bar))


def _assign_blocks(listings: DataFrame, rule: LinkRule, block_size: int) -> DataFrame:
    sort_columns = ["calendar", "angle", "symbol"]
    ranked = with_position(_add_market_angles(listings, rule), ["market"], sort_columns)
    series = ranked.withColumn("block", F.floor((F.col("position") - 1) / block_size))
    is_bounded = (F.min("calendar") == F.max("calendar")) & (
        F.count("angle") == F.count("*")
    )
    block_stats = series.groupBy("market", "block").agg(
        F.when(is_bounded, F.min("calendar")).alias("calendar"),
        F.min("angle").alias("least"),
        F.max("angle").alias("greatest"),
        F.floor((F.max("group_size") - 1) / block_size).alias("last_block"),
    )

    def can_prune(other_block: Column) -> Column:
        angle_gap = F.greatest(
            other_block["least"] - F.col("greatest"),
            F.col("least") - other_block["greatest"],
        )
        return F.isnotnull("calendar") & (
            angle_gap > math.acos(rule.min_correlation) + _ANGLE_TOLERANCE
        )

    calendar_window = Window.partitionBy("market", "calendar")
    same_calendar_blocks = F.collect_list(F.struct("block", "least", "greatest")).over(
        calendar_window
    )
    pruned_blocks = F.filter("alike", can_prune)["block"]
    partners = block_stats.withColumn("alike", same_calendar_blocks).select(
        "market",
        "block",
        F.array_except(F.sequence(F.lit(0), "last_block"), pruned_blocks).alias(
            "partners"
        ),
    )
    return series.join(broadcast_if_small(materialize(partners)), ["market", "block"])


def _add_market_angles(listings: DataFrame, rule: LinkRule) -> DataFrame:
    """Drop short or constant series and add each remaining series' ``angle`` to the market.

    ``calendar`` is a hash of the series' dates. The angle is null if it is numerically unreliable.
    """
    is_non_constant = F.array_min("daily_return") < F.array_max("daily_return")
    series = listings.filter((F.size("date") >= rule.min_common_days) & is_non_constant)

    returns = series.select(
        *LISTING_KEY, F.inline(F.arrays_zip("date", "daily_return"))
    )
    advancer_share = F.avg((F.col("daily_return") > 0).cast("int")).alias("rising")
    # Small enough to broadcast: one row per market and date.
    market_breadth = F.broadcast(returns.groupBy("market", "date").agg(advancer_share))
    variance = F.var_pop("daily_return")
    is_stable = is_finite(variance) & (
        variance > _CANCELLATION_THRESHOLD * F.avg(F.col("daily_return") ** 2)
    )
    stddev_product = F.sqrt(variance * F.var_pop("rising"))
    cosine = F.try_divide(F.covar_pop("daily_return", "rising"), stddev_product)
    angles = (
        returns.join(market_breadth, ["market", "date"])
        .groupBy(*LISTING_KEY)
        .agg(F.when(is_stable & (F.abs(cosine) <= 1), F.acos(cosine)).alias("angle"))
    )
    calendar_hash = F.sha2(F.col("date").cast("string"), 256)
    return materialize(
        series.join(angles, LISTING_KEY).withColumn("calendar", calendar_hash)
    )


def _correlate(
    left: Block, strip: slice, right: Block, min_days: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a strip's common day counts and Pearson correlations with a block (NaN if undefined)."""
    x = left.values[strip]
    mask_x = left.present[strip]
    y = right.values
    mask_y = right.present
    common_days = mask_x @ mask_y.T
    sum_x, sum_y = x @ mask_y.T, mask_x @ y.T
    squares_x = common_days * (x**2 @ mask_y.T)
    squares_y = common_days * (mask_x @ (y**2).T)
    scaled_var_x = squares_x - sum_x**2
    scaled_var_y = squares_y - sum_y**2
    with np.errstate(all="ignore"):
        correlations = (common_days * (x @ y.T) - sum_x * sum_y) / np.sqrt(
            scaled_var_x * scaled_var_y
        )
    correlations[common_days < min_days] = np.nan

    is_unstable = (scaled_var_x < _CANCELLATION_THRESHOLD * squares_x) | (
        scaled_var_y < _CANCELLATION_THRESHOLD * squares_y
    )
    for row, column in zip(*np.nonzero(is_unstable & (common_days >= min_days))):
        common_mask = mask_x[row] * mask_y[column] > 0
        a, b = x[row, common_mask], y[column, common_mask]
        correlations[row, column] = (
            np.corrcoef(a, b)[0, 1] if np.ptp(a) and np.ptp(b) else np.nan
        )
    return common_days, np.minimum(correlations, 1.0)


def _label_connected_components(
    count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each of ``count`` nodes with the lowest node index in its connected component."""
    labels = np.arange(count)
    while (labels[src] != labels[dst]).any():
        np.minimum.at(labels, src, labels[dst])
        np.minimum.at(labels, dst, labels[src])
        labels = labels[labels]
    return labels
