"""Full and incremental mart refreshes, both of which give the same result as a rebuild."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.functions.dates import month_range
from marketbars.marts.context import SeriesIndex, Surroundings
from marketbars.marts.facts import (
    MARTS,
    MAX_WARM_UP_BARS,
    Mart,
    join_marts,
    with_indicators,
)
from marketbars.marts.staging import stage_bars
from marketbars.runtime import cached, run_concurrently, materialize
from marketbars.schemas import BAR_KEY
from marketbars.storage.evolution import sync_columns
from marketbars.storage.raw import make_range_joiner
from marketbars.storage.table import Table
from marketbars.storage.warehouse import Warehouse

_INPUT_COLUMNS = ["close", "volume"]


def get_mart_table(warehouse: Warehouse, mart: Mart) -> Table:
    """Return the table that stores a mart."""
    return warehouse.table(
        mart.relation,
        mart.schema,
        by_month="date",
        sorted_by=["symbol", "date"],
        balanced=False,
    )


def join_bars_with_marts(
    warehouse: Warehouse,
    start_date: date | None = None,
    end_date: date = date.max,
    marts: Sequence[Mart] = MARTS,
) -> DataFrame:
    """Join the staged bars to their stored mart measures, optionally within a date range."""

    def read(table: Table) -> DataFrame:
        if start_date is None:
            return table.read()
        return table.read(table.periods(start_date, end_date)).filter(
            F.col("date").between(start_date, end_date)
        )

    stored_marts = {mart: read(get_mart_table(warehouse, mart)) for mart in marts}
    return join_marts(stage_bars(read(warehouse.raw)), stored_marts)


def full_refresh(warehouse: Warehouse, create_index: bool = False) -> None:
    """Rebuild all marts from the full raw history, overwriting all existing rows.

    The series index is rebuilt in the same pass if it exists or ``create_index`` is set. Otherwise
    the first ``refresh_changes`` builds it, so warehouses that only use full refreshes avoid the cost.
    """
    index_table = _get_series_index(warehouse).table
    index_table.recover()
    _rebuild_marts(
        warehouse, MARTS, MARTS, with_index=create_index or index_table.exists()
    )
    warehouse.pending_changes.overwrite_with([])


def refresh_changes(warehouse: Warehouse, marts: Sequence[Mart] = MARTS) -> None:
    """Incrementally apply the raw table's pending changes so that the marts match a full rebuild.

    For each symbol, only rows from its first changed date to ``MAX_WARM_UP_BARS`` bars after its last
    are replaced. Empty marts are built in full. Marts with an outdated schema are migrated first,
    without a backfill. Changes stay pending until the refresh completes, so an interrupted refresh
    is safe to rerun.
    """
    populated_flags = run_concurrently(
        warehouse.spark,
        [partial(_prepare_for_merge, warehouse, mart) for mart in marts],
    )
    if any(populated_flags):
        _merge_changes(
            warehouse,
            marts,
            [mart for mart, has_rows in zip(marts, populated_flags) if has_rows],
        )
    if not all(populated_flags):
        _rebuild_marts(
            warehouse,
            marts,
            [mart for mart, has_rows in zip(marts, populated_flags) if not has_rows],
        )
    warehouse.pending_changes.overwrite_with([])


def for_each_mart(
    warehouse: Warehouse, marts: Sequence[Mart], action: Callable[[Mart], None]
) -> None:
    """Run an action on the marts concurrently, with each mart running after its upstream mart."""

    def run_with_downstream(mart: Mart) -> None:
        action(mart)
        for candidate in marts:
            if candidate.upstream is mart:
                run_with_downstream(candidate)

    root_marts = [mart for mart in marts if mart.upstream not in marts]
    run_concurrently(
        warehouse.spark, [partial(run_with_downstream, mart) for mart in root_marts]
    )


def _get_series_index(warehouse: Warehouse) -> SeriesIndex:
    return SeriesIndex(
        warehouse.raw,
        warehouse.root,
        "series_index",
        ["symbol"],
        _INPUT_COLUMNS,
        MAX_WARM_UP_BARS,
    )


def _prepare_for_merge(warehouse: Warehouse, mart: Mart) -> bool:
    """Recover a mart's table, sync its schema if needed, and return whether it has rows."""
    table = get_mart_table(warehouse, mart)
    table.recover()
    if table.is_empty():
        return False
    if table.as_stored().schema != table.schema:
        warehouse.mark_untested()
        sync_columns(table)
    return True


def _rebuild_marts(
    warehouse: Warehouse,
    marts: Sequence[Mart],
    target_marts: Sequence[Mart],
    with_index: bool = True,
) -> None:
    def write(mart: Mart) -> None:
        get_mart_table(warehouse, mart).overwrite(mart.pick(indicators))

    warehouse.mark_untested()
    bars = stage_bars(warehouse.raw.read(), warehouse.raw.unique_by).select(
        *BAR_KEY, *_INPUT_COLUMNS
    )
    with cached(with_indicators(bars, marts)) as indicators:
        tasks = [lambda: for_each_mart(warehouse, target_marts, write)]
        if with_index:
            tasks.append(lambda: _get_series_index(warehouse).rebuild(indicators))
        run_concurrently(warehouse.spark, tasks)


def _merge_changes(
    warehouse: Warehouse, marts: Sequence[Mart], target_marts: Sequence[Mart]
) -> None:
    index = _get_series_index(warehouse)
    context = index.look_up(_merge_changed_ranges(warehouse.pending_changes.read()))
    if context:
        run_concurrently(
            warehouse.spark,
            [
                lambda: _overwrite_changed_ranges(
                    warehouse, marts, target_marts, context
                ),
                lambda: index.learn(context),
            ],
        )


def _overwrite_changed_ranges(
    warehouse: Warehouse,
    marts: Sequence[Mart],
    target_marts: Sequence[Mart],
    context: Surroundings,
) -> None:
    # Bars before a change are read only to fill window frames and cover the warm-up, then dropped.
    indicators = with_indicators(
        context.around(MAX_WARM_UP_BARS, MAX_WARM_UP_BARS), marts
    )
    indicators = materialize(indicators.filter(F.col("date") >= F.col("first_changed")))
    changes = context.entries.select("symbol", "first_changed", "last_changed")
    affected_ranges = materialize(
        _merge_changed_ranges(
            changes.union(indicators.select("symbol", "date", "date"))
        )
    )
    months_in_range = month_range(F.col("first_changed"), F.col("last_changed"))
    months = [
        row[0]
        for row in affected_ranges.select(F.explode(months_in_range))
        .distinct()
        .collect()
    ]
    range_joiner = make_range_joiner(affected_ranges)

    def write(mart: Mart) -> None:
        get_mart_table(warehouse, mart).replace_matching(
            range_joiner, mart.pick(indicators), months
        )

    warehouse.mark_untested(months)
    for_each_mart(warehouse, target_marts, write)


def _merge_changed_ranges(changes: DataFrame) -> DataFrame:
    return changes.groupBy("symbol").agg(
        F.min("first_changed").alias("first_changed"),
        F.max("last_changed").alias("last_changed"),
    )
