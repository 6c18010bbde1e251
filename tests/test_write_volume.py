"""Tests that writing and restating history avoids unnecessary shuffles, using synthetic bars."""

from marketbars.marts.facts import MARTS, RETURNS
from marketbars.marts.lookback import refresh_with_lookback
from marketbars.marts.refresh import full_refresh, get_mart_table
from marketbars.marts.staging import stage_bars
from marketbars.runtime import materialize, create_literal_df
from marketbars.schemas import RAW_SCHEMA
from marketbars.storage.raw import compute_changed_ranges, make_range_joiner
from marketbars.storage.warehouse import Warehouse
from marketbars.streaming.marts import get_bar_table
from tests.builders import series, collect_tuples
from tests.work import shuffle_totals


def history(spark):
    return create_literal_df(
        spark, [row for s in "ABCDE" for row in series(s, range(1, 81))], RAW_SCHEMA
    )


def test_restating_a_symbol_does_not_shuffle_mart_rows(spark, warehouse):
    table = get_mart_table(warehouse, RETURNS)
    returns_df = materialize(RETURNS.build(stage_bars(history(spark))))
    restated_df = returns_df.filter("symbol = 'A'").withColumn(
        "close", -returns_df.close
    )
    join_ranges = make_range_joiner(materialize(compute_changed_ranges(restated_df)))
    with shuffle_totals(spark) as shuffle_metrics:
        table.overwrite(returns_df)
        table.replace_matching(join_ranges, restated_df, table.periods())
    expected_df = returns_df.filter("symbol != 'A'").union(restated_df)
    assert collect_tuples(table.read(), "*") == collect_tuples(expected_df, "*")
    assert shuffle_metrics["rows"] < restated_df.count()


def test_refresh_does_not_restage_streamed_bars(spark, warehouse):
    bar_table = get_bar_table(warehouse, "bars")
    history_df = history(spark)
    bar_table.overwrite(history_df)
    with shuffle_totals(spark) as shuffle_metrics:
        full_refresh(Warehouse(spark, warehouse.root, raw=bar_table))
    assert get_mart_table(warehouse, RETURNS).read().count() == 5 * 79
    assert shuffle_metrics["rows"] == history_df.count()


def test_lookback_marts_share_one_pass_over_the_bars(spark, warehouse):
    history_df = history(spark)
    with shuffle_totals(spark) as shuffle_metrics:
        refresh_with_lookback(warehouse, stage_bars(history_df))
    for mart in MARTS:
        assert get_mart_table(warehouse, mart).read().count() == 5 * (
            80 - mart.warm_up_bars
        )
    # Allow three shuffles: one for staging, one to partition by symbol, and one for the mart
    # that reads the stored returns.
    assert shuffle_metrics["rows"] <= 3 * history_df.count()


def test_full_refresh_shuffles_once_to_stage_and_once_by_symbol(spark, warehouse):
    raw_table = warehouse.table("history", RAW_SCHEMA)
    history_df = history(spark)
    raw_table.overwrite(history_df)
    with shuffle_totals(spark) as shuffle_metrics:
        full_refresh(Warehouse(spark, warehouse.root, raw=raw_table))
    assert shuffle_metrics["rows"] == 2 * history_df.count()
