"""Tests for mart formulas (against hand-computed values) and the three refresh strategies."""

import math
import random
from datetime import date

import pyarrow.parquet as pq
import pytest

from marketbars.marts import catalog
from marketbars.marts.facts import (
    MARTS,
    MOVING_AVERAGES,
    RETURNS,
    VOLATILITY,
    VOLUME_ANOMALY,
)
from marketbars.marts.lookback import refresh_with_lookback
from marketbars.marts.refresh import full_refresh, get_mart_table, refresh_changes
from marketbars.marts.staging import stage_bars
from marketbars.runtime import create_literal_df, make_unique_name
from marketbars.schemas import BAR_SCHEMA, RAW_SCHEMA
from marketbars.storage.raw import compute_changed_ranges
from marketbars.storage.table import Table
from marketbars.storage.warehouse import Warehouse
from marketbars.vendors import INTL
from tests.builders import (
    bar,
    crashing,
    list_data_files,
    series,
    collect_tuples,
    make_weekdays,
)
from tests.comparison import assert_same_rows


def make_staged_bars(spark, rows):
    return stage_bars(create_literal_df(spark, rows, RAW_SCHEMA))


def make_rising_bars(length=60):
    """Build bars with closes of 101, 102, etc. Bar 21 has 2x normal volume, bar 45 just over 2x."""
    rows = series("RAMP", range(101, 101 + length))
    rows[20]["volume"], rows[44]["volume"] = 2000, 2001
    return rows


def rebuild_mart(mart, bars_df):
    return mart.build(
        rebuild_mart(mart.upstream, bars_df) if mart.upstream else bars_df
    )


def assert_marts_match_rebuild(warehouse):
    bars_df = stage_bars(warehouse.raw.read())
    for mart in MARTS:
        assert_same_rows(
            get_mart_table(warehouse, mart).read(), rebuild_mart(mart, bars_df)
        )


@pytest.fixture
def monthly(warehouse):
    """Return a warehouse with a month-partitioned raw table, so long histories stay fast."""
    return Warehouse(
        warehouse.spark,
        warehouse.root,
        warehouse.table("raw", BAR_SCHEMA, by_month="date"),
    )


def replace_raw_rows(warehouse, old_rows, new_rows):
    """Overwrite the raw table and record the changed ranges, as a load would."""
    changed_rows = [row for row in old_rows if row not in new_rows] + [
        row for row in new_rows if row not in old_rows
    ]
    warehouse.pending_changes.append(
        compute_changed_ranges(
            create_literal_df(warehouse.spark, changed_rows, RAW_SCHEMA)
        )
    )
    warehouse.raw.overwrite(create_literal_df(warehouse.spark, new_rows, RAW_SCHEMA))


@pytest.mark.parametrize(
    ("mart", "rows", "first_day", "first_values"),
    [
        (RETURNS, 59, date(2024, 1, 2), (102, 101, 1 / 101)),
        (MOVING_AVERAGES, 10, date(2024, 3, 11), (151, 141.5, 126.5)),
        (VOLATILITY, 39, date(2024, 1, 30), (0.000478672, 0.007598688)),
        (VOLUME_ANOMALY, 40, date(2024, 1, 29), (2000, 1000, False)),
    ],
)
def test_warm_up_period_and_first_row_values(
    spark, mart, rows, first_day, first_values
):
    result = (
        rebuild_mart(mart, make_staged_bars(spark, make_rising_bars()))
        .orderBy("date")
        .collect()
    )
    assert (len(result), result[0].date) == (rows, first_day)
    assert result[0][3:] == pytest.approx(first_values, rel=1e-5)


def test_flags_only_volume_strictly_above_twice_the_mean(spark):
    flagged_df = VOLUME_ANOMALY.build(
        make_staged_bars(spark, make_rising_bars())
    ).filter("is_volume_anomaly")
    assert collect_tuples(flagged_df, "date") == [(date(2024, 3, 1),)]


def test_nan_close_only_affects_windows_containing_it(spark):
    closes = [10.0] * 55 + [math.nan] + [10.0] * 25
    averages = (
        MOVING_AVERAGES.build(make_staged_bars(spark, series("A", closes)))
        .orderBy("date")
        .collect()
    )
    assert [math.isnan(row.ma_20) for row in averages] == [False] * 5 + [True] * 20 + [
        False
    ] * 6


def test_staging_deduplicates_by_lowest_close_and_breaks_ties(spark):
    day = date(2024, 1, 2)
    rows = [
        bar("A", day, 10, 1),
        bar("A", day, 9, 7),
        bar("A", day, 9, 5),
        bar("A", day, math.nan),
    ]
    assert collect_tuples(make_staged_bars(spark, rows), "close", "volume") == [(9, 5)]


def test_incremental_refresh_fills_gap_left_by_lookback_refresh(spark, monthly):
    averages_table = get_mart_table(monthly, MOVING_AVERAGES)
    for length in (60, 70):
        refresh_with_lookback(
            monthly,
            make_staged_bars(spark, make_rising_bars(length)),
            [MOVING_AVERAGES],
        )
    days = make_weekdays(70)
    assert {day for (day,) in collect_tuples(averages_table.read(), "date")} == {
        *days[50:60],
        *days[65:],
    }

    replace_raw_rows(monthly, make_rising_bars(60), make_rising_bars(70))
    refresh_changes(monthly)
    assert_marts_match_rebuild(monthly)


@pytest.mark.slow
def test_refresh_reads_only_required_raw_partitions(monthly, monkeypatch):
    days = make_weekdays(400)
    scanned_months = set()
    original_read = Table.read

    def spy_read(table, periods=None):
        periods = periods and list(periods)
        if table is monthly.raw:
            scanned_months.update(table.periods() if periods is None else periods)
        return original_read(table, periods)

    def refresh_and_get_scanned_months(old_rows, new_rows):
        replace_raw_rows(monthly, old_rows, new_rows)
        scanned_months.clear()
        refresh_changes(monthly)
        months = sorted(f"{month:%y%m}" for month in scanned_months)
        assert_marts_match_rebuild(monthly)
        return months

    monkeypatch.setattr(Table, "read", spy_read)
    rows_v1 = series("DAILY", range(1, 400)) + series("HALTED", range(1, 100))
    refresh_and_get_scanned_months([], rows_v1)
    rows_v2 = rows_v1 + [
        bar(symbol, days[-1], 7) for symbol in ("DAILY", "HALTED", "NEW")
    ]
    assert refresh_and_get_scanned_months(rows_v1, rows_v2) == ["2507"]

    # This change is too far back for the stored tail to cover, so the refresh must use the
    # monthly row counts to find the required partitions across the trading halt.
    rows_v3 = [
        row
        for row in rows_v2
        if row["symbol"] != "HALTED" or row["date"] not in days[70:99]
    ]
    assert refresh_and_get_scanned_months(rows_v2, rows_v3) == [
        "2401",
        "2402",
        "2403",
        "2404",
        "2405",
        "2507",
    ]
    assert refresh_and_get_scanned_months(
        rows_v3, [*rows_v3, bar("HALTED", days[-2], 3)]
    ) == ["2507"]


@pytest.mark.slow
def test_incremental_refresh_migrates_all_files_to_current_schema(spark, monthly):
    replace_raw_rows(monthly, [], make_rising_bars(60))
    full_refresh(monthly)
    table = get_mart_table(monthly, RETURNS)
    old_schema_df = RETURNS.build(make_staged_bars(spark, make_rising_bars(60))).drop(
        "prev_close"
    )
    monthly.table(table.name, dict(old_schema_df.dtypes), by_month="date").overwrite(
        old_schema_df
    )

    replace_raw_rows(monthly, make_rising_bars(60), make_rising_bars(61))
    with crashing(Table, "_publish", when=lambda target, _: target.name == table.name):
        refresh_changes(monthly)
    refresh_changes(monthly)
    assert {tuple(pq.read_schema(file).names) for file in list_data_files(table)} == {
        (*table.schema,)
    }
    assert collect_tuples(table.read(), "prev_close") == [(160,)] + [(None,)] * 59


@pytest.mark.slow
def test_interrupted_refresh_recovers_and_rewrites_only_affected_partitions(monthly):
    old_rows = series("A", range(1, 301))
    new_rows = [
        row | {"close": 5.0} if row["date"] == date(2024, 6, 3) else row
        for row in old_rows
    ]
    replace_raw_rows(monthly, [], old_rows)
    full_refresh(monthly)
    averages_table = get_mart_table(monthly, MOVING_AVERAGES)
    files_before = list_data_files(averages_table)

    replace_raw_rows(monthly, old_rows, new_rows)
    with crashing(
        Table, "_publish", when=lambda table, _: table.name == VOLATILITY.relation
    ):
        refresh_changes(monthly)
    refresh_changes(monthly)
    assert_marts_match_rebuild(monthly)
    files_after = list_data_files(averages_table)
    assert {file.parent.name for file in files_after - files_before} == {
        f"month=2024-0{month}-01" for month in (6, 7, 8)
    }
    refresh_changes(monthly)
    assert list_data_files(averages_table) == files_after


@pytest.mark.slow
def test_publish_reflects_rebuild_and_enforces_namespace_ownership(
    spark, monthly, tmp_path
):
    namespace = make_unique_name("bars")
    spark.sql(f"CREATE DATABASE {namespace}")
    for rows in (make_rising_bars(), series("B", [1, 2]) * 2 + series("B", [3], INTL)):
        monthly.raw.overwrite(create_literal_df(spark, rows, RAW_SCHEMA))
        full_refresh(monthly)
        catalog.publish(monthly, namespace)

    assert_same_rows(
        spark.table(f"{namespace}.int_ohlcv_unioned"), make_staged_bars(spark, rows)
    )
    assert spark.sql(f"SELECT * FROM {namespace}.fct_daily_returns").count() == 2
    assert spark.sql(f"SELECT * FROM {namespace}.fct_moving_averages").count() == 0
    with pytest.raises(catalog.NamespaceError):
        catalog.publish(Warehouse(spark, str(tmp_path / "other")), namespace)
