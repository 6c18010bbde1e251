"""Test the audits on a synthetic week (Monday 1 to Friday 5 January) against hand-computed values."""

from datetime import date, datetime

import pytest

from marketbars.schemas import (
    BAR_SCHEMA,
    HOLIDAY_SCHEMA,
    LANDED_SCHEMA,
    PATH_KEY,
    RAW_SCHEMA,
    RAW_KEY,
    UNIVERSE_SCHEMA,
)
from marketbars.vendors import VN
from tests.awkward_data import write_table
from tests.builders import bar, series, make_weekdays

MON, TUE, WED, THU, FRI = make_weekdays(5)


def landed(row):
    path_values = {
        path_col: row[raw_col] for path_col, raw_col in zip(PATH_KEY, RAW_KEY)
    }
    return (
        row
        | path_values
        | {"written_at": row["loaded_at"], "file_columns": list(BAR_SCHEMA)}
    )


@pytest.fixture(autouse=True)
def week(tmp_path):
    """Write the input tables for the test week.

    A and B are on the watchlist and X is not. Wednesday is a holiday, and A's Monday bar is
    loaded three times.
    """
    raw_rows = [
        *[bar("A", MON, 10)] * 2,
        bar("A", MON, 12) | {"loaded_at": datetime(2024, 1, 2)},
        bar("B", MON, 5),
        bar("A", TUE, 11) | {"loaded_at": datetime(2024, 2, 6)},
        bar("X", THU, 1),
        bar("A", FRI, 12),
    ]
    landed_rows = [bar("X", THU, 1), bar("A", FRI, 13), bar("B", FRI, 6)]
    universe_rows = [
        {"source": VN.source, "symbol": symbol} for symbol in ("A", " a", "B", " ")
    ]
    write_table(tmp_path, "raw_ohlcv", RAW_SCHEMA, raw_rows)
    write_table(tmp_path, "landed_bars", LANDED_SCHEMA, [*map(landed, landed_rows)])
    write_table(tmp_path, "symbol_universe", UNIVERSE_SCHEMA, universe_rows)
    write_table(
        tmp_path,
        "market_holidays",
        HOLIDAY_SCHEMA,
        [{"source": VN.source, "date": WED}] * 2,
    )


def test_missing_symbols(ask):
    assert ask("missing_symbols", "symbol date batch_empty") == [
        ("A", "01-04", True),
        ("B", "01-04", True),
    ]


def test_symbol_coverage(ask):
    assert ask("symbol_coverage", "date found missing_ratio status is_holiday") == [
        ("01-01", 2, 0, "pass", False),
        ("01-02", 1, 0.5, "warn", False),
        ("01-03", 0, 1, "outage", True),
        ("01-04", 0, 1, "outage", False),
        ("01-05", 1, 0.5, "warn", False),
    ]


def test_session_gaps_and_backfill_plan_exclude_holidays(ask):
    assert ask("session_gaps", "symbol prev_date missing_sessions") == [
        ("A", "01-02", 1)
    ]
    assert ask("backfill_plan", "symbol chunk_end sessions missing_sessions") == [
        ("A", "01-05", 4, 1),
        ("B", "01-05", 4, 3),
    ]


def test_partition_row_counts(ask):
    assert ask("partition_row_counts", "period row_count symbols loads") == [
        ("2024-01", 7, 3, 5),
        ("2024-01-01", 4, 2, 2),
        ("2024-01-02", 1, 1, 1),
        ("2024-01-04", 1, 1, 1),
        ("2024-01-05", 1, 1, 1),
        ("all", 7, 3, 5),
    ]


def test_universe_audit(ask):
    assert ask("universe_audit", "symbol entries raw_days status") == [
        ("A", 2, 3, "ok"),
        ("B", 1, 1, "ok"),
        ("X", 0, 1, "unwatched"),
    ]


def test_raw_duplicate_keys(ask):
    columns = "symbol copies versions min_close newest_close lowest_is_outdated"
    assert ask("raw_duplicate_keys", columns) == [("A", 3, 2, 10, 12, True)]


def test_late_arrival_report_counts_only_first_loads(ask):
    columns = "bars late_bars over_30_days over_60_days mean_lag_days max_lag_days"
    assert ask("late_arrival_report", columns) == [(5, 1, 1, 0, 7, 35)]


def test_reconciles_landing_with_raw(ask):
    assert ask("reconcile_landing_raw", "symbol date status") == [
        ("A", "01-05", "different"),
        ("B", "01-05", "not_loaded"),
    ]


def test_price_audits(ask, tmp_path):
    rows = series("FLAT", [4, 4, 4, 4, 5, 5, 5, 5, 5]) + series(
        "JUMPY", [4, 7, 4, 4, 2, 2]
    )
    rows += [
        bar("ODD", date(2024, 1, 6), 3, volume=-1),
        bar("ODD", MON, 3) | {"open": 4.0},
    ]
    write_table(tmp_path, "raw_ohlcv", RAW_SCHEMA, rows)
    assert ask("stale_price_runs", "symbol start_date bars close") == [
        ("FLAT", "01-05", 5, 5)
    ]
    assert ask("price_jump_suspects", "date kind") == [
        ("01-02", "spike"),
        ("01-03", "recovery"),
        ("01-05", "level_shift"),
    ]
    assert ask("bar_consistency_report", "date problem") == [
        ("01-01", "open_outside"),
        ("01-06", "negative_volume"),
        ("01-06", "weekend"),
    ]
