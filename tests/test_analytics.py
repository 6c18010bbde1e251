"""Test dashboard, event and risk queries on synthetic series against hand-computed values.

Every series starts on Monday 1 January 2024, so its 21st bar is on 29 January and its 51st on
11 March.
"""

import math
from datetime import date, datetime

import numpy as np
import pytest

from marketbars.schemas import HOLIDAY_SCHEMA, RAW_SCHEMA, UNIVERSE_SCHEMA
from marketbars.vendors import INTL, VN
from tests.awkward_data import write_table
from tests.builders import bar, series


@pytest.fixture
def given(tmp_path):
    """Return a function that concatenates lists of rows and writes them as the raw table."""
    return lambda *row_lists: write_table(
        tmp_path, "raw_ohlcv", RAW_SCHEMA, sum(row_lists, [])
    )


def make_bars_after_baseline(symbol, closes, volumes):
    """Build 20 baseline bars (close 10, volume 1000) followed by the given closes and volumes."""
    rows = series(symbol, [10] * 20 + closes)
    return [
        row | {"volume": volume} for row, volume in zip(rows, [1000] * 20 + volumes)
    ]


def test_symbol_series_includes_only_watchlist_symbols(ask, given, tmp_path):
    given(series("A", [10] * 50 + [30]), series("UNWATCHED", [1, 2]))
    write_table(
        tmp_path,
        "symbol_universe",
        UNIVERSE_SCHEMA,
        [{"source": VN.source, "symbol": "a"}] * 2,
    )
    date_filter = "date IN ('2024-01-02', '2024-03-11')"
    assert ask("symbol_series", "metric point_no value", date_filter) == [
        ("change_pct", 1, 0),
        ("change_pct", 50, 200),
        ("close", 1, 30),
        ("ma_20", 1, 11),
        ("ma_50", 1, 10.4),
        ("volatility_20d_annualized", 30, pytest.approx(math.sqrt(0.2 * 252))),
    ]


def test_anomaly_days_episodes_and_event_study(ask, given):
    given(
        make_bars_after_baseline("B", [20, 10, 10], [3000, 4400, 1000]),
        make_bars_after_baseline("A", [10], [2500]),
    )
    assert ask("anomaly_days", "list_position symbol date volume_ratio") == [
        (1, "B", "01-30", 4),
        (2, "A", "01-29", 2.5),
        (3, "B", "01-29", 3),
    ]
    assert ask(
        "anomaly_episodes", "symbol bars total_volume peak_date baseline_volume"
    ) == [
        ("A", 1, 2500, "01-29", 1000),
        ("B", 2, 7400, "01-30", 1000),
    ]
    assert ask(
        "anomaly_event_study", "bar_offset events median_abs_return", "bar_offset >= 0"
    ) == [
        (0, 3, 0.5),
        (1, 2, 0.25),
        (2, 1, 0),
    ]


def test_market_summaries(ask, given):
    closes = {"A": 40, "B": 40, "C": 10, "D": 2.5, "E": 80}
    given(*(series(symbol, [10, close]) for symbol, close in closes.items()))
    assert ask("top_movers", "side place symbol daily_return") == [
        ("gainer", 1, "E", 7),
        ("gainer", 2, "A", 3),
        ("gainer", 3, "B", 3),
        ("loser", 1, "D", -0.75),
    ]
    assert ask(
        "market_breadth", "date advancers decliners unchanged median_return"
    ) == [
        ("01-01", 0, 0, 0, None),
        ("01-02", 3, 1, 1, 3),
    ]
    assert ask("market_index", "members day_factor index_level") == [(5, 2, 200)]


def test_latest_snapshot_keeps_delisted_symbols(ask, given):
    given(series("A", [9, 4, 5]), [bar("A", date(2023, 1, 4), 99)], series("GONE", [7]))
    assert ask(
        "latest_snapshot", "symbol daily_return ma_20 high_52w low_52w days_behind"
    ) == [
        ("A", 0.25, None, 9, 4, 0),
        ("GONE", None, None, 7, 7, 2),
    ]


def test_equal_moving_averages_are_not_a_crossover(ask, given):
    given(series("A", [10] * 50 + [12, 8, 12, 4, 20]))
    assert ask("ma_crossovers", "date direction ma_20 days_since_previous") == [
        ("03-14", "down", 9.8, None),
        ("03-15", "up", 10.3, 1),
    ]


def test_point_in_time_snapshot_excludes_later_corrections(ask, given):
    correction = bar("A", date(2024, 1, 2), 5) | {"loaded_at": datetime(2024, 2, 1)}
    given(series("A", [8, 9]), [correction])
    assert ask("point_in_time_snapshot", "as_of known_bars close") == [
        ("01-31", 2, 9),
        ("02-29", 2, 5),
    ]


def test_forward_filled_sessions_and_period_bars(ask, given, tmp_path):
    given(series("A", [8, 0, 0, 12, 10, 15]))
    holiday = {"source": VN.source, "date": date(2024, 1, 3)}
    write_table(tmp_path, "market_holidays", HOLIDAY_SCHEMA, [holiday])
    assert ask("fill_missing_sessions", "date close volume", "is_filled") == [
        ("01-02", 8, 0)
    ]
    assert ask(
        "period_bars", "period period_start open high close volume period_return"
    ) == [
        ("month", "01-01", 8, 15, 15, 4000, None),
        ("week", "01-01", 8, 12, 10, 3000, None),
        ("week", "01-08", 15, 15, 15, 1000, 0.5),
    ]


def test_max_drawdown_and_recovery_date(ask, given):
    given(series("A", [8, 10, 10, 6, 6, 10, 7]), series("RISING", [1, 2]))
    assert ask(
        "max_drawdown", "symbol max_drawdown peak_date trough_date recovery_date"
    ) == [
        ("A", 0.4, "01-02", "01-04", "01-08"),
        ("RISING", 0, None, None, None),
    ]


def test_rolling_beta_of_inverse_and_flat_series(ask, given):
    returns = np.array([0] + [0.01, -0.02, 0.03] * 20)
    benchmark = series("ZQIX0", np.cumprod(1 + returns), INTL)
    given(
        benchmark,
        series("MIRROR", np.cumprod(1 - 2 * returns)),
        series("FLAT", [5] * 61),
    )
    assert ask("rolling_beta", "symbol beta correlation") == [
        ("FLAT", 0, None),
        ("MIRROR", -2, -1),
        ("ZQIX0", 1, 1),
    ]


def test_value_at_risk_is_thirteenth_worst_return(ask, given):
    factors = [1] + [0.5] * 12 + [0.75] + [1] * 239 + [0.25]
    given(series("A", np.cumprod(factors)))
    assert ask("value_at_risk", "var_95 expected_shortfall_95 breach") == [
        (0.25, pytest.approx(6.25 / 13), True)
    ]


def test_exponential_indicators(ask, given):
    given(series("A", [21, 42, 42]))
    assert ask("exponential_indicators", "date ema_20 ewma_volatility") == [
        ("01-01", 21, None),
        ("01-02", 23, pytest.approx(math.sqrt(252))),
        ("01-03", pytest.approx(23 + 38 / 21), pytest.approx(math.sqrt(0.94 * 252))),
    ]


def test_clipped_volatility_removes_masked_outlier_in_second_round(ask, given):
    given(series("A", [1] * 29 + [2, 200]))
    columns = "return_count kept_count rounds volatility_annualized"
    assert ask("clipped_volatility", columns) == [(30, 28, 2, 0)]
