"""Test split and dividend adjustments against hand-computed values. All notices are synthetic."""

from datetime import datetime, time

import pytest

from marketbars.analytics.history import adjust_for_splits
from marketbars.marts import restatement
from marketbars.marts.adjustments import REASON_NOT_YET_EFFECTIVE, adjust_bars
from marketbars.marts.restatement import AdjustedMarts
from marketbars.marts.staging import stage_bars
from marketbars.quality.prices import reconcile_jumps_with_splits
from marketbars.runtime import create_literal_df
from marketbars.schemas import CORPORATE_ACTION_SCHEMA, RAW_SCHEMA
from marketbars.vendors import VN
from tests.builders import crashing, series, collect_tuples, make_weekdays

DAYS = make_weekdays(70)


def make_notices_df(spark, *notices):
    """Build corporate action notices from (symbol, ex-date, ratio, dividend, sent date) tuples.

    Dates are given as indexes into ``DAYS``.
    """
    rows = (
        (
            action_id,
            VN.source,
            symbol,
            DAYS[ex_day],
            ratio,
            dividend,
            datetime.combine(DAYS[sent_day], time()),
        )
        for action_id, (symbol, ex_day, ratio, dividend, sent_day) in enumerate(notices)
    )
    return create_literal_df(
        spark,
        (dict(zip(CORPORATE_ACTION_SCHEMA, row)) for row in rows),
        CORPORATE_ACTION_SCHEMA,
    )


def make_staged_bars(spark, **closes):
    rows = [row for symbol in closes for row in series(symbol, closes[symbol])]
    return stage_bars(create_literal_df(spark, rows, RAW_SCHEMA))


def collect_by_symbol(frame, column):
    values_by_symbol = {}
    for row in frame.orderBy("date").collect():
        values_by_symbol.setdefault(row.symbol, []).append(row[column])
    return values_by_symbol


def test_adjusts_inferred_splits_and_drops_bad_prints(spark):
    bars_df = make_staged_bars(
        spark,
        NEWEST=[100, 101, 102, 1030],
        BOTH=[100, 100, 50, 500, 50, 50],
        FLICKER=[100, 1000, 100, 1000, 100],
        SPLIT=[100, 104, 52, 51],
        REVERSE=[10, 11, 55, 54],
        TWICE=[100, 50, 25, 25],
    )
    adjusted_df = adjust_for_splits(bars_df)
    assert collect_by_symbol(adjusted_df, "close") == {
        "NEWEST": [100, 101, 102, 1030],
        "BOTH": [50] * 5,
        "FLICKER": [100] * 3,
        "SPLIT": [50, 52, 52, 51],
        "REVERSE": [50, 55, 55, 54],
        "TWICE": [25] * 4,
    }
    assert collect_by_symbol(adjusted_df, "volume")["SPLIT"] == [2000, 2000, 1000, 1000]


def test_applies_valid_actions_and_reports_unapplied_reasons(spark):
    actions_df = make_notices_df(
        spark,
        ("A", 2, 4.0, None, 0),
        (" a", 2, 2.0, None, 0),
        ("A", 4, None, 10.0, 0),
        ("A", 0, 2.0, None, 0),
        ("A", 1, None, 100.0, 0),
        ("A", 3, -1.0, None, 0),
        ("A", 5, 2.0, None, 0),
    )
    adjustment = adjust_bars(
        make_staged_bars(spark, A=[100, 80, 40, 0, 30]), actions_df
    )
    assert collect_by_symbol(adjustment.bars, "adj_close") == {
        "A": [37.5, 30, 30, 0, 30]
    }
    assert collect_by_symbol(adjustment.bars, "volume") == {
        "A": [2000, 2000, 1000, 1000, 1000]
    }
    assert collect_tuples(adjustment.unapplied, "action_id", "reason") == [
        (0, "superseded by a later notice"),
        (3, "no price before the ex-date"),
        (4, "the dividend is out of range"),
        (5, "the split ratio is not finite and positive"),
        (6, REASON_NOT_YET_EFFECTIVE),
    ]


def test_reconciles_price_jumps_with_declared_splits(spark):
    bars_df = make_staged_bars(
        spark, A=[8, 4, 4], B=[8, 4, 4], C=[8, 8, 8], D=[8, 8, 8], E=[8, 80, 8]
    )
    actions_df = make_notices_df(
        spark, ("A", 1, 2.0, None, 0), ("C", 1, 2.0, None, 0), ("D", 1, 1.1, None, 0)
    )
    assert collect_by_symbol(
        reconcile_jumps_with_splits(bars_df, adjust_bars(bars_df, actions_df).verdicts),
        "status",
    ) == {
        "A": ["confirmed"],
        "B": ["undeclared"],
        "C": ["contradicted"],
        "D": ["undetected"],
        "E": ["transient"] * 2,
    }


@pytest.mark.slow
def test_retried_update_restates_only_symbols_with_changed_factors(spark, tmp_path):
    symbols = ["CALM", "DUE", "NEW", "WITHDRAWN"]
    raw_df = create_literal_df(
        spark,
        [row for symbol in symbols for row in series(symbol, [8] * 62)],
        RAW_SCHEMA,
    )
    initial_notices = [
        ("CALM", 1, 2.0, None, 0),
        ("DUE", 61, 2.0, None, 0),
        ("WITHDRAWN", 9, 2.0, None, 1),
    ]
    all_notices_df = make_notices_df(
        spark,
        *initial_notices,
        ("NEW", 5, None, 2.0, 61),
        ("WITHDRAWN", 9, None, None, 61)
    )
    marts = AdjustedMarts(spark, str(tmp_path))
    marts.update(
        raw_df.filter(raw_df.date < DAYS[60]), make_notices_df(spark, *initial_notices)
    )
    with crashing(restatement, "refresh_changes"):
        marts.update(raw_df, all_notices_df)
    marts.update(raw_df, all_notices_df)

    assert collect_by_symbol(marts.read(), "prev_close") == {
        "CALM": [None, 4] + [8] * 60,
        "DUE": [None] + [4] * 61,
        "NEW": [None] + [6] * 5 + [8] * 56,
        "WITHDRAWN": [None] + [8] * 61,
    }
    assert collect_tuples(marts.restated_symbols.read(), "symbol") == [
        (name,) for name in symbols[1:]
    ]
