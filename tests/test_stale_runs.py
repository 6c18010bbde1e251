"""Tests for detecting runs of consecutive identical closes, using synthetic series."""

from marketbars.marts.staging import map_source_to_market
from marketbars.quality.prices import find_stale_runs
from marketbars.runtime import create_literal_df
from marketbars.schemas import RAW_SCHEMA
from tests.builders import bar, collect_tuples, make_weekdays


def test_finds_stale_runs_without_hash_aggregate(spark, capsys):
    days = make_weekdays(7)
    closes = [1, 1, 2, 3, 1, 1, 1]
    volumes = [0, 5, 0, 5, 0, 5, 0]
    rows = [bar("A", *values) for values in zip(days, closes, volumes)]
    runs_df = find_stale_runs(
        map_source_to_market(create_literal_df(spark, rows, RAW_SCHEMA)), min_bars=2
    )
    assert collect_tuples(
        runs_df, "start_date", "end_date", "bars", "close", "zero_volume_bars"
    ) == [
        (days[0], days[1], 2, 1, 1),
        (days[4], days[6], 3, 1, 2),
    ]
    runs_df.explain()
    assert "HashAggregate" not in capsys.readouterr().out
