"""Tests for daily job and backfill behavior on validation failures and crashes."""

from datetime import date

import pytest

from marketbars.marts.facts import RETURNS
from marketbars.marts.refresh import get_mart_table, refresh_changes
from marketbars.plans import queries
from marketbars.plans.backfill import Backfill, split_into_chunks
from marketbars.runtime import create_literal_df
from marketbars.schemas import HOLIDAY_SCHEMA, RAW_SCHEMA
from marketbars.vendors import INTL, VN
from tests.builders import (
    crashing,
    list_data_files,
    make_extracts,
    response,
    collect_tuples,
    make_watch_list,
    make_weekdays,
)

DAYS = make_weekdays(6)
OLD_DAYS = make_weekdays(60, date(2023, 10, 2))
SYMBOLS = {VN: "AB", INTL: "XY"}


def responses(spark, without=(), extra=()):
    """Build one fetch per watch list symbol and day, except (vendor, day) pairs in `without`."""
    rows = {
        vendor: [
            response(vendor, 100 * day.day + ord(symbol), symbol, day)
            for day in DAYS
            for symbol in symbols
            if (vendor, day) not in without
        ]
        for vendor, symbols in SYMBOLS.items()
    }
    return make_extracts(spark, {VN: [*rows[VN], *extra], INTL: rows[INTL]})


def make_backfill_job(warehouse, extracts, chunk_days):
    watch_list_df = make_watch_list(warehouse.spark, SYMBOLS)
    holidays_df = create_literal_df(
        warehouse.spark, [{"source": VN.source, "date": DAYS[0]}], HOLIDAY_SCHEMA
    )
    return Backfill(
        warehouse, extracts, watch_list_df, holidays_df, DAYS[0], DAYS[-1], chunk_days
    )


def test_chunks_align_to_range_start_and_last_chunk_is_truncated():
    chunks = split_into_chunks(date(2024, 1, 1), date(2024, 3, 31), 30)
    assert [str(chunk.end)[5:] for chunk in chunks] == [
        "01-30",
        "02-29",
        "03-30",
        "03-31",
    ]
    assert split_into_chunks(date(2024, 1, 2), date(2024, 1, 1), 30) == []


def test_blank_date_range_skips_backfill(spark):
    assert queries.backfill(spark, "never read", start=" ", end="2024-01-01").isEmpty()


@pytest.mark.slow
def test_backfill_stops_at_first_failed_quality_check(spark, warehouse):
    invalid_row = response(VN, 9999, "B", DAYS[1], volume="-1")
    extracts = responses(spark, without=[(INTL, DAYS[1])], extra=[invalid_row])
    job = make_backfill_job(warehouse, extracts, chunk_days=3)
    report = job.run().orderBy("chunk_no", "source", "date").collect()
    assert [(row.status, row.row_count) for row in report] == [
        *[("loaded", 1)] * 2,
        ("loaded", 2),
        ("failed", 0),
        *[("not_reached", 0)] * 7,
    ]
    [dropped] = job.dropped_symbols.read().collect()
    assert (dropped.symbol, dropped.chunk_no) == ("B", 1) and "volume" in dropped.reason


@pytest.mark.slow
def test_restarted_backfill_skips_completed_chunks(spark, warehouse):
    saturday = date(2024, 1, 6)
    extracts = responses(spark, extra=[response(VN, 1, "A", saturday)])
    with crashing(Backfill, "load", when=lambda job, chunk, sources: chunk.number == 2):
        make_backfill_job(warehouse, extracts, chunk_days=4).run()
    first_chunk_files = list_data_files(warehouse.raw)

    report_df = make_backfill_job(warehouse, extracts, chunk_days=4).run()
    assert collect_tuples(report_df, "status", "row_count") == [("loaded", 2)] * 11
    assert first_chunk_files and first_chunk_files < list_data_files(warehouse.raw)
    assert (
        saturday in warehouse.landing.periods()
        and saturday not in warehouse.raw.periods()
    )
    assert get_mart_table(warehouse, RETURNS).is_empty()


@pytest.mark.slow
def test_backfill_rerun_deletes_rows_of_dropped_symbol(spark, warehouse):
    make_backfill_job(warehouse, responses(spark), chunk_days=30).run()
    invalid_row = response(VN, 9999, "B", DAYS[1], volume="-1")
    make_backfill_job(
        warehouse, responses(spark, extra=[invalid_row]), chunk_days=30
    ).run()
    assert set(collect_tuples(warehouse.raw.read(), "symbol")) == {
        ("A",),
        ("X",),
        ("Y",),
    }
