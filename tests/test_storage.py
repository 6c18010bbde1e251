"""Tests for tables, the landing zone and loads into the raw table."""

from contextlib import ExitStack
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from marketbars.runtime import create_literal_df, tuned
from marketbars.schemas import RAW_SCHEMA, SchemaError
from marketbars.sources.extracts import extract
from marketbars.storage.landing import write_landing
from marketbars.storage.table import UnmanagedDirectoryError, Table
from marketbars.vendors import VN
from tests.builders import (
    bar,
    crashing,
    list_data_files,
    make_extracts,
    response,
    collect_tuples,
)

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)
KEY_COLUMNS = ["symbol", "date"]
TUNED_CONFIG_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("bars", RAW_SCHEMA, by_month="date", then_by=["source"])
    rows = [bar("A", JANUARY, 1), bar("A", FEBRUARY, 2), bar("B", FEBRUARY, 3)]
    table.overwrite(create_literal_df(spark, rows, RAW_SCHEMA))
    return table


def land(warehouse, rows, **options):
    records_df = extract(make_extracts(warehouse.spark, {VN: rows})).records
    return write_landing(warehouse.landing, records_df, **options)


def test_upsert_rewrites_only_affected_partitions(spark, table):
    january_files = list_data_files(table, "month=2024-01-01/*")
    table.upsert(
        create_literal_df(
            spark, [bar("A", FEBRUARY, 9), bar("C", FEBRUARY, 4)], RAW_SCHEMA
        ),
        KEY_COLUMNS,
    )
    assert collect_tuples(table.read(), "symbol", "close") == [
        ("A", 1),
        ("A", 9),
        ("B", 3),
        ("C", 4),
    ]
    assert (
        january_files and list_data_files(table, "month=2024-01-01/*") == january_files
    )
    assert not list(Path(table.root, "journal", table.name).glob("merge*"))


def test_upsert_appends_new_keys_without_rewriting_files(spark, table):
    january_files = list_data_files(table, "month=2024-01-01/*")
    table.upsert(
        create_literal_df(
            spark, [bar("C", JANUARY, 4), bar("A", FEBRUARY, 9)], RAW_SCHEMA
        ),
        KEY_COLUMNS,
    )
    assert collect_tuples(table.read(), "symbol", "close") == [
        ("A", 1),
        ("A", 9),
        ("B", 3),
        ("C", 4),
    ]
    assert january_files < list_data_files(table, "month=2024-01-01/*")


def test_merge_can_empty_a_partition(table):
    table.merge(lambda existing_df: existing_df.filter("false"), [FEBRUARY])
    assert collect_tuples(table.read(), "date") == [(JANUARY,)]
    assert table.newest_date() == JANUARY


def test_merge_recovers_from_publish_crash_without_data_loss(spark, table):
    updates_df = create_literal_df(spark, [bar("A", FEBRUARY, 9)], RAW_SCHEMA)
    with crashing(Table, "_publish"):
        table.upsert(updates_df, KEY_COLUMNS)
    # Simulate the worst case: the old files are deleted but the new ones are not yet published.
    for file in list_data_files(table, "month=2024-02-01/*"):
        file.unlink()
    table.upsert(updates_df, KEY_COLUMNS)
    assert collect_tuples(table.read(), "symbol", "close") == [
        ("A", 1),
        ("A", 9),
        ("B", 3),
    ]


def test_recovered_merge_is_not_replayed_over_later_writes(spark, table):
    with crashing(Table, "_publish"):
        table.upsert(
            create_literal_df(spark, [bar("A", FEBRUARY, 9)], RAW_SCHEMA), KEY_COLUMNS
        )
    table.overwrite(create_literal_df(spark, [bar("Z", FEBRUARY, 5)], RAW_SCHEMA))
    table.recover()
    assert collect_tuples(table.read(), "symbol") == [("Z",)]


def test_type_mismatch_is_rejected_before_writing(table):
    files_before = list_data_files(table)
    with pytest.raises(SchemaError, match="volume is double, not bigint"):
        table.overwrite(table.read().withColumn("volume", F.lit(1.5)))
    assert list_data_files(table) == files_before


def test_write_restores_session_config(spark, table):
    config_before = spark.conf.getAll
    table.upsert(
        create_literal_df(spark, [bar("A", FEBRUARY, 9)], RAW_SCHEMA), KEY_COLUMNS
    )
    assert spark.conf.getAll == config_before
    assert TUNED_CONFIG_KEY not in config_before


def test_overlapping_tuned_contexts_keep_config_until_last_exit(spark):
    with ExitStack() as first, ExitStack() as second:
        first.enter_context(tuned(spark))
        second.enter_context(tuned(spark))
        first.close()
        assert TUNED_CONFIG_KEY in spark.conf.getAll
    assert TUNED_CONFIG_KEY not in spark.conf.getAll


def test_unmanaged_directory_is_never_overwritten(spark, tmp_path):
    unmanaged_file = tmp_path / "landing" / "notes.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("not ours")
    with pytest.raises(UnmanagedDirectoryError):
        Table(spark, str(tmp_path), "landing", RAW_SCHEMA).overwrite_with([])
    assert unmanaged_file.exists()


def test_relanding_a_symbol_preserves_other_symbols_for_the_same_date(warehouse):
    land(warehouse, [response(VN, 5, "A", JANUARY), response(VN, 6, "0050", JANUARY)])
    keys_df = land(warehouse, [response(VN, 1, "A", JANUARY, row_no=n) for n in (1, 2)])
    assert collect_tuples(keys_df, "path_symbol", "fetch_id", "row_count") == [
        ("A", 1, 2)
    ]
    landed_rows = collect_tuples(warehouse.landing.read(), "path_symbol", "fetch_id")
    assert landed_rows == [("0050", 6), ("A", 1), ("A", 1)]


def test_keep_newer_prevents_older_fetch_from_overwriting_newer(warehouse):
    land(warehouse, [response(VN, 5, "A", JANUARY), response(VN, 6, "B", JANUARY)])
    land(
        warehouse,
        [response(VN, 1, "A", JANUARY), response(VN, 7, "B", JANUARY)],
        keep_newer=True,
    )
    assert collect_tuples(warehouse.landing.read(), "path_symbol", "fetch_id") == [
        ("A", 5),
        ("B", 7),
    ]
