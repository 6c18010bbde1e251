"""CLI tests that run a sequence of commands against one warehouse, as a scheduler would."""

from datetime import date

import pytest

from marketbars.cli import main
from marketbars.runtime import make_unique_name
from marketbars.schemas import HOLIDAY_SCHEMA, RAW_SCHEMA, UNIVERSE_SCHEMA
from marketbars.sources.seeds import HEADER
from marketbars.vendors import VENDORS
from tests.awkward_data import write_table
from tests.builders import bar, response, collect_tuples


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands {places} to the --inputs and --warehouse options."""
    write_table(tmp_path, "raw_ohlcv", RAW_SCHEMA, [bar("VN", date(2024, 1, 1), 5)])
    write_table(tmp_path, "market_holidays", HOLIDAY_SCHEMA, [])
    universe_rows = [
        {"source": vendor.source, "symbol": vendor.market} for vendor in VENDORS
    ]
    write_table(tmp_path, "symbol_universe", UNIVERSE_SCHEMA, universe_rows)
    for vendor in VENDORS:
        rows = [
            response(vendor, day, vendor.market, date(2024, 1, day)) for day in (2, 3)
        ]
        write_table(tmp_path, vendor.extract_table, vendor.extract_schema, rows)
    path_options = f"--inputs {tmp_path} --warehouse {tmp_path}/warehouse"
    return lambda command: main(
        command.format(places=path_options, root=tmp_path).split(), spark
    )


@pytest.mark.slow
def test_warehouse_lifecycle(spark, run):
    namespace = make_unique_name("cli")
    assert run("import-history {places}") == 0
    assert run("daily {places} 2024-01-03") == 0
    assert run("daily {places} 2024-01-04") == 1
    assert run("catch-up {places}") == 0
    assert run("backfill {places}") == 0
    assert run("backfill {places} --start 2024-01-02 --end 2024-01-02") == 0
    assert run(f"refresh --warehouse {{root}}/warehouse --publish {namespace}") == 0
    returns_df = spark.table(f"{namespace}.fct_daily_returns")
    assert collect_tuples(returns_df, "symbol", "daily_return") == [
        ("INTL", 0),
        ("VN", 0),
        ("VN", 1),
    ]


def test_stream_ingests_files_from_inbox(spark, run, tmp_path):
    inbox = tmp_path / "inbox" / "raw_ohlcv"
    inbox.mkdir(parents=True)
    write_table(inbox, "first", RAW_SCHEMA, [bar("A", date(2024, 1, 2), 7)])
    assert run("stream symbol_freshness {places} --inbox {root}/inbox") == 0
    assert collect_tuples(
        spark.read.parquet(f"{tmp_path}/warehouse/newest_bars"), "close"
    ) == [(7,)]


@pytest.mark.slow
def test_seed_with_zero_close_fails_build(run, tmp_path):
    (tmp_path / "seed.csv").write_text(f"{HEADER}\nvnstock,A,2024-01-02,1,1,1,0,1\n")
    options = f"--warehouse {{root}}/ci --files {{root}}/seed.csv --namespace {make_unique_name('ci')}"
    assert run(f"seed {options}") == 1


def test_query_does_not_overwrite_existing_output(run, capsys):
    assert run("list") == 0 and "union_markets: " in capsys.readouterr().out
    command = "query union_markets --inputs {root} --output {root}/result"
    assert run(command) == 0
    with pytest.raises(Exception, match="already exists"):
        run(command)
