"""Helpers for building synthetic rows and injecting job failures."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date, datetime, time, timedelta
from itertools import count, islice
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from marketbars.runtime import create_literal_df
from marketbars.schemas import PRICE_COLUMNS, UNIVERSE_SCHEMA, OHLCV_COLUMNS
from marketbars.storage.table import Table
from marketbars.vendors import VN, Vendor


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def make_weekdays(num_days: int, start: date = date(2024, 1, 1)) -> list[date]:
    """Return the first ``num_days`` weekdays on or after ``start``."""
    days = (start + timedelta(offset) for offset in count())
    return list(islice((day for day in days if day.weekday() < 5), num_days))


def bar(
    symbol: str, day: date, close: float, volume: int = 1000, vendor: Vendor = VN
) -> dict:
    """Build a raw row with all four prices set to ``close``, loaded on its trading date."""
    return {
        "source": vendor.source,
        "symbol": symbol,
        "date": day,
        **dict.fromkeys(PRICE_COLUMNS, float(close)),
        "volume": volume,
        "loaded_at": datetime.combine(day, time(17)),
    }


def series(symbol: str, closes: Sequence[float], vendor: Vendor = VN) -> list[dict]:
    """Build raw rows with the given closing prices on consecutive weekdays."""
    return [
        bar(symbol, day, close, vendor=vendor)
        for day, close in zip(make_weekdays(len(closes)), closes)
    ]


def response(
    vendor: Vendor, fetch_id: int, symbol: str | None, day: object, **overrides
) -> dict:
    """Build a valid vendor response row and apply ``overrides``. Higher IDs are fetched later."""
    default_value = "10" if vendor.number_type == "string" else 10.0
    return {
        "fetch_id": fetch_id,
        "row_no": 1,
        "fetched_at": datetime(2025, 1, 1) + timedelta(seconds=fetch_id),
        "symbol": symbol,
        vendor.day_column: str(day),
        **dict.fromkeys(OHLCV_COLUMNS, default_value),
        **overrides,
    }


def make_extracts(
    spark: SparkSession, rows: dict[Vendor, list[dict]]
) -> dict[Vendor, DataFrame]:
    """Convert each vendor's response rows to a DataFrame."""
    return {
        vendor: create_literal_df(spark, rows[vendor], vendor.extract_schema)
        for vendor in rows
    }


def make_watch_list(
    spark: SparkSession, symbols: dict[Vendor, Iterable[str]]
) -> DataFrame:
    """Build a watch list DataFrame from each vendor's symbols."""
    rows = (
        {"source": vendor.source, "symbol": symbol}
        for vendor in symbols
        for symbol in symbols[vendor]
    )
    return create_literal_df(spark, rows, UNIVERSE_SCHEMA)


def collect_tuples(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as a sorted list of tuples."""
    return sorted(map(tuple, frame.select(*columns).collect()), key=repr)


def list_data_files(table: Table, pattern: str = "**") -> set[Path]:
    """Return the paths of a table's Parquet files. File names change on every rewrite."""
    return set(Path(table.path).glob(f"{pattern}/*.parquet"))


@contextmanager
def crashing(
    owner: object, name: str, when: Callable[..., bool] = lambda *args: True
) -> Iterator[None]:
    """Patch ``owner.name`` to raise if ``when(*args)`` is true, and assert that the block fails."""
    original = getattr(owner, name)

    def wrapper(*args, **kwargs):
        if when(*args):
            raise SimulatedCrash("simulated crash")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, wrapper)
        with pytest.raises(Exception, match="simulated crash"):
            yield
