"""Compare results as multisets of rows, with a tolerance for floating-point columns."""

import math
from functools import cache

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from marketbars.equivalent_sql import expand_placeholders

INPUT_TABLES = [
    "raw_ohlcv",
    "vn_extract",
    "intl_extract",
    "vendor_files",
    "landed_bars",
    "bar_csv_files",
    "symbol_universe",
    "market_holidays",
    "corporate_actions",
]


@cache
def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-process DuckDB connection loaded with the input tables in ``data_dir``.

    The inputs are materialized as tables rather than views because Parquet statistics exclude NaN
    and would mislead the DuckDB optimizer.
    """
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.register("incoming", pq.read_table(f"{data_dir}/{name}.parquet"))
        connection.execute(f"CREATE TABLE {name} AS FROM incoming")
    return connection


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    return connect(data_dir).sql(statement).to_arrow_table()


def run_sql_to_pandas(data_dir: str, template: str) -> pd.DataFrame:
    """Expand the library's SQL placeholders, run the statement and return a pandas DataFrame."""
    return run_sql(data_dir, expand_placeholders(template)).to_pandas()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).removeprefix("large_")) for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
