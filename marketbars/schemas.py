"""Schemas and key columns for bars and the input tables.

A schema maps column names to Spark SQL types, in the same form as ``dict(frame.dtypes)``.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

PRICE_COLUMNS = ["open", "high", "low", "close"]
OHLCV_COLUMNS = [*PRICE_COLUMNS, "volume"]

RAW_KEY = ["source", "symbol", "date"]
PATH_KEY = ["path_source", "path_symbol", "path_date"]
BATCH_KEY = ["source", "date"]
LISTING_KEY = ["market", "symbol"]
BAR_KEY = [*LISTING_KEY, "date"]

BAR_SCHEMA = {
    "source": "string",
    "symbol": "string",
    "date": "date",
    "open": "double",
    "high": "double",
    "low": "double",
    "close": "double",
    "volume": "bigint",
}
RAW_SCHEMA = {**BAR_SCHEMA, "loaded_at": "timestamp_ntz"}
LANDED_SCHEMA = {
    "path_source": "string",
    "path_symbol": "string",
    "path_date": "date",
    "written_at": "timestamp_ntz",
    "file_columns": "array<string>",
    **BAR_SCHEMA,
}
FETCH_ROW_SCHEMA = {
    "fetch_id": "bigint",
    "row_no": "int",
    "fetched_at": "timestamp_ntz",
}
VENDOR_FILE_SCHEMA = {
    "file_id": "bigint",
    "source": "string",
    "symbol": "string",
    "received_at": "timestamp_ntz",
    "body": "string",
}
SEED_FILE_SCHEMA = {"csv_id": "bigint", "body": "string"}
UNIVERSE_SCHEMA = {"source": "string", "symbol": "string"}
HOLIDAY_SCHEMA = {"source": "string", "date": "date", "holiday_name": "string"}
CORPORATE_ACTION_SCHEMA = {
    "action_id": "bigint",
    "source": "string",
    "symbol": "string",
    "ex_date": "date",
    "split_ratio": "double",
    "dividend": "double",
    "announced_at": "timestamp_ntz",
}


class SchemaError(ValueError):
    """Raised when a required DataFrame column is missing or has the wrong type."""


def symbol_first(key_cols: Iterable[str]) -> list[str]:
    """Put symbol columns first to speed up sorting in aggregations, joins and windows.

    Spark's sorter compares a short prefix of the first column before comparing full rows. With a
    low-cardinality first column such as market or source, the prefixes would almost always tie.
    """
    return sorted(key_cols, key=lambda name: not name.endswith("symbol"))


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for ``DataFrameReader.schema`` and ``CREATE TABLE``."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def require_columns(frame: DataFrame, required_cols: Iterable[str], label: str) -> None:
    """Raise ``SchemaError`` if columns are missing. Unlike Spark, matching is case-sensitive."""
    actual_cols = frame.columns
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise SchemaError(
            f"{label}: missing columns {missing_cols}; present columns {actual_cols}"
        )


def enforce_schema(frame: DataFrame, schema: Schema, label: str) -> DataFrame:
    """Select the schema's columns in order, raising on a type mismatch instead of casting."""
    require_columns(frame, schema, label)
    actual_types = dict(frame.dtypes)
    mismatches = [
        f"{name} is {actual_types[name]}, not {dtype}"
        for name, dtype in schema.items()
        if actual_types[name] != dtype
    ]
    if mismatches:
        raise SchemaError(f"{label}: {'; '.join(mismatches)}")
    return frame.select(*schema)
