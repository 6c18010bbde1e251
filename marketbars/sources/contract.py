"""The bar contract: row-level validation rules for vendor data.

Each field has one rule: the symbol must be non-blank, the date valid, each price finite and
positive, and the volume a non-negative integer. There are no cross-field rules, so a low above the
high passes; ``quality.prices`` reports such bars downstream.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.numbers import is_valid_price
from marketbars.functions.text import (
    normalize_symbol,
    is_decimal,
    is_integer,
    parse_day,
)
from marketbars.operators.ordering import top_n_per_group
from marketbars.schemas import PRICE_COLUMNS, OHLCV_COLUMNS

VALIDATED_COLUMNS = ["symbol", "date", *OHLCV_COLUMNS]
MAX_ERRORS_SHOWN = 10

_BIGINT_UPPER_BOUND = float(2**63)


class _ParsedField(NamedTuple):
    value: Column
    is_valid: Column


def apply_contract(rows: DataFrame) -> DataFrame:
    """Parse ``VALIDATED_COLUMNS`` and add ``errors``, listing the columns that fail validation.

    Numeric fields may be strings or numbers. ``errors`` is empty for a valid row. Invalid symbols
    and dates become null, and invalid numeric values must not be relied on. Only the date part of
    a timestamp is parsed, since applying its UTC offset could shift the bar to another date.
    """
    dtypes = dict(rows.dtypes)
    symbol = normalize_symbol(F.col("symbol"))
    day = parse_day(F.expr("substring(CAST(date AS string), 1, 10)"))
    fields = {
        "symbol": _ParsedField(symbol, symbol.isNotNull()),
        "date": _ParsedField(day, day.isNotNull()),
        **{name: _parse_price(F.col(name), dtypes[name]) for name in PRICE_COLUMNS},
        "volume": _parse_volume(F.col("volume"), dtypes["volume"]),
    }
    violations = (
        F.when(fields[name].is_valid, None).otherwise(name)
        for name in VALIDATED_COLUMNS
    )
    parsed_values = {name: field.value for name, field in fields.items()}
    return rows.withColumns({**parsed_values, "errors": F.concat_ws(",", *violations)})


def violates_contract() -> Column:
    """Return a predicate matching the invalid rows in the output of ``apply_contract``."""
    return F.col("errors") != ""


def summarize_errors(
    invalid_rows: DataFrame, delivery_key: Sequence[str], position_col: str
) -> DataFrame:
    """Return each delivery's ``bad_rows`` count and ``first_errors``, e.g. ``3:open;7:date``."""
    counts = invalid_rows.groupBy(*delivery_key).agg(F.count("*").alias("bad_rows"))
    message = F.concat_ws(":", position_col, "errors").alias("message")
    sorted_errors = F.sort_array(F.collect_list(F.struct(position_col, message)))
    samples = (
        top_n_per_group(invalid_rows, delivery_key, [position_col], MAX_ERRORS_SHOWN)
        .groupBy(*delivery_key)
        .agg(F.array_join(sorted_errors["message"], ";").alias("first_errors"))
    )
    return counts.join(samples, list(delivery_key))


def _parse_price(raw_value: Column, dtype: str) -> _ParsedField:
    price = raw_value.try_cast("double")
    if dtype == "string":
        return _ParsedField(
            price, is_decimal(F.trim(raw_value)) & is_valid_price(price)
        )
    return _ParsedField(price, is_valid_price(price))


def _parse_volume(raw_value: Column, dtype: str) -> _ParsedField:
    """Parse a volume, truncating fractional numbers toward zero. Fractional strings are invalid."""
    volume = raw_value.try_cast("bigint")
    if dtype == "string":
        return _ParsedField(volume, is_integer(F.trim(raw_value)) & (volume >= 0))
    if dtype in ("float", "double"):
        return _ParsedField(volume, (raw_value < _BIGINT_UPPER_BOUND) & (volume >= 0))
    return _ParsedField(volume, volume >= 0)
