"""Strict parsers for vendor text.

Spark's casts are more lenient than the bar contract: they accept ``1d``, ``inf`` or ``2024-1``.
Each parser therefore validates the format first and returns null for malformed input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def normalize_symbol(text: Column) -> Column:
    """Trim whitespace and convert to uppercase. A blank symbol becomes null."""
    return F.nullif(F.upper(F.btrim(text, F.lit(WHITE_SPACE))), F.lit(""))


def is_decimal(text: Column) -> Column:
    """Return whether the text is an ASCII decimal, with an optional sign and exponent."""
    return text.rlike(_DECIMAL_PATTERN)


def is_integer(text: Column) -> Column:
    """Return whether the text consists of ASCII digits, with an optional sign."""
    return text.rlike(_INTEGER_PATTERN)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double."""
    return F.when(is_decimal(text), text.try_cast("double"))


def parse_integer(text: Column) -> Column:
    """Parse an integer string as a bigint, returning null on overflow."""
    return F.when(is_integer(text), text.try_cast("bigint"))


def parse_day(text: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` calendar date, independently of the time zone."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def split_lines(text: Column) -> Column:
    """Split text on LF or CRLF and drop empty lines. Null input yields an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), "")
