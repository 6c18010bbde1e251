"""Data vendor definitions: the market each vendor covers and its extract and CSV formats."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketbars.schemas import FETCH_ROW_SCHEMA, OHLCV_COLUMNS, Schema


@dataclass(frozen=True, eq=False)
class Vendor:
    """Configuration for a data vendor. Add an instance to ``VENDORS`` to enable it in every job.

    Attributes:
        source: The vendor's identifier in the landing zone and the raw table.
        market: The market code assigned to its bars in staging and in the marts.
        extract_table: The input table containing its API response rows.
        day_column: The trading date column in the extract table.
        number_type: The data type of prices and volumes in the extract table.
        csv_values: A mapping from each OHLCV column to its CSV header name.
        csv_day: The CSV header name of the trading date column.
        csv_day_required: If false, the first column is used when ``csv_day`` is missing.
        csv_subheader: The first field of a second header line, if the vendor sends one.
    """

    source: str
    market: str
    extract_table: str
    day_column: str
    number_type: str
    csv_values: Mapping[str, str]
    csv_day: str
    csv_day_required: bool = True
    csv_subheader: str | None = None

    @property
    def extract_schema(self) -> Schema:
        """The required schema of the vendor's API responses."""
        ohlcv_schema = dict.fromkeys(OHLCV_COLUMNS, self.number_type)
        return {
            **FETCH_ROW_SCHEMA,
            "symbol": "string",
            self.day_column: "string",
            **ohlcv_schema,
        }

    @property
    def csv_required(self) -> list[str]:
        """The header names required in the vendor's CSV files."""
        date_headers = [self.csv_day] if self.csv_day_required else []
        return [*date_headers, *self.csv_values.values()]

    @property
    def staging_view(self) -> str:
        """The name of the view that exposes the vendor's staged bars."""
        return f"stg_ohlcv_{self.market.lower()}"


VN = Vendor(
    source="vnstock",
    market="VN",
    extract_table="vn_extract",
    day_column="time",
    number_type="string",
    csv_values={name: name for name in OHLCV_COLUMNS},
    csv_day="time",
)
INTL = Vendor(
    source="yfinance",
    market="INTL",
    extract_table="intl_extract",
    day_column="date",
    number_type="double",
    csv_values={name: name.capitalize() for name in OHLCV_COLUMNS},
    csv_day="Date",
    csv_day_required=False,
    csv_subheader="Ticker",
)
VENDORS = (VN, INTL)
SOURCES = [vendor.source for vendor in VENDORS]


def by_vendor(get_value: Callable[[Vendor], object]) -> Column:
    """Map the ``source`` column to ``get_value(vendor)``, or to null for an unknown source."""
    return F.coalesce(
        *(
            F.when(F.col("source") == vendor.source, F.lit(get_value(vendor)))
            for vendor in VENDORS
        )
    )


def market_of_source() -> Column:
    """Map the ``source`` column to its market, aliased as ``market``."""
    return by_vendor(lambda vendor: vendor.market).alias("market")


def source_of_market() -> Column:
    """Map the ``market`` column to the source that covers it."""
    return F.coalesce(*(F.when(F.col("market") == v.market, v.source) for v in VENDORS))
