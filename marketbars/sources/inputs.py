"""Readers for the input tables, stored in a single directory as ``<name>.parquet``."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marketbars import schemas
from marketbars.marts.staging import stage_bars, stage_closes
from marketbars.sources.watchlist import build_watch_list
from marketbars.storage.table import Table
from marketbars.vendors import VENDORS, Vendor


@dataclass(frozen=True)
class Inputs:
    """Read-only access to the input tables. Each may be a single file or a directory of files."""

    spark: SparkSession
    folder: str

    def raw(self) -> DataFrame:
        """Read the raw OHLCV history as loaded, without deduplication."""
        return self._read("raw_ohlcv", schemas.RAW_SCHEMA)

    def bars(self) -> DataFrame:
        """Return the raw history deduplicated to one bar per market, symbol and date."""
        return stage_bars(self.raw())

    def closes(self) -> DataFrame:
        """Return only the staged closing prices, which are all that most statistics need."""
        return stage_closes(self.raw())

    def raw_table(self) -> Table:
        """Return the raw history as a ``Table`` that a warehouse can use without copying it."""
        return Table(self.spark, self.folder, "raw_ohlcv.parquet", schemas.RAW_SCHEMA)

    def landed(self) -> DataFrame:
        """Read the landing zone snapshot."""
        return self._read("landed_bars", schemas.LANDED_SCHEMA)

    def extracts(self, vendors: Iterable[Vendor] = VENDORS) -> dict[Vendor, DataFrame]:
        """Read each vendor's responses, inferring the schema so that drift can be detected."""
        return {
            vendor: self.spark.read.parquet(
                f"{self.folder}/{vendor.extract_table}.parquet"
            )
            for vendor in vendors
        }

    def vendor_files(self) -> DataFrame:
        """Read the vendor CSV files, one row per file."""
        return self._read("vendor_files", schemas.VENDOR_FILE_SCHEMA)

    def seed_files(self) -> DataFrame:
        """Read the seed CSV files, which use the raw table's layout, one row per file."""
        return self._read("bar_csv_files", schemas.SEED_FILE_SCHEMA)

    def universe(self) -> DataFrame:
        """Read the manually maintained symbol universe, without normalization."""
        return self._read("symbol_universe", schemas.UNIVERSE_SCHEMA)

    def watched(self) -> DataFrame:
        """Return the normalized, distinct (source, symbol) pairs in the symbol universe."""
        return build_watch_list(self.universe())

    def holidays(self) -> DataFrame:
        """Read the market holidays for each source."""
        return self._read("market_holidays", schemas.HOLIDAY_SCHEMA).select(
            *schemas.BATCH_KEY
        )

    def corporate_actions(self) -> DataFrame:
        """Read the splits and dividends reported by the vendors."""
        return self._read("corporate_actions", schemas.CORPORATE_ACTION_SCHEMA)

    def _read(self, name: str, schema: schemas.Schema) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(
            f"{self.folder}/{name}.parquet"
        )
