"""Table definitions for one environment, stored under a common root directory."""

from collections.abc import Iterable
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from marketbars.runtime import new_work_dir, get_shared_dir, create_literal_df
from marketbars.schemas import LANDED_SCHEMA, RAW_SCHEMA, Schema
from marketbars.storage.table import Table, store

LANDING_SCHEMA = {**LANDED_SCHEMA, "fetch_id": "bigint"}
CHANGE_SCHEMA = {"symbol": "string", "first_changed": "date", "last_changed": "date"}


class Warehouse:
    """The persisted tables of one environment.

    Attributes:
        landing: Validated vendor rows, overwritten by source, symbol and date.
        raw: Rows that passed the quality gate, overwritten by date and source. Pass ``raw`` to
            use an existing table in another location.
        pending_changes: The date ranges changed per symbol since the last mart refresh. Loads
            write here first, so no change is lost if a run fails.
        untested_months: The months refreshed since the last model test run, where null means
            all months. The table exists only after the tests have run once.
    """

    def __init__(self, spark: SparkSession, root: str, raw: Table | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.landing = self.table(
            "landing",
            LANDING_SCHEMA,
            by_day="path_date",
            then_by=["path_source"],
            sorted_by=["path_symbol"],
        )
        self.raw = raw or self.table(
            "raw_ohlcv",
            RAW_SCHEMA,
            by_day="date",
            then_by=["source"],
            sorted_by=["symbol"],
        )
        self.pending_changes = self.table("pending_changes", CHANGE_SCHEMA)
        self.untested_months = self.table("untested_months", {"month": "date"})

    @classmethod
    def in_work_folder(
        cls, spark: SparkSession, label: str, raw: Table | None = None
    ) -> "Warehouse":
        """Create an empty warehouse in the session's shared directory."""
        return cls(spark, new_work_dir(spark, label), raw)

    @classmethod
    def of_namespace(
        cls,
        spark: SparkSession,
        namespace: str,
        root: str | None,
        raw: Table | None = None,
    ) -> "Warehouse":
        """Return a namespace's warehouse at ``root``, or in the shared directory for trial runs."""
        default_subdir = f"namespaces/{quote(namespace, safe='')}"
        return cls(spark, root or f"{get_shared_dir(spark)}/{default_subdir}", raw)

    def table(self, name: str, schema: Schema, **partition_options) -> Table:
        """Return a table in this warehouse, passing ``partition_options`` to ``Table``."""
        return Table(self.spark, self.root, name, schema, **partition_options)

    def mark_untested(self, months: Iterable[date | None] = (None,)) -> None:
        """Mark months for retesting (all by default). Call this before modifying the marts."""
        table = self.untested_months
        if table.exists():
            df = create_literal_df(
                self.spark, ({"month": month} for month in months), table.schema
            )
            table.append(df.coalesce(1))

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Write a report, overwriting any existing one with the same name, and read it back."""
        return store(df, self.root, name)
