"""A partitioned Parquet table with a declared schema and restartable merges."""

import json
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.operators.joins import broadcast_if_small
from marketbars.runtime import create_empty_df, materialize, create_literal_df, tuned
from marketbars.schemas import Schema, enforce_schema, to_ddl
from marketbars.storage.folders import Folder

MONTH_COLUMN = "month"

# Values of Spark's partitionOverwriteMode option.
_STATIC_OVERWRITE = "static"
_DYNAMIC_OVERWRITE = "dynamic"

# Journal entries: the ownership marker, the staging directory prefix and the merge state markers.
_OWNED = "_OWNED"
_MERGE = "merge"
_STAGED = "_STAGED"
_REPLACED = "_REPLACED"
_PUBLISHED = "_PUBLISHED"

# Marker file that Spark creates when a write completes.
_SUCCESS_MARKER = "_SUCCESS"

# Always rebalance changes to at most this many periods, so daily runs do not create small files.
_FEW_PERIODS = 2


class UnmanagedDirectoryError(FileExistsError):
    """Raised when a write targets a directory containing files not written by this library."""


@dataclass(frozen=True)
class Table:
    """The Parquet table ``name`` under the directory ``root``. Supports one writer at a time.

    Any Parquet data can be read, but only tables created by this class can be written to.
    A "period" is a top-level date partition, covering either a day or a month.

    Attributes:
        by_day: Date column used to partition the table by day.
        by_month: Date column used to partition the table by month instead.
        then_by: Additional partition columns, which must not be null.
        sorted_by: Sort order within each file, which lets readers skip row groups.
        balanced: Whether large writes are rebalanced by the partition columns. Otherwise every task
            writes a file per period, which suits long periods with input distributed by symbol.
        unique_by: A key that the writer guarantees is unique, so readers can skip deduplication.
    """

    spark: SparkSession
    root: str
    name: str
    schema: Schema
    by_day: str | None = None
    by_month: str | None = None
    then_by: Sequence[str] = ()
    sorted_by: Sequence[str] = ()
    balanced: bool = True
    unique_by: Sequence[str] = ()

    @property
    def path(self) -> str:
        """The table's data directory."""
        return f"{self.root}/{self.name}"

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._folder.uri

    @property
    def partition_columns(self) -> list[str]:
        """The partition columns, from outermost to innermost."""
        return [name for name in (self._period_column, *self.then_by) if name]

    @property
    def physical_schema(self) -> Schema:
        """The declared schema, plus the derived partition column for monthly tables."""
        return {**self.schema, MONTH_COLUMN: "date"} if self.by_month else self.schema

    # Reading

    def read(self, periods: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only the given periods without listing files in the others.

        A table that has never been written is empty. The DataFrame is valid until the next write.
        """
        if periods is None:
            return self._read_paths([self.path] if self._folder.exists() else [])
        existing_periods = sorted(set(periods) & set(self.periods()))
        return self._read_paths(
            [self._subfolder(period) for period in existing_periods]
        )

    def read_months(self, months: Collection[date]) -> DataFrame:
        """Read the given months, each identified by its first day."""
        return self.read(
            period for period in self.periods() if period.replace(day=1) in months
        )

    def periods(self, first: date = date.min, last: date = date.max) -> list[date]:
        """List the sorted partition dates (days or month starts) that overlap a date range."""
        if not self._period_column:
            raise ValueError(f"{self.name} is not partitioned by date")
        prefix = f"{self._period_column}="
        partition_dirs = (
            name for name in self._folder.names() if name.startswith(prefix)
        )
        existing_periods = (
            date.fromisoformat(name.removeprefix(prefix)) for name in partition_dirs
        )
        return [
            period
            for period in existing_periods
            if self.period_of(first) <= period <= last
        ]

    def period_of(self, day: date) -> date:
        """Return the period that contains ``day``."""
        return day.replace(day=1) if self.by_month else day

    def periods_of(self, rows: DataFrame) -> list[date]:
        """Collect the distinct periods in ``rows``. The date range bounds the result size."""
        return sorted(
            row[0] for row in rows.select(self._period()).distinct().collect()
        )

    def exists(self) -> bool:
        """Return whether the table has data files, even if they contain no rows."""
        return any(not name.startswith(("_", ".")) for name in self._folder.names())

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        if not self._period_column:
            return self.read().isEmpty()
        return all(self.read([period]).isEmpty() for period in self.periods())

    def newest_date(self) -> date | None:
        """Return a date-partitioned table's maximum date, read from its latest non-empty period."""
        for period in reversed(self.periods()):
            max_date = (
                self.read([period]).agg(F.max(self.by_day or self.by_month)).first()[0]
            )
            if max_date:
                return max_date
        return None

    def as_stored(self) -> "Table":
        """Return this table with the schema inferred from its files instead of the declared one."""
        periods = self.periods() if self._period_column else []
        sample_path = self._subfolder(periods[0]) if periods else self.path
        inferred_schema = dict(
            self.spark.read.option("basePath", self.path).parquet(sample_path).dtypes
        )
        if self.by_month:
            del inferred_schema[MONTH_COLUMN]
        return replace(self, schema=inferred_schema)

    def has_whole_partition(self, value: date | int) -> bool:
        """Return whether ``overwrite_partition`` completed for this top-level partition."""
        return _SUCCESS_MARKER in Folder(self.spark, self._subfolder(value)).names()

    # Writing

    def append(self, rows: DataFrame) -> None:
        """Append rows to the table."""
        self.recover()
        self._write(rows, replacing=None, balance=self.balanced)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        self.recover()
        self._write(rows, replacing=_STATIC_OVERWRITE, balance=self.balanced)

    def overwrite_with(self, rows: Iterable[Mapping[str, object]]) -> None:
        """Overwrite the whole table with a small number of literal rows."""
        self.overwrite(create_literal_df(self.spark, rows, self.schema).coalesce(1))

    def overwrite_partition(self, value: date | int, rows: DataFrame) -> None:
        """Overwrite one top-level partition. ``rows`` may be empty or omit the partition column."""
        self.recover()
        self._overwrite_partition(value, rows)

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        if not self.partition_columns:
            raise ValueError(f"{self.name} is not partitioned")
        self.recover()
        self._write(rows, replacing=_DYNAMIC_OVERWRITE, balance=self.balanced)

    def upsert(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Insert ``rows``, replacing all existing rows with the same key.

        For a date-partitioned table, the key must include the date column it is partitioned by.
        """
        incoming_df = materialize(enforce_schema(rows, self.schema, self.name))
        if self._period_column:
            periods = self.periods_of(incoming_df)
            # Only rows in existing periods can match, and these are usually a few late arrivals.
            late_df = incoming_df.filter(
                self._period().isin(set(periods) & set(self.periods()))
            )
            keys_df = broadcast_if_small(late_df.select(*key))
            self.replace_matching(
                lambda df, how: df.join(keys_df, list(key), how), incoming_df, periods
            )
        else:
            keys_df = incoming_df.select(*key).distinct()
            self.merge(
                lambda df: df.join(keys_df, list(key), "left_anti").unionByName(
                    incoming_df
                )
            )

    def replace_matching(
        self,
        match: Callable[[DataFrame, str], DataFrame],
        rows: DataFrame,
        periods: Sequence[date],
    ) -> None:
        """Within ``periods``, replace the existing rows matched by a join with ``rows``.

        ``match(existing_df, how)`` performs the join. Only periods with a match are rewritten; the
        others are appended to. A partial failure may leave duplicates but loses no rows, and a
        retry removes the duplicates provided that the join also matches ``rows`` themselves.
        """
        self.recover()
        rows = enforce_schema(rows, self.schema, self.name)
        matched_periods = self.periods_of(match(self.read(periods), "left_semi"))
        in_matched_period = self._period().isin(matched_periods)
        if len(matched_periods) < len(periods):
            self._write(
                rows.filter(~in_matched_period),
                replacing=None,
                balance=self._balances(periods),
            )
        updates_df = rows.filter(in_matched_period)
        self.merge(
            lambda existing_df: match(existing_df, "left_anti").unionByName(updates_df),
            matched_periods,
        )

    def merge(
        self,
        merge_fn: Callable[[DataFrame], DataFrame],
        periods: Sequence[date] | None = None,
    ) -> None:
        """Replace the rows of ``periods``, or of the whole table, with ``merge_fn(existing_df)``.

        Parquet overwrites are not atomic, so a partial failure could lose the existing rows being
        rewritten. The result is therefore fully staged before the table is modified, and the next
        writer completes any merge that was staged but not published. A merge may empty a whole
        period, but not an individual subpartition within it.
        """
        self.recover()
        if periods is not None and not periods:
            return
        with self._journal.temporary_child(_MERGE) as staging_dir:
            staging_table = replace(self, root=staging_dir.path)
            merged_df = merge_fn(self.read(periods))
            staging_table._write(
                merged_df, replacing=None, balance=self._balances(periods)
            )
            staging_dir.write_text(_STAGED, json.dumps(periods, default=date.isoformat))
            self._publish(staging_dir)

    def recover(self) -> None:
        """Verify that this library manages the table and complete any interrupted merge.

        Every write calls this first. Jobs that derive their output from the table's existing rows
        should also call it before reading.
        """
        journal = self._journal
        entries = journal.names()
        if _OWNED not in entries:
            if self._folder.names():
                raise UnmanagedDirectoryError(
                    f"{self.path} was not written by this library"
                )
            journal.write_text(_OWNED, "")
        for staging_dir in (
            journal.child(name) for name in entries if name.startswith(_MERGE)
        ):
            staging_entries = staging_dir.names()
            if _STAGED in staging_entries and _PUBLISHED not in staging_entries:
                self._publish(staging_dir)

    def _read_paths(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(to_ddl(self.physical_schema))
        if self.path not in paths:
            reader = reader.option("basePath", self.path)
        with tuned(self.spark):
            df = reader.parquet(*paths).select(*self.schema)
        # Spark reads an empty partition value back as null.
        return df.fillna("", list(self.then_by)) if self.then_by else df

    def _data_files(self) -> list[str]:
        """Return the sorted data file paths, relative to the table directory."""
        depth = len(self.partition_columns) + 1
        uris = self.read().inputFiles()
        return sorted(unquote("/".join(uri.split("/")[-depth:])) for uri in uris)

    def _publish(self, staging_dir: Folder) -> None:
        """Publish a staged merge to the table.

        Spark overwrites each affected partition (or the whole table) with its first staged file,
        then the remaining files are moved in. The first files stay in the staging directory, so a
        retry selects the same ones.
        """
        staging_table = replace(self, root=staging_dir.path)
        periods = json.loads(staging_dir.read_text(_STAGED))
        overwrite_mode = _STATIC_OVERWRITE if periods is None else _DYNAMIC_OVERWRITE
        staged_files = staging_table._data_files()
        first_files = {}
        for file in staged_files:
            first_files.setdefault("" if periods is None else dirname(file), file)
        if _REPLACED not in staging_dir.names():
            df = staging_table._read_paths(
                [f"{staging_table.path}/{file}" for file in first_files.values()]
            )
            self._write(df, replacing=overwrite_mode, balance=False)
            staging_dir.write_text(_REPLACED, "")
        if remaining_files := sorted(set(staged_files) - set(first_files.values())):
            staging_table._folder.move_files(remaining_files, self._folder)
            self.spark.catalog.refreshByPath(self.path)
        if periods is not None:
            # Dynamic overwrite skips periods with no output rows, so clear them explicitly.
            empty_periods = set(map(date.fromisoformat, periods)) - set(
                staging_table.periods()
            )
            for period in empty_periods.intersection(self.periods()):
                self._overwrite_partition(
                    period, create_empty_df(self.spark, self.schema)
                )
        staging_dir.write_text(_PUBLISHED, "")

    def _overwrite_partition(self, value: date | int, rows: DataFrame) -> None:
        outer_column, *inner_columns = self.partition_columns
        schema = {
            name: dtype for name, dtype in self.schema.items() if name != outer_column
        }
        _save(
            enforce_schema(rows, schema, self.name),
            self._subfolder(value),
            inner_columns,
            _STATIC_OVERWRITE,
        )

    def _balances(self, periods: Sequence[date] | None) -> bool:
        return self.balanced or (periods is not None and len(periods) <= _FEW_PERIODS)

    def _write(self, rows: DataFrame, replacing: str | None, balance: bool) -> None:
        """Write ``rows`` to the table, rebalancing first if ``balance`` is set.

        Rebalancing coalesces small partitions and splits large ones, producing fewer, larger files.
        """
        rows = enforce_schema(rows, self.schema, self.name)
        partition_columns = self.partition_columns
        if self.by_month:
            rows = rows.withColumn(MONTH_COLUMN, self._period())
        if partition_columns:
            rebalanced_df = (
                rows.hint("rebalance", *partition_columns) if balance else rows
            )
            rows = rebalanced_df.sortWithinPartitions(
                *partition_columns, *self.sorted_by
            )
        _save(rows, self.path, partition_columns, replacing)

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @property
    def _journal(self) -> Folder:
        """The directory for the ownership marker and staged merges, created before any write."""
        return Folder(self.spark, f"{self.root}/journal/{self.name}")

    @property
    def _period_column(self) -> str | None:
        return MONTH_COLUMN if self.by_month else self.by_day

    def _period(self) -> Column:
        return F.trunc(self.by_month, "month") if self.by_month else F.col(self.by_day)

    def _subfolder(self, value: date | int) -> str:
        return f"{self.path}/{self.partition_columns[0]}={value}"


def store(rows: DataFrame, root: str, name: str) -> DataFrame:
    """Overwrite the unpartitioned table ``name`` with ``rows`` and read it back."""
    table = Table(rows.sparkSession, root, name, dict(rows.dtypes))
    table.overwrite(rows)
    return table.read()


def _save(
    rows: DataFrame, path: str, partition_columns: list[str], replacing: str | None
) -> None:
    """Write Parquet, setting the overwrite mode per write so the session default never applies."""
    writer = rows.write.partitionBy(partition_columns).mode("append")
    if replacing:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", replacing)
    with tuned(rows.sparkSession):
        writer.parquet(path)
