"""The landing zone, which holds validated vendor rows ahead of the quality gate.

It contains one logical object per source, symbol and date. Physically, each source and date is
one partition of large files, because a file per object would cause a small files problem.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.joins import allow_skew_split
from marketbars.operators.ordering import filter_latest_version
from marketbars.runtime import materialize
from marketbars.schemas import BAR_SCHEMA, PATH_KEY, RAW_KEY
from marketbars.storage.table import MONTH_COLUMN, Table, store

FETCH_ORDER = ["fetched_at", "fetch_id"]


class CompactionError(RuntimeError):
    """Raised when the row counts of a compacted copy do not match its input."""


def write_landing(
    landing_table: Table, records_df: DataFrame, keep_newer: bool = False
) -> DataFrame:
    """Upsert the latest fetch for each key into the landing zone, leaving other keys unchanged.

    With ``keep_newer``, an existing object is retained if it came from a later fetch, so fetches
    may arrive out of order. Returns all incoming keys, including any skipped as stale, with
    ``fetch_id`` and ``row_count``.
    """
    incoming_df = materialize(
        _to_landing_rows(filter_latest_version(records_df, RAW_KEY, FETCH_ORDER))
    )
    keys_df = incoming_df.groupBy(*PATH_KEY, "written_at", "fetch_id").agg(
        F.count("*").alias("row_count")
    )

    def upsert_by_key(existing_df: DataFrame) -> DataFrame:
        upsert_keys_df = allow_skew_split(
            _drop_stale_keys(keys_df, existing_df) if keep_newer else keys_df
        )
        updates_df = (
            incoming_df.join(upsert_keys_df, PATH_KEY, "left_semi")
            if keep_newer
            else incoming_df
        )
        return existing_df.join(upsert_keys_df, PATH_KEY, "left_anti").unionByName(
            updates_df
        )

    partition_dates = landing_table.periods_of(incoming_df)
    if set(partition_dates).isdisjoint(landing_table.periods()):
        landing_table.replace_partitions(incoming_df)
    else:
        landing_table.merge(upsert_by_key, partition_dates)
    return keys_df


def _to_landing_rows(records_df: DataFrame) -> DataFrame:
    """Map records to the landing schema, using the fetch time as ``written_at`` for idempotency."""
    return records_df.select(
        *(
            F.col(name).alias(path_column)
            for name, path_column in zip(RAW_KEY, PATH_KEY)
        ),
        F.col("fetched_at").alias("written_at"),
        F.lit(list(BAR_SCHEMA)).alias("file_columns"),
        *BAR_SCHEMA,
        "fetch_id",
    )


def _drop_stale_keys(keys_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    version = F.struct("written_at", "fetch_id")
    current_versions_df = existing_df.groupBy(*PATH_KEY).agg(
        F.max(version).alias("current")
    )
    return keys_df.join(current_versions_df, PATH_KEY, "left").filter(
        F.col("current").isNull() | (version >= F.col("current"))
    )


def select_with_path_key(landed_df: DataFrame, *columns: str) -> DataFrame:
    """Select the path key, aliased to ``source``, ``symbol`` and ``date``, plus ``columns``."""
    key_columns = [
        F.col(path_column).alias(name) for path_column, name in zip(PATH_KEY, RAW_KEY)
    ]
    return landed_df.select(*key_columns, *columns)


def compact_landing(landed_df: DataFrame, root: str) -> DataFrame:
    """Copy landed rows, unchanged, into a few large files per month and source under ``root``.

    Writes a manifest of the copy and returns it after reconciling its row counts with the input.
    """
    compacted_table = Table(
        landed_df.sparkSession,
        root,
        "landing_by_month",
        dict(landed_df.dtypes),
        by_month="path_date",
        then_by=["path_source"],
        sorted_by=["path_symbol", "path_date"],
    )
    compacted_table.overwrite(landed_df)

    partition_columns = [
        "path_source",
        F.trunc("path_date", "month").alias(MONTH_COLUMN),
    ]
    object_stats_df = (
        compacted_table.read()
        .groupBy(*PATH_KEY)
        .agg(
            F.count("*").alias("rows"),
            F.sum("volume").alias("volume"),
            F.max("written_at").alias("at"),
        )
    )
    summary_df = object_stats_df.groupBy(*partition_columns).agg(
        F.count("*").alias("objects"),
        F.count_distinct("path_symbol").alias("symbols"),
        F.sum("rows").alias("row_count"),
        F.zeroifnull(F.sum("volume")).alias("total_volume"),
        F.max("at").alias("last_written_at"),
    )
    manifest_df = store(summary_df, root, "landing_manifest")

    input_counts_df = landed_df.groupBy(*partition_columns).agg(
        F.count("*").alias("input_rows")
    )
    comparison_df = manifest_df.join(
        input_counts_df, ["path_source", MONTH_COLUMN], "full"
    )
    mismatch = comparison_df.filter("row_count IS DISTINCT FROM input_rows").first()
    if mismatch:
        raise CompactionError(f"the compacted rows do not match the input: {mismatch}")
    return manifest_df
