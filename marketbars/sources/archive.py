"""A date-partitioned archive of vendor responses, so jobs read only the dates they request.

Raw responses cannot be pruned by date: a fetch is validated on all its rows, can cover any range,
and may have unparseable dates. The archive tags each row with the first and last date of its fetch
and partitions by the last date, so a run can skip all partitions older than its own date.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.joins import allow_skew_split
from marketbars.runtime import materialize, tuned
from marketbars.sources.extracts import (
    FIRST_DAY,
    LAST_DAY,
    Extracts,
    validate_rows,
    reporting_date,
)
from marketbars.storage.folders import Folder
from marketbars.vendors import Vendor


def archive_responses(extracts: Extracts, folder: str) -> None:
    """Append responses to the extract tables in an input folder, creating the tables if needed.

    Each fetch must be complete. Vendor columns are stored as received, including invalid rows.
    Already archived rows are skipped, so the call is idempotent. Raises ``ValueError`` before
    writing anything if a table has a different partition layout.
    """
    tables = {
        vendor: Folder(
            responses.sparkSession, f"{folder}/{vendor.extract_table}.parquet"
        )
        for vendor, responses in extracts.items()
    }
    for table in tables.values():
        if not all(
            name.startswith((f"{LAST_DAY}=", "_", ".")) for name in table.names()
        ):
            raise ValueError(f"{table.path} holds data that is not archived by day")
    for vendor, responses in extracts.items():
        _append_new_rows(
            materialize(_with_fetch_date_range(responses, vendor)), tables[vendor]
        )


def _with_fetch_date_range(responses: DataFrame, vendor: Vendor) -> DataFrame:
    date_bounds = F.min(reporting_date()).alias(FIRST_DAY), F.max(
        reporting_date()
    ).alias(LAST_DAY)
    fetch_ranges = (
        validate_rows({vendor: responses}).groupBy("fetch_id").agg(*date_bounds)
    )
    return responses.select(*vendor.extract_schema).join(
        allow_skew_split(fetch_ranges), "fetch_id"
    )


def _append_new_rows(rows: DataFrame, table: Folder) -> None:
    if table.exists():
        partition_dates = [day for (day,) in rows.select(LAST_DAY).distinct().collect()]
        archived = table.spark.read.schema(rows.schema).parquet(table.path)
        existing_rows = archived.filter(F.col(LAST_DAY).isin(partition_dates))
        rows = rows.join(existing_rows, ["fetch_id", "row_no"], "left_anti")
    sorted_rows = rows.hint("rebalance", LAST_DAY).sortWithinPartitions(
        LAST_DAY, FIRST_DAY
    )
    with tuned(table.spark):
        sorted_rows.write.partitionBy(LAST_DAY).parquet(table.path, mode="append")
