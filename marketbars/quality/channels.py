"""Reconcile a vendor's CSV file deliveries with its API responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.functions.dates import to_micros
from marketbars.marts.staging import DEDUP_ORDER
from marketbars.schemas import RAW_KEY, OHLCV_COLUMNS, symbol_first

_JOIN_KEY = symbol_first(RAW_KEY)


def find_channel_mismatches(
    file_records_df: DataFrame, api_records_df: DataFrame
) -> DataFrame:
    """Return bars that differ between the file and API channels or are missing from one of them.

    ``file_records_df`` must have ``file_id`` and ``received_at``, and ``api_records_df`` must have
    ``fetch_id`` and ``fetched_at``. A date counts as missing from a channel only if it falls within
    the date range of one of that channel's deliveries; otherwise it was never requested.
    """
    file_bars_df = _summarize_channel(file_records_df, "file", "file_id", "received_at")
    api_bars_df = _summarize_channel(api_records_df, "api", "fetch_id", "fetched_at")
    symbol_window = Window.partitionBy("symbol", "source").orderBy("date")

    def is_missing_from(channel: str) -> Column:
        return F.isnull(channel) & (
            F.max(f"{channel}_reach").over(symbol_window) > F.col("date")
        )

    mismatched_cols = (
        F.when(F.col(f"file.{name}") != F.col(f"api.{name}"), name)
        for name in OHLCV_COLUMNS
    )
    status = (
        F.when(F.col("differing_columns") != "", "different")
        .when(is_missing_from("api"), "file_only")
        .when(is_missing_from("file"), "api_only")
    )
    return (
        file_bars_df.join(api_bars_df, _JOIN_KEY, "full")
        .withColumn("differing_columns", F.concat_ws(",", *mismatched_cols))
        .select(
            *RAW_KEY,
            status.alias("status"),
            "differing_columns",
            "file.file_id",
            "api.fetch_id",
            *(
                F.col(f"{channel}.{name}").alias(f"{channel}_{name}")
                for name in ("close", "volume")
                for channel in ("file", "api")
            ),
        )
        .filter(F.isnotnull("status"))
    )


def _summarize_channel(
    records_df: DataFrame, name: str, delivery_id_col: str, time_col: str
) -> DataFrame:
    """Deduplicate to one row per key, taken from the latest delivery with ties by ``DEDUP_ORDER``.

    Also adds ``<name>_reach``, the latest end date among deliveries that start on the row's date.
    """
    latest_first = F.struct(
        -to_micros(F.col(time_col)), F.bitwise_not(delivery_id_col)
    ).alias("age")
    preferred_record = F.min(F.struct(latest_first, *DEDUP_ORDER, delivery_id_col))
    bars_df = records_df.groupBy(_JOIN_KEY).agg(preferred_record.alias(name))
    delivery_ranges_df = records_df.groupBy("symbol", "source", delivery_id_col).agg(
        F.min("date").alias("date"), F.max("date").alias("last")
    )
    return bars_df.join(
        delivery_ranges_df.groupBy(_JOIN_KEY).agg(F.max("last").alias(f"{name}_reach")),
        _JOIN_KEY,
        "left",
    )
