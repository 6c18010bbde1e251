"""Revision history (SCD Type 2) of the bars reported by vendors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.marts.staging import preferred_row_agg
from marketbars.operators.ordering import (
    SLICE_COLUMN,
    sort_into_slices,
    with_lag_and_lead,
)
from marketbars.runtime import materialize
from marketbars.schemas import RAW_KEY, OHLCV_COLUMNS, symbol_first
from marketbars.storage.landing import FETCH_ORDER


def build_revision_history(records_df: DataFrame) -> DataFrame:
    """Return one row per version of each bar, with its validity interval.

    Each accepted fetch is one observation of a bar. Consecutive identical observations form one
    version, so reverting to earlier values starts a new version. A polled symbol can have an
    unbounded number of observations per bar, so they are compared in sorted slices rather than in
    a single window partition.
    """
    key_columns = symbol_first(RAW_KEY)
    observations_df = materialize(
        records_df.groupBy(*key_columns, *FETCH_ORDER).agg(
            preferred_row_agg().alias("bar")
        )
    )
    sliced_df = sort_into_slices(observations_df, key_columns, FETCH_ORDER)
    version_starts_df = (
        with_lag_and_lead(sliced_df, key_columns, FETCH_ORDER, F.col("bar"))
        .filter(~F.col("bar").eqNullSafe(F.col("previous")))
        .select(
            SLICE_COLUMN,
            *RAW_KEY,
            "bar",
            F.col("fetched_at").alias("valid_from"),
            F.col("position").alias("first_observation"),
            F.col("group_size").alias("all_observations"),
        )
    )
    version_start = F.struct("valid_from", "first_observation")
    end_position = F.coalesce(
        "following.first_observation", F.col("all_observations") + 1
    )
    return with_lag_and_lead(
        version_starts_df, key_columns, ["first_observation"], version_start
    ).select(
        *RAW_KEY,
        F.col("position").cast("int").alias("version_no"),
        *(f"bar.{name}" for name in OHLCV_COLUMNS),
        "valid_from",
        F.col("following.valid_from").alias("valid_to"),
        (end_position - F.col("first_observation")).alias("observations"),
    )
