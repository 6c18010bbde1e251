"""Ingestion of vendor CSV files whose header layout varies from file to file.

Each input row holds one file. The header is validated first, then the data lines are parsed by
column name. Lines are split on commas, since the vendors do not quote fields.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.functions.text import split_lines
from marketbars.runtime import cached, run_concurrently
from marketbars.schemas import BAR_SCHEMA, OHLCV_COLUMNS, VENDOR_FILE_SCHEMA
from marketbars.sources.contract import (
    apply_contract,
    violates_contract,
    summarize_errors,
)
from marketbars.storage.table import store
from marketbars.vendors import Vendor, by_vendor


@dataclass(frozen=True)
class IngestedFiles:
    """Persisted ingestion output: typed ``records``, and rejected files in ``quarantine``."""

    records: DataFrame
    quarantine: DataFrame


def classify_schema_drift(files_df: DataFrame) -> DataFrame:
    """Classify each file as ``unknown_source``, ``empty``, ``drift`` or ``ok`` by its header."""
    return _inspect_headers(files_df).select(
        "file_id",
        "source",
        "status",
        F.size("data").cast("bigint").alias("data_lines"),
        "missing_columns",
        "present_columns",
    )


def ingest_vendor_files(files_df: DataFrame, root: str) -> IngestedFiles:
    """Write bars from valid files under ``root`` and quarantine invalid files with a reason.

    A single invalid line rejects the whole file.
    """
    inspected_df = _inspect_headers(files_df)
    with cached(
        _validate_lines(inspected_df.filter(F.col("status") == "ok"))
    ) as lines_df:
        invalid_lines_df = lines_df.filter(violates_contract())
        records_df = lines_df.join(
            invalid_lines_df.select("file_id").distinct(), "file_id", "left_anti"
        )
        rejected_df = _find_rejected_files(
            inspected_df, summarize_errors(invalid_lines_df, ["file_id"], "line_no")
        )
        output_dfs = run_concurrently(
            files_df.sparkSession,
            [
                lambda: store(
                    records_df.select("file_id", "line_no", *BAR_SCHEMA),
                    root,
                    "vendor_records",
                ),
                lambda: store(rejected_df, root, "quarantined_files"),
            ],
        )
    return IngestedFiles(*output_dfs)


def _inspect_headers(files_df: DataFrame) -> DataFrame:
    second_line_label = F.substring_index(F.get("lines", 1), ",", 1)
    has_subheader = second_line_label == by_vendor(lambda vendor: vendor.csv_subheader)
    required_columns = by_vendor(lambda vendor: vendor.csv_required)
    status = (
        F.when(required_columns.isNull(), "unknown_source")
        .when(F.size("data") == 0, "empty")
        .when(F.col("missing_columns") != "", "drift")
        .otherwise("ok")
    )
    return (
        files_df.withColumn("lines", split_lines(F.col("body")))
        .withColumns(
            {
                "present_columns": F.coalesce(F.get("lines", 0), F.lit("")),
                "data": F.slice(
                    "lines", F.when(has_subheader, 3).otherwise(2), F.size("lines")
                ),
            }
        )
        .withColumn("header", F.split("present_columns", ","))
        .withColumn(
            "missing_columns",
            F.concat_ws(",", F.array_except(required_columns, "header")),
        )
        .withColumn("status", status)
    )


def _field_positions(vendor: Vendor) -> Column:
    """Return a struct of zero-based field indexes. An unnamed date column defaults to index 0."""
    header_names = {"date": vendor.csv_day, **vendor.csv_values}
    return F.struct(
        *(
            F.greatest(F.array_position("header", header_name) - 1, F.lit(0))
            .cast("int")
            .alias(field)
            for field, header_name in header_names.items()
        )
    )


def _validate_lines(files_df: DataFrame) -> DataFrame:
    lines_df = (
        files_df.withColumn("at", by_vendor(_field_positions))
        .select(
            "file_id",
            "source",
            "symbol",
            "at",
            F.posexplode("data").alias("index", "line"),
        )
        .withColumn("fields", F.split("line", ","))
    )
    fields = [
        F.get("fields", F.col(f"at.{name}")).alias(name)
        for name in ("date", *OHLCV_COLUMNS)
    ]
    line_no = (F.col("index") + 1).alias("line_no")
    return apply_contract(
        lines_df.select("file_id", line_no, "source", "symbol", *fields)
    )


def _find_rejected_files(
    inspected_df: DataFrame, line_errors_df: DataFrame
) -> DataFrame:
    status = F.when(F.isnotnull("first_errors"), "rejected").otherwise(F.col("status"))
    reason = (
        F.when(F.col("status") == "rejected", F.col("first_errors"))
        .when(
            F.col("status") == "drift", F.concat(F.lit("missing "), "missing_columns")
        )
        .when(F.col("status") == "empty", "no data lines")
        .otherwise("no vendor has this source name")
    )
    return (
        inspected_df.select(*VENDOR_FILE_SCHEMA, "status", "missing_columns")
        .join(line_errors_df, "file_id", "left")
        .withColumn("status", status)
        .filter(F.col("status") != "ok")
        .select(*VENDOR_FILE_SCHEMA, "status", reason.alias("reason"))
    )
