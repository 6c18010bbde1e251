"""Loading of seed files: CSVs in the raw table's layout, used to populate a test environment.

Only the file format is validated. Zero prices and unknown sources are loaded unchanged, because
seed data is often meant to exercise downstream data quality checks.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.functions.text import (
    parse_day,
    parse_decimal,
    parse_integer,
    split_lines,
)
from marketbars.runtime import cached
from marketbars.schemas import BAR_SCHEMA
from marketbars.storage.table import Table, store

HEADER = ",".join(BAR_SCHEMA)
SEED_ROW_SCHEMA = {"csv_id": "bigint", **BAR_SCHEMA}

_PARSERS = {
    "string": lambda text: F.nullif(text, F.lit("")),
    "date": parse_day,
    "double": parse_decimal,
    "bigint": parse_integer,
}


def read_seed_files(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as one row per file, using a hash of the file path as ``csv_id``."""
    return spark.read.text(path, wholetext=True).select(
        F.xxhash64("_metadata.file_path").alias("csv_id"), F.col("value").alias("body")
    )


def load_seed(files_df: DataFrame, target: Table) -> DataFrame:
    """Overwrite ``target`` with the rows of all well-formed files.

    An incorrect header or a single malformed line rejects the whole file. Returns the rejected
    files and their reasons, which are also written to ``refused_seed_files`` under ``target.root``.
    """
    file_lines_df = files_df.select("csv_id", split_lines(F.col("body")).alias("lines"))
    has_valid_header = F.get("lines", 0).eqNullSafe(HEADER)
    invalid_header_df = file_lines_df.filter(~has_valid_header).select(
        "csv_id", F.lit("wrong header").alias("reason")
    )
    with cached(_parse_lines(file_lines_df.filter(has_valid_header))) as lines_df:
        malformed_df = (
            lines_df.filter("malformed")
            .groupBy("csv_id")
            .agg(
                F.format_string("data line %d is malformed", F.min("index") + 1).alias(
                    "reason"
                )
            )
        )
        rejected_df = store(
            invalid_header_df.union(malformed_df), target.root, "refused_seed_files"
        )
        target.overwrite(lines_df.join(rejected_df, "csv_id", "left_anti"))
    return rejected_df


def _parse_lines(file_lines_df: DataFrame) -> DataFrame:
    data_lines = F.posexplode(F.slice("lines", 2, F.size("lines"))).alias(
        "index", "line"
    )
    parsed_df = (
        file_lines_df.select("csv_id", data_lines)
        .withColumn("fields", F.split("line", ","))
        .withColumns(
            {
                name: _parse_field(index, dtype)
                for index, (name, dtype) in enumerate(BAR_SCHEMA.items())
            }
        )
    )
    is_malformed = (F.size("fields") != len(BAR_SCHEMA)) | F.greatest(
        *map(F.isnull, BAR_SCHEMA)
    )
    return parsed_df.select("index", *SEED_ROW_SCHEMA, is_malformed.alias("malformed"))


def _parse_field(index: int, dtype: str) -> Column:
    return _PARSERS[dtype](F.get("fields", index))
