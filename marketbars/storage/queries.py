"""Query entry points that run landing zone maintenance on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.runtime import new_work_dir
from marketbars.schemas import PATH_KEY, OHLCV_COLUMNS
from marketbars.sources.extracts import extract
from marketbars.sources.inputs import Inputs
from marketbars.storage import landing
from marketbars.storage.warehouse import Warehouse


def write_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all accepted fetches into a copy of the landing zone and return the result."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.in_work_folder(spark, "write_landing")
    warehouse.landing.overwrite(
        inputs.landed().withColumn("fetch_id", F.lit(None).cast("bigint"))
    )
    keys_df = landing.write_landing(
        warehouse.landing, extract(inputs.extracts()).records
    )
    warehouse.store("landed_keys", keys_df)
    return warehouse.landing.read().select(*PATH_KEY, *OHLCV_COLUMNS, "fetch_id")


def compact_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the landing zone compacted into monthly files and return its manifest."""
    landed_df = Inputs(spark, data_dir).landed()
    return landing.compact_landing(landed_df, new_work_dir(spark, "compact_landing"))
