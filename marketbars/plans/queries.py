"""End-to-end jobs exposed as predefined queries over a directory of input tables.

Each query uses its own warehouse in the session's shared directory, so the inputs are never
modified. The CLI runs the same jobs against a persistent warehouse.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketbars.marts.refresh import join_bars_with_marts, refresh_changes
from marketbars.plans.backfill import REPORT_SCHEMA, Backfill, parse_date_range
from marketbars.quality.coverage import CHUNK_DAYS
from marketbars.runtime import create_empty_df, make_unique_name
from marketbars.sources.inputs import Inputs
from marketbars.storage.warehouse import Warehouse

RUN_WEEK = tuple(date(2024, 12, day) for day in range(2, 7))


def backfill(
    spark: SparkSession,
    data_dir: str,
    start: date | str | None = "2024-09-02",
    end: date | str | None = "2024-11-29",
    chunk_days: int = CHUNK_DAYS,
) -> DataFrame:
    """Backfill a copy of the raw table and return a report with one row per trading session.

    The run is skipped if ``start`` or ``end`` is blank.
    """
    date_range = parse_date_range(start, end)
    if date_range is None:
        return create_empty_df(spark, REPORT_SCHEMA)
    inputs = Inputs(spark, data_dir)
    return _build_backfill_job(
        inputs, _create_warehouse_with_raw_copy(inputs), *date_range, chunk_days
    ).run()


def backfill_resume(
    spark: SparkSession,
    data_dir: str,
    start: date = date(2024, 9, 2),
    end: date = date(2024, 11, 8),
) -> DataFrame:
    """Interrupt a backfill before it loads its second chunk, resume it, and return the raw table.

    The date range must span at least two chunks.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = _create_warehouse_with_raw_copy(inputs)
    interrupted_job = _build_backfill_job(inputs, warehouse, start, end)
    first_chunk, second_chunk, *_ = interrupted_job.chunks
    if interrupted_job.load(first_chunk, interrupted_job.land(first_chunk)):
        interrupted_job.land(second_chunk)
    _build_backfill_job(inputs, warehouse, start, end).run()
    return warehouse.raw.read().drop("loaded_at")


def _create_warehouse_with_raw_copy(inputs: Inputs) -> Warehouse:
    warehouse = Warehouse.in_work_folder(inputs.spark, "warehouse")
    warehouse.raw.overwrite(inputs.raw())
    return warehouse


def _build_backfill_job(
    inputs: Inputs,
    warehouse: Warehouse,
    start: date,
    end: date,
    chunk_days: int = CHUNK_DAYS,
) -> Backfill:
    return Backfill(
        warehouse,
        inputs.extracts(),
        inputs.watched(),
        inputs.holidays(),
        start,
        end,
        chunk_days,
    )
