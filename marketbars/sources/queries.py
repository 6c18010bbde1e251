"""Query entry points that run the source readers on a directory of input tables.

Tables and reports are written to ``output_dir``, which defaults to a new subdirectory of the
session's shared directory.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from marketbars.runtime import new_work_dir
from marketbars.sources import extracts, revisions, seeds, vendor_files
from marketbars.sources.inputs import Inputs
from marketbars.storage.table import Table, store
from marketbars.vendors import INTL, VN


def extract_vn(
    spark: SparkSession,
    data_dir: str,
    symbols: Collection[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Return typed rows from the VN vendor's accepted fetches and write a rejection report."""
    extraction = extracts.extract(
        Inputs(spark, data_dir).extracts([VN]), symbols, start, end
    )
    extraction.store_reports(output_dir or new_work_dir(spark, "extract_vn"))
    return extraction.records


def extract_intl(
    spark: SparkSession,
    data_dir: str,
    symbols: Collection[str] | None = None,
    start: date | None = None,
    end: date | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the same extraction as ``extract_vn`` for the international vendor."""
    extraction = extracts.extract(
        Inputs(spark, data_dir).extracts([INTL]), symbols, start, end
    )
    extraction.store_reports(output_dir or new_work_dir(spark, "extract_intl"))
    return extraction.records


def check_contract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine vendor rows that violate the bar contract and return their rule violations."""
    output_dir = output_dir or new_work_dir(spark, "check_contract")
    invalid_df = extracts.quarantined_rows(
        extracts.validate_rows(Inputs(spark, data_dir).extracts())
    )
    return store(invalid_df, output_dir, "quarantined_rows").drop(
        "fetched_at", "original"
    )


def contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetch's validation status, invalid row count and first ten errors."""
    return extracts.summarize_fetch_validation(
        extracts.validate_rows(Inputs(spark, data_dir).extracts())
    )


def detect_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor CSV file's header status, with its missing and present columns."""
    return vendor_files.classify_schema_drift(Inputs(spark, data_dir).vendor_files())


def ingest_vendor_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return typed records from valid vendor CSV files, quarantining invalid files."""
    output_dir = output_dir or new_work_dir(spark, "vendor_files")
    files_df = Inputs(spark, data_dir).vendor_files()
    return vendor_files.ingest_vendor_files(files_df, output_dir).records


def load_seed_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the seed table with the rows of all well-formed seed files and return them."""
    seed_table = Table(
        spark,
        output_dir or new_work_dir(spark, "seed"),
        "seed_rows",
        seeds.SEED_ROW_SCHEMA,
    )
    seeds.load_seed(Inputs(spark, data_dir).seed_files(), seed_table)
    return seed_table.read()


def bar_revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return every version of each vendor bar, with its validity interval."""
    output_dir = output_dir or new_work_dir(spark, "revisions")
    records_df = extracts.extract(Inputs(spark, data_dir).extracts()).records
    return store(
        revisions.build_revision_history(records_df), output_dir, "bar_revisions"
    )
