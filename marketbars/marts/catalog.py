"""Publish a warehouse's layers to a Spark catalog namespace for SQL access."""

import hashlib
import re
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.marts.facts import MARTS
from marketbars.marts.refresh import get_mart_table
from marketbars.marts.staging import DEDUP_ORDER, stage_bars
from marketbars.runtime import run_concurrently
from marketbars.schemas import OHLCV_COLUMNS, to_ddl
from marketbars.storage.table import Table
from marketbars.storage.warehouse import Warehouse
from marketbars.vendors import VENDORS, Vendor

RAW_RELATION = "raw_ohlcv"
UNION_RELATION = "int_ohlcv_unioned"
VIEWS = [*(vendor.staging_view for vendor in VENDORS), UNION_RELATION]
RELATIONS = [RAW_RELATION, *VIEWS, *(mart.relation for mart in MARTS)]


class NamespaceError(ValueError):
    """Raised when a namespace has an invalid name or is not owned by this warehouse."""


def publish(warehouse: Warehouse, namespace: str) -> None:
    """Register the raw table and marts as external tables, and staging and the union as views.

    No data is copied. Call this again after a write to sync new partitions to the catalog.
    """
    spark = warehouse.spark
    claim_namespace(warehouse, namespace)
    tables = {RAW_RELATION: warehouse.raw} | {
        m.relation: get_mart_table(warehouse, m) for m in MARTS
    }
    run_concurrently(
        spark,
        [
            partial(_register_external_table, table, f"{namespace}.{name}")
            for name, table in tables.items()
        ],
    )
    views = {
        vendor.staging_view: _build_staging_sql(namespace, vendor) for vendor in VENDORS
    }
    views[UNION_RELATION] = " UNION ALL ".join(
        f"SELECT '{vendor.market}' AS market, * FROM {namespace}.{vendor.staging_view}"
        for vendor in VENDORS
    )
    for name, query in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS {query}")


def publish_bucketed_bars(
    warehouse: Warehouse, namespace: str, buckets: int
) -> DataFrame:
    """Save a snapshot of the staged bars, bucketed by symbol, as ``bars_by_symbol``.

    Useful before running many analytics queries: using the returned DataFrame instead of
    ``stage_bars`` avoids a shuffle for per-symbol windows and array aggregations.
    """
    claim_namespace(warehouse, namespace)
    bars = stage_bars(warehouse.raw.read())
    table = warehouse.table("bars_by_symbol", dict(bars.dtypes))
    table.recover()
    name = f"{namespace}.{table.name}"
    writer = bars.repartition(buckets, "symbol").write.bucketBy(buckets, "symbol")
    writer.sortBy("symbol", "date").saveAsTable(
        name, "parquet", "overwrite", path=table.uri
    )
    return warehouse.spark.table(name)


def describe_relations(spark: SparkSession, namespace: str) -> DataFrame:
    """Return one row per published relation with its kind, row and symbol counts, and date range."""

    def describe(name: str) -> DataFrame:
        return spark.table(f"{namespace}.{name}").agg(
            F.lit(name).alias("relation"),
            F.lit("view" if name in VIEWS else "table").alias("kind"),
            F.count("*").alias("row_count"),
            F.count_distinct("symbol").alias("symbols"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )

    return reduce(DataFrame.unionByName, map(describe, RELATIONS))


def claim_namespace(warehouse: Warehouse, namespace: str) -> None:
    """Claim a new or empty namespace so that environments cannot overwrite each other's relations.

    Raises ``NamespaceError`` if it cannot be claimed. Call this early in long jobs to fail fast.
    """
    if not re.fullmatch(r"[A-Za-z_]\w*", namespace, re.ASCII):
        raise NamespaceError(f"{namespace!r} is not a plain SQL identifier")
    spark = warehouse.spark
    comment = f"Market bars at {warehouse.root}"
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {namespace} "
        f"COMMENT {_quote_sql_literal(comment)} LOCATION {_quote_sql_literal(f'{warehouse.root}/catalog')}"
    )
    # An externally created namespace keeps its comment, so record ownership in a property instead.
    root_hash = hashlib.sha256(warehouse.root.encode()).hexdigest()
    details = dict(spark.sql(f"DESCRIBE DATABASE EXTENDED {namespace}").collect())
    if details.get("Comment") == comment or root_hash in details.get("Properties", ""):
        return
    if not spark.sql(f"SHOW TABLES IN {namespace}").filter("NOT isTemporary").isEmpty():
        raise NamespaceError(
            f"namespace {namespace} does not belong to {warehouse.root}"
        )
    spark.sql(
        f"ALTER DATABASE {namespace} SET DBPROPERTIES (marketbars_root = '{root_hash}')"
    )


def _register_external_table(table: Table, name: str) -> None:
    """Register an external table, recreating it on a schema change. Dropping it deletes no files."""
    spark = table.spark
    if (
        spark.catalog.tableExists(name)
        and dict(spark.table(name).dtypes) != table.physical_schema
    ):
        spark.sql(f"DROP TABLE {name}")
    partition_columns = table.partition_columns
    partition_clause = (
        f"PARTITIONED BY ({', '.join(partition_columns)})" if partition_columns else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({to_ddl(table.physical_schema)}) USING parquet "
        f"{partition_clause} LOCATION {_quote_sql_literal(table.uri)}"
    )
    if partition_columns:
        spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)


def _build_staging_sql(namespace: str, vendor: Vendor) -> str:
    """Build the SQL equivalent of ``staging.stage_vendor``, since permanent views require SQL text."""
    return f"""
        SELECT symbol, date, {", ".join(f"chosen.{name} AS {name}" for name in OHLCV_COLUMNS)}
        FROM (
            SELECT symbol, date, min(struct({", ".join(DEDUP_ORDER)})) AS chosen
            FROM {namespace}.{RAW_RELATION}
            WHERE source = '{vendor.source}'
            GROUP BY symbol, date
        )"""


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
