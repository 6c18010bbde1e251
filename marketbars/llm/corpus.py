"""Shared helpers for corpus operators: ID deduplication, filtering and intermediate tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.joins import broadcast_if_small
from marketbars.runtime import materialize, new_work_dir, tuned

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

# Word delimiters: ASCII space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Return one row per integer ``key``, selecting only the key and ``columns``.

    Rows with a null key are dropped. For duplicate keys, the greatest row ordered by ``columns`` is
    kept. Only rows with duplicate keys are shuffled.
    """
    df = df.select(F.col(key).cast("long"), *columns).filter(F.col(key).isNotNull())
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = broadcast_if_small(materialize(duplicate_keys))
    duplicate_rows = df.join(duplicate_keys, key, "left_semi")
    max_rows = duplicate_rows.groupBy(key).agg(F.max(F.struct(*columns)).alias("row"))
    return df.join(duplicate_keys, key, "left_anti").union(
        max_rows.select(key, "row.*")
    )


def to_document_bytes(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with its UTF-8 bytes in ``data``. Null text becomes empty."""
    data = F.coalesce("text", F.lit("")).cast("binary")
    return deduplicate_by_key(docs, "doc_id", "text").select(
        "doc_id", data.alias("data")
    )


def keep_documents(docs: DataFrame, selected: DataFrame) -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``selected``. Small ID sets avoid shuffling the text."""
    return docs.join(_materialize_doc_ids(selected), "doc_id", "left_semi")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is in ``excluded``. Small ID sets avoid shuffling the text."""
    return docs.join(_materialize_doc_ids(excluded), "doc_id", "left_anti")


def _materialize_doc_ids(df: DataFrame) -> DataFrame:
    return broadcast_if_small(materialize(df.select("doc_id")))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new Parquet table in the shared work directory and read it back.

    The table survives executor loss. Unlike a checkpoint, it is compressed and supports column
    pruning.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    with tuned(spark):
        df.write.option("parquet.block.size", 16 << 20).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)
