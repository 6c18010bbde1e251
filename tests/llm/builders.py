"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.runtime import create_literal_df

DOCUMENT_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
SYLLABLES = {
    "aa": ["ka", "ru", "mi", "to", "se", "na", "ho"],
    "bb": ["sch", "ung", "ver", "öt", "keit", "ein", "pf"],
    "cc": ["да", "ни", "ко", "ств", "ри", "ма", "лю"],
}
EDGE_CASE_TEXTS = [None, "", " \t\n\x0b\x0c\r", "x", "😀 \xa0 é\x00", "123 456 !?"]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "data",
    "kept",
    "count",
    "chunk",
    "root",
    "item",
    "score",
    "domain",
    "place",
    "payload",
]


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    """Generate ``num_words`` synthetic words with random punctuation."""
    stems = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(stem + rng.choice(["", "", "", "", ",", "."]) for stem in stems)


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None | Mapping]
) -> DataFrame:
    """Build a multi-partition DataFrame with IDs from 0. Pass a mapping to set other columns."""
    rows = (text if isinstance(text, Mapping) else {"text": text} for text in texts)
    rows_with_ids = [{"doc_id": doc_id, **row} for doc_id, row in enumerate(rows)]
    return (
        create_literal_df(spark, rows_with_ids, DOCUMENT_SCHEMA)
        .coalesce(1)
        .repartition(3, "doc_id")
    )


def add_dirty_data(df: DataFrame) -> DataFrame:
    """Add duplicate rows, copies with a null ID, and extra columns with conflicting names."""
    id_column = df.columns[0]
    null_id_df = df.withColumn(id_column, F.lit(None).cast("long"))
    return (
        df.union(df)
        .union(null_id_df)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra")))
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by the first column, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
