"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input directory. All stages
except the last return only the ``documents`` columns. Every stage drops rows with a null
``doc_id``, deduplicates on ``doc_id``, and returns an empty result for empty input.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm import recipes
from marketbars.llm.corpus import (
    DOCUMENT_COLUMNS,
    deduplicate_by_key,
    keep_documents,
    stored,
    exclude_documents,
)
from marketbars.llm.exact_dedup import find_exact_duplicates
from marketbars.llm.language_id import identify_languages
from marketbars.llm.mixing import mix_sources
from marketbars.llm.near_dedup import find_near_duplicates
from marketbars.llm.shingles import SimilarityConfig

# Set below 0.5 so that documents split evenly between two languages are kept.
MIN_LANGUAGE_SCORE = 0.4
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(threshold=0.8, shingle_words=5)
MIXTURE = replace(recipes.DEFAULT_MIXTURE, corpus_share=0.8, max_epochs=1)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or have no language covering 40% of the words.

    The language model is trained on the labelled documents in the input directory.
    """
    model = recipes.language_model(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    rejected_df = identify_languages(docs, model).filter(
        F.col("score") < MIN_LANGUAGE_SCORE
    )
    return exclude_documents(_deduplicate_documents(docs), rejected_df)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest and breaking ties by lowest id.

    Null and blank texts are treated as duplicates of each other.
    """
    return exclude_documents(
        _deduplicate_documents(docs), find_exact_duplicates(docs).filter("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts with no words are always kept."""
    return exclude_documents(
        _deduplicate_documents(docs),
        find_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY).filter("NOT kept"),
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 80% of the words without replacement, as close to the target weights as possible.

    Texts with no words are dropped. A null language or source is treated as ``unknown``.
    """
    return keep_documents(_deduplicate_documents(docs), mix_sources(docs, MIXTURE))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. A null text becomes one end token."""
    return recipes.build_packed_pieces(docs)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage and reading it back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _deduplicate_documents(docs: DataFrame) -> DataFrame:
    return deduplicate_by_key(docs, *DOCUMENT_COLUMNS)
