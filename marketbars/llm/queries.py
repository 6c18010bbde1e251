"""Queries that run each corpus operator on a full input table, with checksums for long outputs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketbars.llm import recipes, top_k, web_archive
from marketbars.llm.chat import render_speaker_perspectives
from marketbars.llm.exact_dedup import find_exact_duplicates
from marketbars.llm.language_id import identify_languages
from marketbars.llm.mixing import mix_sources
from marketbars.llm.near_dedup import find_near_duplicates
from marketbars.llm.shingles import SimilarityConfig
from marketbars.llm.substring_dedup import remove_repeated_words
from marketbars.llm.suffix_dedup import remove_repeated_bytes
from marketbars.llm.tokens import CachedWordEncoder, get_tokenizer_path
from marketbars.runtime import materialize, new_work_dir


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and mark the one to keep."""
    return find_exact_duplicates(_read(spark, folder, "documents")).drop("recipe")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 400-byte substrings and return per-document counts and checksums."""
    return remove_repeated_bytes(_read(spark, folder, "documents"), window=400).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in 2048-token training sequences."""
    return recipes.build_packed_pieces(_read(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout split."""
    docs = _read(spark, folder, "documents")
    return identify_languages(docs, recipes.language_model(docs)).select(
        "doc_id",
        recipes.held_out().alias("held_out"),
        "lang_pred",
        "score",
        F.size("spans").alias("n_spans"),
    )


def best_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 inner-product matches for each vector whose id is divisible by 100."""
    vectors = top_k.quantise(_read(spark, folder, "embeddings"), scale=1024)
    return top_k.search(
        top_k.build_index(vectors), vectors.filter("vec_id % 100 = 0"), k=10
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Resample to a reweighted corpus of the same size, with up to four epochs per document."""
    return mix_sources(_read(spark, folder, "documents"), recipes.DEFAULT_MIXTURE)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, read them back, and return each page's record metadata."""
    output_dir = new_work_dir(spark, "web_archives")
    packages = web_archive.write_packages(_read(spark, folder, "pages"), output_dir)
    records = web_archive.read_packages(packages).select(
        "record_id",
        "record_type",
        "refers_to",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    resolved = web_archive.resolve_revisits(
        materialize(records), "payload_bytes", "payload_digest"
    )
    return resolved.select(
        web_archive.parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        web_archive.parse_page_id("refers_to").alias("refers_to"),
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation as one masked training example per participant."""
    encoder = CachedWordEncoder(get_tokenizer_path(recipes.CHAT_VOCABULARY))
    return render_speaker_perspectives(_read(spark, folder, "conversations"), encoder)


def repeated_words(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeated 35-word sequences and return per-document counts and checksums."""
    return remove_repeated_words(_read(spark, folder, "documents"), window=35).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near duplicates at a Jaccard similarity threshold of 0.85 on five-word shingles."""
    return find_near_duplicates(
        _read(spark, folder, "documents"), SimilarityConfig(threshold=0.85)
    )


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")
