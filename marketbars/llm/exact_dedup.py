"""Exact deduplication by content-defined chunk recipes, with built-in functions only.

A text is cut where its content says so. Each distinct chunk gets an identifier that is verified
against its bytes, and a document's *recipe* is the ordered list of its chunks' identifiers. Equal
recipes mean equal texts. Text crosses the network once, as small chunks of which each task sends
only the distinct ones; everything after that works on identifiers.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.corpus import WHITESPACE, deduplicate_by_key
from marketbars.operators.joins import broadcast_if_small, allow_skew_split
from marketbars.runtime import materialize

# A chunk beyond this size is cut again, before other closing marks or else at a fixed length.
_LONG_CHUNK_BYTES = 1 << 15
_SUBCHUNK_PATTERN = r"(?s).{1,4096}[^!?。]{0,4096}"


def find_exact_duplicates(
    docs: DataFrame, chunk_sentences: int = 32, fingerprint_bits: int = 64
) -> DataFrame:
    """Group the documents whose texts are identical once ASCII white space is deleted.

    Returns one row per ``doc_id`` with ``keep_id``, ``group_size``, ``kept``, the ``text_sha256``
    of the normalised text, and its ``recipe``. A group keeps the document whose original text has
    the most code points, then the smallest id. Null, empty and blank texts form one group. Ids
    follow ``one_row_per_id``, and an empty table gives an empty result.

    Chunks hold ``chunk_sentences`` sentences on average. Neither that nor ``fingerprint_bits``
    changes the groups: chunks with the same fingerprint are told apart by their bytes.
    """
    texts = deduplicate_by_key(docs, "doc_id", "text")
    chunks = _split_into_chunks(texts, chunk_sentences).withColumn(
        "fingerprint", F.shiftrightunsigned(F.xxhash64("chunk"), 64 - fingerprint_bits)
    )
    recipes = materialize(_build_chunk_recipes(_resolve_fingerprint_collisions(chunks)))
    preference = F.struct((-F.col("n_chars")).alias("shortness"), "doc_id")
    groups = recipes.groupBy("recipe").agg(
        F.min(preference)["doc_id"].alias("keep_id"), F.count("*").alias("group_size")
    )
    return recipes.join(allow_skew_split(groups), "recipe").select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        "text_sha256",
        "recipe",
    )


def _remove_whitespace(text: Column) -> Column:
    return reduce(lambda rest, blank: F.replace(rest, F.lit(blank)), WHITESPACE, text)


def _split_into_chunks(texts: DataFrame, chunk_sentences: int) -> DataFrame:
    """One row per ``chunk`` and ``position``.

    A chunk ends after a sentence whose hash is divisible by ``chunk_sentences``, so an edit moves
    no cut beyond its own chunk. Together, a text's chunks spell that text and one more full stop.
    """
    text = F.coalesce("text", F.lit(""))
    normalised = texts.select(
        "doc_id",
        F.length(text).alias("n_chars"),
        _remove_whitespace(text).alias("text"),
    )

    def closed(sentence: Column) -> Column:
        # The text has no spaces left, so a space can mark a cut.
        is_cut = F.xxhash64(sentence) % chunk_sentences == 0
        return F.concat(sentence, F.when(is_cut, ". ").otherwise("."))

    def bounded(chunk: Column) -> Column:
        parts = F.regexp_extract_all(chunk, F.lit(_SUBCHUNK_PATTERN), 0)
        return F.when(F.octet_length(chunk) > _LONG_CHUNK_BYTES, parts).otherwise(
            F.array(chunk)
        )

    marked = F.concat_ws("", F.transform(F.split("text", r"\."), closed))
    chunks = F.flatten(F.transform(F.split(marked, " "), bounded))
    return normalised.withColumn("text_sha256", F.sha2("text", 256)).select(
        "doc_id",
        "n_chars",
        "text_sha256",
        F.posexplode_outer(chunks).alias("position", "chunk"),
    )


def _resolve_fingerprint_collisions(chunks: DataFrame) -> DataFrame:
    """Add the ``variant`` that, with the fingerprint, identifies a chunk's bytes for certain."""
    # Distinct chunks share a fingerprint only by accident, so no window here is large.
    store = chunks.select("fingerprint", "chunk").distinct()
    ambiguous = (
        store.groupBy("fingerprint").count().filter("count > 1").select("fingerprint")
    )
    variants = store.join(
        broadcast_if_small(materialize(ambiguous)), "fingerprint", "left_semi"
    )
    numbered = variants.withColumn(
        "variant",
        F.row_number().over(Window.partitionBy("fingerprint").orderBy("chunk")),
    )
    known = broadcast_if_small(materialize(numbered))
    return chunks.join(known, ["fingerprint", "chunk"], "left").fillna({"variant": 0})


def _build_chunk_recipes(chunks: DataFrame) -> DataFrame:
    step = F.struct("position", F.struct("fingerprint", "variant").alias("identifier"))
    return chunks.groupBy("doc_id", "n_chars", "text_sha256").agg(
        F.sort_array(F.collect_list(step))["identifier"].alias("recipe")
    )
