"""Shared configuration for the predefined queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.language_id import LanguageModel, fit_language_model
from marketbars.llm.mixing import Mixture
from marketbars.llm.packing import split_into_pieces, pack_pieces
from marketbars.llm.tokens import CachedWordEncoder, get_tokenizer_path

PACKING_VOCABULARY = "word_bpe_49k.json"
CHAT_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS, END_ID = 2048, 0

# Maps each domain to (weight, sources). Unlisted sources default to the web domain.
_DOMAINS = {
    "web": (5, []),
    "news": (3, ["src4", "src5", "src6", "src7", "src8", "src9"]),
    "books": (2, ["src1", "src2", "src3"]),
}
_LANGUAGE_WEIGHTS = {"en": 5, "de": 2, "fr": 2, "es": 2}

DEFAULT_MIXTURE = Mixture(
    weights={(domain,): weight for domain, (weight, _) in _DOMAINS.items()}
    | {
        (domain, lang): weight
        for domain in _DOMAINS
        for lang, weight in _LANGUAGE_WEIGHTS.items()
    }
    | {("web", lang, "src0"): 4 for lang in _LANGUAGE_WEIGHTS},
    domains={
        source: domain
        for domain, (_, sources) in _DOMAINS.items()
        for source in sources
    },
)


def held_out() -> Column:
    """Return a predicate for the 25% of documents held out from language model training."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def language_model(docs: DataFrame) -> LanguageModel:
    """Fit the language model on the documents outside the holdout split."""
    return fit_language_model(docs.filter(~held_out()))


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Pack document pieces into 2048-token sequences, replacing token ids with a checksum."""
    encoder = CachedWordEncoder(get_tokenizer_path(PACKING_VOCABULARY))
    pieces = split_into_pieces(docs, encoder, SEQUENCE_TOKENS, END_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
