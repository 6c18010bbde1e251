"""Mixing sources to target weights by hierarchical budgeting, with built-in functions only.

The token budget flows down a tree of domains, languages and sources. Each node shares its quota
among its children by weight. What a child cannot supply goes to its siblings, and only what the
whole family cannot supply goes back to the level above. Every leaf then reads its documents epoch
after epoch, each in a seeded order, until its quota is met.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketbars.llm.corpus import WHITESPACE, deduplicate_by_key
from marketbars.operators.joins import broadcast_if_small, allow_skew_split
from marketbars.runtime import materialize

LEVELS = ("domain", "lang", "source")
UNKNOWN = "unknown"


@dataclass(frozen=True)
class Mixture:
    """What to draw from a corpus. Tokens are words between ASCII white space.

    ``weights`` maps a path in the tree, such as ``("web",)`` or ``("web", "en", "blogs")``, to its
    weight among its siblings. Other nodes weigh 1, and a weight of 0 leaves a subtree out.
    ``domains`` maps sources to domains; other sources belong to ``default_domain``.
    The budget is ``tokens``, or else ``corpus_share`` times the corpus's tokens. No document is
    used more than ``max_epochs`` times, even if the budget is then missed.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 4
    seed: int = 0

    def __post_init__(self) -> None:
        amounts = [
            *self.weights.values(),
            self.tokens or 0,
            self.corpus_share,
            self.max_epochs,
        ]
        if not all(math.isfinite(amount) and amount >= 0 for amount in amounts):
            raise ValueError(
                "weights, budget and epochs must be finite and not negative"
            )


def mix_sources(docs: DataFrame, mixture: Mixture, bucket_docs: int = 256) -> DataFrame:
    """One row per use of a document: ``doc_id``, ``epoch`` from 0, its leaf and ``n_tokens``.

    ``quota`` is the leaf's. A leaf's uses are the shortest prefix, by ``epoch``, ``draw`` and
    ``doc_id``, that reaches it. A null language or source is the node ``unknown``. Documents
    without words are never drawn. Ids follow ``one_row_per_id``, and an empty table gives an empty
    result. ``bucket_docs``, the fewest documents worth a window, does not change the result.
    """
    sized = materialize(count_document_tokens(docs, mixture))
    leaves = materialize(compute_leaf_quotas(sized, mixture))
    full_epochs = F.expr("quota div supply").cast("int")
    placed = sized.join(broadcast_if_small(leaves), list(LEVELS)).withColumns(
        {"full_epochs": full_epochs, "draw": _shuffle_key(mixture.seed, full_epochs)}
    )
    in_last_epoch = F.col("tokens_before") < F.col("quota") % F.col("supply")
    uses = F.col("full_epochs") + in_last_epoch.cast("int")
    drawn = _add_token_offsets(placed, bucket_docs).filter(uses > 0)
    return drawn.select(
        "doc_id",
        F.explode(F.sequence(F.lit(0), uses - 1)).alias("epoch"),
        *LEVELS,
        "n_tokens",
        "quota",
    ).withColumn("draw", _shuffle_key(mixture.seed, F.col("epoch")))


def count_document_tokens(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Each document's leaf and ``n_tokens``."""
    source = F.coalesce("source", F.lit(UNKNOWN))
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(f"[^{WHITESPACE}]+"))
    return deduplicate_by_key(docs, "doc_id", "text", "lang", "source").select(
        "doc_id",
        _lookup_or_default(mixture.domains, source, mixture.default_domain).alias(
            "domain"
        ),
        F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"),
        source.alias("source"),
        words.cast("long").alias("n_tokens"),
    )


def compute_leaf_quotas(sized: DataFrame, mixture: Mixture) -> DataFrame:
    """Each usable leaf's ``n_docs``, ``supply`` of tokens and ``quota``, in whole tokens."""
    sizes = [F.count("*").alias("n_docs"), F.sum("n_tokens").alias("supply")]
    leaves = materialize(sized.filter("n_tokens > 0").groupBy(*LEVELS).agg(*sizes))
    budget = mixture.tokens
    if budget is None:
        budget = int(
            mixture.corpus_share * (leaves.agg(F.sum("supply")).first()[0] or 0)
        )

    paths = [list(LEVELS[: depth + 1]) for depth in range(len(LEVELS))]
    for path in paths:
        leaves = leaves.filter(_get_node_weight(mixture, path) > 0)
    quotas = None
    for path in paths:
        nodes = leaves.groupBy(path).agg(
            (F.sum("supply") * mixture.max_epochs).alias("capacity")
        )
        if quotas is None:
            nodes = nodes.withColumn("budget", F.lit(budget).cast("long"))
        else:
            nodes = nodes.join(quotas.withColumnRenamed("quota", "budget"), path[:-1])
        quotas = _allocate_sibling_quotas(
            nodes.withColumn("weight", _get_node_weight(mixture, path)), path
        )
    return leaves.join(quotas, list(LEVELS))


def _allocate_sibling_quotas(nodes: DataFrame, path: Sequence[str]) -> DataFrame:
    """Water-filling: each node gets ``level`` times its weight, or its capacity if that is less.

    Siblings run dry in the order of capacity per weight. Supposing that those before a node are dry
    gives a level, and the true level is the highest of these.
    """
    family = Window.partitionBy(*path[:-1])
    by_depth = family.orderBy(F.col("capacity") / F.col("weight"), path[-1])
    before = by_depth.rowsBetween(Window.unboundedPreceding, -1)
    deepest_first = family.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc(path[-1])
    )
    left = F.col("budget") - F.zeroifnull(F.sum("capacity").over(before))
    levelled = nodes.withColumn("level", left / F.sum("weight").over(deepest_first))
    shared = levelled.withColumn(
        "share", F.least("capacity", F.max("level").over(family) * F.col("weight"))
    )

    # The tokens lost in rounding down go to the largest remainders.
    whole = F.floor("share")
    spare = F.least("budget", F.sum("capacity").over(family)) - F.sum(whole).over(
        family
    )
    turn = F.row_number().over(
        family.orderBy(whole >= F.col("capacity"), whole - F.col("share"), path[-1])
    )
    return shared.select(*path, (whole + (turn <= spare).cast("long")).alias("quota"))


def _add_token_offsets(placed: DataFrame, bucket_docs: int) -> DataFrame:
    """Add the tokens of the leaf's documents with a lower ``draw``, without sorting a whole leaf.

    Draws are uniform, so equal ranges of them are balanced buckets. One window sorts a bucket's
    documents and another a leaf's buckets. With no more buckets than the square root of the leaf's
    size, ten billion documents put about 100,000 rows in each.
    """
    buckets = F.ceil(F.least(F.col("n_docs") / bucket_docs, F.sqrt("n_docs")))
    placed = placed.filter("n_tokens > 0").withColumn(
        "bucket", F.floor(F.col("draw") * buckets)
    )
    key = [*LEVELS, "bucket"]

    def tokens_before(group: Sequence[str], *order: str) -> Column:
        frame = Window.partitionBy(*group).orderBy(*order)
        return F.sum("n_tokens").over(frame) - F.col("n_tokens")

    totals = placed.groupBy(key).agg(F.sum("n_tokens").alias("n_tokens"))
    offsets = totals.select(*key, tokens_before(LEVELS, "bucket").alias("offset"))
    return placed.join(allow_skew_split(offsets), key).withColumn(
        "tokens_before", F.col("offset") + tokens_before(key, "draw", "doc_id")
    )


def _shuffle_key(seed: int, epoch: Column) -> Column:
    """A document's place in an epoch, uniform from 0 to below 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, "doc_id"), 11) / float(
        2**53
    )


def _get_node_weight(mixture: Mixture, path: Sequence[str]) -> Column:
    own = {"\0".join(node): float(weight) for node, weight in mixture.weights.items()}
    return _lookup_or_default(own, F.concat_ws("\0", *path), 1.0)


def _lookup_or_default(
    values: Mapping[str, object], key: Column, default: object
) -> Column:
    entries = [F.lit(item) for entry in values.items() for item in entry]
    found = F.try_element_at(F.create_map(*entries), key) if entries else F.lit(None)
    return F.coalesce(found, F.lit(default))
