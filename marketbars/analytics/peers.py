"""Approximate nearest-neighbour search for listings, by cosine similarity of returns.

Random-hyperplane LSH (Charikar, 2002) buckets each market in several hash tables, and listings are
compared only within a bucket. Markets of all sizes use this method with the same target recall.
Larger markets get more hyperplanes and tables, which keeps the cost well below quadratic. Buckets
are compared in tiles, so a skewed bucket is split rather than truncated.

Grouping by bucket shuffles one copy of each series per table. When there are many tables and their
buckets cover a large fraction of all pairs anyway, each series is stored once instead, and each
tile is filtered to the pairs that share a bucket. Both strategies return the same peers.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.marts.listings import MIN_RETURNS, listing_window
from marketbars.operators.arrays import collect_series, flatten_arrays, to_dense_matrix
from marketbars.operators.ordering import top_n_per_group
from marketbars.operators.tiles import (
    BLOCK_SIZE,
    Block,
    compare_in_tiles,
    compare_stored_blocks,
    assign_hash_blocks,
)
from marketbars.runtime import materialize
from marketbars.schemas import LISTING_KEY, to_ddl

DEFAULT_PEER_COUNT = 5

# Pairs at or above TARGET_SIMILARITY share a bucket with probability at least TARGET_RECALL.
TARGET_SIMILARITY = 0.7
TARGET_RECALL = 0.98

_MIN_BITS = 4
_SEED = 20_240_101

# Avoid exceeding this replication factor if doing so stays within the compute overhead limit.
_MAX_REPLICATION_FACTOR = 16
_MAX_COMPUTE_OVERHEAD = 4

_MATCH_SCHEMA = {"symbol": "string", "peer_symbol": "string", "similarity": "double"}

_Scorer = Callable[[Block, slice, Block], np.ndarray]


class Hashing(NamedTuple):
    """LSH parameters for a market: ``tables`` hash tables with ``bits`` hyperplanes each."""

    bits: int
    tables: int

    @classmethod
    def for_size(
        cls, num_listings: int, bucket_size: int, similarity: float
    ) -> "Hashing":
        """Choose parameters targeting at most ``bucket_size`` per bucket and recall at ``similarity``."""
        bits = max(math.ceil(math.log2(num_listings / bucket_size)), _MIN_BITS)
        collision_probability = (1 - math.acos(similarity) / math.pi) ** bits
        return cls(
            bits,
            math.ceil(
                math.log(1 - TARGET_RECALL) / math.log(1 - collision_probability)
            ),
        )

    @property
    def is_dense(self) -> bool:
        """Whether multiplying whole blocks is cheaper than replicating each series per bucket."""
        # A bucket's self-product scores each pair twice, but two blocks are compared only once.
        relative_bucket_cost = 2 * self.tables / 2**self.bits
        return (
            self.tables > _MAX_REPLICATION_FACTOR
            and relative_bucket_cost * _MAX_COMPUTE_OVERHEAD >= 1
        )


def find_nearest_peers(
    returns: DataFrame,
    count: int = DEFAULT_PEER_COUNT,
    bucket_size: int = BLOCK_SIZE,
    design_similarity: float = TARGET_SIMILARITY,
    min_similarity: float = -math.inf,
) -> DataFrame:
    """Return up to ``count`` peers per listing, with their rank (``place``) and exact ``similarity``.

    ``returns`` has one ``daily_return`` per listing and date. Missing returns are treated as 0.
    Recall is not guaranteed below ``design_similarity``, where it drops as the market grows. Peers
    below ``min_similarity`` are filtered out.
    """
    window = listing_window()
    l2_norm = F.sqrt(F.sum(F.col("daily_return") ** 2).over(window))
    normalized_returns = (
        returns.withColumns({"returns": F.count("*").over(window), "length": l2_norm})
        .filter((F.col("returns") >= MIN_RETURNS) & (F.col("length") > 0))
        .withColumn("unit", F.col("daily_return") / F.col("length"))
    )
    series = materialize(collect_series(normalized_returns, "unit"))
    market_sizes = series.groupBy("market").count().collect()
    plans = {
        market: Hashing.for_size(n, bucket_size, design_similarity)
        for market, n in market_sizes
    }

    is_dense = any(plan.is_dense for plan in plans.values())
    find_matches = _match_by_block if is_dense else _match_by_bucket
    matches = find_matches(series, plans, 2 * bucket_size, count)
    filtered_matches = matches.filter(F.col("similarity") >= min_similarity)
    top_matches = top_n_per_group(
        filtered_matches, LISTING_KEY, [F.desc("similarity"), "peer_symbol"], count
    )
    return top_matches.select(*LISTING_KEY, "peer_symbol", "place", "similarity")


def _match_by_bucket(
    series: DataFrame, plans: Mapping[str, Hashing], block_size: int, count: int
) -> DataFrame:
    """Return distinct candidates, including each listing's top matches, replicating it per bucket."""
    bucketed_series = _with_lsh_buckets(series, plans).withColumn(
        "bucket", F.explode("buckets")
    )
    bucket_key = ["market", "bucket"]
    kernel = partial(_top_matches_in_tile, count=count)
    blocks = assign_hash_blocks(bucketed_series, bucket_key, block_size)
    return (
        compare_in_tiles(blocks, bucket_key, "unit", kernel, _MATCH_SCHEMA)
        .repartition(*LISTING_KEY)
        .groupBy(*LISTING_KEY, "peer_symbol")
        .agg(F.max("similarity").alias("similarity"))
    )


def _match_by_block(
    series: DataFrame, plans: Mapping[str, Hashing], block_size: int, count: int
) -> DataFrame:
    """Return distinct candidates, including each listing's top matches, without replication."""
    blocks = _with_lsh_buckets(
        assign_hash_blocks(series, ["market"], block_size), plans
    )
    kernel = partial(_top_matches_in_shared_buckets, count=count)
    return compare_stored_blocks(
        blocks, ["market"], "unit", kernel, _MATCH_SCHEMA, ["buckets"]
    )


def _with_lsh_buckets(series: DataFrame, plans: Mapping[str, Hashing]) -> DataFrame:
    return series.mapInArrow(
        partial(_append_lsh_buckets, plans=plans),
        to_ddl(dict(series.dtypes, buckets="array<bigint>")),
    )


def _append_lsh_buckets(
    batches: Iterator[pa.RecordBatch], plans: Mapping[str, Hashing]
) -> Iterator[pa.RecordBatch]:
    """Append each series' bucket id for every hash table. Bucket ids are unique across tables."""
    for batch in batches:
        for market in pc.unique(batch["market"]):
            series = batch.filter(pc.equal(batch["market"], market))
            bits, tables = plans[market.as_py()]
            days = np.unique(flatten_arrays(series["date"])[0])
            sign_bits = (
                to_dense_matrix(series, "unit", days)[0]
                @ _generate_hyperplanes(days, tables * bits)
                > 0
            )
            hash_codes = sign_bits.reshape(len(series), tables, bits) @ (
                1 << np.arange(bits)
            )
            buckets = hash_codes + (np.arange(tables) << bits)
            yield series.append_column("buckets", pa.array(list(buckets)))


def _generate_hyperplanes(days: np.ndarray, count: int) -> np.ndarray:
    """Generate normal vectors, seeded per date so they match across tasks with different dates."""
    generators = (
        np.random.default_rng([_SEED, day.toordinal()]) for day in days.tolist()
    )
    return np.array([generator.standard_normal(count) for generator in generators])


def _top_matches_in_tile(
    left: Block, right: Block, count: int
) -> dict[str, np.ndarray]:
    def score_strip(queries: Block, strip: slice, candidates: Block) -> np.ndarray:
        return queries.values[strip] @ candidates.values.T

    return _top_matches_bidirectional(left, right, score_strip, count)


def _top_matches_in_shared_buckets(
    left: Block, right: Block, count: int
) -> dict[str, np.ndarray]:
    """Like ``_top_matches_in_tile``, but restricted to pairs that share a bucket in any table."""
    scores = left.values @ right.values.T
    buckets_by_table = list(
        zip(_build_bucket_matrix(left), _build_bucket_matrix(right))
    )
    for strip in left.strips():
        no_shared_bucket = np.ones(scores[strip].shape, bool)
        for left_buckets, right_buckets in buckets_by_table:
            no_shared_bucket &= left_buckets[strip, None] != right_buckets
        np.putmask(scores[strip], no_shared_bucket, -np.inf)

    def score_strip(queries: Block, strip: slice, candidates: Block) -> np.ndarray:
        return (scores if queries is left else scores.T)[strip].copy()

    return _top_matches_bidirectional(left, right, score_strip, count)


def _build_bucket_matrix(block: Block) -> np.ndarray:
    """Return a (tables, series) matrix of bucket ids, in the smallest dtype for fast comparison."""
    buckets = flatten_arrays(block.members["buckets"])[0].reshape(
        len(block.symbols), -1
    )
    return buckets.T.astype(np.min_scalar_type(buckets.max()), order="C")


def _top_matches_bidirectional(
    left: Block, right: Block, scorer: _Scorer, count: int
) -> dict[str, np.ndarray]:
    matches = list(_iter_top_matches(left, right, scorer, count))
    if right is not left:
        matches += _iter_top_matches(right, left, scorer, count)
    return dict(zip(_MATCH_SCHEMA, map(np.concatenate, zip(*matches))))


def _iter_top_matches(
    queries: Block, candidates: Block, scorer: _Scorer, count: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each query series' top matches in rank order, breaking ties by lowest symbol."""
    for strip in queries.strips():
        scores = scorer(queries, strip, candidates)
        rows = np.arange(len(scores))
        if candidates is queries:
            scores[rows, rows + strip.start] = -np.inf
        for _ in range(count):
            best_indices = scores.argmax(axis=1)
            similarity = scores[rows, best_indices]
            scores[rows, best_indices] = -np.inf
            has_match = np.isfinite(similarity)
            yield queries.symbols[strip][has_match], candidates.symbols[
                best_indices[has_match]
            ], similarity[has_match]
