"""Exact top-k search by inner product over a bit-sliced index.

The index stores blocks of vectors as bitmaps: one for each bit of each quantised component, with
one bit per vector. A query's scores are a weighted sum of these slices, computed with bitwise
operations on 64 vectors at a time. The top rows are then selected by scanning the sum from its most
significant slice down (Rinfret, O'Neil and O'Neil, "Bit-Sliced Index Arithmetic", 2001).

Query blocks are cross joined with index blocks, and each pair emits only its local top rows for the
final ranking.
"""

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.batches import Columns, expand_ranges, map_groups, map_batch_slices
from marketbars.llm.corpus import deduplicate_by_key
from marketbars.operators.ordering import top_n_per_group
from marketbars.runtime import materialize, get_shuffle_partitions

_INDEX_SCHEMA = (
    "block long, vec_ids array<long>, minima array<long>, bits int, slices binary"
)
_HIT_SCHEMA = "query_id long, vec_id long, score long"

# Below this squared norm, the inner product of two vectors cannot overflow 64 bits.
_MAX_SQUARED_NORM = float(2**62)
_MAX_LANES_PER_BATCH = 1 << 16


def quantise(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """Return ``vec_id`` and an integer ``vector`` of floor(``scale`` * x) for each ``embedding``.

    Vectors are dropped if they are null, contain a null or non-finite component, or have a norm so
    large that a score could overflow 64 bits. Ids are deduplicated with ``deduplicate_by_key``.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    valid_embeddings = deduplicate_by_key(embeddings, "vec_id", "embedding").filter(
        squared_norm < _MAX_SQUARED_NORM
    )
    return valid_embeddings.select(
        "vec_id", F.transform(scaled, lambda x: F.floor(x)).alias("vector")
    )


def build_index(vectors: DataFrame, block_rows: int = 8192) -> DataFrame:
    """Build a persistable bit-sliced index with about ``block_rows`` quantised vectors a block."""
    return map_groups(
        _assign_blocks(vectors, block_rows)[0],
        "block",
        _slice,
        _INDEX_SCHEMA,
        batch_rows=1,
    )


def search(
    index: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 128
) -> DataFrame:
    """Find the ``k`` indexed vectors with the highest inner product for each quantised query.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id.
    The vector with the query's own id is excluded, and a query gets fewer than ``k`` rows if too
    few others exist. Shorter vectors are zero-padded. Empty input gives an empty result.
    """
    index = materialize(index)
    max_block_id = index.agg(F.max("block")).first()[0] or 0
    queries, n_query_blocks = _assign_blocks(queries, block_rows)
    grouped_queries = queries.groupBy(F.col("block").alias("query_block")).agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("queries")
    )

    def replicate_blocks(blocks: DataFrame, column_name: str, count: int) -> DataFrame:
        block_ids = F.explode(F.sequence(F.lit(0), F.lit(count - 1).cast("long")))
        n_partitions = get_shuffle_partitions(index.sparkSession)
        return blocks.withColumn(column_name, block_ids).repartition(
            n_partitions, "block", "query_block"
        )

    block_pairs = replicate_blocks(index, "query_block", n_query_blocks).join(
        replicate_blocks(grouped_queries, "block", max_block_id + 1).hint("merge"),
        ["block", "query_block"],
    )
    # Fetch k + 1 hits because one of them may be the query itself.
    hits = map_batch_slices(
        block_pairs, partial(_search_block, k=k + 1), _HIT_SCHEMA, slice_bytes=1
    )
    candidates = hits.filter("query_id != vec_id")
    top_hits = top_n_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_hits.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _assign_blocks(vectors: DataFrame, block_rows: int) -> tuple[DataFrame, int]:
    n_blocks = max(-(-vectors.count() // block_rows), 1)
    return vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), n_blocks)), n_blocks


def _to_padded_matrix(vectors: pa.Array, min_width: int = 1) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(), min_width)), np.int64)
    matrix[expand_ranges(np.zeros_like(lengths), lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    padded = np.pad(flags.astype(np.uint8), [(0, 0), (0, -flags.shape[1] % 64)])
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        "<u8"
    )


def _unpack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)


def _slice(block: pa.RecordBatch) -> Columns:
    """Bit-slice each component's offset from its minimum, with the vectors sorted by id."""
    block = block.sort_by("vec_id")
    values = _to_padded_matrix(block["vector"])
    minima = values.min(axis=0)
    deltas = (values - minima).T
    n_bits = max(int(deltas.max()).bit_length(), 1)
    return {
        "block": block["block"][:1],
        "vec_ids": [block["vec_id"].to_numpy()],
        "minima": [minima],
        "bits": [n_bits],
        "slices": [
            b"".join(
                _pack_bitmaps(deltas >> bit & 1).tobytes() for bit in range(n_bits)
            )
        ],
    }


def _search_block(meeting: pa.RecordBatch, k: int) -> Columns:
    vec_ids, minima = (
        meeting[name].flatten().to_numpy() for name in ("vec_ids", "minima")
    )
    shape = (meeting["bits"][0].as_py(), len(minima), -1)
    slices = np.frombuffer(meeting["slices"][0].as_py(), "<u8").reshape(shape)
    queries = meeting["queries"].flatten()
    weights = _to_padded_matrix(queries.field("vector"), len(minima))[:, : len(minima)]

    # Negative weights use the complement, which is the offset from the largest representable value.
    base_values = np.where(weights < 0, minima + (1 << len(slices)) - 1, minima)
    base_scores = (weights * base_values).sum(axis=1)
    terms = np.concatenate([slices, ~slices, np.zeros_like(slices[:, :1])], axis=1)

    results = []
    batch_size = max(_MAX_LANES_PER_BATCH // slices[0].size, 1)
    for start in range(0, len(weights), batch_size):
        sums = _compute_weighted_sums(terms, weights[start : start + batch_size])
        query_rows, vec_rows = _select_top_k_rows(sums, len(vec_ids), k)
        score_bits = (
            sums[:, query_rows, vec_rows // 64] >> (vec_rows % 64).astype(np.uint64) & 1
        ).view(np.int64)
        scores = (score_bits << np.arange(len(sums))[:, None]).sum(
            axis=0
        ) + base_scores[start + query_rows]
        results.append((start + query_rows, vec_ids[vec_rows], scores))
    query_indices, hit_ids, scores = map(np.concatenate, zip(*results))
    return {
        "query_id": queries.field("vec_id").take(query_indices),
        "vec_id": hit_ids,
        "score": scores,
    }


def _compute_weighted_sums(terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the bit slices of each query's weighted sum, least significant first.

    For each bit, ``terms`` holds the components' slices, their complements and an all-zero bitmap.
    Every set bit of a weight adds its component's slices, shifted by that bit's position.
    """
    n_components = weights.shape[1]
    term_indices = np.arange(n_components) + n_components * (weights < 0)
    terms_by_position = defaultdict(list)
    for shift in range(int(abs(weights).max()).bit_length()):
        is_set = abs(weights) >> shift & 1
        selected = np.sort(np.where(is_set, term_indices, 2 * n_components))[
            :, : is_set.sum(axis=1).max()
        ].T
        for bit in range(len(terms)):
            terms_by_position[shift + bit].append((bit, selected))

    sums = []
    carries = [np.zeros((1, len(weights), terms.shape[2]), np.uint64)]
    while carries or terms_by_position:
        addends = [
            terms[bit][selected]
            for bit, selected in terms_by_position.pop(len(sums), [])
        ]
        sum_slice, carries = _add_bitmaps(
            np.concatenate([terms[0][term_indices.T[:0]], *addends, *carries])
        )
        sums.append(sum_slice)
    return np.array(sums)


def _add_bitmaps(bitmaps: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Reduce bitmaps of equal significance to a sum bit and carries using layers of full adders."""
    carries = []
    while third := len(bitmaps) // 3:
        a = bitmaps[:third]
        b = bitmaps[third : 2 * third]
        c = bitmaps[2 * third : 3 * third]
        carry = a & b
        a ^= b
        carry |= a & c
        c ^= a
        carries.append(carry)
        bitmaps = bitmaps[2 * third :]
    if len(bitmaps) == 2:
        carries.append(bitmaps[:1] & bitmaps[1:])
    return np.bitwise_xor.reduce(bitmaps), carries


def _select_top_k_rows(
    sums: np.ndarray, count: int, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of the ``k`` largest sums per query."""

    def popcount(bitmaps: np.ndarray) -> np.ndarray:
        return np.bitwise_count(bitmaps).sum(axis=1, keepdims=True, dtype=np.int64)

    selected = np.zeros_like(sums[0])
    candidates = selected | _pack_bitmaps(np.ones((1, count)))
    for bit_slice in sums[::-1]:
        tentative = selected | candidates & bit_slice
        exceeds_k = popcount(tentative) > k
        selected = np.where(exceeds_k, selected, tentative)
        candidates &= np.where(exceeds_k, bit_slice, ~bit_slice)

    # The remaining candidates all tie at the cutoff score, so fill up to k in row order.
    tied = _unpack_bitmaps(candidates)
    selected_ties = tied & (np.cumsum(tied, axis=1) <= k - popcount(selected))
    return np.nonzero(_unpack_bitmaps(selected) | selected_ties)
