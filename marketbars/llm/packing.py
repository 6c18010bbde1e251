"""Pack documents into training sequences by best-fit decreasing, with certified bin counts.

Pieces are hash-partitioned into shards of bounded size, each packed by best-fit decreasing. A
lower bound from dual-feasible functions (Fekete and Schepers, "New classes of fast lower bounds for
bin packing problems", 2001) certifies the shards that are packed optimally. Unfilled sequences from
the other shards are reshuffled and repacked. These steps shuffle only lengths, not token data.
"""

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.llm.batches import (
    Columns,
    broadcast_with_cloudpickle,
    expand_ranges,
    map_groups,
    map_batch_slices,
    counts_to_offsets,
)
from marketbars.llm.corpus import to_document_bytes, stored
from marketbars.llm.tokens import TextEncoder
from marketbars.runtime import materialize

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_SCHEMA = (
    "item long, length long, sequence_id long, offset long, certified boolean"
)
_NUM_STEP_FUNCTIONS = 20


def pack_documents(
    docs: DataFrame, encoder: TextEncoder, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Pack every document, followed by ``end_id``, into sequences of at most ``capacity`` tokens.

    Returns the rows of ``split_into_pieces`` with the columns that ``pack_items`` adds.
    """
    return pack_pieces(split_into_pieces(docs, encoder, capacity, end_id), capacity)


def split_into_pieces(
    docs: DataFrame, encoder: TextEncoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents, splitting those over ``capacity`` into full pieces and a remainder.

    Returns one row per piece: ``doc_id``, the zero-based ``piece`` index, its ``start`` in the
    document, its ``length``, and the ``ids`` as little-endian 32-bit integers. A null or empty text
    becomes the single token ``end_id``. Document ids are handled as in ``deduplicate_by_key``, and
    empty input gives empty output.
    """
    broadcast_encoder = broadcast_with_cloudpickle(docs.sparkSession, encoder)

    def encode_and_split(batch: pa.RecordBatch) -> Columns:
        return _split_batch(batch, broadcast_encoder.value, capacity, end_id)

    return map_batch_slices(to_document_bytes(docs), encode_and_split, _PIECE_SCHEMA)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add the ``pack_items`` columns to rows with a ``length``, evaluating the input only once."""
    indexed = stored(
        pieces.withColumn("item", F.monotonically_increasing_id()), "pieces"
    )
    return indexed.join(pack_items(indexed, capacity).drop("length"), "item").drop(
        "item"
    )


def pack_items(
    items: DataFrame, capacity: int, shard_items: int = 50_000, max_reshuffles: int = 4
) -> DataFrame:
    """Assign each unique ``item``, with a ``length`` from 1 to ``capacity``, to a sequence.

    Adds ``sequence_id`` (the sequence's first item), the ``offset`` within the sequence, and
    ``certified`` (the sequence is full, or its shard provably uses the fewest sequences possible).
    Stops when all are certified, when a round saves no sequences, or after ``max_reshuffles``.
    """
    singletons = items.select(
        "item",
        "length",
        F.col("item").alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
        (F.col("length") == capacity).alias("certified"),
    )
    certified = singletons.filter("certified")
    pending = singletons.filter("NOT certified")
    prev_n_sequences = None
    for iteration in range(max_reshuffles + 1):
        n_items, n_sequences = pending.agg(
            F.count("*"), F.count_if(F.col("offset") == 0)
        ).first()
        if n_items == 0 or n_sequences == prev_n_sequences:
            break
        n_shards = -(-n_items // shard_items)
        sharded = pending.withColumn(
            "shard", F.pmod(F.xxhash64("sequence_id", F.lit(iteration)), n_shards)
        )
        repack = partial(_repack_shard, capacity=capacity)
        packed = materialize(
            map_groups(sharded, "shard", repack, _PLACEMENT_SCHEMA, batch_rows=1)
        )
        certified = certified.union(packed.filter("certified"))
        pending = packed.filter("NOT certified")
        prev_n_sequences = n_sequences
    return certified.union(pending)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(parts.alias("parts"))
    return grouped.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin id (the index of the bin's first item) and its offset in that bin."""
    bin_ids, offsets = np.empty((2, len(lengths)), np.int64)
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    free_space_mask = (
        0  # Bit r is set while some bin has exactly r tokens of free space.
    )
    order = np.argsort(-lengths, kind="stable")
    for index, length in zip(order.tolist(), lengths[order].tolist()):
        free_space, bin_id = capacity, index
        if fit_mask := free_space_mask >> length:
            free_space = length + (fit_mask & -fit_mask).bit_length() - 1
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        bin_ids[index], offsets[index] = bin_id, capacity - free_space
        bins_by_free_space[free_space - length].append(bin_id)
        free_space_mask |= 1 << (free_space - length)
    return bin_ids, offsets


def bin_count_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins that any packing needs.

    A dual-feasible function rescales items so that any set that fitted in a bin still fits, which
    makes the rescaled volume a valid bound too. This tries the identity and the step functions,
    each composed with every threshold function. A threshold function maps items below the threshold
    to zero and their complements to the full capacity.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    dual_feasible_functions = [sizes]
    for steps in range(1, _NUM_STEP_FUNCTIONS + 1):
        quotient, remainder = np.divmod(sizes * (steps + 1), capacity)
        dual_feasible_functions.append(
            np.where(remainder == 0, sizes * steps, quotient * capacity)
        )

    small_cutoffs = np.arange(capacity // 2 + 1)
    large_cutoffs = capacity - small_cutoffs + 1
    n_large = len(lengths) - counts_to_offsets(counts)[large_cutoffs]
    bounds = []
    for rescaled in dual_feasible_functions:
        volume = counts_to_offsets(counts * rescaled)
        bounds.append(
            n_large
            - (volume[small_cutoffs] - volume[large_cutoffs]) // rescaled[capacity]
        )
    return int(np.max(bounds))


def _repack_shard(shard: pa.RecordBatch, capacity: int) -> Columns:
    """Repack a shard of whole sequences, keeping the old packing if it uses fewer sequences."""
    shard = shard.sort_by("item")
    items, lengths, sequence_ids, offsets = (
        shard[name].to_numpy() for name in ("item", "length", "sequence_id", "offset")
    )
    new_bin_ids, new_offsets = best_fit_decreasing(lengths, capacity)
    if np.sum(new_offsets == 0) <= np.sum(offsets == 0):
        sequence_ids = items[new_bin_ids]
        offsets = new_offsets
    bin_indices = np.unique(sequence_ids, return_inverse=True)[1]
    bin_loads = np.bincount(bin_indices, lengths)
    is_optimal = len(bin_loads) == bin_count_lower_bound(lengths, capacity)
    return {
        "item": items,
        "length": lengths,
        "sequence_id": sequence_ids,
        "offset": offsets,
        "certified": is_optimal | (bin_loads[bin_indices] == capacity),
    }


def _split_batch(
    batch: pa.RecordBatch, encoder: TextEncoder, capacity: int, end_id: int
) -> Columns:
    ids, offsets = encoder.encode(batch["data"])
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    doc_lengths = np.diff(offsets) + 1
    rows, piece_indices = expand_ranges(
        np.zeros_like(doc_lengths), -(-doc_lengths // capacity)
    )
    lengths = np.minimum(doc_lengths[rows] - piece_indices * capacity, capacity)
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(lengths) * ids.itemsize),
        pa.py_buffer(ids),
    ]
    return {
        "doc_id": batch["doc_id"].take(rows),
        "piece": piece_indices,
        "start": piece_indices * capacity,
        "length": lengths,
        "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers),
    }
