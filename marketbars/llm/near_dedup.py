"""Near-duplicate clustering with an LSH forest (Bawa, Condie and Ganesan, "LSH Forest", 2005).

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each tree sorts the representatives by its own MinHash signature. A document's region is its
   shortest prefix shared by a bounded number of documents, so dense regions use longer prefixes.
   Its nearest neighbour in that region becomes its candidate.
3. Candidate pairs are verified on their full shingle sets, and matches form connected components.
4. A large cluster of near duplicates leaves many small components. In such a bucket (tree root),
   each member is also compared with the first document of the largest component, which merges
   them at the cost of one pair per document.
5. Longer prefixes can miss a match. So in every bucket that still has several components, members
   outside the largest are screened against the whole bucket, in tiles of bounded size. Each emits
   its top candidates per round until none remain. Pairs within a component are never compared.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.batches import (
    Columns,
    chunks,
    expand_ranges,
    map_groups,
    map_batch_slices,
    find_run_bounds,
)
from marketbars.llm.corpus import (
    to_document_bytes,
    keep_documents,
    stored,
    exclude_documents,
)
from marketbars.llm.shingles import (
    PATH_DEPTH,
    SIGNATURE_SCHEMA,
    SimilarityConfig,
    ParitySketches,
)
from marketbars.operators.components import find_connected_components
from marketbars.operators.joins import allow_skew_split
from marketbars.operators.ordering import top_n_per_group
from marketbars.runtime import materialize

_CANDIDATE_SCHEMA = "doc_id long, partner long, distance double"
_FIRST_PARTNERS, _PARTNER_GROWTH = 8, 16
_MAX_LANES_PER_BATCH = 1 << 20


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    region_docs: int = 64,
    tile_docs: int = 1024,
) -> DataFrame:
    """Cluster documents that are near duplicates, either directly or transitively.

    Returns one row per ``doc_id`` with ``n_shingles``, ``component_id`` (the smallest id in its
    cluster) and ``kept`` (true for the document with that id). Null texts and texts without words
    match nothing. Ids are handled as in ``deduplicate_by_key``, and empty input gives empty output.
    ``region_docs`` and ``tile_docs`` size the units of work and do not change the result.
    """
    texts = to_document_bytes(docs)
    signatures = stored(
        map_batch_slices(texts, similarity.sign, SIGNATURE_SCHEMA), "signatures"
    )
    doc_nodes = materialize(_with_representatives(signatures))
    representatives = exclude_documents(signatures, doc_nodes.filter("doc_id != node"))
    forest = _Forest.grow(representatives, texts, similarity)
    components = forest.components(region_docs, tile_docs)
    component_id = F.coalesce("root", "node")
    return doc_nodes.join(components, "node", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (F.col("doc_id") == component_id).alias("kept"),
    )


def _with_representatives(signatures: DataFrame) -> DataFrame:
    """Assign ``node``: the smallest id with the same shingle set, or the own id if it is empty."""
    min_ids = (
        signatures.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("first"))
    )
    return signatures.join(allow_skew_split(min_ids), "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("node")
    )


@dataclass(frozen=True)
class _Forest:
    """LSH forest holding the ``leaves`` of multi-document buckets, with their sketches and texts."""

    leaves: DataFrame
    documents: DataFrame
    similarity: SimilarityConfig

    @classmethod
    def grow(
        cls, signatures: DataFrame, texts: DataFrame, similarity: SimilarityConfig
    ) -> "_Forest":
        leaves = signatures.select("doc_id", F.inline("leaves"))
        shared_buckets = leaves.groupBy("root").count().filter("count > 1")
        leaves = materialize(
            leaves.join(allow_skew_split(shared_buckets), "root", "left_semi")
        )
        sketches = signatures.select("doc_id", "n_shingles", "sketch")
        documents = keep_documents(texts, leaves.select("doc_id").distinct()).join(
            sketches, "doc_id"
        )
        return cls(leaves, stored(documents, "candidates"), similarity)

    def components(self, region_docs: int, tile_docs: int) -> DataFrame:
        """Map each ``node`` to its component's smallest id (``root``), omitting the roots."""
        checked_pairs = self._judge(
            _select_top_candidates(self._neighbours(region_docs), 1)
        )
        components = find_connected_components(checked_pairs.filter("linked"), [])
        pair_count = math.inf
        while True:
            hub_pairs = materialize(self._spokes(components, region_docs))
            prev_pair_count = pair_count
            pair_count = hub_pairs.count()
            if not 0 < pair_count <= prev_pair_count / 2:
                break
            components, checked_pairs = self._merge(
                hub_pairs, components, checked_pairs
            )
        limit, has_more = _FIRST_PARTNERS, True
        while has_more:
            ranked = materialize(
                _select_top_candidates(
                    self._strangers(components, tile_docs, limit), limit
                )
            )
            has_more = not ranked.filter(F.col("place") == limit).isEmpty()
            components, checked_pairs = self._merge(ranked, components, checked_pairs)
            limit *= _PARTNER_GROWTH
        return components

    def _merge(
        self, pairs: DataFrame, components: DataFrame, checked_pairs: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Verify the unchecked ``pairs`` and return the updated components and checked pairs."""
        new_results = self._judge(pairs.join(checked_pairs, ["a", "b"], "left_anti"))
        edges = new_results.filter("linked").select("a", "b")
        if not edges.isEmpty():
            components = find_connected_components(edges.union(components), [])
        return components, checked_pairs.union(new_results)

    def _with_sketches(self, leaves: DataFrame) -> DataFrame:
        return leaves.join(self.documents.drop("data"), "doc_id")

    def _neighbours(self, region_docs: int) -> DataFrame:
        """Find candidates in signature order. Range partitioning splits even the largest bucket."""
        sort_keys = ["root", "path", "doc_id"]
        leaves = self._with_sketches(self.leaves).repartitionByRange(*sort_keys)
        kernel = partial(
            _find_region_candidates, similarity=self.similarity, region_docs=region_docs
        )
        return map_batch_slices(
            leaves.sortWithinPartitions(*sort_keys), kernel, _CANDIDATE_SCHEMA, 8 << 20
        )

    def _divided_leaves(self, components: DataFrame, threshold: int) -> DataFrame:
        """Return leaves of buckets with over ``threshold`` members outside the largest component."""
        labels = components.select(
            F.col("node").alias("doc_id"), F.col("root").alias("label")
        )
        leaves = self.leaves.join(labels, "doc_id", "left").select(
            "root", "doc_id", F.coalesce("label", "doc_id").alias("component")
        )
        component_sizes = leaves.groupBy("root", "component").count()
        bucket_stats = component_sizes.groupBy("root").agg(
            F.max(F.struct("count", "component"))["component"].alias("largest"),
            F.max("count").alias("inside"),
            (F.sum("count") - F.max("count")).alias("outside"),
        )
        return leaves.join(
            allow_skew_split(bucket_stats.filter(F.col("outside") > threshold)), "root"
        )

    def _spokes(self, components: DataFrame, region_docs: int) -> DataFrame:
        """Pair each unmerged document in dense buckets with the largest component among them."""
        unmerged = self._divided_leaves(components, region_docs).filter(
            "component != largest"
        )
        hub = F.max(F.struct("inside", "largest"))["largest"].alias("hub")
        pairs = unmerged.groupBy("doc_id").agg(hub)
        return pairs.selectExpr("least(doc_id, hub) AS a", "greatest(doc_id, hub) AS b")

    def _strangers(
        self, components: DataFrame, tile_docs: int, limit: int
    ) -> DataFrame:
        """Find candidate pairs that share a bucket but belong to different components."""
        grid_dims = {
            "rows": F.ceil(F.col("outside") / tile_docs),
            "columns": F.ceil((F.col("inside") + F.col("outside")) / tile_docs),
        }
        members = self._with_sketches(
            self._divided_leaves(components, 0).withColumns(grid_dims)
        )
        kernel = partial(_find_tile_candidates, similarity=self.similarity, limit=limit)
        return map_groups(_assign_tiles(members), "tile", kernel, _CANDIDATE_SCHEMA)

    def _judge(self, pairs: DataFrame) -> DataFrame:
        pairs = pairs.select("a", "b").distinct()
        for side in ("a", "b"):
            texts = self.documents.select("doc_id", "data").toDF(side, f"{side}_data")
            pairs = pairs.join(texts, side)
        schema = "a long, b long, linked boolean"
        return materialize(map_batch_slices(pairs, self.similarity.confirm, schema))


def _select_top_candidates(candidates: DataFrame, limit: int) -> DataFrame:
    """Return each document's nearest candidates over all trees: ``a`` < ``b``, rank in ``place``."""
    return top_n_per_group(
        candidates.distinct(), ["doc_id"], ["distance", "partner"], limit
    ).select(
        F.least("doc_id", "partner").alias("a"),
        F.greatest("doc_id", "partner").alias("b"),
        "place",
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Tile each bucket. Queries (``asks``) span a grid row, and targets (``answers``) a column."""
    row, column = (
        F.pmod(F.xxhash64("doc_id"), F.col(dim)) for dim in ("rows", "columns")
    )
    is_outside_largest = F.col("component") != F.col("largest")

    def make_cell(row_index: Column, column_index: Column) -> Column:
        return F.struct(row_index.alias("row"), column_index.alias("column"))

    def index_range(dim: str) -> Column:
        return F.sequence(F.lit(0), F.col(dim) - 1)

    column_cells = F.transform(index_range("rows"), lambda i: make_cell(i, column))
    row_cells = F.transform(index_range("columns"), lambda j: make_cell(row, j))
    cells = F.when(
        is_outside_largest, F.array_union(column_cells, row_cells)
    ).otherwise(column_cells)
    return members.withColumn("cell", F.explode(cells)).select(
        F.xxhash64("root", "cell").alias("tile"),
        "doc_id",
        "component",
        "n_shingles",
        "sketch",
        (is_outside_largest & (F.col("cell.row") == row)).alias("asks"),
        (F.col("cell.column") == column).alias("answers"),
    )


def _find_region_candidates(
    batch: pa.RecordBatch, similarity: SimilarityConfig, region_docs: int
) -> Columns:
    """Search each leaf's two neighbours and its widest prefix region within ``region_docs``."""
    roots = batch["root"].to_numpy()
    paths = batch["path"].to_numpy()
    rows = np.arange(len(batch))
    begins = np.maximum(rows - 1, 0)
    ends = np.minimum(rows + 2, len(batch))
    for ignored_levels in range(PATH_DEPTH + 1):
        run_begins, run_ends = find_run_bounds(roots, paths >> 8 * ignored_levels)
        fits = run_ends - run_begins <= region_docs
        np.minimum(begins, run_begins, out=begins, where=fits)
        np.maximum(ends, run_ends, out=ends, where=fits)
    return _find_nearest_candidates(
        batch, rows, begins, ends - begins, batch["doc_id"].to_numpy(), similarity, 1
    )


def _find_tile_candidates(
    batch: pa.RecordBatch, similarity: SimilarityConfig, limit: int
) -> Columns:
    is_query, is_target = (
        batch[name].to_numpy(zero_copy_only=False) for name in ("asks", "answers")
    )
    targets = np.flatnonzero(is_target)
    begins, ends = np.searchsorted(targets, find_run_bounds(batch["tile"].to_numpy()))
    components = batch["component"].to_numpy()
    return _find_nearest_candidates(
        batch,
        targets,
        begins,
        (ends - begins) * is_query,
        components,
        similarity,
        limit,
    )


def _find_nearest_candidates(
    batch: pa.RecordBatch,
    targets: np.ndarray,
    begins: np.ndarray,
    counts: np.ndarray,
    components: np.ndarray,
    similarity: SimilarityConfig,
    limit: int,
) -> Columns:
    """Return each row's nearest candidates in its ``targets`` range that pass the sketch filter."""
    ids = batch["doc_id"].to_numpy()
    sizes = batch["n_shingles"].to_numpy()
    sketches = ParitySketches(batch["sketch"])
    results = []
    for chunk in chunks(counts * sketches.widths, _MAX_LANES_PER_BATCH):
        left, right = expand_ranges(begins[chunk], counts[chunk])
        left, right = left + chunk.start, targets[right]
        size_sums = sizes[left] + sizes[right]
        eligible = similarity.allows(abs(sizes[left] - sizes[right]), size_sums)
        eligible &= components[left] != components[right]
        left = left[eligible]
        right = right[eligible]
        size_sums = size_sums[eligible]

        min_diffs = sketches.least_difference(left, right)
        distances = min_diffs / size_sums
        selected = np.flatnonzero(similarity.allows(min_diffs, size_sums))
        selected = selected[
            np.lexsort((ids[right[selected]], distances[selected], left[selected]))
        ]
        selected = selected[
            np.arange(len(selected)) - find_run_bounds(left[selected])[0] < limit
        ]
        results.append((ids[left[selected]], ids[right[selected]], distances[selected]))
    return dict(
        zip(("doc_id", "partner", "distance"), map(np.concatenate, zip(*results)))
    )
