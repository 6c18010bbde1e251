"""Connected components using alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with component size, regardless of graph diameter. Each step is an
aggregation and a join, so a node's adjacency list is never collected into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.joins import allow_skew_split
from marketbars.runtime import materialize


def find_connected_components(
    edges_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Map each ``node`` to ``root``, the minimum node in its component.

    ``edges_df`` holds one undirected graph per group, with edge endpoints ``a`` and ``b``. Root
    nodes have no row of their own in the result.
    """
    directed_df = _normalize_edges(edges_df, group_cols)
    while not _is_star_forest(directed_df, group_cols):
        directed_df = _small_star(_large_star(directed_df, group_cols), group_cols)
    return directed_df


def _normalize_edges(edges_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Drop self-loops and duplicates, directing edges from larger ``node`` to smaller ``root``."""
    directed_df = edges_df.filter(F.col("a") != F.col("b")).select(
        *group_cols, F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    return materialize(directed_df.distinct())


def _find_min_neighbours(edges_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    return allow_skew_split(
        edges_df.groupBy(*group_cols, "node").agg(F.min("root").alias("lowest"))
    )


def _large_star(edges_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _find_min_neighbours(edges_df, group_cols).withColumnRenamed(
        "node", "root"
    )
    rewired_df = edges_df.join(min_neighbours_df, [*group_cols, "root"], "left").select(
        *group_cols, F.col("node").alias("a"), F.coalesce("lowest", "root").alias("b")
    )
    return _normalize_edges(rewired_df, group_cols)


def _small_star(edges_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    rewired_df = edges_df.join(
        _find_min_neighbours(edges_df, group_cols), [*group_cols, "node"]
    ).select(*group_cols, source_node.alias("a"), F.col("lowest").alias("b"))
    return _normalize_edges(rewired_df, group_cols)


def _is_star_forest(edges_df: DataFrame, group_cols: Sequence[str]) -> bool:
    """Return whether every node has exactly one root and no root points to another root."""
    endpoints_df = edges_df.unpivot(list(group_cols), ["node", "root"], "role", "name")
    degrees_df = endpoints_df.groupBy(*group_cols, "name").agg(
        F.count_if(F.col("role") == "node").alias("as_node"),
        F.count("*").alias("in_all"),
    )
    return degrees_df.filter("as_node > 0 AND in_all > 1").isEmpty()
