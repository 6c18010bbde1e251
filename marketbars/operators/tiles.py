"""Blocked all-pairs comparison of the series in a group, without materializing a row per pair.

Each group is split into blocks of about ``block_size`` series. A tile is a pair of blocks, which
one task multiplies as dense matrices, emitting only the kernel's results. Task size is therefore
independent of group size. Total work is still quadratic in group size unless the block assignment
prunes tiles.

With many small groups, each series is replicated to its tiles through a shuffle. With a few large
groups that replication would exhaust disk space, so blocks are materialized once and reread for
each tile.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketbars.operators.arrays import flatten_arrays, split_batches, to_dense_matrix
from marketbars.operators.joins import broadcast_if_small
from marketbars.runtime import materialize, get_shuffle_partitions
from marketbars.schemas import Schema, to_ddl

BLOCK_SIZE = 2048
_STRIP_ROWS = 256
_BLOCKS_PER_FILE = 4


class Block(NamedTuple):
    """A dense matrix with one row per series, sorted by symbol, and its source rows (``members``)."""

    symbols: np.ndarray
    values: np.ndarray
    present: np.ndarray
    members: pa.Table

    def strips(self) -> Iterator[slice]:
        """Yield row slices that limit the size of intermediate matrix products."""
        return (
            slice(start, start + _STRIP_ROWS)
            for start in range(0, len(self.symbols), _STRIP_ROWS)
        )


TileKernel = Callable[[Block, Block], Mapping[str, np.ndarray]]


def assign_hash_blocks(
    series_df: DataFrame, group_cols: Sequence[str], block_size: int
) -> DataFrame:
    """Hash each series into a ``block``, listing every block in its group as ``partners``."""
    block_counts_df = series_df.groupBy(*group_cols).agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    return series_df.join(
        broadcast_if_small(materialize(block_counts_df)), list(group_cols)
    ).withColumns(
        {
            "block": F.pmod(F.xxhash64("symbol"), F.col("blocks")),
            "partners": F.sequence(F.lit(0), F.col("blocks") - 1),
        }
    )


def compare_in_tiles(
    series_df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    kernel: TileKernel,
    kernel_schema: Schema,
) -> DataFrame:
    """Run ``kernel`` on each tile and return ``group_cols`` followed by the kernel's output columns.

    ``series_df`` must have ``symbol``, the array columns ``date`` and ``column``, ``block`` and
    ``partners``. Two blocks that list each other as partners form exactly one tile. When a block is
    compared with itself, the kernel receives the same object for both arguments.
    """
    tile_key = [*group_cols, "low", "high"]
    replicated_df = (
        series_df.withColumn("other", F.explode("partners"))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*tile_key, "block", "symbol", "date", column)
    )
    result_schema = _build_result_schema(series_df, group_cols, kernel_schema)
    arrow_schema = to_arrow_schema(result_schema)

    def compare(key: tuple, tile: pa.Table) -> pa.Table:
        *group_values, low, high = key
        block_ids = [low] if low == high else [low, high]
        block_tables = [
            tile.filter(pc.equal(tile["block"], block_id)) for block_id in block_ids
        ]
        return _compare_tile(
            dict(zip(group_cols, group_values)),
            block_tables,
            column,
            kernel,
            arrow_schema,
        )

    # Fix the partition count: AQE would coalesce partitions by data size, ignoring compute cost.
    num_partitions = get_shuffle_partitions(series_df.sparkSession)
    return (
        replicated_df.repartition(num_partitions, *tile_key)
        .groupBy(*tile_key)
        .applyInArrow(compare, result_schema)
    )


def compare_stored_blocks(
    series_df: DataFrame,
    group_cols: Sequence[str],
    column: str,
    kernel: TileKernel,
    kernel_schema: Schema,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Like ``compare_in_tiles``, but for a few large groups, with linear shuffle and disk usage.

    Each block is materialized as one row, and each task pairs up the few blocks in two files.
    ``extra_cols`` are available to the kernel through ``Block.members``.
    """
    spark = series_df.sparkSession
    num_blocks = series_df.select(*group_cols, "block").distinct().count()
    files_for_parallelism = math.isqrt(4 * spark.sparkContext.defaultParallelism)
    num_files = max(
        math.ceil(num_blocks / _BLOCKS_PER_FILE),
        min(num_blocks, files_for_parallelism),
        1,
    )
    blocks_df = materialize(
        series_df.repartition(num_files, *group_cols, "block")
        .groupBy(*group_cols, "block")
        .agg(
            F.first("partners").alias("partners"),
            F.collect_list(F.struct("symbol", "date", column, *extra_cols)).alias(
                "members"
            ),
        )
    )

    join_conditions = [
        F.col(f"low.{name}") == F.col(f"high.{name}") for name in group_cols
    ]
    join_conditions.append(
        F.expr("low.block <= high.block AND array_contains(low.partners, high.block)")
    )
    block_pairs_df = blocks_df.alias("low").join(
        blocks_df.alias("high").hint("shuffle_replicate_nl"), join_conditions
    )
    tiles_df = block_pairs_df.selectExpr(
        *(f"low.{name}" for name in group_cols),
        "low.members",
        "IF(low.block < high.block, high.members, NULL) AS others",
    )
    result_schema = _build_result_schema(series_df, group_cols, kernel_schema)
    arrow_schema = to_arrow_schema(result_schema)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in split_batches(batches, 1):
            member_lists = (
                tile[name]
                for name in ("members", "others")
                if not tile[name].null_count
            )
            block_tables = [
                pa.Table.from_struct_array(members.flatten())
                for members in member_lists
            ]
            group_key = {name: tile[name][0] for name in group_cols}
            yield from _compare_tile(
                group_key, block_tables, column, kernel, arrow_schema
            ).to_batches()

    return tiles_df.mapInArrow(compare, result_schema)


def _build_result_schema(
    series_df: DataFrame, group_cols: Sequence[str], kernel_schema: Schema
) -> StructType:
    dtypes = dict(series_df.dtypes)
    return StructType.fromDDL(
        to_ddl({name: dtypes[name] for name in group_cols} | dict(kernel_schema))
    )


def _compare_tile(
    group_key: Mapping[str, pa.Scalar],
    block_tables: Sequence[pa.Table],
    column: str,
    kernel: TileKernel,
    result_schema: pa.Schema,
) -> pa.Table:
    """Run ``kernel`` on a tile's one or two blocks and add the group key to its output."""
    if not all(map(len, block_tables)):
        return result_schema.empty_table()
    days = _find_shared_days(pa.concat_tables(block_tables))
    blocks = [
        _build_block(table.sort_by("symbol"), column, days) for table in block_tables
    ]
    kernel_output = kernel(blocks[0], blocks[-1])
    num_rows = len(next(iter(kernel_output.values())))
    key_arrays = {name: pa.repeat(value, num_rows) for name, value in group_key.items()}
    return pa.table(key_arrays | dict(kernel_output), result_schema)


def _find_shared_days(tile: pa.Table) -> np.ndarray:
    """Return the days present in at least two series; other days add nothing to pairwise products."""
    days, counts = np.unique(flatten_arrays(tile["date"])[0], return_counts=True)
    return days[counts > 1]


def _build_block(members: pa.Table, column: str, days: np.ndarray) -> Block:
    return Block(
        members["symbol"].to_numpy(), *to_dense_matrix(members, column, days), members
    )
