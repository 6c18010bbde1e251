"""Helpers for running NumPy code over a DataFrame in bounded-size Arrow batches."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketbars.runtime import get_shuffle_partitions

Columns = Mapping[str, Any]
Kernel = Callable[[pa.RecordBatch], Columns]

_BATCH_BYTES = 4 << 20


def map_batch_slices(
    df: DataFrame, kernel: Kernel, schema: str, slice_bytes: int = 1 << 20
) -> DataFrame:
    """Apply ``kernel`` to batch slices holding about ``slice_bytes`` of string or binary data.

    An oversized row gets its own slice. The kernel returns a mapping of column names to values.
    """
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches, slice_bytes):
            yield _to_record_batch(kernel(batch), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, kernel: Kernel, schema: str, batch_rows: int = 8192
) -> DataFrame:
    """Apply ``kernel`` to batches of complete groups, sorted by the integer column ``key``.

    The caller must ensure that every group is bounded in size.
    """
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_group(batches, key, batch_rows):
            yield _to_record_batch(kernel(batch), arrow_schema)

    # Compute cost per byte is high, so set the partition count explicitly to prevent AQE coalescing.
    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), key)
    return partitioned_df.sortWithinPartitions(key).mapInArrow(
        process_partition, schema
    )


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func``, for work such as file I/O.

    Input and output Arrow batches stay at a few megabytes, regardless of how many output rows
    an input row produces.
    """
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in func(
            row
            for batch in _slice_batches(batches, _BATCH_BYTES)
            for row in batch.to_pylist()
        ):
            buffer.append(row)
            buffer_bytes += sum(
                len(v) if isinstance(v, (str, bytes)) else 8 for v in row.values()
            )
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def broadcast_with_cloudpickle(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definition, so executors don't need this package."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(value))


class _CloudpickleWrapper:
    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def chunks(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total weight of at most ``limit``.

    An item that exceeds the limit gets its own slice.
    """
    prefix_sums = np.concatenate([[0], np.cumsum(weights, dtype=np.int64)])
    start = 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(prefix_sums, prefix_sums[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])``."""
    values = np.repeat(starts - counts_to_offsets(counts)[:-1], counts)
    values += np.arange(len(values))
    return values


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and the value of each element produced by ``concat_ranges``."""
    return np.repeat(np.arange(len(counts)), counts), concat_ranges(starts, counts)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def find_run_bounds(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each row, the start and exclusive end index of its run of equal rows."""
    offsets = np.append(find_run_starts(*columns), len(columns[0]))
    return np.repeat(offsets[:-1], np.diff(offsets)), np.repeat(
        offsets[1:], np.diff(offsets)
    )


def build_struct_lists(
    row_indices: np.ndarray, count: int, **fields: Any
) -> pa.ListArray:
    """Build one list of structs for each of ``count`` rows.

    ``row_indices`` holds the parent row of each struct and must be sorted in ascending order.
    """
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    offsets = np.searchsorted(row_indices, np.arange(count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, structs)


def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in arrow_schema],
        arrow_schema,
    )


def _slice_batches(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in chunks(sum(map(_estimate_value_bytes, batch.columns)), limit):
            yield batch[row_slice]


def _estimate_value_bytes(column: pa.Array) -> np.ndarray:
    if column.type in (pa.binary(), pa.large_binary(), pa.string(), pa.large_string()):
        return pc.binary_length(column).fill_null(0).to_numpy() + np.int64(8)
    if pa.types.is_list(column.type):
        offsets = counts_to_offsets(column.value_lengths().fill_null(0).to_numpy())
        return np.diff(
            counts_to_offsets(_estimate_value_bytes(column.flatten()))[offsets]
        )
    return np.full(len(column), 8)


def _rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, batch_rows: int
) -> Iterator[pa.RecordBatch]:
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        offsets = np.append(find_run_starts(batch[key].to_numpy()), len(batch))
        sub_batches = [
            batch[offsets[g.start] : offsets[g.stop]]
            for g in chunks(np.diff(offsets), batch_rows)
        ]
        yield from sub_batches[:-1]
        pending = sub_batches[-1:]
    yield from pending
