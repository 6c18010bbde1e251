"""Convert array columns to NumPy for recurrences that Spark has no built-in function for."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from marketbars.schemas import LISTING_KEY, Schema, to_ddl, symbol_first

_SERIES_PER_BATCH = 128


def collect_series(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per listing, with ``date`` and ``columns`` collected into date-sorted arrays.

    ``df`` must have at most one row per listing and date, so the date range bounds the array size.
    """
    sorted_structs = F.sort_array(F.collect_list(F.struct("date", *columns)))
    series_df = df.groupBy(symbol_first(LISTING_KEY)).agg(
        sorted_structs.alias("series")
    )
    return series_df.select(
        *LISTING_KEY, *(f"series.{name}" for name in ("date", *columns))
    )


def map_arrays(
    kernel: Callable[..., tuple], columns: Sequence[str], result_schema: Schema
) -> Column:
    """Apply ``kernel`` to each row's arrays of doubles in an Arrow UDF and return a struct column.

    The kernel receives null elements as NaN and must return a tuple matching ``result_schema``.
    Results are yielded in small batches because they can be several times larger than the input.
    """
    spark_type = StructType.fromDDL(to_ddl(result_schema))
    arrow_type = to_arrow_type(spark_type)

    @F.arrow_udf(spark_type)
    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(batches, _SERIES_PER_BATCH):
            yield pa.array(
                list(map(kernel, *map(split_arrays, batch.flatten()))), arrow_type
            )

    return apply(F.struct(*columns))


def split_batches(
    batches: Iterable[pa.RecordBatch | pa.Array], max_rows: int
) -> Iterator[pa.RecordBatch | pa.Array]:
    """Slice Arrow batches to at most ``max_rows`` rows, for kernels with large intermediates."""
    return (
        batch.slice(start, max_rows)
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def flatten_arrays(arrays: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the length of each list."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    return (
        arrays.flatten().to_numpy(zero_copy_only=False),
        arrays.value_lengths().to_numpy(),
    )


def split_arrays(arrays: pa.Array) -> list[np.ndarray]:
    """Split a list column into one NumPy array per row."""
    values, lengths = flatten_arrays(arrays)
    return np.split(values, np.cumsum(lengths))[:-1]


def to_dense_matrix(
    series: pa.Table | pa.RecordBatch, column: str, days: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-filled series-by-day matrix and a mask of the entries that are present.

    ``series`` must have the list columns ``date`` and ``column``. Dates outside ``days`` are
    ignored.
    """
    dates, lengths = flatten_arrays(series["date"])
    values, _ = flatten_arrays(series[column])
    in_days = np.isin(dates.view("int64"), days.view("int64"))
    row_indices = np.repeat(np.arange(len(lengths)), lengths)[in_days]
    col_indices = np.searchsorted(days, dates[in_days])
    matrix = np.zeros((len(lengths), len(days)))
    present_mask = np.zeros_like(matrix)
    matrix[row_indices, col_indices] = values[in_days]
    present_mask[row_indices, col_indices] = 1
    return matrix, present_mask
