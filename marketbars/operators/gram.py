"""Reduce a tall symbol-by-day matrix to its day-by-day Gram matrix.

The number of symbols grows with data volume, while the number of days does not. Executors sum the
outer products of the symbol rows, and only the day-by-day sum is collected to the driver. There, a
dense solver computes an exact result that would otherwise take many passes over the data.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.operators.arrays import collect_series, flatten_arrays, to_dense_matrix
from marketbars.runtime import get_shuffle_partitions, create_literal_df

_STRIPE_DAYS = 32
_STRIPE_SCHEMA = "market string, first_row bigint, cells array<double>"


@dataclass(frozen=True)
class DaySummary:
    """A market's sorted ``days``, with the corresponding ``gram`` matrix and daily ``sums``."""

    days: np.ndarray
    gram: np.ndarray
    sums: np.ndarray


def solve_by_day(
    df: DataFrame,
    entry: str,
    sum_col: str,
    solve: Callable[[DaySummary], Sequence[np.ndarray]],
    output_cols: Sequence[str],
) -> DataFrame:
    """Run ``solve`` on each market's summary and return the results, one row per market and date.

    ``df`` must have one row per market, symbol and date, and is scanned twice. The Gram matrix is
    computed from the ``entry`` column, treating missing entries as 0, and the daily sums from
    ``sum_col``. The date range bounds the result size, so it is returned with a broadcast hint.
    """
    schema = {
        "market": "string",
        "date": "date",
        **dict.fromkeys(output_cols, "double"),
    }
    rows = (
        dict(zip(schema, (market, *values)))
        for market, summary in _summarize(df, entry, sum_col).items()
        for values in zip(summary.days.tolist(), *solve(summary))
    )
    return F.broadcast(create_literal_df(df.sparkSession, rows, schema))


def _summarize(df: DataFrame, entry: str, sum_col: str) -> dict[str, DaySummary]:
    daily_totals = (
        df.groupBy("market", "date").agg(F.sum(sum_col).alias("total")).toArrow()
    )
    totals_by_market = _split_by_market(daily_totals.sort_by("date"))
    days = {
        market: table["date"].to_numpy() for market, table in totals_by_market.items()
    }
    # Coalesce to at most one partial sum per shuffle partition, whatever the input partitioning.
    stripes = (
        collect_series(df, entry)
        .coalesce(get_shuffle_partitions(df.sparkSession))
        .mapInArrow(
            partial(_compute_partial_grams, entry=entry, days=days), _STRIPE_SCHEMA
        )
        .groupBy("market", "first_row")
        .applyInArrow(_sum_stripes, _STRIPE_SCHEMA)
        .toArrow()
    )
    return {
        market: DaySummary(
            days[market],
            flatten_arrays(table["cells"])[0].reshape(len(days[market]), -1),
            totals_by_market[market]["total"].to_numpy(),
        )
        for market, table in _split_by_market(stripes.sort_by("first_row")).items()
    }


def _split_by_market(
    table: pa.Table | pa.RecordBatch,
) -> dict[str, pa.Table | pa.RecordBatch]:
    markets = pc.unique(table["market"]).to_pylist()
    return {
        market: table.filter(pc.equal(table["market"], market)) for market in markets
    }


def _compute_partial_grams(
    batches: Iterator[pa.RecordBatch], entry: str, days: Mapping[str, np.ndarray]
) -> Iterator[pa.RecordBatch]:
    grams = {}
    for batch in batches:
        for market, series in _split_by_market(batch).items():
            matrix, _ = to_dense_matrix(series, entry, days[market])
            grams[market] = grams.get(market, 0) + matrix.T @ matrix
    for market, gram in grams.items():
        for first_row in range(0, len(gram), _STRIPE_DAYS):
            stripe = gram[first_row : first_row + _STRIPE_DAYS].ravel()
            yield pa.record_batch(
                {"market": [market], "first_row": [first_row], "cells": [stripe]}
            )


def _sum_stripes(stripes: pa.Table) -> pa.Table:
    stripe_sum = (
        flatten_arrays(stripes["cells"])[0].reshape(len(stripes), -1).sum(axis=0)
    )
    return (
        stripes.slice(0, 1)
        .drop_columns("cells")
        .append_column("cells", pa.array([stripe_sum]))
    )
