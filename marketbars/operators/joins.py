"""Helpers for joining a large, possibly skewed DataFrame with a smaller one."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketbars.runtime import get_shuffle_partitions

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

_SALT_COLUMN = "_salt"


def allow_skew_split(df: DataFrame) -> DataFrame:
    """Allow adaptive query execution (AQE) to split skewed partitions when joining this aggregate.

    AQE handles skew only when both join inputs come directly from a shuffle, but an aggregate on
    the join key is already partitioned and needs none. ``coalesce`` discards that partitioning
    information, which forces the shuffle.
    """
    return df.coalesce(get_shuffle_partitions(df.sparkSession))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` fits the size limit; otherwise fall back to a shuffle join.

    AQE would make the same choice, but only after shuffling the large side. The size is
    conservatively estimated from the JSON length of the rows, so ``df`` should be cheap to scan.
    """
    size_bytes = df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0
    return (
        F.broadcast(df) if size_bytes <= BROADCAST_LIMIT_BYTES else allow_skew_split(df)
    )


def salted_join(
    rows: DataFrame, small_df: DataFrame, key: str, spread_by: Sequence[str]
) -> DataFrame:
    """Inner join on ``key``, salting ``rows`` by a hash of ``spread_by`` to distribute hot keys.

    ``small_df`` is replicated only for the salt values each key uses, which avoids inflating rare
    keys. The salt is deterministic, so task retries partition rows identically. ``rows`` is scanned
    twice.
    """
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted_df = rows.withColumn(_SALT_COLUMN, F.pmod(F.xxhash64(*spread_by), num_salts))
    replicated_df = salted_df.select(key, _SALT_COLUMN).distinct().join(small_df, key)
    return salted_df.join(replicated_df, [key, _SALT_COLUMN]).drop(_SALT_COLUMN)
