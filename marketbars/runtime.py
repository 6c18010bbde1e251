"""Spark session utilities: configuration, shared storage, checkpoints and concurrent actions."""

import logging
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marketbars.schemas import Schema, to_ddl

log = logging.getLogger(__name__)

_MAX_CONCURRENT_ACTIONS = 8

# Applied to sessions built by this library, and temporarily to other sessions during its writes.
_REQUIRED_SPARK_CONF = {
    # Split skewed join partitions even if that adds a shuffle after the join.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each task holds several off-heap copies of every Arrow batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

# Number of active ``tuned`` contexts using each (session, config key) that ``tuned`` has set.
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_ref_counts_lock = threading.Lock()


def build_session(
    master: str | None = None, conf: Mapping[str, Any] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the one passed to spark-submit."""
    defaults = {
        **_REQUIRED_SPARK_CONF,
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # A job runs hundreds of short query plans, many repeated for each day or micro-batch.
        "spark.sql.codegen.cache.maxEntries": "4000",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("marketbars").config(
        map=defaults | dict(conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def tuned(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply tuning defaults for config keys that the session has not set.

    Contexts may overlap across threads. Each key is reference-counted and unset on the last exit.
    """
    parallelism = spark.sparkContext.defaultParallelism
    defaults = {
        **_REQUIRED_SPARK_CONF,
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
        # Write hundreds of small daily partitions in parallel, and list them with few tasks.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
        # Snappy compresses double columns poorly.
        "spark.sql.parquet.compression.codec": "zstd",
    }
    acquired_keys = []
    with _ref_counts_lock:
        for key, value in defaults.items():
            if (spark, key) in _ref_counts or spark.conf.get(key, None) is None:
                spark.conf.set(key, value)
                _ref_counts[spark, key] += 1
                acquired_keys.append(key)
    try:
        yield
    finally:
        with _ref_counts_lock:
            for key in acquired_keys:
                _ref_counts[spark, key] -= 1
                if not _ref_counts[spark, key]:
                    del _ref_counts[spark, key]
                    spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not (checkpoint_dir or sc.master.startswith("local")):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="marketbars-"))
    return (checkpoint_dir or sc.getCheckpointDir()).rstrip("/")


def make_unique_name(prefix: str) -> str:
    """Append a random suffix to ``prefix``, for use as a directory name or SQL identifier."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique working path in the shared directory, logging it so it can be found."""
    path = f"{get_shared_dir(spark)}/{make_unique_name(prefix)}"
    log.info("working in %s", path)
    return path


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    with tuned(frame.sparkSession):
        return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist ``frame`` within the context. Lost partitions are recomputed from lineage."""
    with tuned(frame.sparkSession):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run independent Spark actions concurrently, wait for all, and return their results."""
    tasks = [inheritable_thread_target(spark)(action) for action in actions]
    with tuned(spark), ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [pool.submit(task) for task in tasks]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: Schema
) -> DataFrame:
    """Create a DataFrame from a few literal rows, such as a log entry, without Python workers."""
    struct_type = StructType.fromDDL(to_ddl(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {dtype}) AS `{name}`" for name, dtype in schema.items()
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)
