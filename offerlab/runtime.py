"""Helpers for running on a cluster: shared scratch space, checkpointing and size-checked broadcasts."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
BROADCAST_ITEMS_SETTING = "spark.offerlab.maxBroadcastItems"

_DEFAULT_BROADCAST_ITEMS = 10_000
_MAX_BROADCAST_NUMBERS = 4_000_000
_COALESCE_CACHES = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
_PLANNING_A_CACHE = threading.Lock()

Item = TypeVar("Item")
Result = TypeVar("Result")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="offerlab-"))
    return configured_dir or sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame, keep: bool = False) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so it survives executor loss.

    If ``keep`` is set, the checkpoint is also cached on first read, until the result is garbage collected.
    """
    get_shared_folder(frame.sparkSession)
    checkpointed = frame.checkpoint()
    if keep:
        # Persist the underlying RDD: Spark cleans up RDD caches automatically, whereas a DataFrame cache would leak.
        storage_level = (
            frame.sparkSession._jvm.org.apache.spark.storage.StorageLevel.MEMORY_AND_DISK()
        )
        checkpointed._jdf.logicalPlan().rdd().persist(storage_level)
    return checkpointed


@contextmanager
def setting(spark: SparkSession, key: str, value: object) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, str(value))
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` within a ``with`` block. Caching is eager, so Spark knows its size and partitioning."""
    was_cached = frame.is_cached
    # By default a cache keeps every shuffle partition, so a small batch would produce hundreds of tasks and files.
    with _PLANNING_A_CACHE, setting(frame.sparkSession, _COALESCE_CACHES, "true"):
        frame.persist()
    try:
        frame.select().write.format("noop").mode("append").save()
        yield frame
    finally:
        if not was_cached:
            frame.unpersist()


def max_broadcast_items(spark: SparkSession) -> int:
    """Return the maximum number of item vectors to broadcast. Larger item sets are shuffled in blocks."""
    return int(spark.conf.get(BROADCAST_ITEMS_SETTING, str(_DEFAULT_BROADCAST_ITEMS)))


def collect_if_small(frame: DataFrame, max_rows: int) -> pa.Table | None:
    """Collect ``frame`` as an Arrow table, or return None if it has more than ``max_rows`` rows."""
    rows = frame.limit(max_rows + 1).toArrow()
    return rows if rows.num_rows <= max_rows else None


def broadcast_if_small(
    lookup: DataFrame, values_per_row: int | None = None
) -> DataFrame:
    """Add a broadcast hint to a materialized or cached table with at most 32 MB of numeric and string data.

    Spark estimates anything derived from a large table to be large, and would shuffle the other side of the
    join, including skewed keys, before runtime statistics are available. Tables over the limit get no hint.
    """
    size_exprs = [
        f"coalesce(sum(octet_length({name})), 0)"
        for name, dtype in lookup.dtypes
        if dtype == "string"
    ]
    n_rows, *string_bytes = lookup.selectExpr("count(*)", *size_exprs).first()
    n_values = n_rows * (values_per_row or len(lookup.columns)) + sum(string_bytes) // 8
    return F.broadcast(lookup) if n_values <= _MAX_BROADCAST_NUMBERS else lookup


def choose_task_count(
    spark: SparkSession, n_rows: int, min_rows: int, max_rows: int
) -> int:
    """Return a task count that uses as many cores as possible with ``min_rows`` to ``max_rows`` rows per task."""
    parallelism = min(spark.sparkContext.defaultParallelism, n_rows // min_rows)
    return max(1, parallelism, math.ceil(n_rows / max_rows))


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as per-model metrics, via Arrow so that it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union ``frames`` by column name, filling missing columns with nulls."""
    return reduce(
        lambda acc, frame: acc.unionByName(frame, allowMissingColumns=True), frames
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
