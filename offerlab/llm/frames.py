"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from offerlab.llm.words import balanced_slices
from offerlab.runtime import broadcast_if_small, new_scratch_path, setting

SLICE_BYTES = 1 << 20
HOT_KEYS = 10_000

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def unused_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` to ``df`` as a column, evaluating the struct once."""
    struct_col = unused_column_name(df, "result")
    df = df.withColumn(struct_col, struct)
    return df.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def with_arrow_columns(
    df: DataFrame,
    schema: str,
    compute: Callable[..., Sequence[pa.Array | np.ndarray]],
    *inputs: Column | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to the ``inputs`` as Arrow arrays.

    Only the inputs leave the JVM. ``compute`` receives slices in which the first input, a string or list column,
    totals about ``slice_bytes``, so its memory use depends on the longest row rather than on Spark's batch size.

    Both the JVM and Python hold several off-heap copies of each Arrow batch. If the session has no explicit
    ``maxBytesPerBatch`` limit, this function sets it to the size of a few slices.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES, 4 * SLICE_BYTES)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def compute_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(columns[0].type)
                else pc.binary_length
            )
            for rows in balanced_slices(
                length_fn(columns[0]).fill_null(0).to_numpy(), slice_bytes
            ):
                outputs = zip(
                    compute(*(column[rows] for column in columns)), fields, strict=True
                )
                yield pa.StructArray.from_arrays(
                    [pc.cast(values, field.type) for values, field in outputs],
                    fields=fields,
                )

    # Marked nondeterministic only to stop Catalyst from inlining the UDF into a later filter and running it twice.
    return with_struct_fields(
        df,
        F.arrow_udf(compute_in_slices, return_type).asNondeterministic()(
            F.struct(*inputs)
        ),
    )


def checkpoint_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared scratch directory and read it back.

    The data survives executor loss, so upstream shuffle files are cleaned up immediately. Unlike a native
    checkpoint, it also gives Spark accurate size statistics, so estimates do not compound across iterations.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with setting(spark, _RELEASE_SHUFFLES, "true"):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key() -> Column:
    """Build a composite key of id and text hash, which distinguishes documents with null or duplicate ids."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("digest"),
    )


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter documents with a ``semi`` or ``anti`` join on the ``key`` column of a checkpointed table."""
    key_col = unused_column_name(docs, "key")
    return docs.join(
        broadcast_if_small(keys.select(F.col("key").alias(key_col)), 8),
        row_key() == F.col(key_col),
        how,
    )


def join_as_struct(docs: DataFrame, results: DataFrame, name: str) -> DataFrame:
    """Left join ``results`` on the document ``key``, adding the matching row as a struct column (null if unmatched)."""
    return docs.join(
        results.select(F.struct("*").alias(name)),
        row_key() == F.col(name)["key"],
        "left",
    )


def drop_duplicate_docs(docs: DataFrame, counts: DataFrame) -> DataFrame:
    """Deduplicate by id and text. ``counts`` holds the ``copies`` per ``key``; only duplicated rows are shuffled."""
    duplicate_keys = counts.where("copies > 1")
    if duplicate_keys.isEmpty():
        return docs
    key_col = unused_column_name(docs, "key")
    deduplicated = (
        filter_by_keys(docs, duplicate_keys, "semi")
        .withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .drop(key_col)
    )
    return filter_by_keys(docs, duplicate_keys, "anti").union(deduplicated)


def skew_aware_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, value: str, salt: Column
) -> DataFrame:
    """Left join ``value`` from a checkpointed ``lookup`` table on ``key``, avoiding partition skew.

    ``lookup.copies`` is the row count per key. The ``HOT_KEYS`` most frequent keys use a broadcast join, and
    their rows are distributed by ``salt`` in the shuffle join that handles the remaining keys.
    """
    hot_keys = (
        lookup.orderBy(F.desc("copies"), key)
        .limit(HOT_KEYS)
        .select(key, F.col(value).alias("hot_value"))
    )
    salted = rows.join(F.broadcast(hot_keys), key, "left").withColumn(
        "salt", F.when(F.isnull("hot_value"), F.xxhash64(key)).otherwise(salt)
    )
    joined = salted.join(
        lookup.select(key, value, F.xxhash64(key).alias("salt")), [key, "salt"], "left"
    )
    return joined.select(*rows.columns, F.coalesce("hot_value", value).alias(value))
