"""Consecutive row indices and dense ids for DataFrames of any size."""

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlab.runtime import create_local_df, materialize, union_all

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], within: Sequence[str] = ()
) -> DataFrame:
    """Add a zero-based ``row_index``, ordered by ``order_by``, per group of the low-cardinality ``within`` columns.

    A window function would send each group through a single task. Instead, rows are range-partitioned
    and numbered locally. Only one summary row per partition and group is collected to compute the offsets.
    """
    partitioned = materialize(
        df.orderBy(*within, *order_by).selectExpr(
            "*",
            "spark_partition_id() AS range_no",
            "monotonically_increasing_id() AS serial",
        )
    )
    join_keys = [*within, "range_no"]
    running_counts = Counter()
    offsets = []
    partition_stats = (
        partitioned.groupBy(*join_keys).agg(F.count("*"), F.min("serial")).collect()
    )
    for *group, partition_id, n_rows, first_serial in sorted(
        partition_stats, key=lambda row: row.range_no
    ):
        offsets.append((*group, partition_id, running_counts[*group] - first_serial))
        running_counts[*group] += n_rows
    lookup = create_local_df(
        df.sparkSession,
        offsets,
        f"{partitioned.select(join_keys).schema.toDDL()}, shift bigint",
    )
    return partitioned.join(F.broadcast(lookup), join_keys).select(
        *df.columns, F.expr("serial + shift AS row_index")
    )


def assign_dense_ids(
    known_ids: Mapping[str, DataFrame], pairs: DataFrame, max_index: int = INT_MAX
) -> DataFrame:
    """Map 64-bit user and item ids to a dense 32-bit ``idx`` for tools that only accept 32-bit ids.

    ``known_ids`` maps 'user' and 'item' to the ids that are already indexed. These come first, in ascending
    order, so new ids in ``pairs`` never change existing indices.
    """
    existing = (
        df.selectExpr(f"'{side}' AS side", f"{side}_id AS id", "false AS is_new")
        for side, df in known_ids.items()
    )
    incoming = pairs.selectExpr(
        "stack(2, 'user', user_id, 'item', item_id) AS (side, id)", "true AS is_new"
    )
    ids = (
        union_all([*existing, incoming])
        .groupBy("side", "id")
        .agg(F.min("is_new").alias("is_new"))
    )
    overflow_error = F.raise_error(
        F.format_string("There are more %s ids than 32 bits can number", "side")
    )
    idx = (
        F.when(F.col("row_index") > max_index, overflow_error)
        .otherwise(F.col("row_index"))
        .cast("int")
    )
    return with_row_index(ids, ["is_new", "id"], within=["side"]).select(
        "side",
        "id",
        idx.alias("idx"),
        "is_new",
        F.col("id").between(INT_MIN, INT_MAX).alias("fits_32_bits"),
    )
