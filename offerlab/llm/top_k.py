"""Exact top-k search by integer inner product, with a KD-tree for each shard of the vectors."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlab.functions.arrays import positions_within_groups, unnest
from offerlab.llm.frames import checkpoint_to_parquet
from offerlab.llm.kd_tree import NO_SCORE, KdTree, TopKBuffer
from offerlab.runtime import choose_task_count

_MIN_SHARD_ROWS = 256
_QUERY_BATCH_SIZE = 2048
_HIT_COLUMNS = ("query_row", "query_id", "vec_id", "score")


def quantise(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id, vector``, quantising each component of ``embedding`` to ``floor(scale * x)``.

    Drops rows with a null id, a null embedding, or a null, infinite or NaN component.
    """
    components = F.col("embedding").cast("array<double>")
    is_valid = F.col("vec_id").isNotNull() & F.forall(
        components, lambda x: F.abs(x) < math.inf
    )
    vector = F.transform(components, lambda x: F.floor(scale * x))
    return embeddings.filter(is_valid).select(
        F.col("vec_id").cast("bigint"), vector.alias("vector")
    )


def top_k_search(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    max_numbers: int = 1 << 21,
    leaf_size: int = 128,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for the highest inner products, up to ``k`` per query.

    Both inputs must come from ``quantise``. Ties go to the smaller ``vec_id``, and vectors with the query's own id
    are excluded. Neither candidates nor queries are deduplicated. Short vectors are zero-padded. Scores exceeding
    62 bits raise an error. The result is empty if there are no queries or no candidates.

    Vectors are hash-partitioned into shards and queries into blocks, each of at most about ``max_numbers``
    components. Each query searches one shard first and uses its k-th score as a lower bound in all other shards.
    Bounding-box pruning avoids most of the work in low dimensions; in high dimensions, the cost approaches that
    of comparing every query with every vector.
    """
    if k < 1 or leaf_size < 1:
        raise ValueError("k and the leaf size must be positive")
    vectors, queries = (_with_row_id(df) for df in (vectors, queries))
    (n_vectors, max_vector_dims), (n_queries, max_query_dims) = (
        df.agg(F.count("*"), F.max(F.size("vector"))).first()
        for df in (vectors, queries)
    )
    n_dims = max(max_vector_dims or 1, max_query_dims or 1)
    max_rows = max(1, max_numbers // n_dims)
    n_shards = choose_task_count(
        vectors.sparkSession, n_vectors, _MIN_SHARD_ROWS, max_rows
    )
    n_blocks = max(1, math.ceil(n_queries / max_rows))

    def search_shards(routed_queries: DataFrame, n_blocks: int) -> DataFrame:
        shards = vectors.select(
            "vec_id",
            "vector",
            _hash_bucket(n_shards, "shard"),
            _explode_buckets(n_blocks, "block"),
        )
        query_blocks = routed_queries.select("*", _hash_bucket(n_blocks, "block"))
        tiles = shards.groupBy("shard", "block").cogroup(
            query_blocks.groupBy("shard", "block")
        )
        schema = ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
        return tiles.applyInArrow(
            lambda shard, block: _search_tile(shard, block, k, n_dims, leaf_size),
            schema,
        )

    rank_window = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    null_bound = F.lit(None).cast("bigint")
    first_pass_queries = queries.select(
        "*",
        _hash_bucket(n_shards, "shard"),
        null_bound.alias("floor"),
        null_bound.alias("floor_id"),
    )
    first_pass_hits = checkpoint_to_parquet(
        search_shards(first_pass_queries, math.ceil(n_blocks / n_shards)), "first-hits"
    )
    kth_hits = first_pass_hits.withColumn(
        "rank", F.row_number().over(rank_window)
    ).filter(F.col("rank") == k)
    lower_bounds = kth_hits.selectExpr(
        "query_row AS row", "score AS floor", "vec_id AS floor_id"
    )
    second_pass_queries = queries.join(lower_bounds, "row", "left").select(
        "*", _explode_buckets(n_shards, "shard")
    )
    hits = first_pass_hits.union(
        search_shards(
            second_pass_queries.filter(
                F.col("shard") != _hash_bucket(n_shards, "shard")
            ),
            n_blocks,
        )
    )
    top_hits = hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique row id and checkpoint. Partitioning on it avoids skew from duplicate ids or vectors."""
    return checkpoint_to_parquet(
        df.select("vec_id", "vector", F.monotonically_increasing_id().alias("row")),
        "vectors",
    )


def _hash_bucket(n_buckets: int, name: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(name), "row"), n_buckets).cast("int").alias(name)


def _explode_buckets(n_buckets: int, name: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1))).alias(name)


def _to_padded_matrix(vectors: pa.ChunkedArray, n_dims: int) -> np.ndarray:
    rows, values = unnest(vectors.combine_chunks())
    matrix = np.zeros((len(vectors), n_dims), np.int64)
    matrix[rows, positions_within_groups(rows)] = values.to_numpy()
    return matrix


def _search_tile(
    shard: pa.Table, queries: pa.Table, k: int, n_dims: int, leaf_size: int
) -> pa.Table:
    hits = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
    if shard.num_rows and queries.num_rows:
        tree = KdTree(
            shard["vec_id"].to_numpy(),
            _to_padded_matrix(shard["vector"], n_dims),
            leaf_size,
        )
        for start in range(0, queries.num_rows, _QUERY_BATCH_SIZE):
            batch = queries.slice(start, _QUERY_BATCH_SIZE)
            row_ids = batch["row"].to_numpy()
            query_ids = batch["vec_id"].to_numpy()
            top_k = TopKBuffer(
                k,
                batch["floor"].fill_null(NO_SCORE).to_numpy(),
                batch["floor_id"].fill_null(0).to_numpy(),
            )
            tree.search(query_ids, _to_padded_matrix(batch["vector"], n_dims), top_k)
            query_indices = np.nonzero(top_k.found)[0]
            hits.append(
                np.stack(
                    [
                        row_ids[query_indices],
                        query_ids[query_indices],
                        top_k.ids[top_k.found],
                        top_k.scores[top_k.found],
                    ]
                )
            )
    return pa.table(dict(zip(_HIT_COLUMNS, np.concatenate(hits, axis=1))))
