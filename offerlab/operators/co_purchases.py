"""Category co-purchase statistics and offers based solely on them.

Common buyers are counted by multiplying binary matrices within tasks, thousands of users at a time. This
avoids generating a row per user and item pair, so an account that buys everything costs no more than any
other. If the item-item matrix fits in a task, each step is a single pass over the rating blocks. Otherwise,
items are hash-partitioned into tiles, which are multiplied pairwise.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from offerlab.defaults import OFFERS_PER_USER
from offerlab.functions.arrays import slice_batches, unnest
from offerlab.functions.blocks import unpack_blocks
from offerlab.functions.shortlists import (
    TOP_K_LIST_TYPE,
    explode_top_k_lists,
    merge_top_k_lists,
    top_k_per_row,
)
from offerlab.operators.rating_matrix import RatingMatrix
from offerlab.runtime import materialize, choose_task_count

# Maximum dimension of an item-item matrix held by one task (32 MB).
_MAX_TILE = 2048
_USERS_PER_PRODUCT = 4096
_USERS_PER_SLICE = 256
_USERS_PER_GROUP = (20_000, 200_000)
_SCORE_DECIMALS = 9
_COMMON_BUYERS = "item_a bigint, item_b bigint, n_both bigint"


def co_purchases(pairs: DataFrame) -> DataFrame:
    """Compute buyer counts, ``jaccard`` and ``lift`` for each item pair with a common buyer, lower id first.

    ``pairs`` must be unique on (user_id, item_id).
    """
    matrix = RatingMatrix(pairs.withColumn("rating", F.lit(1.0)), _MAX_TILE)
    return _count_common_buyers(matrix).withColumns(
        {
            "jaccard": F.expr("n_both / (n_a + n_b - n_both)"),
            "lift": F.expr("double(n_both)")
            * matrix.count_users()
            / F.expr("double(n_a) * n_b"),
        }
    )


def affinity_offers(ratings: DataFrame, k: int = OFFERS_PER_USER) -> DataFrame:
    """Return each user's top ``k`` unrated items with a positive score, as (user_id, position, item_id, score).

    The affinity of item A to item B is the fraction of A's buyers who also buy B. A score is the sum of
    rating times affinity over the user's rated items.
    """
    matrix = RatingMatrix(ratings, _MAX_TILE)
    affinities = _count_common_buyers(matrix).selectExpr(
        "stack(2, item_a, item_b, n_both / n_a, item_b, item_a, n_both / n_b) AS (item_id, other_id, affinity)"
    )
    return (_score_blocks if matrix.is_packed else _score_tiles)(matrix, affinities, k)


def _count_common_buyers(matrix: RatingMatrix) -> DataFrame:
    """Count common buyers (``n_both``) and per-item buyers (``n_a``, ``n_b``) for each co-purchased item pair."""
    partial_counts = (
        _count_in_blocks(matrix) if matrix.is_packed else _count_in_tiles(matrix)
    )
    buyer_counts = matrix.items.select("item_id", "n_ratings")
    return (
        partial_counts.groupBy("item_a", "item_b")
        .agg(F.sum("n_both").alias("n_both"))
        .join(buyer_counts.toDF("item_a", "n_a"), "item_a")
        .join(buyer_counts.toDF("item_b", "n_b"), "item_b")
        .select("item_a", "item_b", "n_both", "n_a", "n_b")
    )


def _nonzero_cells(
    counts: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray
) -> pa.RecordBatch:
    rows, columns = np.nonzero(counts)
    a = row_ids[rows]
    b = column_ids[columns]
    n_both = counts[rows, columns].astype(np.int64)
    return pa.record_batch(
        {"item_a": np.minimum(a, b), "item_b": np.maximum(a, b), "n_both": n_both}
    )


def _count_in_blocks(matrix: RatingMatrix) -> DataFrame:
    item_ids = matrix.item_ids

    def count_co_purchases(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(item_ids), len(item_ids)))
        for block in unpack_blocks(batches):
            for _, ratings in block.dense_slices(item_ids, _USERS_PER_PRODUCT):
                incidence = (ratings > 0).astype(np.float32)
                counts += incidence.T @ incidence
        yield _nonzero_cells(np.triu(counts, 1), item_ids, item_ids)

    return matrix.blocks.mapInArrow(count_co_purchases, _COMMON_BUYERS)


def _count_in_tiles(matrix: RatingMatrix) -> DataFrame:
    tile_id = F.pmod(
        F.xxhash64("item_id"), F.lit(math.ceil(matrix.items.count() / matrix.max_items))
    )
    baskets = matrix.rows.groupBy("user_id", tile_id.alias("tile_a")).agg(
        F.collect_list("item_id").alias("items_a")
    )
    tile_pairs = baskets.join(
        baskets.toDF("user_id", "tile_b", "items_b"), "user_id"
    ).filter("tile_a <= tile_b")
    return (
        tile_pairs.drop("user_id")
        .sortWithinPartitions("tile_a", "tile_b")
        .mapInArrow(_multiply_tiles, _COMMON_BUYERS)
    )


def _multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, _USERS_PER_PRODUCT):
        tile_pairs = np.column_stack(
            [batch["tile_a"].to_numpy(), batch["tile_b"].to_numpy()]
        )
        for tile_a, tile_b in np.unique(tile_pairs, axis=0):
            baskets = batch.filter((tile_pairs == (tile_a, tile_b)).all(axis=1))
            (ids_a, incidence_a), (ids_b, incidence_b) = _to_incidence_matrix(
                baskets["items_a"]
            ), _to_incidence_matrix(baskets["items_b"])
            counts = incidence_a.T @ incidence_b
            yield _nonzero_cells(
                np.triu(counts, 1) if tile_a == tile_b else counts, ids_a, ids_b
            )


def _to_incidence_matrix(item_lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct item ids and a binary matrix with one row per list and one column per id."""
    rows, flat_ids = unnest(item_lists)
    item_ids, columns = np.unique(flat_ids.to_numpy(), return_inverse=True)
    incidence = np.zeros((len(item_lists), len(item_ids)), np.float32)
    incidence[rows, columns] = 1
    return item_ids, incidence


def _score_blocks(matrix: RatingMatrix, affinities: DataFrame, k: int) -> DataFrame:
    item_ids = matrix.item_ids
    affinity_table = affinities.toArrow()
    source_indices, target_indices = (
        np.searchsorted(item_ids, affinity_table[name].to_numpy())
        for name in ("item_id", "other_id")
    )
    affinity_matrix = np.zeros((len(item_ids), len(item_ids)))
    affinity_matrix[source_indices, target_indices] = affinity_table[
        "affinity"
    ].to_numpy()
    affinity_broadcast = affinities.sparkSession.sparkContext.broadcast(affinity_matrix)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in unpack_blocks(batches):
            for user_ids, ratings in block.dense_slices(item_ids, _USERS_PER_SLICE):
                scores = ratings @ affinity_broadcast.value
                scores[(ratings > 0) | (scores == 0)] = -np.inf
                top_k = top_k_per_row(scores, item_ids, k, _SCORE_DECIMALS)
                yield pa.record_batch({"user_id": user_ids, "best": top_k})

    return explode_top_k_lists(
        matrix.blocks.mapInArrow(
            score_batches, f"user_id bigint, best {TOP_K_LIST_TYPE}"
        ),
        "item_id",
    )


def _score_tiles(matrix: RatingMatrix, affinities: DataFrame, k: int) -> DataFrame:
    """Score every user group against every tile of candidate items, then merge each user's top-k lists.

    A tile holds the affinities from all items to its candidates, so tile width shrinks as the item count grows.
    """
    spark = affinities.sparkSession
    n_items = matrix.items.count()
    n_tiles = math.ceil(n_items / max(1, matrix.max_items**2 // n_items))
    baskets = materialize(
        matrix.rows.groupBy("user_id").agg(
            F.expr("collect_list((item_id, rating)) AS cells")
        )
    )
    affinity_columns = affinities.groupBy("other_id").agg(
        F.expr("collect_list((item_id, affinity)) AS cells")
    )
    n_groups = choose_task_count(spark, baskets.count(), *_USERS_PER_GROUP)
    users_per_slice = min(_USERS_PER_SLICE, _MAX_TILE**2 // n_items)

    def score_tile(user_group: pa.Table, tile: pa.Table) -> pa.Table:
        if not (len(user_group) and len(tile)):
            return pa.table({})
        tile, top_k_batches = tile.sort_by("other_id"), []
        candidate_ids, (source_ids, affinity_matrix) = tile[
            "other_id"
        ].to_numpy(), _to_dense_matrix(tile["cells"].combine_chunks())
        for batch in slice_batches(user_group.to_batches(), users_per_slice):
            rated_ids, ratings = _to_dense_matrix(batch["cells"])
            _, rated_indices, source_indices = np.intersect1d(
                rated_ids, source_ids, assume_unique=True, return_indices=True
            )
            scores = ratings[:, rated_indices] @ affinity_matrix[:, source_indices].T
            _, rated_indices, candidate_indices = np.intersect1d(
                rated_ids, candidate_ids, assume_unique=True, return_indices=True
            )
            scores[:, candidate_indices] *= ratings[:, rated_indices] == 0
            top_k = top_k_per_row(
                np.where(scores > 0, scores, -np.inf), candidate_ids, k, _SCORE_DECIMALS
            )
            top_k_batches.append(
                pa.record_batch({"user_id": batch["user_id"], "best": top_k})
            )
        return pa.Table.from_batches(top_k_batches)

    def bucket_and_replicate(
        df: DataFrame,
        key: str,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> GroupedData:
        group_exprs = (
            f"int(pmod(xxhash64({key}), {n_buckets})) AS {bucket_col}",
            f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
        )
        return df.selectExpr("*", *group_exprs).groupBy("group_no", "tile_no")

    user_groups = bucket_and_replicate(
        baskets, "user_id", "group_no", n_groups, "tile_no", n_tiles
    )
    tiles = bucket_and_replicate(
        affinity_columns, "other_id", "tile_no", n_tiles, "group_no", n_groups
    )
    top_k_lists = user_groups.cogroup(tiles).applyInArrow(
        score_tile, f"user_id bigint, best {TOP_K_LIST_TYPE}"
    )
    return explode_top_k_lists(
        top_k_lists.groupBy("user_id").agg(merge_top_k_lists(k)), "item_id"
    )


def _to_dense_matrix(sparse_rows: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert lists of (item_id, value) to sorted ids and a matrix with one row per list and one column per id."""
    rows, entries = unnest(sparse_rows)
    item_ids, columns = np.unique(entries.field(0).to_numpy(), return_inverse=True)
    values = np.zeros((len(sparse_rows), len(item_ids)))
    values[rows, columns] = entries.field(1).to_numpy()
    return item_ids, values
