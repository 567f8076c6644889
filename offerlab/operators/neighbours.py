"""Nearest-neighbour search by cosine similarity: exact for items, approximate for the much larger set of users."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlab.defaults import SEED
from offerlab.functions.arrays import (
    top_k_indices,
    pairwise_dot,
    slice_batches,
    to_matrix,
)
from offerlab.functions.shortlists import (
    TOP_K_LIST_TYPE,
    explode_top_k_lists,
    to_top_k_lists,
)
from offerlab.functions.vectors import divide_vector, dot
from offerlab.operators.numbering import with_row_index
from offerlab.operators.scoring import ItemScorer
from offerlab.runtime import materialize

_SIMILARITY_DECIMALS = 9

_LEAVES_PER_CELL = 256
_FIRST_TREES, _MORE_TREES = 5, 3
_PROBES = 1000
_TOLERANCE = 1e-7


def normalize_vectors(vectors: DataFrame, key: str, rank: int) -> DataFrame:
    """Scale vectors to unit L2 norm. Zero vectors have no direction and are dropped."""
    with_norms = vectors.withColumn(
        "length", F.sqrt(dot("features", "features", rank))
    ).filter("length > 0")
    return with_norms.select(
        key, divide_vector("features", "length", rank).alias("features")
    )


def find_similar_items(items: DataFrame, rank: int, k: int) -> DataFrame:
    """Return (item_id, position, similar_item_id, similarity) rows. Similarities equal to nine decimals are tied."""
    unit_vectors = normalize_vectors(items, "item_id", rank)
    queries = unit_vectors.toDF("user_id", "features")
    self_pairs = queries.selectExpr("user_id", "user_id AS item_id")
    top_k_lists = ItemScorer(unit_vectors).shortlists(
        queries, k, self_pairs, _SIMILARITY_DECIMALS
    )
    return explode_top_k_lists(
        top_k_lists.withColumnRenamed("user_id", "item_id"),
        "similar_item_id",
        "similarity",
    )


def find_similar_users(
    users: DataFrame,
    rank: int,
    k: int,
    min_recall: float = 0.95,
    leaf_size: int = 768,
    max_trees: int = 50,
    seed: int = SEED,
) -> DataFrame:
    """Return approximate nearest neighbours as (user_id, position, neighbour_id, similarity), with exact cosines.

    Uses a forest of randomized trees regardless of input size, and each tree's cost is linear in the number of
    users. A tree orders users along a randomly rotated space-filling curve and partitions it into cells, which
    stay compact and balanced even when many users share a vector. Each cell is recursively bisected into leaves
    of at most ``leaf_size`` users, which are searched by brute force. The result depends on the vectors and the
    seed, not on the cluster.

    Trees are added until recall, measured against exact results for a sample of 1,000 users, reaches
    ``min_recall``. Raises RuntimeError if ``max_trees`` trees are not enough.
    """
    if leaf_size <= 2 * k:
        raise ValueError(
            f"Halves of a leaf of {leaf_size} users are too small for {k} neighbours"
        )
    unit_vectors = materialize(normalize_vectors(users, "user_id", rank))
    n_users = unit_vectors.count()
    k = max(1, min(k, n_users - 1))
    probes = (
        unit_vectors.orderBy(F.xxhash64("user_id", F.lit(seed)))
        .limit(_PROBES)
        .toDF("item_id", "features")
    )
    # Each probe also matches itself, so its k-th neighbour is at position k + 1.
    ground_truth = (
        ItemScorer(probes)
        .top_users(unit_vectors, k + 1)
        .filter(F.col("position") == k + 1)
    )
    thresholds = F.broadcast(
        materialize(
            ground_truth.selectExpr(
                "item_id AS user_id", f"score - {_TOLERANCE}D AS bar"
            )
        )
    )
    recall_expr = (
        f"coalesce(avg(size(filter(best, entry -> entry.score >= bar)) / {k}), 1)"
    )
    neighbours = None
    tree_ids = range(min(_FIRST_TREES, max_trees))
    while True:
        candidates = _search_trees(unit_vectors, n_users, tree_ids, k, leaf_size, seed)
        neighbours = materialize(
            _merge_shortlists(
                (
                    candidates
                    if neighbours is None
                    else candidates.unionByName(neighbours)
                ),
                k,
            )
        )
        (recall,) = (
            neighbours.join(thresholds, "user_id").selectExpr(recall_expr).first()
        )
        if recall >= min_recall:
            return explode_top_k_lists(neighbours, "neighbour_id", "similarity")
        if not (
            tree_ids := range(
                tree_ids.stop, min(tree_ids.stop + _MORE_TREES, max_trees)
            )
        ):
            raise RuntimeError(
                f"{max_trees} trees reach a recall of only {recall:.3f}; allow more, or larger leaves"
            )


def _merge_shortlists(top_k_lists: DataFrame, k: int) -> DataFrame:
    """Merge per-tree top-k lists into one per user, deduplicating neighbours found by multiple trees."""
    entries = top_k_lists.groupBy("user_id").agg(
        F.sort_array(F.flatten(F.collect_list("best"))).alias("entries")
    )
    dedup_expr = "filter(entries, (entry, place) -> place = 0 OR entry.id != entries[place - 1].id)"
    return entries.selectExpr("user_id", f"slice({dedup_expr}, 1, {k}) AS best")


def _search_trees(
    unit_vectors: DataFrame,
    n_users: int,
    tree_ids: range,
    k: int,
    leaf_size: int,
    seed: int,
) -> DataFrame:
    def add_z_order_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, 10_000):
            vectors = to_matrix(batch["features"])
            for tree_id in tree_ids:
                keys = _z_order_keys(vectors, np.random.default_rng([seed, tree_id]))
                yield batch.append_column(
                    "tree", pa.repeat(tree_id, len(batch))
                ).append_column("key", keys)

    def search_cell(group_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table, rng = table.sort_by("user_id"), np.random.default_rng(
            [seed, *(part.as_py() for part in group_key)]
        )
        user_ids = table["user_id"].to_numpy()
        vectors = to_matrix(table["features"])
        return pa.concat_tables(
            pa.table(
                {
                    "user_id": user_ids[leaf],
                    "best": _search_leaf(user_ids[leaf], vectors[leaf], k),
                }
            )
            for leaf in _split_into_leaves(
                vectors, np.arange(len(table)), leaf_size, rng
            )
        )

    keyed = unit_vectors.mapInArrow(
        add_z_order_keys,
        "user_id bigint, features array<double>, tree bigint, key binary",
    )
    n_cells = math.ceil(n_users / (_LEAVES_PER_CELL * leaf_size))
    cells = with_row_index(keyed, ["key", "user_id"], ["tree"]).selectExpr(
        "user_id",
        "features",
        "tree",
        f"row_index * {n_cells} DIV {max(1, n_users)} AS cell",
    )
    return cells.groupBy("tree", "cell").applyInArrow(
        search_cell, f"user_id bigint, best {TOP_K_LIST_TYPE}"
    )


def _z_order_keys(unit_vectors: np.ndarray, rng: np.random.Generator) -> pa.Array:
    """Compute Z-order keys after a random rotation and shift by interleaving 16-bit coordinates, MSB first."""
    n_rows, rank = unit_vectors.shape
    rotation, _ = np.linalg.qr(rng.normal(size=(rank, rank)))
    quantized = (
        (pairwise_dot(unit_vectors, rotation) + rng.uniform(1.01, 2.99, rank)) * 2**14
    ).astype(">u2")
    bits = np.unpackbits(quantized.view(np.uint8), axis=1).reshape(n_rows, rank, 16)
    keys = np.packbits(bits.transpose(0, 2, 1).reshape(n_rows, -1), axis=1)
    return pa.Array.from_buffers(
        pa.binary(2 * rank), n_rows, [None, pa.py_buffer(keys)]
    ).cast(pa.binary())


def _split_into_leaves(
    vectors: np.ndarray, indices: np.ndarray, leaf_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Recursively bisect ``indices`` along the line through two random points, preserving order within each leaf."""
    if len(indices) <= leaf_size:
        yield indices
        return
    point_a, point_b = vectors[rng.choice(indices, 2, replace=False)]
    middle = len(indices) // 2
    order = np.argpartition(vectors[indices] @ (point_a - point_b), middle)
    for half in (order[:middle], order[middle:]):
        yield from _split_into_leaves(vectors, indices[np.sort(half)], leaf_size, rng)


def _search_leaf(user_ids: np.ndarray, unit_vectors: np.ndarray, k: int) -> pa.Array:
    similarities = unit_vectors @ unit_vectors.T.copy()
    np.fill_diagonal(similarities, -np.inf)
    rows, columns = top_k_indices(similarities, k)
    # Recompute each pair individually so its floating-point score is identical in every tree.
    scores = (unit_vectors[rows] * unit_vectors[columns]).sum(axis=1)
    return to_top_k_lists(
        scores,
        user_ids[columns],
        scores,
        np.bincount(rows, minlength=len(unit_vectors)),
    )
