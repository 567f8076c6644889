"""Assign documents to shards using weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets the score ``-ln(u) / weight``, where ``u`` is a uniform hash of the key and the child's
name. The child with the lowest score is selected (as in CRUSH; Weil et al., 2006). Selection probability is
proportional to weight, and a child's score does not depend on its siblings, so changing weights only moves rows
into, out of or within the affected subtrees.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlab.llm.frames import (
    unused_column_name,
    checkpoint_to_parquet,
    with_struct_fields,
)
from offerlab.llm.spans import let
from offerlab.runtime import broadcast_if_small

_LEVELS = ("region", "rack", "shard")
_NODES_TYPE_TEMPLATE = "array<struct<name string, weight double, below {}>>"
_TREE_TYPE = _NODES_TYPE_TEMPLATE.format(
    _NODES_TYPE_TEMPLATE.format(
        _NODES_TYPE_TEMPLATE.format("struct<region int, rack int, shard int>")
    )
)


@dataclass(frozen=True)
class Shard:
    """A leaf of the placement tree.

    Racks are numbered within their region. The weight of a rack or region is the sum of its shard weights.

    A planned or failed shard (``in_service=False``) keeps its weight but receives no rows. Toggling
    ``in_service`` only moves rows to or from that shard.
    """

    region: int
    rack: int
    shard: int
    weight: float = 1.0
    in_service: bool = True


def build_uniform_tree(
    n_shards: int, racks_per_region: int = 2, shards_per_rack: int = 4
) -> list[Shard]:
    """Build a tree of equally weighted shards 0 to ``n_shards - 1``, filling racks and regions in order.

    The last region is padded with out-of-service shards, so adding a shard only ever moves rows to the new shard.
    """
    shard_ids = range(n_shards + -n_shards % (racks_per_region * shards_per_rack))
    return [
        Shard(
            *divmod(n // shards_per_rack, racks_per_region), n, in_service=n < n_shards
        )
        for n in shard_ids
    ]


def place(key: Column, tree: Sequence[Shard], seed: int = 0) -> Column:
    """Return the ``region, rack, shard`` struct for a key.

    Only children of nodes on the selected path are scored, unless it ends at an out-of-service shard.
    """
    if len({leaf.shard for leaf in tree}) < len(tree):
        raise ValueError("A shard may stand in the tree only once")
    if any(leaf.weight < 0 for leaf in tree) or not any(
        leaf.weight and leaf.in_service for leaf in tree
    ):
        raise ValueError(
            "No weight may be negative, and a shard in service must have some"
        )

    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), child["name"], key), 11) + 1
        ) / 2.0**53
        return -F.log(uniform) / child["weight"]

    def find_fallback(node: Column, depth: int) -> Column:
        """Find the in-service shard whose path has the smallest total gap to the minimum score at each level.

        The exponential distribution is memoryless, so displaced rows are redistributed in proportion to weight.
        """
        if depth == len(_LEVELS):
            return _placement_candidate(F.lit(0.0), node)

        def score_path(child: Column, min_score: Column) -> Column:
            fallback = find_fallback(child["below"], depth + 1)
            return let(
                fallback,
                lambda path: _placement_candidate(
                    score_child(child) - min_score + path["draw"], path["below"]
                ),
            )

        min_score_expr = F.array_min(F.transform(node, score_child))
        return let(
            min_score_expr,
            lambda min_score: F.array_min(
                F.transform(node, lambda child: score_path(child, min_score))
            ),
        )

    node = root = F.from_json(
        F.lit(json.dumps(_build_subtree([leaf for leaf in tree if leaf.weight]))),
        _TREE_TYPE,
    )
    for _ in _LEVELS:
        candidates = F.transform(
            node,
            lambda child: F.struct(
                score_child(child).alias("draw"), child["below"].alias("below")
            ),
        )
        node = F.array_min(candidates)["below"]
    return F.coalesce(node, find_fallback(root, 0)["below"])


def assign_shards(docs: DataFrame, tree: Sequence[Shard], seed: int = 0) -> DataFrame:
    """Add ``region``, ``rack`` and ``shard`` columns using ``doc_id`` as the shard key, without a shuffle.

    Rows with the same id map to the same shard, as do all rows with a null id. The text is not read.
    """
    return with_struct_fields(docs, place(F.col("doc_id").cast("bigint"), tree, seed))


def with_slots(
    sharded_df: DataFrame,
    key_cols: Sequence[str] = ("doc_id", "text"),
    strips: int = 1024,
) -> DataFrame:
    """Add ``slot``, a contiguous zero-based row index within each ``shard``, in deterministic pseudorandom order.

    To avoid processing a whole shard in one task, each shard is split into ``strips`` buckets by a hash of
    ``key_cols``, which may contain nulls. Buckets are numbered in parallel from precomputed offsets. Rows with
    equal keys get adjacent slots.
    """
    bucket_col = unused_column_name(sharded_df, "strip")
    offset_col = unused_column_name(sharded_df, "offsets")
    bucketed_df = sharded_df.withColumn(
        bucket_col,
        F.col("shard").cast("bigint") * strips + F.pmod(F.xxhash64(*key_cols), strips),
    )
    first_slot = F.sum("count").over(
        Window.partitionBy("shard").orderBy(bucket_col)
    ) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy("shard", bucket_col)
        .count()
        .select(F.struct(bucket_col, first_slot.alias("slot")).alias(offset_col))
    )
    joined_df = bucketed_df.join(
        broadcast_if_small(checkpoint_to_parquet(offsets_df, "strips"), 4),
        F.col(bucket_col) == F.col(offset_col)[bucket_col],
    )
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(bucket_col).orderBy(*key_cols)) - 1
    )
    return joined_df.withColumn(
        "slot", F.col(offset_col)["slot"] + index_in_bucket
    ).drop(bucket_col, offset_col)


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by region, rack and shard. Large shards are split across tasks."""
    sharded_df.hint("rebalance", *_LEVELS).write.partitionBy(*_LEVELS).parquet(path)


def _placement_candidate(score: Column, placement: Column) -> Column:
    """Build a candidate struct, or return null if ``placement`` is null so that ``array_min`` skips it."""
    return F.when(
        placement.isNotNull(), F.struct(score.alias("draw"), placement.alias("below"))
    )


def _build_subtree(
    leaves: Sequence[Shard], path: tuple[int, ...] = ()
) -> list[dict] | dict | None:
    """Recursively build the child nodes at ``path``. For a shard, return its address, or None if out of service."""
    if len(path) == len(_LEVELS):
        return dict(zip(_LEVELS, path)) if leaves[0].in_service else None
    leaves_by_child = defaultdict(list)
    for leaf in leaves:
        leaves_by_child[(*path, getattr(leaf, _LEVELS[len(path)]))].append(leaf)
    return [
        {
            "name": "/".join(map(str, child_path)),
            "weight": sum(leaf.weight for leaf in child_leaves),
            "below": _build_subtree(child_leaves, child_path),
        }
        for child_path, child_leaves in leaves_by_child.items()
    ]
