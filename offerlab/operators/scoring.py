"""Batch scoring of users against items without materializing the cross join.

Each task multiplies a batch of user vectors by a block of item vectors and immediately reduces the scores
to top-k lists or counts. Item vectors within the broadcast limit are broadcast as a single block, which
avoids shuffling the users. Larger item sets are hash-partitioned into blocks and cogrouped with the users,
and the per-block results are merged. Both strategies are exact and return the same rows.
"""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlab.functions.arrays import (
    top_k_indices,
    pairwise_dot,
    positions_within_groups,
    slice_batches,
    to_matrix,
    unnest,
)
from offerlab.functions.shortlists import (
    TOP_K_LIST_TYPE,
    explode_top_k_lists,
    merge_top_k_lists,
    top_k_per_row,
    to_top_k_lists,
)
from offerlab.runtime import (
    collect_if_small,
    materialize,
    max_broadcast_items,
    choose_task_count,
)

# Number of scores computed per batch, small enough to fit in the CPU cache.
_CELLS_PER_SLICE = 1 << 16
_USERS_PER_GROUP = (1_000, 50_000)
_PAIRS_PER_TASK = (50_000, 5_000_000)
_KEPT_ENTRIES_PER_TASK = (200_000, 2_000_000)
_MERGE_SALTS = 256

# Batches of user rows, each paired with its score matrix for one item block.
ScoredBatches = Iterator[tuple[pa.RecordBatch, np.ndarray]]
Reducer = Callable[[ScoredBatches, np.ndarray], Iterator[pa.RecordBatch]]


def _to_block(items: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    items = items.sort_by("item_id")
    return items["item_id"].to_numpy(), to_matrix(items["features"])


def _score_batches(
    batches: Iterable[pa.RecordBatch], item_ids: np.ndarray, item_vectors: np.ndarray
) -> ScoredBatches:
    """Yield each user batch with its score matrix. Excluded items get a score of ``-inf``."""
    for users in slice_batches(batches, _CELLS_PER_SLICE // max(1, len(item_ids))):
        user_vectors = to_matrix(users["features"])
        scores = pairwise_dot(
            user_vectors, item_vectors.reshape(-1, user_vectors.shape[1])
        )
        if "excluded" in users.column_names:
            row_indices, excluded = unnest(users["excluded"])
            scores[row_indices, np.searchsorted(item_ids, excluded.to_numpy())] = (
                -np.inf
            )
        yield users, scores


def _passthrough_columns(users: DataFrame) -> tuple[list[str], str]:
    """Return the names and DDL schema of the columns that pass through scoring."""
    columns = [(name, dtype) for name, dtype in users.dtypes if name != "features"]
    return [name for name, _ in columns], ", ".join(
        f"{name} {dtype}" for name, dtype in columns
    )


class _TopUsersPerItem:
    """Tracks the running top ``k`` users for each item in a block."""

    def __init__(self, n_items: int, k: int):
        self._k = k
        self._floors = np.full(n_items, -np.inf)
        self._found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        self._size = 0

    def add(self, user_ids: np.ndarray, scores: np.ndarray) -> None:
        user_order = np.argsort(user_ids)
        candidate_scores = np.where(scores >= self._floors, scores, -np.inf)[
            user_order
        ].T
        item_indices, user_indices = top_k_indices(candidate_scores, self._k)
        self._found.append(
            (
                item_indices,
                user_ids[user_order][user_indices],
                candidate_scores[item_indices, user_indices],
            )
        )
        self._size += len(item_indices)
        if self._size > 3 * self._k * len(self._floors):
            self.best()

    def best(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Prune to the top ``k`` and return (item indices, user ids, scores), sorted by item and descending score."""
        item_indices, user_ids, scores = map(np.concatenate, zip(*self._found))
        order = np.lexsort((user_ids, -scores, item_indices))
        positions = positions_within_groups(item_indices[order])
        kth = order[positions == self._k - 1]
        top_k = order[positions < self._k]
        self._floors[item_indices[kth]] = scores[kth]
        self._found, self._size = [
            (item_indices[top_k], user_ids[top_k], scores[top_k])
        ], len(top_k)
        return self._found[0]


class ItemScorer:
    """Scores users against item vectors (item_id, features) that are prepared once and reused across calls.

    ``users`` must have ``user_id`` and ``features`` columns; any other columns are passed through.
    ``excluded`` contains the (user_id, item_id) pairs to omit from the results.
    """

    def __init__(self, items: DataFrame):
        self._spark = items.sparkSession
        items = items.select("item_id", "features")
        broadcast_limit = max_broadcast_items(self._spark)
        collected_items = collect_if_small(items, broadcast_limit)
        if collected_items is not None:
            self._items = F.broadcast(self._spark.createDataFrame(collected_items))
            self._n_items = collected_items.num_rows
            self._block = self._spark.sparkContext.broadcast(_to_block(collected_items))
        else:
            self._items = materialize(items)
            self._n_items = self._items.count()
        self._n_blocks = max(1, math.ceil(self._n_items / broadcast_limit))

    def shortlists(
        self,
        users: DataFrame,
        k: int,
        excluded: DataFrame | None = None,
        decimals: int | None = None,
    ) -> DataFrame:
        """Add a ``best`` column containing each user's top ``k`` items."""
        top_k_lists = self._block_shortlists(users, k, excluded, decimals)
        return (
            top_k_lists
            if self._n_blocks == 1
            else top_k_lists.groupBy(*top_k_lists.columns[:-1]).agg(
                merge_top_k_lists(k)
            )
        )

    def long_shortlists(self, users: DataFrame, k: int) -> DataFrame:
        """Like ``shortlists``, but with bounded partition sizes, for results that will be persisted and reused."""
        # A top-k list is much larger than a user vector, so the output needs more partitions than the input.
        n_tasks = choose_task_count(
            self._spark, users.count() * min(k, self._n_items), *_KEPT_ENTRIES_PER_TASK
        )
        if self._n_blocks == 1:
            return self.shortlists(users.repartition(n_tasks, "user_id"), k)
        return self.shortlists(users, k).repartition(n_tasks, "user_id")

    def top_items(
        self,
        users: DataFrame,
        k: int,
        excluded: DataFrame | None = None,
        decimals: int | None = None,
    ) -> DataFrame:
        """Return each user's top ``k`` items as (position, item_id, score) rows, breaking ties by lowest id."""
        return explode_top_k_lists(
            self.shortlists(users, k, excluded, decimals), "item_id"
        )

    def rank_all(self, users: DataFrame) -> DataFrame:
        """Rank all items for each user, in the same format as ``top_items``."""
        # Each user explodes into one row per item, so base the task count on the number of user-item pairs.
        repartitioned = users.repartition(
            choose_task_count(
                self._spark, users.count() * self._n_items, *_PAIRS_PER_TASK
            ),
            "user_id",
        )
        ranked = explode_top_k_lists(
            self._block_shortlists(repartitioned, self._n_items), "item_id"
        )
        if self._n_blocks == 1:
            return ranked
        rank_window = Window.partitionBy("user_id").orderBy(F.desc("score"), "item_id")
        return ranked.withColumn("position", F.row_number().over(rank_window))

    def top_users(
        self, users: DataFrame, k: int, excluded: DataFrame | None = None
    ) -> DataFrame:
        """Return each item's top ``k`` users as (item_id, n_eligible, position, user_id, score) rows.

        Each task emits one top-k list per item. The lists are merged with a salted two-stage aggregation,
        so that no single task has to merge the output of all the others.
        """

        def reduce_top_users(
            scored_batches: ScoredBatches, item_ids: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            tracker = _TopUsersPerItem(len(item_ids), k)
            n_eligible = np.zeros(len(item_ids), np.int64)
            for batch, scores in scored_batches:
                tracker.add(batch["user_id"].to_numpy(), scores)
                n_eligible += (scores > -np.inf).sum(axis=0)
            item_indices, user_ids, scores = tracker.best()
            top_k_users = to_top_k_lists(
                scores,
                user_ids,
                scores,
                np.bincount(item_indices, minlength=len(item_ids)),
            )
            yield pa.record_batch(
                {"item_id": item_ids, "n_eligible": n_eligible, "best": top_k_users}
            )

        top_k_lists = self._scan(
            users,
            reduce_top_users,
            f"item_id bigint, n_eligible bigint, best {TOP_K_LIST_TYPE}",
            excluded,
        )
        agg_exprs = F.sum("n_eligible").alias("n_eligible"), merge_top_k_lists(k)
        salt = F.expr(f"pmod(xxhash64(get(best, 0).id), {_MERGE_SALTS})")
        return explode_top_k_lists(
            top_k_lists.groupBy("item_id", salt)
            .agg(*agg_exprs)
            .groupBy("item_id")
            .agg(*agg_exprs),
            "user_id",
        )

    def count_rivals(self, pairs: DataFrame) -> DataFrame:
        """Add item counts ``n_items``, ``n_higher`` and ``n_equal`` relative to ``score``. Rows must be distinct."""
        passthrough_cols, schema = _passthrough_columns(pairs)

        def reduce_counts(
            scored_batches: ScoredBatches, item_ids: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            for batch, scores in scored_batches:
                target_scores = batch["score"].to_numpy()[:, None]
                counts = {
                    "n_items": np.full(len(batch), len(item_ids)),
                    "n_higher": (scores > target_scores).sum(axis=1),
                    "n_equal": (scores == target_scores).sum(axis=1),
                }
                yield pa.record_batch(
                    {name: batch[name] for name in passthrough_cols} | counts
                )

        block_counts = self._scan(
            pairs,
            reduce_counts,
            f"{schema}, n_items bigint, n_higher bigint, n_equal bigint",
        )
        if self._n_blocks == 1:
            return block_counts
        return block_counts.groupBy(*passthrough_cols).agg(
            *(
                F.sum(name).alias(name)
                for name in block_counts.columns[len(passthrough_cols) :]
            )
        )

    def _block_shortlists(
        self,
        users: DataFrame,
        k: int,
        excluded: DataFrame | None = None,
        decimals: int | None = None,
    ) -> DataFrame:
        passthrough_cols, schema = _passthrough_columns(users)

        def reduce_top_items(
            scored_batches: ScoredBatches, item_ids: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            for batch, scores in scored_batches:
                yield batch.select(passthrough_cols).append_column(
                    "best", top_k_per_row(scores, item_ids, k, decimals)
                )

        return self._scan(
            users, reduce_top_items, f"{schema}, best {TOP_K_LIST_TYPE}", excluded
        )

    def _scan(
        self,
        users: DataFrame,
        reducer: Reducer,
        schema: str,
        excluded: DataFrame | None = None,
    ) -> DataFrame:
        """Score every user against every item block and apply ``reducer`` to the scores."""
        if self._n_blocks > 1:
            return self._scan_blocks(users, reducer, schema, excluded)
        if excluded is not None:
            users = users.join(
                self._exclusions(excluded, ["user_id"]), "user_id", "left"
            )
        block = self._block
        return users.mapInArrow(
            lambda batches: reducer(
                _score_batches(batches, *block.value), block.value[0]
            ),
            schema,
        )

    def _scan_blocks(
        self,
        users: DataFrame,
        reducer: Reducer,
        schema: str,
        excluded: DataFrame | None,
    ) -> DataFrame:
        users = materialize(users)
        n_groups = choose_task_count(self._spark, users.count(), *_USERS_PER_GROUP)
        group_no = F.pmod(
            F.xxhash64(*_passthrough_columns(users)[0]), F.lit(n_groups)
        ).cast("int")
        block_no = F.pmod(F.xxhash64("item_id"), F.lit(self._n_blocks)).cast("int")
        users = users.withColumn("group_no", group_no).selectExpr(
            "*", f"explode(sequence(0, {self._n_blocks - 1})) AS block_no"
        )
        items = self._items.withColumn("block_no", block_no).selectExpr(
            "*", f"explode(sequence(0, {n_groups - 1})) AS group_no"
        )
        if excluded is not None:
            join_keys = ["user_id", "block_no"]
            users = users.join(
                self._exclusions(excluded.withColumn("block_no", block_no), join_keys),
                join_keys,
                "left",
            )

        def score_cogroup(user_rows: pa.Table, item_rows: pa.Table) -> pa.Table:
            item_ids, item_vectors = _to_block(item_rows)
            batches = list(
                reducer(
                    _score_batches(user_rows.to_batches(), item_ids, item_vectors),
                    item_ids,
                )
            )
            return pa.Table.from_batches(batches) if batches else pa.table({})

        cogroup_keys = "group_no", "block_no"
        return (
            users.groupBy(*cogroup_keys)
            .cogroup(items.groupBy(*cogroup_keys))
            .applyInArrow(score_cogroup, schema)
        )

    def _exclusions(self, excluded: DataFrame, group_keys: list[str]) -> DataFrame:
        """Collect the set of excluded item ids per user and block. Each set is bounded by the block size."""
        scorable_pairs = excluded.join(self._items, "item_id", "left_semi")
        return scorable_pairs.groupBy(*group_keys).agg(
            F.collect_set("item_id").alias("excluded")
        )
