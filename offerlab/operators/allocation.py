"""Greedy allocation of capacity-constrained items by descending score.

Assigning user-item pairs in score order gives each exhausted item a *cutoff*: the last user it accepts.
Each user then holds their top items among those whose cutoff they meet. This module computes the cutoffs
directly, raising them until no item is oversubscribed (deferred acceptance). This avoids a global sort of
all pairs, and no task has to process all users of an item.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlab.defaults import OFFERS_PER_USER
from offerlab.functions.arrays import positions_within_groups
from offerlab.operators.scoring import ItemScorer
from offerlab.runtime import materialize

_ALLOCATIONS_SCHEMA = (
    "user_id bigint, position int, item_id bigint, score double, unlimited_position int"
)
_RUNS_SCHEMA = "item_id bigint, score double, user_id bigint, n_users bigint"
# Start offsets of the runs of an item's users, lowest priority first. Runs hold one user at first, then grow by 2%.
_RUN_STARTS = np.unique((1.02 ** np.arange(1200)).astype(np.int64)) - 1
_LOWEST_PRIORITY_FIRST = {
    "item_id": "ascending",
    "score": "ascending",
    "user_id": "descending",
}
_BATCHES_PER_REPORT = 32

Cutoffs = dict[int, tuple[float, int]]


def allocate(
    users: DataFrame, items: DataFrame, one_in: int = 10, k: int = OFFERS_PER_USER
) -> DataFrame:
    """Allocate up to ``k`` items per user, capping each item at ``ceil(n_users / one_in)`` users.

    Both inputs need a ``features`` column. Ties are broken by lower user id, then lower item id.
    ``unlimited_position`` is the allocated item's rank for the user without capacity limits.
    """
    # At most k * one_in items can reach capacity, so each user needs only k candidates beyond that.
    candidates = ItemScorer(items).long_shortlists(users, k * (one_in + 1))
    candidates = materialize(
        candidates.selectExpr("user_id", "best.id AS items", "best.score AS scores"),
        keep=True,
    )
    capacity, cutoffs = math.ceil(candidates.count() / one_in), {}
    while raised_cutoffs := _raise_cutoffs(candidates, cutoffs, capacity, k):
        cutoffs |= raised_cutoffs
    return candidates.mapInArrow(
        lambda batches: (_top_eligible_items(batch, cutoffs, k) for batch in batches),
        _ALLOCATIONS_SCHEMA,
    )


def _top_eligible_items(
    batch: pa.RecordBatch, cutoffs: Cutoffs, k: int
) -> pa.RecordBatch:
    """Return each user's top ``k`` items among those whose cutoff they meet."""
    shape = (len(batch), -1)
    user_ids = batch["user_id"].to_numpy()
    item_ids = batch["items"].flatten()
    scores = batch["scores"].flatten().to_numpy().reshape(shape)
    cutoff_indices = (
        pc.index_in(item_ids, pa.array(cutoffs, pa.int64()))
        .fill_null(-1)
        .to_numpy()
        .reshape(shape)
    )
    cutoff_scores, cutoff_user_ids = (
        np.array(field)[cutoff_indices]
        for field in zip(*cutoffs.values(), (-np.inf, 0))
    )
    is_eligible = (scores > cutoff_scores) | (
        (scores == cutoff_scores) & (user_ids[:, None] <= cutoff_user_ids)
    )
    positions = is_eligible.cumsum(axis=1, dtype=np.int32)
    row_indices, column_indices = selected = np.nonzero(is_eligible & (positions <= k))
    selected_ids = item_ids.to_numpy().reshape(shape)[selected]
    columns = [
        user_ids[row_indices],
        positions[selected],
        selected_ids,
        scores[selected],
        column_indices.astype(np.int32) + 1,
    ]
    return pa.record_batch(
        columns, names=["user_id", "position", "item_id", "score", "unlimited_position"]
    )


def _raise_cutoffs(
    candidates: DataFrame, cutoffs: Cutoffs, capacity: int, k: int
) -> Cutoffs:
    """Return a higher cutoff for each oversubscribed item, never rejecting more users than the excess demand.

    Tasks summarize each run of users by its size and lowest-priority member. The result is exact for a small
    excess, and within 2% otherwise.
    """

    def summarize_demand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        proposal_batches = (
            _top_eligible_items(batch, cutoffs, k).select(list(_LOWEST_PRIORITY_FIRST))
            for batch in batches
        )
        while chunk := list(islice(proposal_batches, _BATCHES_PER_REPORT)):
            (proposals,) = (
                pa.Table.from_batches(chunk)
                .sort_by(list(_LOWEST_PRIORITY_FIRST.items()))
                .combine_chunks()
                .to_batches()
            )
            positions = positions_within_groups(
                proposals["item_id"].dictionary_encode().indices.to_numpy()
            )
            starts = np.flatnonzero(np.isin(positions, _RUN_STARTS))
            yield proposals.take(starts).append_column(
                "n_users", pa.array(np.diff(starts, append=len(positions)))
            )

    item_window = Window.partitionBy("item_id")
    cumulative_window = item_window.orderBy(F.desc("score"), "user_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    demand = candidates.mapInArrow(summarize_demand, _RUNS_SCHEMA).withColumns(
        {
            "n_all": F.sum("n_users").over(item_window),
            "n_so_far": F.sum("n_users").over(cumulative_window),
        }
    )
    cutoff_rows = demand.filter(
        f"n_all > {capacity} AND n_so_far >= {capacity} AND n_so_far - n_users < {capacity}"
    )
    return {row.item_id: (row.score, row.user_id) for row in cutoff_rows.collect()}
