"""Executor-side processing of rating blocks for one ``BlockTrainer`` iteration."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from offerlab.functions.arrays import top_k_indices, pairwise_dot, to_matrix, to_vectors
from offerlab.functions.blocks import Block, unpack_blocks
from offerlab.functions.heavy_ratings import HeavyRows
from offerlab.functions.least_squares import (
    GroupedRatings,
    pack,
    light_rating_weights,
    solve,
    upper_triangle_indices,
    unpack_symmetric,
)
from offerlab.operators.equations import Objective

EQUATIONS_SCHEMA = "model bigint, item_id bigint, terms array<double>, heavy array<double>, loss double"
SOLUTIONS_SCHEMA = "model bigint, item_id bigint, features array<double>, loss double"
METRICS_SCHEMA = "model bigint, value double"

_USERS_PER_SLICE = 128

Batches = Iterable[pa.RecordBatch]


def filter_by_model(
    rows: pa.Table | pa.RecordBatch, model_idx: int
) -> pa.Table | pa.RecordBatch:
    """Return the rows whose ``model`` column equals ``model_idx``."""
    return rows.filter(rows["model"].to_numpy() == model_idx)


def _build_model_batch(
    model_idx: int, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    batch = pa.record_batch(columns)
    return batch.add_column(0, "model", pa.repeat(model_idx, len(batch)))


@dataclass(frozen=True)
class TrainingPass:
    """One pass over the rating blocks, shared by several models identified by their index in ``objectives``."""

    objectives: Sequence[Objective]
    # Ids of all items with a training rating, in ascending order, and their rating counts.
    item_ids: np.ndarray
    n_ratings: np.ndarray
    # Each model's vectors for those items at the start of the iteration.
    items: Broadcast[list[np.ndarray]]
    hold_out: bool

    def item_equations(self, batches: Batches) -> Batches:
        """Yield this task's partial sums of each item's normal equations as ``EQUATIONS_SCHEMA`` batches.

        The terms include the users' Gram matrix, so summing them across tasks gives the complete system.
        ``loss`` is the task's contribution to the item's loss, evaluated with the item vector at zero.
        """
        terms = [
            np.zeros((len(self.item_ids), objective.rank + 1, objective.rank))
            for objective in self.objectives
        ]
        heavy_rows = [HeavyRows.none(objective.rank) for objective in self.objectives]
        losses = np.zeros((len(self.objectives), len(self.item_ids)))
        for block in map(self._training_part, unpack_blocks(batches)):
            item_indices = self._places(block.item_ids)
            by_user = GroupedRatings(block.rows, block.columns, block.ratings)
            by_item = GroupedRatings(block.columns, block.rows, block.ratings)
            for model_idx, objective in enumerate(self.objectives):
                users = self._solve_users(by_user, item_indices, model_idx)
                terms[model_idx][item_indices] += by_item.terms(users, objective.alpha)
                terms[model_idx][:, :-1] += users.T @ users
                heavy_rows[model_idx] = heavy_rows[model_idx].merged(
                    by_item.heavy_rows(users, objective.alpha).renumbered(item_indices)
                )
                penalties = objective.penalty * np.vecdot(users, users)
                rating_losses = (
                    1
                    + light_rating_weights(block.ratings, objective.alpha)
                    + penalties[block.rows]
                )
                losses[model_idx, item_indices] += np.bincount(
                    block.columns, rating_losses
                )
        for model_idx, model_terms in enumerate(terms):
            packed_terms = to_vectors(pack(model_terms))
            heavy_lists = heavy_rows[model_idx].to_lists(len(model_terms))
            yield _build_model_batch(
                model_idx,
                item_id=self.item_ids,
                terms=packed_terms,
                heavy=heavy_lists,
                loss=losses[model_idx],
            )

    def solve_items(self, batches: Batches) -> Batches:
        """Yield solved item vectors and losses (``SOLUTIONS_SCHEMA``), given all ``item_equations`` rows for those items."""
        terms = [
            np.zeros(
                (
                    len(self.item_ids),
                    len(upper_triangle_indices(objective.rank)) + objective.rank,
                )
            )
            for objective in self.objectives
        ]
        heavy_rows = [HeavyRows.none(objective.rank) for objective in self.objectives]
        losses = np.zeros((len(self.objectives), len(self.item_ids)))
        for batch in batches:
            for model_idx in np.unique(batch["model"].to_numpy()):
                model_rows = filter_by_model(batch, model_idx)
                item_indices = self._places(model_rows["item_id"].to_numpy())
                np.add.at(
                    terms[model_idx], item_indices, to_matrix(model_rows["terms"])
                )
                np.add.at(
                    losses[model_idx], item_indices, model_rows["loss"].to_numpy()
                )
                batch_heavy_rows = HeavyRows.from_lists(
                    model_rows["heavy"], self.objectives[model_idx].rank
                )
                heavy_rows[model_idx] = heavy_rows[model_idx].merged(
                    batch_heavy_rows.renumbered(item_indices)
                )
        for model_idx, objective in enumerate(self.objectives):
            # Every rating contributes some loss, so items with zero loss belong to other partitions.
            local_indices = np.flatnonzero(losses[model_idx])
            local_terms = unpack_symmetric(
                terms[model_idx][local_indices], objective.rank
            )
            zero_gram = np.zeros((objective.rank, objective.rank))
            local_heavy_rows = heavy_rows[model_idx].renumbered(
                np.cumsum(losses[model_idx] != 0) - 1
            )
            vectors = solve(
                local_terms,
                local_heavy_rows,
                self.n_ratings[local_indices],
                zero_gram,
                objective.penalty,
            )
            # For the system A x = b, the loss of the non-heavy terms is their loss at zero plus x'(A x - 2 b).
            lhs = (
                np.vecdot(local_terms[:, :-1], vectors[:, None])
                + objective.penalty * self.n_ratings[local_indices, None] * vectors
            )
            loss = (
                losses[model_idx, local_indices]
                + np.vecdot(vectors, lhs - 2 * local_terms[:, -1])
                + local_heavy_rows.costs(vectors)
            )
            yield _build_model_batch(
                model_idx,
                item_id=self.item_ids[local_indices],
                features=to_vectors(vectors),
                loss=loss,
            )

    def user_vectors(self, batches: Batches, model_idx: int) -> Batches:
        """Yield this iteration's user vectors for one model as (user_id, features) batches."""
        for block in map(self._training_part, unpack_blocks(batches)):
            by_user = GroupedRatings(block.rows, block.columns, block.ratings)
            users = self._solve_users(by_user, self._places(block.item_ids), model_idx)
            yield pa.record_batch(
                {"user_id": block.user_ids, "features": to_vectors(users)}
            )

    def squared_errors(
        self, batches: Batches, solved_items: list[np.ndarray]
    ) -> Batches:
        """Yield each model's squared error for every scorable held-out rating (``METRICS_SCHEMA``)."""
        for _, validation_block, users in self._validations(batches):
            item_indices = self._places(validation_block.item_ids)[
                validation_block.columns
            ]
            for model_idx, items in enumerate(solved_items):
                scores = np.vecdot(
                    users[model_idx][validation_block.rows], items[item_indices]
                )
                yield _build_model_batch(
                    model_idx, value=(scores - validation_block.ratings) ** 2
                )

    def hits(self, batches: Batches, solved_items: list[np.ndarray], k: int) -> Batches:
        """Yield a 0/1 hit@k per scorable held-out rating (``METRICS_SCHEMA``), excluding the user's training items."""
        for train_block, validation_block, users in self._validations(batches):
            slices = (
                block.dense_slices(self.item_ids, _USERS_PER_SLICE)
                for block in (train_block, validation_block)
            )
            for (user_ids, train_ratings), (_, validation_ratings) in zip(
                *slices, strict=True
            ):
                user_indices = np.searchsorted(train_block.user_ids, user_ids)
                for model_idx, items in enumerate(solved_items):
                    is_top_k = np.zeros_like(train_ratings)
                    is_top_k[
                        top_k_indices(
                            np.where(
                                train_ratings > 0,
                                -np.inf,
                                pairwise_dot(users[model_idx][user_indices], items),
                            ),
                            k,
                        )
                    ] = 1
                    yield _build_model_batch(
                        model_idx, value=is_top_k[validation_ratings > 0]
                    )

    def _validations(
        self, batches: Batches
    ) -> Iterator[tuple[Block, Block, list[np.ndarray]]]:
        """Yield (training block, validation block, user vectors per model) for users with a scorable held-out rating."""
        for block in unpack_blocks(batches):
            train_block = self._training_part(block)
            is_known_user = np.isin(block.user_ids, train_block.user_ids)
            is_known_item = np.isin(block.item_ids, self.item_ids)
            validation_block = block.subset(
                block.held_out
                & is_known_user[block.rows]
                & is_known_item[block.columns]
            )
            train_block = train_block.subset(
                np.isin(train_block.user_ids, validation_block.user_ids)[
                    train_block.rows
                ]
            )
            by_user = GroupedRatings(
                train_block.rows, train_block.columns, train_block.ratings
            )
            item_indices, model_indices = self._places(train_block.item_ids), range(
                len(self.objectives)
            )
            yield train_block, validation_block, [
                self._solve_users(by_user, item_indices, model_idx)
                for model_idx in model_indices
            ]

    def _training_part(self, block: Block) -> Block:
        return block.subset(~block.held_out) if self.hold_out else block

    def _places(self, item_ids: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.item_ids, item_ids)

    def _solve_users(
        self, by_user: GroupedRatings, item_indices: np.ndarray, model_idx: int
    ) -> np.ndarray:
        objective = self.objectives[model_idx]
        items = self.items.value[model_idx]
        term_args = items[item_indices], objective.alpha
        terms = by_user.terms(*term_args)
        heavy_rows = by_user.heavy_rows(*term_args)
        return solve(
            terms, heavy_rows, by_user.n_ratings, items.T @ items, objective.penalty
        )
