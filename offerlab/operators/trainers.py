"""Two implementations of an alternating least squares (ALS) iteration that produce the same model.

Each iteration solves exactly for the user vectors with the item vectors fixed, then for the item vectors
with the new user vectors fixed. Neither implementation shuffles all of an item's ratings to one task.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlab.defaults import OFFERS_PER_USER
from offerlab.functions.arrays import to_matrix, to_vectors
from offerlab.operators.equations import (
    Objective,
    solve_item_vectors,
    solve_user_vectors,
    model_loss,
)
from offerlab.operators.evaluation import (
    MetricResult,
    held_out_recall,
    mean_squared_error,
)
from offerlab.operators.model import FactorModel
from offerlab.operators.training_pass import (
    EQUATIONS_SCHEMA,
    METRICS_SCHEMA,
    SOLUTIONS_SCHEMA,
    Batches,
    TrainingPass,
    filter_by_model,
)
from offerlab.runtime import broadcast_if_small, map_concurrently, materialize


class Trainer(Protocol):
    """Trains one model per objective on the same ratings."""

    def step(self) -> None:
        """Run one iteration."""

    def models(self) -> list[FactorModel]:
        """Return the models from the latest iteration."""

    def losses(self) -> list[float]:
        """Return each model's training loss."""

    def validation_errors(self) -> list[MetricResult]:
        """Return each model's mean squared error on the held-out ratings."""

    def validation_recalls(self) -> list[MetricResult]:
        """Return each model's recall@10 over all held-out ratings, excluding items the user rated in training."""


class JoinTrainer:
    """Joins checkpointed user and item vector DataFrames to the ratings. Scales to any number of items."""

    def __init__(
        self,
        ratings: DataFrame,
        held_out: DataFrame,
        objectives: Sequence[Objective],
        start: DataFrame,
    ):
        self._ratings = ratings
        self._held_out = held_out
        self._objectives = list(objectives)
        start = materialize(start.select("item_id", "features"))
        self._items = [
            start.withColumn("features", F.slice("features", 1, objective.rank))
            for objective in objectives
        ]
        self._models: list[FactorModel] = []

    def step(self) -> None:
        self._models = list(map(self._advance, self._objectives, self._items))
        self._items = [model.items for model in self._models]

    def models(self) -> list[FactorModel]:
        return self._models

    def losses(self) -> list[float]:
        return [
            model_loss(self._ratings, *args).total
            for args in zip(self._models, self._objectives, strict=True)
        ]

    def validation_errors(self) -> list[MetricResult]:
        return self._measure_each(
            lambda model: mean_squared_error(model, self._held_out)
        )

    def validation_recalls(self) -> list[MetricResult]:
        return self._measure_each(
            lambda model: held_out_recall(model, self._ratings, self._held_out)
        )

    def _measure_each(
        self, metric_fn: Callable[[FactorModel], MetricResult]
    ) -> list[MetricResult]:
        return map_concurrently(self._ratings.sparkSession, metric_fn, self._models)

    def _advance(self, objective: Objective, items: DataFrame) -> FactorModel:
        users = materialize(
            solve_user_vectors(
                self._ratings, broadcast_if_small(items, 1 + objective.rank), objective
            )
        )
        return FactorModel(
            objective.rank,
            users,
            materialize(solve_item_vectors(self._ratings, users, objective)),
        )


class BlockTrainer:
    """Trains with broadcast item vectors, which must be within the broadcast limit.

    Each iteration makes one pass over the rating blocks for all objectives. Tasks solve for their users and
    pre-aggregate the items' normal equations. Only these partial sums are shuffled (one row per task and item),
    and only the solved item vectors are collected. User vectors are derived from the item vectors, so they are
    not stored between iterations.
    """

    def __init__(
        self,
        blocks: DataFrame,
        objectives: Sequence[Objective],
        start: pa.Table,
        hold_out: bool,
    ):
        start = start.sort_by("item_id")
        vectors = to_matrix(start["features"])
        n_ratings = start["n_ratings"].to_numpy()
        self._broadcast = blocks.sparkSession.sparkContext.broadcast
        items = self._broadcast(
            [
                vectors[:, : objective.rank].reshape(-1, objective.rank)
                for objective in objectives
            ]
        )
        self._blocks = blocks
        self._n_tasks = blocks.rdd.getNumPartitions()
        self._next = TrainingPass(
            objectives, start["item_id"].to_numpy(), n_ratings, items, hold_out
        )
        self._last = self._next
        self._losses: list[float] = []

    def step(self) -> None:
        current_pass = self._next
        solutions = self._solve(current_pass).toArrow().sort_by("item_id")
        items, self._losses = [], []
        for model_idx, objective in enumerate(current_pass.objectives):
            model_rows = filter_by_model(solutions, model_idx)
            items.append(to_matrix(model_rows["features"]).reshape(-1, objective.rank))
            self._losses.append(float(model_rows["loss"].to_numpy().sum()))
        self._last, self._next = current_pass, replace(
            current_pass, items=self._broadcast(items)
        )

    def models(self) -> list[FactorModel]:
        return [
            self._model(model_idx) for model_idx in range(len(self._last.objectives))
        ]

    def losses(self) -> list[float]:
        return self._losses

    def validation_errors(self) -> list[MetricResult]:
        return self._mean_outcomes(self._last.squared_errors)

    def validation_recalls(self) -> list[MetricResult]:
        return self._mean_outcomes(partial(self._last.hits, k=OFFERS_PER_USER))

    def _mean_outcomes(
        self, metric_fn: Callable[[Batches, list[np.ndarray]], Batches]
    ) -> list[MetricResult]:
        solved_items = self._next.items
        metrics_df = self._blocks.mapInArrow(
            lambda batches: metric_fn(batches, solved_items.value), METRICS_SCHEMA
        )
        model_stats = (
            metrics_df.groupBy("model").agg(F.count("*"), F.avg("value")).collect()
        )
        results = {model_idx: MetricResult(*stats) for model_idx, *stats in model_stats}
        return [
            results.get(model_idx, MetricResult(0, None))
            for model_idx in range(len(self._last.objectives))
        ]

    def _solve(self, current_pass: TrainingPass) -> DataFrame:
        if self._n_tasks <= 1:
            return self._blocks.mapInArrow(
                lambda batches: current_pass.solve_items(
                    current_pass.item_equations(batches)
                ),
                SOLUTIONS_SCHEMA,
            )
        # Few enough partitions to keep shuffle blocks large, but enough for parallelism on a large cluster.
        n_partitions = math.isqrt(self._n_tasks) + 1
        equations = self._blocks.mapInArrow(
            current_pass.item_equations, EQUATIONS_SCHEMA
        )
        return equations.repartition(n_partitions, "model", "item_id").mapInArrow(
            current_pass.solve_items, SOLUTIONS_SCHEMA
        )

    def _model(self, model_idx: int) -> FactorModel:
        last_pass = self._last
        schema = "user_id bigint, features array<double>"
        items = pa.table(
            {
                "item_id": last_pass.item_ids,
                "features": to_vectors(self._next.items.value[model_idx]),
            }
        )
        return FactorModel(
            last_pass.objectives[model_idx].rank,
            self._blocks.mapInArrow(
                lambda batches: last_pass.user_vectors(batches, model_idx), schema
            ),
            self._blocks.sparkSession.createDataFrame(items),
        )
