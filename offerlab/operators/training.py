"""Training of the implicit-feedback model with alternating least squares (ALS).

Card transaction data has many users and few items. The ALS in ``pyspark.ml`` is a poor fit: it shuffles all
of an item's ratings to one task, supports only 32-bit ids and cannot warm-start from existing vectors.
This module uses the implementations in ``trainers`` instead.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlab.defaults import ITERATIONS, SEED
from offerlab.functions.vectors import random_vector
from offerlab.operators.equations import Objective
from offerlab.operators.model import FactorModel
from offerlab.operators.rating_matrix import RatingMatrix
from offerlab.operators.trainers import BlockTrainer, JoinTrainer, Trainer

_INIT_SCALE = 0.5


class TrainingProgress(NamedTuple):
    """The loss after an iteration and its relative improvement (``gain``) over the previous iteration."""

    round_no: int
    loss: float
    gain: float | None
    converged: bool


def create_trainer(
    matrix: RatingMatrix,
    objectives: Sequence[Objective],
    initial_items: DataFrame | None = None,
    seed: int = SEED,
    hold_out: bool = False,
) -> Trainer:
    """Create a trainer for all ratings, or for only the training subset if ``hold_out`` is set.

    Item vectors are initialized randomly from ``seed``, or warm-started from ``initial_items`` if it is given.
    Items missing from ``initial_items`` are initialized to zero.
    """
    max_rank = max(objective.rank for objective in objectives)
    items = matrix.items
    if hold_out:
        items = items.withColumn("n_ratings", F.expr("n_ratings - n_held_out")).filter(
            "n_ratings > 0"
        )
    if initial_items is None:
        items = items.withColumn(
            "features", random_vector("item_id", max_rank, seed, _INIT_SCALE)
        )
    else:
        features = F.expr(
            f"coalesce(CAST(features AS array<double>), array_repeat(0D, {max_rank}))"
        )
        items = items.join(initial_items, "item_id", "left").withColumn(
            "features", features
        )
    if matrix.is_packed:
        return BlockTrainer(matrix.blocks, objectives, items.toArrow(), hold_out)
    ratings = matrix.rows.filter("NOT held_out") if hold_out else matrix.rows
    return JoinTrainer(ratings, matrix.rows.filter("held_out"), objectives, items)


def train(
    matrix: RatingMatrix,
    objectives: Sequence[Objective],
    iterations: int = ITERATIONS,
    seed: int = SEED,
    hold_out: bool = False,
) -> Trainer:
    """Run the given number of iterations from a seeded random initialization and return the trainer."""
    if iterations < 1:
        raise ValueError(f"Training needs at least one iteration, not {iterations}")
    trainer = create_trainer(matrix, objectives, seed=seed, hold_out=hold_out)
    for _ in range(iterations):
        trainer.step()
    return trainer


def fit(
    ratings: DataFrame,
    objective: Objective = Objective(),
    iterations: int = ITERATIONS,
    seed: int = SEED,
) -> FactorModel:
    """Fit a model with a vector for every user and item that has a positive rating. User-item pairs must be unique."""
    (model,) = train(RatingMatrix(ratings), [objective], iterations, seed).models()
    return model


def iterate_until_converged(
    trainer: Trainer, tolerance: float, max_iterations: int
) -> Iterator[TrainingProgress]:
    """Step a single-objective trainer, yielding progress, until the relative loss improvement is below ``tolerance``."""
    previous_loss = None
    for iteration in range(1, max_iterations + 1):
        trainer.step()
        (loss,) = trainer.losses()
        # Every rating contributes some loss, so a zero loss means there is no training data.
        if loss == 0:
            return
        gain = None if previous_loss is None else (previous_loss - loss) / previous_loss
        converged = gain is not None and gain < tolerance
        yield TrainingProgress(iteration, loss, gain, converged)
        if converged:
            return
        previous_loss = loss
