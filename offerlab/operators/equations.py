"""The alternating least squares (ALS) loss and update step, implemented as joins and aggregations.

All terms are plain sums, so Spark partially aggregates them before the shuffle. Even an item rated by a
third of all customers therefore causes no task skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlab.functions.arrays import slice_batches, to_matrix, to_vectors
from offerlab.functions.heavy_ratings import HeavyRows, is_heavy
from offerlab.functions.least_squares import (
    solve,
    upper_triangle_indices,
    unpack_symmetric,
)
from offerlab.functions.vectors import dot
from offerlab.operators.model import FactorModel
from offerlab.runtime import map_concurrently

_SYSTEMS_PER_SLICE = 4096


@dataclass(frozen=True)
class Objective:
    """The training objective for factor vectors of dimension ``rank``.

    The loss is (1 + alpha * rating) * (1 - score)^2 for a rated pair and score^2 for an unrated pair. Each
    vector adds an L2 regularization term of ``penalty`` times its squared norm times its rating count.
    """

    rank: int = 10
    penalty: float = 0.01
    alpha: float = 1.0

    def __post_init__(self) -> None:
        if self.rank < 1 or self.penalty <= 0 or self.alpha < 0:
            raise ValueError(
                f"{self} needs a positive rank and penalty, and an alpha of at least 0"
            )


@dataclass(frozen=True)
class Loss:
    """The components of a model's loss."""

    n_rated: int
    rated_loss: float
    unrated_loss: float
    penalty: float

    @property
    def total(self) -> float:
        return self.rated_loss + self.unrated_loss + self.penalty


def gram_matrix(vectors: DataFrame, rank: int) -> np.ndarray:
    """Sum the outer products v v' of all ``features``. The result is rank x rank regardless of the row count."""
    return gram_matrices(vectors.select("features"), rank)[0]


def gram_matrices(vectors: DataFrame, rank: int) -> np.ndarray:
    """Compute the ``gram_matrix`` of each column in a single pass, ignoring null vectors."""
    sum_exprs = (
        f"coalesce(sum(double(col[{i}]) * col[{j}]), 0)"
        for i, j in upper_triangle_indices(rank)
    )
    by_column = vectors.select(F.posexplode(F.array(*vectors.columns))).groupBy("pos")
    packed = np.zeros((len(vectors.columns), len(upper_triangle_indices(rank))))
    for column_index, upper_triangle in by_column.agg(
        F.expr(f"array({', '.join(sum_exprs)})")
    ).collect():
        packed[column_index] = upper_triangle
    return unpack_symmetric(packed, rank)


def normal_equations(ratings: DataFrame, key: str, objective: Objective) -> DataFrame:
    """Aggregate rows with a ``rating`` and the fixed side's ``features`` into (key, n_ratings, packed terms).

    If a ``sign`` column is present, rows with -1 are subtracted from the sums instead of added.
    """
    rank = objective.rank
    sign = F.col("sign") if "sign" in ratings.columns else F.lit(1)
    weighted = ratings.select(
        key,
        sign.alias("sign"),
        (sign * objective.alpha * F.col("rating")).alias("weight"),
        F.col("features").cast("array<double>").alias("v"),
    )
    sum_exprs = [
        f"sum(weight * v[{i}] * v[{j}])" for i, j in upper_triangle_indices(rank)
    ]
    sum_exprs += [f"sum((sign + weight) * v[{i}])" for i in range(rank)]
    return weighted.groupBy(key).agg(
        F.sum("sign").alias("n_ratings"),
        F.expr(f"array({', '.join(sum_exprs)}) AS terms"),
    )


def add_equations(equations: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Sum two ``normal_equations`` DataFrames by ``key``."""
    return equations.join(
        other.toDF(key, "more_ratings", "more_terms"), key, "full"
    ).select(
        key,
        (F.zeroifnull("n_ratings") + F.zeroifnull("more_ratings")).alias("n_ratings"),
        F.coalesce(F.zip_with("terms", "more_terms", add), "terms", "more_terms").alias(
            "terms"
        ),
    )


def solve_equations(
    equations: DataFrame, key: str, gram: np.ndarray, penalty: float
) -> DataFrame:
    """Solve the normal equations and return (key, features) rows.

    ``gram`` is the fixed side's ``gram_matrix``. ``equations`` may include a ``heavy`` column.
    """

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _SYSTEMS_PER_SLICE):
            terms = unpack_symmetric(to_matrix(batch["terms"]), len(gram))
            heavy_rows = HeavyRows.from_lists(batch["heavy"], len(gram))
            vectors = solve(
                terms, heavy_rows, batch["n_ratings"].to_numpy(), gram, penalty
            )
            yield pa.record_batch({key: batch[key], "features": to_vectors(vectors)})

    heavy_expr = (
        "heavy"
        if "heavy" in equations.columns
        else "CAST(NULL AS array<double>) AS heavy"
    )
    return equations.selectExpr(key, "n_ratings", "terms", heavy_expr).mapInArrow(
        solve_batches, f"{key} bigint, features array<double>"
    )


def _reduce_heavy_ratings(ratings: DataFrame, key: str, alpha: float) -> DataFrame:
    """Return (key, heavy) rows, reducing each key's heavy ratings to a few rows per batch before the shuffle."""

    def reduce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, key_indices = np.unique(batch[key].to_numpy(), return_inverse=True)
            heavy_rows = HeavyRows.of(
                key_indices,
                to_matrix(batch["features"]),
                batch["rating"].to_numpy(),
                alpha,
            )
            yield pa.record_batch({key: keys, "heavy": heavy_rows.to_lists(len(keys))})

    reduced = ratings.select(key, "rating", "features").mapInArrow(
        reduce_batches, f"{key} bigint, heavy array<double>"
    )
    return reduced.groupBy(key).agg(F.flatten(F.collect_list("heavy")).alias("heavy"))


def _solve_vectors(
    ratings: DataFrame,
    key: str,
    fixed_factors: DataFrame,
    fixed_key: str,
    objective: Objective,
) -> DataFrame:
    joined = ratings.join(fixed_factors, fixed_key)
    is_heavy_rating = is_heavy(F.col("rating"), objective.alpha)
    base_equations = normal_equations(
        joined.withColumn(
            "rating", F.when(is_heavy_rating, 0.0).otherwise(F.col("rating"))
        ),
        key,
        objective,
    )
    equations = base_equations.join(
        _reduce_heavy_ratings(joined.filter(is_heavy_rating), key, objective.alpha),
        key,
        "left",
    )
    return solve_equations(
        equations, key, gram_matrix(fixed_factors, objective.rank), objective.penalty
    )


def solve_user_vectors(
    ratings: DataFrame, items: DataFrame, objective: Objective
) -> DataFrame:
    """Fold in users by computing the exact least-squares vector of each user who rated any of ``items``."""
    return _solve_vectors(ratings, "user_id", items, "item_id", objective)


def solve_item_vectors(
    ratings: DataFrame, users: DataFrame, objective: Objective
) -> DataFrame:
    """Compute the exact least-squares vector of each item rated by any of ``users``."""
    return _solve_vectors(ratings, "item_id", users, "user_id", objective)


def model_loss(ratings: DataFrame, model: FactorModel, objective: Objective) -> Loss:
    """Compute the loss over all user-item pairs where both sides have a vector.

    The sum of squared scores over all pairs equals the inner product of the two Gram matrices, so only the
    rated pairs need to be scored.
    """
    rank = model.rank
    squared_norms = dot("user_vector", "user_vector", rank) + dot(
        "item_vector", "item_vector", rank
    )
    squared_error = (1 - F.col("score")) ** 2
    sums = model.with_vectors(ratings).agg(
        F.count("*").alias("n_rated"),
        F.sum(
            squared_error + objective.alpha * (F.col("rating") * squared_error)
        ).alias("rated_loss"),
        F.sum(F.col("score") ** 2).alias("squares"),
        F.sum(squared_norms).alias("lengths"),
    )
    rated_totals = sums.fillna(0.0).first()
    user_gram, item_gram = map_concurrently(
        ratings.sparkSession,
        lambda factors: gram_matrix(factors, rank),
        (model.users, model.items),
    )
    unrated_loss = max(0.0, float(np.vdot(user_gram, item_gram)) - rated_totals.squares)
    return Loss(
        rated_totals.n_rated,
        rated_totals.rated_loss,
        unrated_loss,
        objective.penalty * rated_totals.lengths,
    )
