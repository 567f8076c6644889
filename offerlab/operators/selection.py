"""Model selection and hyperparameter search on held-out ratings."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame

from offerlab.defaults import ITERATIONS, RANKS, SEED
from offerlab.operators.candidates import (
    most_popular,
    popularity,
    drop_placeholder_user,
)
from offerlab.operators.equations import Objective
from offerlab.operators.evaluation import (
    MetricResult,
    hits_vs_popularity_baseline,
    mean_squared_error,
    ranking_metrics,
)
from offerlab.operators.model import FactorModel
from offerlab.operators.rating_matrix import RatingMatrix
from offerlab.operators.recommender import Recommender
from offerlab.operators.splits import count_purchases_by_cutoff, assign_subset
from offerlab.operators.training import fit, train
from offerlab.runtime import map_concurrently, materialize

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RankSearch:
    """Rank search settings: candidate ranks, iterations per fit, and the seed for the split and initialization."""

    ranks: Sequence[int] = RANKS
    iterations: int = ITERATIONS
    seed: int = SEED


class Trial(NamedTuple):
    """A candidate model's metric and whether it was selected."""

    n_scored: int
    value: float | None
    chosen: bool


def select_best_trial(
    metrics: Sequence[MetricResult], highest_wins: bool = False
) -> list[Trial]:
    """Mark exactly one trial as chosen: the best, the earliest on a tie, or the first if all values are None."""
    sign = -1 if highest_wins else 1
    sort_keys = [
        (sign * metric.value, idx)
        for idx, metric in enumerate(metrics)
        if metric.value is not None
    ]
    _, best_idx = min(sort_keys, default=(None, 0))
    return [Trial(*metric, idx == best_idx) for idx, metric in enumerate(metrics)]


def compare_errors(models: Sequence[FactorModel], held_out: DataFrame) -> list[Trial]:
    """Compute each model's mean squared error and mark the lowest as chosen."""
    return select_best_trial(
        map_concurrently(
            held_out.sparkSession,
            lambda model: mean_squared_error(model, held_out),
            models,
        )
    )


def compare_rankings(
    models: Sequence[FactorModel], candidates: DataFrame, relevant: DataFrame
) -> list[MetricResult]:
    """Compute each model's NDCG over the users common to all models. ``relevant`` pairs must be distinct."""
    for model in models:
        relevant = relevant.join(model.users, "user_id", "left_semi")
    candidates, relevant = map_concurrently(
        candidates.sparkSession, materialize, [candidates, relevant]
    )

    def compute_ndcg(model: FactorModel) -> MetricResult:
        recommender = Recommender(model, candidates)
        return MetricResult(
            *ranking_metrics(recommender, relevant)
            .select("n_users", f"ndcg_at_{recommender.k}")
            .first()
        )

    return map_concurrently(candidates.sparkSession, compute_ndcg, models)


def search_ranks(
    matrix: RatingMatrix, search: RankSearch = RankSearch()
) -> list[Trial]:
    """Train all ranks in shared passes over the training set and compare their validation errors."""
    trainer = train(
        matrix,
        [Objective(rank) for rank in search.ranks],
        search.iterations,
        search.seed,
        hold_out=True,
    )
    return select_best_trial(trainer.validation_errors())


def fit_best_rank(ratings: DataFrame, search: RankSearch = RankSearch()) -> FactorModel:
    """Select the rank on a validation split, then refit on all ratings. Skip the search if there is only one rank."""
    matrix = RatingMatrix(assign_subset(ratings, seed=search.seed))
    best_rank = search.ranks[0]
    if len(search.ranks) > 1:
        trials = list(zip(search.ranks, search_ranks(matrix, search), strict=True))
        best_rank = next(rank for rank, trial in trials if trial.chosen)
        _log.info(
            "Validation errors by rank: %s; fitting rank %d",
            {rank: trial.value for rank, trial in trials},
            best_rank,
        )
    (model,) = train(
        matrix, [Objective(best_rank)], search.iterations, search.seed
    ).models()
    return model


def search_by_recall(
    matrix: RatingMatrix, objectives: Sequence[Objective]
) -> list[Trial]:
    """Train one model per objective and mark the one with the highest validation recall@10 as chosen."""
    return select_best_trial(
        train(matrix, objectives, hold_out=True).validation_recalls(), highest_wins=True
    )


def backtest(
    transactions: DataFrame, cutoff: date, objective: Objective = Objective()
) -> DataFrame:
    """Train on purchases before the cutoff and count each user's later hits for the model and a popularity baseline."""
    purchase_counts = materialize(count_purchases_by_cutoff(transactions, cutoff))
    ratings = purchase_counts.filter("n_earlier > 0").selectExpr(
        "user_id", "item_id", "train_rating AS rating"
    )
    test_pairs = drop_placeholder_user(purchase_counts.filter("n_later > 0")).select(
        "user_id", "item_id"
    )
    candidates = materialize(popularity(ratings))
    return hits_vs_popularity_baseline(
        Recommender(fit(ratings, objective), candidates),
        test_pairs,
        most_popular(candidates),
    )
