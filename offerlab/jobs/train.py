"""Jobs that produce or extend a saved model."""

import logging
from dataclasses import asdict, replace
from datetime import date

from pyspark.sql import DataFrame

from offerlab.defaults import ITERATIONS
from offerlab.jobs.ingest import all_files
from offerlab.operators.candidates import candidate_items
from offerlab.operators.equations import (
    Objective,
    solve_item_vectors,
    solve_user_vectors,
)
from offerlab.operators.model import FactorModel
from offerlab.operators.propensity import fit_propensity
from offerlab.operators.rating_matrix import RatingMatrix
from offerlab.operators.ratings import (
    bought_pairs,
    get_latest_ratings,
    compute_purchase_ratings,
)
from offerlab.operators.selection import (
    RankSearch,
    Trial,
    compare_rankings,
    fit_best_rank,
)
from offerlab.operators.training import fit, create_trainer
from offerlab.runtime import create_local_df, materialize
from offerlab.sources.feeds import Feed
from offerlab.sources.models import ITEM_VECTORS, USER_VECTORS, load_model, save_model
from offerlab.sources.store import Store, Table

PROPENSITY_WEIGHTS = Table("propensity_weights", "feature string, weight double")

_log = logging.getLogger(__name__)


def publish_model(store: Store, model: FactorModel) -> FactorModel:
    """Save the model, and return it reloaded from the store."""
    with store.commit() as commit:
        save_model(commit, model)
    return load_model(store)


def train_on_rating_files(
    store: Store, ratings: Feed, search: RankSearch = RankSearch()
) -> FactorModel:
    """Choose the rank on the ratings of ``user,item,rating`` files, fit it to all of them and save the model."""
    with all_files(store, [ratings]) as (commit, rows):
        save_model(commit, fit_best_rank(get_latest_ratings(rows), search))
    return load_model(store)


def train_with_checkpoints(
    store: Store,
    ratings: RatingMatrix,
    initial_vectors: DataFrame,
    objective: Objective,
    iterations: int = ITERATIONS,
) -> FactorModel:
    """Train from the initial item vectors until a total of ``iterations`` iterations have been committed.

    Each iteration is checkpointed with its number, so a later call on the same ratings resumes from the last one.
    """
    n_completed = store.notes.get("iterations", 0)
    if n_completed and store.notes["objective"] != asdict(objective):
        raise ValueError(
            f"{store.path} was trained for {store.notes['objective']}, not for {objective}"
        )
    if n_completed < iterations:
        trainer = create_trainer(
            ratings,
            [objective],
            load_model(store).items if n_completed else initial_vectors,
        )
        for iteration in range(n_completed + 1, iterations + 1):
            trainer.step()
            with store.commit() as commit:
                save_model(commit, *trainer.models())
                commit.notes.update(iterations=iteration, objective=asdict(objective))
    return load_model(store)


def add_new_users(store: Store, transactions: DataFrame) -> DataFrame:
    """Fold new users into the saved model and return their vectors. Existing vectors are unchanged."""
    model = load_model(store)
    ratings = compute_purchase_ratings(transactions).join(
        model.users, "user_id", "left_anti"
    )
    vectors = materialize(
        solve_user_vectors(ratings, model.items, Objective(model.rank))
    )
    with store.commit() as commit:
        commit.append(USER_VECTORS, vectors)
    return vectors


def add_new_items(store: Store, transactions: DataFrame) -> DataFrame:
    """Like ``add_new_users``, for new items purchased by users already in the saved model."""
    model = load_model(store)
    ratings = compute_purchase_ratings(transactions).join(
        model.items, "item_id", "left_anti"
    )
    vectors = materialize(
        solve_item_vectors(ratings, model.users, Objective(model.rank))
    )
    with store.commit() as commit:
        commit.append(ITEM_VECTORS, vectors)
    return vectors


def retrain_if_better(
    store: Store, history: DataFrame, holdout: DataFrame, min_gain: float = 0.01
) -> list[Trial]:
    """Retrain on ``history``, and replace the saved model only if the later ``holdout`` purchases are predicted better.

    The metric is NDCG@10 over users present in both models, and its relative improvement must exceed
    ``min_gain``. Returns the trials for the saved and retrained models, in that order.
    """
    saved = load_model(store)
    ratings = materialize(compute_purchase_ratings(history))
    retrained = fit(ratings, Objective(saved.rank))
    retrained = replace(retrained, users=materialize(retrained.users))
    before, after = compare_rankings(
        [saved, retrained], candidate_items(ratings), bought_pairs(holdout)
    )
    is_better = after.n_scored > 0 and after.value > before.value * (1 + min_gain)
    _log.info(
        "Retraining takes the NDCG of %d users from %s to %s",
        after.n_scored,
        before.value,
        after.value,
    )
    if is_better:
        publish_model(store, retrained)
    return [Trial(*before, chosen=not is_better), Trial(*after, chosen=is_better)]


def train_propensity(store: Store, transactions: DataFrame, cutoff_date: date) -> None:
    """Fit a next-quarter purchase propensity model on purchases before ``cutoff_date``, and save its weights."""
    weights = fit_propensity(transactions, cutoff_date)
    with store.commit() as commit:
        commit.overwrite(
            PROPENSITY_WEIGHTS,
            create_local_df(store.spark, weights.items(), PROPENSITY_WEIGHTS.schema),
        )


def load_propensity_weights(store: Store) -> dict[str, float]:
    """Load the weights saved by ``train_propensity``, keyed by feature."""
    return dict(store.read(PROPENSITY_WEIGHTS).collect())
