"""Model training queries. The factors have no SQL equivalent, so tests check them against dense linear algebra."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlab.defaults import ITERATIONS, RANKS
from offerlab.jobs.train import (
    add_new_items,
    add_new_users,
    publish_model,
    retrain_if_better,
    train_on_rating_files,
    train_with_checkpoints,
)
from offerlab.operators.equations import Objective
from offerlab.operators.model import FactorModel
from offerlab.operators.rating_matrix import RatingMatrix
from offerlab.operators.ratings import compute_purchase_ratings
from offerlab.operators.selection import backtest, search_by_recall, search_ranks
from offerlab.operators.splits import assign_subset
from offerlab.operators.training import iterate_until_converged, fit, create_trainer
from offerlab.plans.common import create_scratch_store
from offerlab.plans.ratings import HOLDOUT_START
from offerlab.runtime import create_local_df
from offerlab.sources.layouts import RATING, WIDE
from offerlab.sources.store import Store
from offerlab.sources.warehouse import Warehouse

PENALTIES = (0.01, 0.1)
ALPHAS = (1.0, 40.0)


def _union_factors(model: FactorModel) -> DataFrame:
    users = model.users.selectExpr("'user' AS side", "user_id AS id", "features")
    return users.unionByName(
        model.items.selectExpr("'item' AS side", "item_id AS id", "features")
    )


def _explode_vectors(vectors: DataFrame, *keys: str) -> DataFrame:
    return vectors.select(*keys, F.posexplode("features")).selectExpr(
        *keys, "pos + 1 AS dim", "col AS value"
    )


def _copy_model_store(warehouse: Warehouse) -> Store:
    store = create_scratch_store(warehouse, "model")
    publish_model(store, warehouse.model())
    return store


def train_implicit_model(spark: SparkSession, folder: str) -> DataFrame:
    """Train a rank-10 model on the full purchase history, save it, and return its factors."""
    warehouse = Warehouse(spark, folder)
    model = publish_model(
        create_scratch_store(warehouse, "model"),
        fit(compute_purchase_ratings(warehouse.transactions)),
    )
    return _union_factors(model).selectExpr(
        "side", "id", "CAST(features AS array<float>)"
    )


def train_from_ratings_file(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ratings files, select a rank, train on all ratings, save the model and return its factors."""
    warehouse = Warehouse(spark, folder)
    model = train_on_rating_files(
        create_scratch_store(warehouse, "model"), warehouse.feed(RATING)
    )
    return _union_factors(model).selectExpr(
        "side", "id", f"{model.rank} AS model_rank", "CAST(features AS array<float>)"
    )


def rank_search(spark: SparkSession, folder: str) -> DataFrame:
    """Train ranks 8, 10 and 12 on the same split and select the one with the lowest validation error."""
    split = RatingMatrix(
        assign_subset(compute_purchase_ratings(Warehouse(spark, folder).transactions))
    )
    n_train = split.count_training_ratings()
    rows = [
        (rank, n_train, *trial)
        for rank, trial in zip(RANKS, search_ranks(split), strict=True)
    ]
    return create_local_df(
        spark,
        rows,
        "model_rank int, n_train bigint, n_scored bigint, mse double, chosen boolean",
    )


def tune_for_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Grid-search the regularization penalty and confidence weight (alpha) by recall@10 on held-out purchases."""
    split = RatingMatrix(
        assign_subset(compute_purchase_ratings(Warehouse(spark, folder).transactions))
    )
    grid = list(product(PENALTIES, ALPHAS))
    trials = search_by_recall(
        split, [Objective(penalty=penalty, alpha=alpha) for penalty, alpha in grid]
    )
    rows = [(index + 1, *grid[index], *trial) for index, trial in enumerate(trials)]
    schema = "setting int, penalty double, alpha double, n_scored bigint, recall double, chosen boolean"
    return create_local_df(spark, rows, schema)


def backtest_against_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the model's top 10 recommendations with a popularity baseline on a time-based holdout."""
    return backtest(Warehouse(spark, folder).transactions, HOLDOUT_START)


def warm_start_training(spark: SparkSession, folder: str) -> DataFrame:
    """Warm-start from the serving model's item factors in two runs, the second resuming from the first's checkpoint."""
    warehouse = Warehouse(spark, folder)
    ratings = RatingMatrix(compute_purchase_ratings(warehouse.transactions))
    base_model = warehouse.model()
    path = create_scratch_store(warehouse, "model").path
    for iterations in (ITERATIONS // 2, ITERATIONS):
        model = train_with_checkpoints(
            Store(spark, path),
            ratings,
            base_model.items,
            Objective(base_model.rank),
            iterations,
        )
    return _explode_vectors(_union_factors(model), "side", "id")


def train_until_converged(
    spark: SparkSession, folder: str, min_gain: float = 0.001, max_iterations: int = 20
) -> DataFrame:
    """Warm-start from the highest-rank stored model, train to convergence, and return the loss per iteration."""
    warehouse = Warehouse(spark, folder)
    base_model = warehouse.model(max(RANKS))
    trainer = create_trainer(
        RatingMatrix(compute_purchase_ratings(warehouse.transactions)),
        [Objective(base_model.rank)],
        base_model.items,
    )
    loss_history = iterate_until_converged(trainer, min_gain, max_iterations)
    return create_local_df(
        spark, loss_history, "round_no int, loss double, gain double, converged boolean"
    )


def fold_in_new_users(spark: SparkSession, folder: str) -> DataFrame:
    """Fold new customers into a copy of the serving model and return their factors."""
    warehouse = Warehouse(spark, folder)
    return _explode_vectors(
        add_new_users(_copy_model_store(warehouse), warehouse.transactions), "user_id"
    )


def fold_in_new_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Fold new categories into a copy of the serving model so they can be recommended immediately."""
    warehouse = Warehouse(spark, folder)
    return _explode_vectors(
        add_new_items(_copy_model_store(warehouse), warehouse.transactions), "item_id"
    )


def promote_retrained_model(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain a copy of the serving model and promote it only if NDCG@10 on the wide feed improves."""
    warehouse = Warehouse(spark, folder)
    trials = retrain_if_better(
        _copy_model_store(warehouse),
        warehouse.transactions,
        warehouse.arrivals(WIDE, "user_id", "item_id"),
    )
    rows = [
        (name, *trial)
        for name, trial in zip(("serving", "retrained"), trials, strict=True)
    ]
    return create_local_df(
        spark, rows, "model string, n_users bigint, ndcg_at_10 double, chosen boolean"
    )
