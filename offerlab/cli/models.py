"""Commands that train or update a workspace's model."""

from argparse import Namespace

from pyspark.sql import SparkSession

from offerlab.cli.arguments import (
    ITERATIONS_ARG,
    WAREHOUSE_ARG,
    WORKSPACE_ARG,
    CommandRegistry,
    feed_arguments,
    feed_from_args,
    search_arguments,
    rank_search_from_args,
)
from offerlab.jobs.train import (
    add_new_items,
    add_new_users,
    retrain_if_better,
    train_on_rating_files,
    train_with_checkpoints,
)
from offerlab.operators.equations import Objective
from offerlab.operators.rating_matrix import RatingMatrix
from offerlab.operators.ratings import compute_purchase_ratings
from offerlab.sources.layouts import RATING, WIDE
from offerlab.sources.store import Store
from offerlab.sources.warehouse import Warehouse

command = CommandRegistry()


@command(feed_arguments("ratings", RATING), WORKSPACE_ARG, search_arguments)
def train(spark: SparkSession, args: Namespace) -> None:
    """Choose the rank on user,item,rating files, fit it to all of them and save the model."""
    train_on_rating_files(
        Store(spark, args.workspace), feed_from_args(args), rank_search_from_args(args)
    )


@command(WAREHOUSE_ARG, WORKSPACE_ARG, ITERATIONS_ARG)
def warm_start(spark: SparkSession, args: Namespace) -> None:
    """Train on the transaction history, starting from the warehouse's item vectors or resuming from a checkpoint."""
    warehouse = Warehouse(spark, args.warehouse)
    ratings = RatingMatrix(compute_purchase_ratings(warehouse.transactions))
    base_model = warehouse.model()
    train_with_checkpoints(
        Store(spark, args.workspace),
        ratings,
        base_model.items,
        Objective(base_model.rank),
        args.iterations,
    )


@command(WAREHOUSE_ARG, WORKSPACE_ARG)
def retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain the workspace's model on the transaction history, and publish it if it scores better on the wide feed."""
    warehouse = Warehouse(spark, args.warehouse)
    retrain_if_better(
        Store(spark, args.workspace),
        warehouse.transactions,
        warehouse.arrivals(WIDE, "user_id", "item_id"),
    )


@command(WAREHOUSE_ARG, WORKSPACE_ARG)
def fold_in(spark: SparkSession, args: Namespace) -> None:
    """Fold new users and items from the history into the workspace's model, leaving existing vectors unchanged."""
    store = Store(spark, args.workspace)
    transactions = Warehouse(spark, args.warehouse).transactions
    add_new_items(store, transactions)
    add_new_users(store, transactions)
