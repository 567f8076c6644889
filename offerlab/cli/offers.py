"""Commands that publish offers."""

from argparse import ArgumentParser, Namespace
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from offerlab.cli.arguments import (
    MODEL_ARG,
    TEXT_OUTPUT_ARG,
    TOP_K_ARG,
    WAREHOUSE_ARG,
    WORKSPACE_ARG,
    CommandRegistry,
    UsageError,
    argument,
    feed_arguments,
    feed_from_args,
    model_from_args,
    recommender_from_args,
    search_arguments,
    rank_search_from_args,
)
from offerlab.jobs import refresh as refresh_jobs
from offerlab.jobs.erasure import erase_users
from offerlab.jobs.recommend import (
    RecommendOptions,
    recommend_to_store,
    recommend_to_text,
)
from offerlab.jobs.relabel import relabel_offers
from offerlab.operators.candidates import requested_users
from offerlab.runtime import create_local_df
from offerlab.sources.database import JDBC_CONF_PREFIX, get_configured_database
from offerlab.sources.exports import write_recommendations
from offerlab.sources.layouts import CATALOG, COMPACT, WIDE
from offerlab.sources.offer_store import OfferStore, OfferTarget
from offerlab.sources.store import Store
from offerlab.sources.warehouse import Warehouse

command = CommandRegistry()

_CATALOG_FILE = argument("catalog", help="the id,description text file")
_OFFER_STORE = argument(
    "--offer-store", required=True, metavar="DIR", help="the store of the offers"
)


def _add_user_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "users",
        nargs="*",
        type=int,
        metavar="user",
        help="the ids of the requested users",
    )
    parser.add_argument(
        "--requests",
        metavar="PATH",
        help="a Parquet table with the user_id of further users",
    )


def _read_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    cli_users_df = create_local_df(
        spark, [(user_id,) for user_id in args.users], "user_id bigint"
    )
    return (
        cli_users_df.unionByName(spark.read.parquet(args.requests).select("user_id"))
        if args.requests
        else cli_users_df
    )


def _add_target_arguments(parser: ArgumentParser) -> None:
    target_group = parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--offer-store", metavar="DIR", help="publish to this store"
    )
    target_group.add_argument(
        "--database",
        action="store_true",
        help=f"publish to the table that {JDBC_CONF_PREFIX}* name",
    )


def _target_from_args(spark: SparkSession, args: Namespace) -> OfferTarget:
    target = (
        get_configured_database(spark)
        if args.database
        else OfferStore(spark, args.offer_store)
    )
    if target is None:
        raise UsageError(f"--database needs the Spark setting {JDBC_CONF_PREFIX}url")
    return target


def _add_recommend_arguments(parser: ArgumentParser) -> None:
    TOP_K_ARG(parser)
    parser.add_argument(
        "--unseen-only",
        action="store_true",
        help="offer nothing that the user has bought",
    )
    search_arguments(parser)


def _options_from_args(args: Namespace) -> RecommendOptions:
    return RecommendOptions(
        k=args.top, unseen_only=args.unseen_only, search=rank_search_from_args(args)
    )


@command(
    feed_arguments("transactions", WIDE, COMPACT),
    _CATALOG_FILE,
    _add_user_arguments,
    WORKSPACE_ARG,
    _add_target_arguments,
    _add_recommend_arguments,
)
def recommend(spark: SparkSession, args: Namespace) -> None:
    """Train on transaction files and replace the requested users' offers."""
    workspace = Store(spark, args.workspace)
    transaction_feed = feed_from_args(args)
    target = _target_from_args(spark, args)
    catalog_feed = replace(transaction_feed, path=args.catalog, layout=CATALOG)
    recommend_to_store(
        workspace,
        transaction_feed,
        catalog_feed,
        _read_requests(spark, args),
        target,
        _options_from_args(args),
    )


@command(
    feed_arguments("transactions", COMPACT, WIDE),
    TEXT_OUTPUT_ARG,
    _add_user_arguments,
    WORKSPACE_ARG,
    _add_recommend_arguments,
)
def recommend_to_file(spark: SparkSession, args: Namespace) -> None:
    """Train on transaction files and write the requested users' top-k items as user,item,score lines."""
    recommend_to_text(
        Store(spark, args.workspace),
        feed_from_args(args),
        _read_requests(spark, args),
        args.output,
        _options_from_args(args),
    )


@command(WAREHOUSE_ARG, TEXT_OUTPUT_ARG, _add_user_arguments, MODEL_ARG, TOP_K_ARG)
def export_recommendations(spark: SparkSession, args: Namespace) -> None:
    """Write the requested users' top-k items from a stored model as user,item,score lines."""
    recommender = recommender_from_args(Warehouse(spark, args.warehouse), args)
    write_recommendations(
        recommender.top(requested_users(_read_requests(spark, args))), args.output
    )


@command(
    WAREHOUSE_ARG, _add_user_arguments, _add_target_arguments, MODEL_ARG, TOP_K_ARG
)
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Replace the requested users' offers using a stored model."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh_jobs.refresh(
        _target_from_args(spark, args),
        recommender_from_args(warehouse, args),
        warehouse.catalog,
        _read_requests(spark, args),
    )


@command(WAREHOUSE_ARG, _OFFER_STORE, MODEL_ARG, TOP_K_ARG)
def refresh_by_day(spark: SparkSession, args: Namespace) -> None:
    """Process the warehouse's requests in daily batches, resuming where the previous run stopped."""
    warehouse = Warehouse(spark, args.warehouse)
    store = OfferStore(spark, args.offer_store)
    refresh_jobs.refresh_by_day(
        store,
        recommender_from_args(warehouse, args),
        warehouse.catalog,
        warehouse.requests,
    )


@command(
    WAREHOUSE_ARG,
    feed_arguments("transactions", WIDE, COMPACT),
    _OFFER_STORE,
    MODEL_ARG,
)
def rescore(spark: SparkSession, args: Namespace) -> None:
    """Recompute vectors and offers for users in new transaction files, without retraining."""
    warehouse = Warehouse(spark, args.warehouse)
    store = OfferStore(spark, args.offer_store)
    model = model_from_args(warehouse, args)
    refresh_jobs.rescore_active(
        store, warehouse.transactions, feed_from_args(args), model, warehouse.catalog
    )


@command(WAREHOUSE_ARG, _add_target_arguments, MODEL_ARG, TOP_K_ARG)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill offers for users who are in a stored model but have no offers."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh_jobs.backfill(
        _target_from_args(spark, args),
        recommender_from_args(warehouse, args),
        warehouse.catalog,
    )


@command(_add_user_arguments, _add_target_arguments)
def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Remove all offers for the requested users."""
    _target_from_args(spark, args).withdraw(
        requested_users(_read_requests(spark, args))
    )


@command(WAREHOUSE_ARG, feed_arguments("edition", CATALOG), _OFFER_STORE)
def relabel(spark: SparkSession, args: Namespace) -> None:
    """Relabel or withdraw stored offers to match a new edition of the warehouse's catalog."""
    relabel_offers(
        OfferStore(spark, args.offer_store),
        Warehouse(spark, args.warehouse).catalog,
        feed_from_args(args),
    )


@command(
    WAREHOUSE_ARG,
    argument("successor", help="the folder of the new warehouse"),
    _add_user_arguments,
)
def erase(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the warehouse without the requested users' rows, and show the row counts."""
    erase_users(
        Warehouse(spark, args.warehouse), _read_requests(spark, args), args.successor
    ).show()
