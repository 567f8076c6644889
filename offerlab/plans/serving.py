"""Read-only serving queries that rank categories and customers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlab.operators.candidates import (
    most_popular,
    popularity,
    requested_users,
    drop_placeholder_user,
)
from offerlab.operators.co_purchases import affinity_offers
from offerlab.operators.neighbours import find_similar_items, find_similar_users
from offerlab.operators.offers import compare_offers, join_catalog
from offerlab.operators.ratings import compute_purchase_ratings
from offerlab.operators.recommender import Recommender, explain
from offerlab.operators.segments import segment_users
from offerlab.plans.common import create_scratch_store, load_serving_recommender
from offerlab.runtime import materialize
from offerlab.sources.store import Table
from offerlab.sources.warehouse import Warehouse

SEGMENT_CENTRES = Table(
    "segment_centres",
    "segment int, n_users bigint, features array<double>, lead_item_id bigint",
)


def score_requested_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Score and rank all candidate categories for each requested customer."""
    warehouse = Warehouse(spark, folder)
    ranking = load_serving_recommender(warehouse).full_ranking(
        requested_users(warehouse.requests)
    )
    return ranking.select("user_id", "item_id", "score", "position")


def top_offers_all_users(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 categories for every customer in the serving model."""
    return load_serving_recommender(Warehouse(spark, folder)).top()


def top_unseen_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return each requested customer's top 10 unpurchased categories, with catalog descriptions."""
    warehouse = Warehouse(spark, folder)
    top = load_serving_recommender(warehouse).top(
        requested_users(warehouse.requests), unseen_in=warehouse.transactions
    )
    return join_catalog(top, warehouse.catalog).select(
        "user_id", "position", "item_id", "description", "score"
    )


def cold_start_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Return offers for every requested customer, falling back to popular categories for those not in the model."""
    warehouse = Warehouse(spark, folder)
    pool = materialize(popularity(warehouse.transactions))
    return Recommender(warehouse.model(), pool).top_or_popular(
        requested_users(warehouse.requests), most_popular(pool)
    )


def explain_offers(spark: SparkSession, folder: str) -> DataFrame:
    """For each of a requested customer's top offers, return the purchased category that most strongly supports it."""
    warehouse = Warehouse(spark, folder)
    users = requested_users(warehouse.requests)
    recommender = load_serving_recommender(warehouse)
    ratings = compute_purchase_ratings(warehouse.transactions).join(
        users, "user_id", "left_semi"
    )
    return explain(recommender.top(users), ratings, recommender.model)


def offer_refresh_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Count the offers a refresh would keep, add and drop for each requested customer."""
    warehouse = Warehouse(spark, folder)
    users = requested_users(warehouse.requests)
    return compare_offers(
        users,
        warehouse.stored_offers,
        load_serving_recommender(warehouse).offers(users, warehouse.catalog),
    )


def co_purchase_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Recommend unpurchased categories by co-purchase affinity, without a trained model."""
    return affinity_offers(
        compute_purchase_ratings(
            drop_placeholder_user(Warehouse(spark, folder).transactions)
        )
    )


def category_audiences(spark: SparkSession, folder: str, size: int = 100) -> DataFrame:
    """For each category, return the highest-scoring customers who have not purchased from it."""
    warehouse = Warehouse(spark, folder)
    return load_serving_recommender(warehouse).audiences(warehouse.transactions, size)


def similar_categories(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Return each category's ``k`` nearest neighbours in the serving model, for use as substitute offers."""
    model = Warehouse(spark, folder).model()
    return find_similar_items(model.items, model.rank, k)


def lookalike_customers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Find customers with similar preferences for every customer in the serving model."""
    model = Warehouse(spark, folder).model()
    return find_similar_users(drop_placeholder_user(model.users), model.rank, k)


def customer_segments(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Cluster customers by preference, assign each segment a lead category to offer, and save the centroids."""
    warehouse = Warehouse(spark, folder)
    store = create_scratch_store(warehouse, "segments")
    segmentation = segment_users(warehouse.model(), k)
    with store.commit() as commit:
        commit.overwrite(SEGMENT_CENTRES, segmentation.centres)
    # Safe to broadcast: there are at most k centroids.
    members = segmentation.members.join(
        F.broadcast(store.read(SEGMENT_CENTRES)), "segment"
    )
    return members.select("user_id", "segment", "distance", "lead_item_id")
