"""Queries that build campaign offers without publishing them."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlab.jobs.train import load_propensity_weights, train_propensity
from offerlab.operators.allocation import allocate
from offerlab.operators.campaigns import diversify, find_lapsed_items, with_vendors
from offerlab.operators.candidates import (
    candidate_items,
    requested_users,
    drop_placeholder_user,
)
from offerlab.operators.propensity import predict_top_purchases
from offerlab.operators.ratings import bought_pairs
from offerlab.operators.recommender import Recommender
from offerlab.plans.common import create_scratch_store, load_serving_recommender
from offerlab.plans.ratings import HISTORY_END
from offerlab.runtime import union_all
from offerlab.sources.layouts import COMPACT, WIDE
from offerlab.sources.warehouse import Warehouse


def varied_offers(
    spark: SparkSession, folder: str, among: int = 30, aversion: float = 0.3
) -> DataFrame:
    """Select ten of each requested customer's top ``among`` categories, re-ranking for diversity."""
    warehouse = Warehouse(spark, folder)
    recommender = Recommender(
        warehouse.model(), candidate_items(warehouse.transactions), k=among
    )
    return diversify(recommender, requested_users(warehouse.requests), aversion)


def featured_vendors(spark: SparkSession, folder: str) -> DataFrame:
    """Add the customer's most frequent vendor for each offered category, falling back to the most popular one."""
    warehouse = Warehouse(spark, folder)
    return with_vendors(
        load_serving_recommender(warehouse)
        .top(requested_users(warehouse.requests))
        .drop("score"),
        warehouse.transactions,
    )


def win_back_offers(
    spark: SparkSession, folder: str, as_of: date = HISTORY_END
) -> DataFrame:
    """Find the categories that active customers used to buy regularly and have stopped buying."""
    return find_lapsed_items(Warehouse(spark, folder).transactions, as_of)


def allocate_limited_offers(
    spark: SparkSession, folder: str, one_in: int = 10
) -> DataFrame:
    """Allocate ten offers per customer by descending score, capping each category at ``1 / one_in`` of customers."""
    warehouse = Warehouse(spark, folder)
    candidates = warehouse.model().items.join(
        candidate_items(warehouse.transactions), "item_id", "left_semi"
    )
    return allocate(drop_placeholder_user(warehouse.model().users), candidates, one_in)


def purchase_propensity(
    spark: SparkSession, folder: str, as_of: date = HISTORY_END
) -> DataFrame:
    """Predict each customer's top ten categories for the next quarter and flag those bought in the incoming files."""
    warehouse = Warehouse(spark, folder)
    prediction_date = as_of + timedelta(days=1)
    store = create_scratch_store(warehouse, "propensity")
    train_propensity(store, warehouse.transactions, prediction_date)
    predictions = predict_top_purchases(
        warehouse.transactions, prediction_date, load_propensity_weights(store)
    )
    join_keys = ["user_id", "item_id"]
    new_purchases = bought_pairs(
        union_all(warehouse.arrivals(layout, *join_keys) for layout in (WIDE, COMPACT))
    )
    flagged = predictions.join(
        new_purchases.withColumn("bought", F.lit(True)), join_keys, "left"
    )
    return flagged.select(*predictions.columns, F.isnotnull("bought").alias("bought"))
