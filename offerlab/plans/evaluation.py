"""Queries that evaluate the stored models and the offers they generate."""

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlab.operators.candidates import candidate_items
from offerlab.operators.equations import Objective, model_loss
from offerlab.operators.evaluation import (
    compute_top_k_overlap,
    baseline_errors,
    calibration,
    exposure,
    percentile_ranks,
    ranking_metrics,
    residuals,
    compute_offer_take_up,
)
from offerlab.operators.model import FactorModel
from offerlab.operators.ratings import bought_pairs, compute_purchase_ratings
from offerlab.operators.recommender import Recommender
from offerlab.operators.selection import compare_errors
from offerlab.operators.splits import get_train_validation, assign_subset
from offerlab.plans.common import load_serving_recommender
from offerlab.runtime import (
    cached,
    create_local_df,
    map_concurrently,
    materialize,
    union_all,
)
from offerlab.sources.layouts import COMPACT, WIDE
from offerlab.sources.warehouse import Warehouse


def _held_out(warehouse: Warehouse) -> DataFrame:
    return materialize(
        get_train_validation(
            assign_subset(compute_purchase_ratings(warehouse.transactions))
        )[1]
    )


def _load_test_pairs(warehouse: Warehouse) -> DataFrame:
    return materialize(bought_pairs(warehouse.arrivals(WIDE, "user_id", "item_id")))


def _load_recommenders(warehouse: Warehouse) -> list[Recommender]:
    candidates_df = materialize(candidate_items(warehouse.transactions))
    return map_concurrently(
        warehouse.spark,
        lambda model: Recommender(model, candidates_df),
        warehouse.models(),
    )


def _with_model_rank(model: FactorModel, metrics_df: DataFrame) -> DataFrame:
    return metrics_df.select(F.lit(model.rank).alias("model_rank"), "*")


def rating_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rating with the serving model's score and the squared error."""
    warehouse = Warehouse(spark, folder)
    return residuals(
        warehouse.model(), compute_purchase_ratings(warehouse.transactions)
    )


def select_stored_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stored model's MSE on the held-out ratings and flag the best model."""
    warehouse = Warehouse(spark, folder)
    models = warehouse.models()
    held_out_df = _held_out(warehouse)
    n_held_out = held_out_df.count()
    trials = compare_errors(models, held_out_df)
    rows = [
        (model.rank, n_held_out, *trial)
        for model, trial in zip(models, trials, strict=True)
    ]
    return create_local_df(
        spark,
        rows,
        "model_rank int, n_held_out bigint, n_scored bigint, mse double, chosen boolean",
    )


def baseline_validation_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the serving model's validation error against baseline predictors on the same user-item pairs."""
    warehouse = Warehouse(spark, folder)
    return baseline_errors(
        warehouse.model(),
        materialize(assign_subset(compute_purchase_ratings(warehouse.transactions))),
    )


def ranking_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute top-10 ranking metrics for each stored model, using wide-feed purchases as ground truth."""
    warehouse = Warehouse(spark, folder)
    relevant_df = _load_test_pairs(warehouse)
    return union_all(
        _with_model_rank(recommender.model, ranking_metrics(recommender, relevant_df))
        for recommender in _load_recommenders(warehouse)
    )


def score_calibration(spark: SparkSession, folder: str, n_bands: int = 10) -> DataFrame:
    """Compute the wide-feed purchase rate of offers in each score band, to help choose a score threshold."""
    warehouse = Warehouse(spark, folder)
    return calibration(
        load_serving_recommender(warehouse),
        bought_pairs(warehouse.transactions),
        _load_test_pairs(warehouse),
        n_bands,
    )


def expected_percentile_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stored model's expected percentile rank on held-out purchases; 0 is best and 0.5 is random."""
    warehouse = Warehouse(spark, folder)
    held_out_df = _held_out(warehouse)
    return union_all(
        map_concurrently(
            spark,
            lambda model: _with_model_rank(model, percentile_ranks(model, held_out_df)),
            warehouse.models(),
        )
    )


def stored_model_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each stored model's training loss on the current ratings to measure staleness."""
    warehouse = Warehouse(spark, folder)
    ratings_df = compute_purchase_ratings(warehouse.transactions)

    def compute_loss_row(model: FactorModel) -> tuple:
        loss = model_loss(ratings_df, model, Objective(model.rank))
        return model.rank, *astuple(loss), loss.total

    schema = "model_rank int, n_rated bigint, rated_loss double, unrated_loss double, penalty double, loss double"
    with cached(ratings_df):
        return create_local_df(
            spark, map_concurrently(spark, compute_loss_row, warehouse.models()), schema
        )


def offer_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Compare how often each category would be offered across all customers with its number of buyers."""
    warehouse = Warehouse(spark, folder)
    return exposure(load_serving_recommender(warehouse), warehouse.transactions)


def model_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the overlap in customers' top-10 recommendations for each pair of stored models."""
    return compute_top_k_overlap(_load_recommenders(Warehouse(spark, folder)))


def offer_take_up(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per offered category, the recipients who converted and how many were first-time buyers."""
    warehouse = Warehouse(spark, folder)
    new_transactions_df = union_all(
        warehouse.arrivals(layout, "user_id", "item_id", "amount")
        for layout in (WIDE, COMPACT)
    )
    return compute_offer_take_up(
        warehouse.stored_offers,
        warehouse.catalog,
        new_transactions_df,
        warehouse.transactions,
    )
