"""Model evaluation: squared error, ranking metrics and offer distribution."""

import math
from collections.abc import Sequence
from itertools import accumulate, combinations
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlab.defaults import PLACEHOLDER_USER_ID
from offerlab.operators.model import FactorModel
from offerlab.operators.ratings import bought_pairs
from offerlab.operators.recommender import Recommender
from offerlab.operators.scoring import ItemScorer
from offerlab.runtime import broadcast_if_small, materialize, union_all


class MetricResult(NamedTuple):
    """A metric averaged over ``n_scored`` held-out pairs or users. ``value`` is None if none could be scored."""

    n_scored: int
    value: float | None


def residuals(model: FactorModel, ratings: DataFrame) -> DataFrame:
    """Add ``score`` and ``squared_error`` to the ratings, dropping those the model cannot score."""
    return model.score(ratings).withColumn(
        "squared_error", F.expr("pow(score - rating, 2)")
    )


def mean_squared_error(model: FactorModel, held_out: DataFrame) -> MetricResult:
    """Compute the mean squared error (MSE, not RMSE) between scores and held-out ratings."""
    return MetricResult(
        *residuals(model, held_out).selectExpr("count(*)", "avg(squared_error)").first()
    )


def _with_positions(
    recommender: Recommender, pairs: DataFrame, unseen_in: DataFrame | None = None
) -> DataFrame:
    """Add the user's top ``items`` and the item's ``position`` in them, or null. Users without a vector are dropped."""
    top_k_lists = recommender.lists(pairs.select("user_id").distinct(), unseen_in)
    return pairs.join(top_k_lists, "user_id").withColumn(
        "position", F.expr("nullif(array_position(items, item_id), 0)")
    )


def held_out_recall(
    model: FactorModel, train: DataFrame, held_out: DataFrame
) -> MetricResult:
    """Compute recall@10 over held-out pairs, ranking only items the user did not rate in training."""
    model_items = model.items.select("item_id")
    ranked = _with_positions(
        Recommender(model, model_items),
        held_out.join(model_items, "item_id", "left_semi"),
        train,
    )
    return MetricResult(
        *ranked.selectExpr("count(*)", "avg(double(position IS NOT NULL))").first()
    )


def baseline_errors(model: FactorModel, split_ratings: DataFrame) -> DataFrame:
    """Compute MSE and MAE for the model and four baselines on the held-out pairs the model can score.

    ``split_ratings`` must have a ``subset`` column. Baseline means use only the training ratings.
    """
    ratings = split_ratings.withColumn(
        "known", F.expr("IF(subset = 'train', rating, NULL)")
    )
    item_stats = materialize(
        ratings.groupBy("item_id").agg(
            F.sum("known").alias("total"), F.count("known").alias("n")
        )
    )
    global_mean = F.lit(
        item_stats.selectExpr("coalesce(try_divide(sum(total), sum(n)), 0)").first()[0]
    )
    held_out = (
        ratings.withColumn(
            "user_mean", F.avg("known").over(Window.partitionBy("user_id"))
        )
        .filter("subset = 'validation'")
        .join(broadcast_if_small(item_stats), "item_id")
    )
    predictions = {
        "model": F.col("score"),
        "zero": F.lit(0.0),
        "global_mean": global_mean,
        "user_mean": F.coalesce("user_mean", global_mean),
        "item_mean": F.coalesce(F.try_divide("total", "n"), global_mean),
    }
    errors = {
        name: prediction - F.col("rating") for name, prediction in predictions.items()
    }
    metrics = [
        F.struct(
            F.lit(name).alias("predictor"),
            F.count("*").alias("n_pairs"),
            F.avg(error * error).alias("mse"),
            F.avg(F.abs(error)).alias("mae"),
        )
        for name, error in errors.items()
    ]
    return (
        model.score(held_out)
        .agg(F.array(*metrics).alias("figures"))
        .select(F.inline("figures"))
    )


def ranking_metrics(recommender: Recommender, relevant_pairs: DataFrame) -> DataFrame:
    """Return one row with mean hit rate, precision, recall and NDCG at k. ``relevant_pairs`` must be distinct."""
    k = recommender.k
    user_metrics = (
        _with_positions(recommender, relevant_pairs)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("n_relevant"),
            F.count("position").alias("n_hits"),
            F.expr("coalesce(sum(1 / log2(position + 1)), 0) AS gain"),
        )
    )
    ideal_dcg_by_count = F.lit(
        list(accumulate(1 / math.log2(position + 1) for position in range(1, k + 1)))
    )
    ideal_dcg = F.element_at(ideal_dcg_by_count, F.expr(f"int(least(n_relevant, {k}))"))
    return user_metrics.agg(
        F.count("*").alias("n_users"),
        F.expr("avg(double(n_hits > 0)) AS hit_rate"),
        F.expr(f"avg(n_hits / {k}) AS precision_at_{k}"),
        F.expr(f"avg(n_hits / n_relevant) AS recall_at_{k}"),
        F.avg(F.col("gain") / ideal_dcg).alias(f"ndcg_at_{k}"),
    )


def percentile_ranks(model: FactorModel, held_out: DataFrame) -> DataFrame:
    """Return one row with the mean percentile rank (fraction of other items scored higher). Ties count as half."""
    pairs = model.with_vectors(held_out).selectExpr(
        "user_id", "item_id", "rating", "score", "user_vector AS features"
    )
    percentile = F.expr(
        "coalesce(try_divide(n_higher + (n_equal - 1) / 2, n_items - 1), 0)"
    )
    ranked = (
        ItemScorer(model.items).count_rivals(pairs).withColumn("percentile", percentile)
    )
    return ranked.selectExpr(
        "count(*) AS n_pairs",
        "avg(percentile) AS mean_percentile",
        "sum(rating * percentile) / sum(rating) AS weighted_percentile",
    )


def hits_vs_popularity_baseline(
    recommender: Recommender, later_pairs: DataFrame, popular_ids: list[int]
) -> DataFrame:
    """Count each user's hits in ``later_pairs`` for the model and the popularity baseline. Pairs must be distinct."""
    return (
        _with_positions(recommender, later_pairs)
        .groupBy("user_id", "items")
        .agg(
            F.count("*").alias("n_later_items"),
            F.count("position").alias("model_hits"),
            F.count_if(F.col("item_id").isin(popular_ids)).alias("popular_hits"),
        )
        .selectExpr(
            "user_id",
            "n_later_items",
            "items AS model_items",
            "model_hits",
            "popular_hits",
        )
    )


def calibration(
    recommender: Recommender,
    earlier_pairs: DataFrame,
    later_pairs: DataFrame,
    n_bands: int,
) -> DataFrame:
    """Compute the purchase rate of recommended items per score band. Input pairs must be distinct.

    Only users with a later purchase are evaluated, and results are split by ``already_bought``.
    Bands are equal-width bins over [0, 1], numbered from 1. Out-of-range scores fall in the first or last band.
    """
    join_keys = ["user_id", "item_id"]
    band = (
        F.floor(
            F.greatest(F.lit(0), F.least(F.col("score") * n_bands, F.lit(n_bands - 1)))
        ).cast("int")
        + 1
    )
    return (
        recommender.top(later_pairs.select("user_id").distinct())
        .join(earlier_pairs.withColumn("earlier", F.lit(True)), join_keys, "left")
        .join(later_pairs.withColumn("later", F.lit(True)), join_keys, "left")
        .groupBy(
            F.col("earlier").isNotNull().alias("already_bought"), band.alias("band")
        )
        .agg(
            F.count("*").alias("n_offers"),
            F.avg("score").alias("mean_score"),
            F.count("later").alias("n_bought"),
        )
        .withColumn("buy_rate", F.expr("n_bought / n_offers"))
    )


def exposure(recommender: Recommender, transactions: DataFrame) -> DataFrame:
    """Count how often each candidate item is offered across all model users, alongside its number of buyers."""
    offered = recommender.top().select("user_id", "item_id", "position")
    pairs = (
        bought_pairs(transactions)
        .withColumn("bought", F.lit(True))
        .join(offered, ["user_id", "item_id"], "full")
    )
    item_stats = pairs.groupBy("item_id").agg(
        F.count("bought").alias("n_buyers"),
        F.count("position").alias("n_offered"),
        F.expr("count_if(position = 1) AS n_first"),
        F.expr("count(position) FILTER (WHERE bought) AS n_to_buyers"),
        F.expr(f"max(bought AND user_id != {PLACEHOLDER_USER_ID}) AS in_pool"),
    )
    candidate_stats = materialize(item_stats.filter("in_pool").drop("in_pool"))
    total_offers = candidate_stats.agg(F.sum("n_offered")).scalar()
    return candidate_stats.withColumn(
        "offer_share", F.coalesce(F.try_divide("n_offered", total_offers), F.lit(0.0))
    )


def compute_top_k_overlap(recommenders: Sequence[Recommender]) -> DataFrame:
    """Count users by the size of their top-k overlap for each pair of models of different rank."""
    ranks = [recommender.model.rank for recommender in recommenders]
    top_k_lists = union_all(
        rec.lists().withColumn("model_rank", F.lit(rec.model.rank))
        for rec in recommenders
    )
    pivoted = top_k_lists.groupBy("user_id").agg(
        *(
            F.expr(f"first(items) FILTER (WHERE model_rank = {rank}) AS items_{rank}")
            for rank in ranks
        )
    )
    comparisons = [f"{a}, {b}, items_{a}, items_{b}" for a, b in combinations(ranks, 2)]
    return (
        pivoted.selectExpr(
            f"stack({len(comparisons)}, {', '.join(comparisons)}) AS (rank_a, rank_b, a, b)"
        )
        .filter("size(a) > 0 AND size(b) > 0")
        .groupBy("rank_a", "rank_b", F.expr("size(array_intersect(a, b)) AS n_common"))
        .agg(
            F.count("*").alias("n_users"),
            F.expr("count_if(a[0] = b[0]) AS n_same_first"),
        )
    )


def compute_offer_take_up(
    offers: DataFrame,
    catalog: DataFrame,
    later_txns: DataFrame,
    earlier_txns: DataFrame,
) -> DataFrame:
    """Count the recipients of each offer description who made a matching purchase in ``later_txns``.

    First-time buyers are those with no matching purchase in ``earlier_txns``. An offer matches every
    catalog item with its description. Only positive amounts count as take-up.
    """
    descriptions = catalog.selectExpr("item_id", "description AS mcc").distinct()
    event_dfs = {
        "held": offers,
        "took": bought_pairs(later_txns.filter("amount > 0")).join(
            descriptions, "item_id"
        ),
        "knew": bought_pairs(earlier_txns).join(descriptions, "item_id"),
    }
    events = union_all(
        df.select("user_id", "mcc", F.lit(event).alias("event"))
        for event, df in event_dfs.items()
    )
    recipients = (
        events.filter("mcc IS NOT NULL")
        .groupBy("user_id", "mcc")
        .agg(*(F.max(F.col("event") == event).alias(event) for event in event_dfs))
        .filter("held")
    )
    return (
        recipients.groupBy("mcc")
        .agg(
            F.count("*").alias("n_offered"),
            F.expr("count_if(took) AS n_took_up"),
            F.expr("count_if(took AND NOT knew) AS n_first_time"),
        )
        .withColumn("take_up_rate", F.expr("n_took_up / n_offered"))
    )
