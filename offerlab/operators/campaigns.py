"""Campaign operators: offer diversification, vendor selection and win-back targeting."""

from collections.abc import Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlab.defaults import OFFERS_PER_USER
from offerlab.functions.arrays import slice_batches, to_matrix
from offerlab.operators.candidates import drop_placeholder_user
from offerlab.operators.ratings import purchases
from offerlab.operators.recommender import Recommender
from offerlab.runtime import broadcast_if_small, map_concurrently, materialize

# Items with at least this cosine similarity are near-duplicates.
NEAR_DUPLICATE_COSINE = 0.98

_USERS_PER_SLICE = 1024


def _select_diverse_items(
    scores: np.ndarray, vectors: np.ndarray, k: int, diversity_weight: float
) -> np.ndarray:
    """Select up to ``k`` candidates per user row by maximal marginal relevance and return their column indices."""
    norms = np.linalg.norm(vectors, axis=2, keepdims=True)
    unit_vectors = vectors / np.where(norms > 0, norms, 1)
    score_range = np.ptp(scores, axis=1, keepdims=True)
    relevance = (scores - scores.min(axis=1, keepdims=True)) / np.where(
        score_range > 0, score_range, 1
    )
    user_indices = np.arange(len(scores))
    is_selected = np.zeros(scores.shape, bool)
    max_similarity = np.zeros_like(scores)
    selected_indices = []
    for _ in range(min(k, scores.shape[1])):
        mmr_scores = np.where(
            max_similarity < NEAR_DUPLICATE_COSINE,
            relevance - diversity_weight * max_similarity,
            -diversity_weight - max_similarity.round(9),
        )
        best_indices = np.where(is_selected, -np.inf, mmr_scores).argmax(axis=1)
        is_selected[user_indices, best_indices] = True
        max_similarity = np.maximum(
            max_similarity,
            (unit_vectors * unit_vectors[user_indices, best_indices, None]).sum(axis=2),
        )
        selected_indices.append(best_indices)
    return np.column_stack(selected_indices)


def diversify(
    recommender: Recommender,
    users: DataFrame,
    diversity_weight: float,
    k: int = OFFERS_PER_USER,
) -> DataFrame:
    """Select ``k`` diverse items from each user's top candidates, as (user_id, position, item_id, score).

    Uses maximal marginal relevance (Carbonell and Goldstein, SIGIR 1998). Scores are min-max scaled per user.
    Each step selects the item with the highest score after subtracting ``diversity_weight`` times its maximum
    positive cosine similarity to an already selected item. Near-duplicates of selected items are used only when
    no other candidates remain, least similar first.
    """

    def rerank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _USERS_PER_SLICE):
            # All users share one candidate pool, so their lists have the same length.
            candidates = batch["candidates"].flatten()
            scores = candidates.field("score").to_numpy().reshape(len(batch), -1)
            vectors = to_matrix(candidates.field("features")).reshape(*scores.shape, -1)
            selected_indices = _select_diverse_items(
                scores, vectors, k, diversity_weight
            )
            user_indices, positions = np.indices(
                selected_indices.shape, np.int32
            ).reshape(2, -1)
            selected = candidates.take(
                user_indices * scores.shape[1] + selected_indices.ravel()
            )
            columns = [
                batch["user_id"].take(user_indices),
                positions + 1,
                selected.field("item_id"),
                selected.field("score"),
            ]
            yield pa.record_batch(
                columns, names=["user_id", "position", "item_id", "score"]
            )

    sorted_candidates = F.sort_array(
        F.collect_list(F.struct("position", "item_id", "score", "features"))
    )
    recommendations = recommender.top(users).join(recommender.model.items, "item_id")
    candidate_lists = recommendations.groupBy("user_id").agg(
        sorted_candidates.alias("candidates")
    )
    return candidate_lists.mapInArrow(
        rerank_batches, "user_id bigint, position int, item_id bigint, score double"
    )


def with_vendors(offers: DataFrame, transactions: DataFrame) -> DataFrame:
    """Add a ``vendor`` to each offer, and an ``is_own`` flag for vendors taken from the user's own purchases.

    Uses the vendor the user bought the item from most often, falling back to the vendor with the most buyers
    of the item, then to null. Ties are broken by vendor name in ascending code point order.
    """
    vendor_counts = (
        purchases(transactions)
        .filter("vendor != ''")
        .groupBy("user_id", "item_id", "vendor")
        .count()
    )
    offers, vendor_counts = map_concurrently(
        offers.sparkSession, materialize, [offers, vendor_counts]
    )
    top_vendor = F.expr("min(struct(-count, vendor)).vendor")
    user_vendors = (
        vendor_counts.join(offers, ["user_id", "item_id"], "left_semi")
        .groupBy("user_id", "item_id")
        .agg(top_vendor.alias("own"))
    )
    buyer_counts = (
        drop_placeholder_user(vendor_counts).groupBy("item_id", "vendor").count()
    )
    popular_vendors = broadcast_if_small(
        materialize(buyer_counts.groupBy("item_id").agg(top_vendor.alias("popular")))
    )
    return (
        offers.join(user_vendors, ["user_id", "item_id"], "left")
        .join(popular_vendors, "item_id", "left")
        .selectExpr(
            *offers.columns,
            "coalesce(own, popular) AS vendor",
            "own IS NOT NULL AS is_own"
        )
    )


def find_lapsed_items(
    transactions: DataFrame,
    as_of: date,
    min_days: int = 4,
    gap_multiplier: int = 3,
    recent_days: int = 30,
) -> DataFrame:
    """Find items that a still-active cardholder used to buy regularly but has stopped buying.

    The item must have been bought on at least ``min_days`` distinct days in the year up to ``as_of``. The time
    since its last purchase must exceed both ``recent_days`` and ``gap_multiplier`` times its average purchase
    gap, and the user must have bought another item within the last ``recent_days``.
    """
    in_past_year = F.col("txn_date").between(as_of - timedelta(days=365), as_of)
    purchase_stats = (
        drop_placeholder_user(purchases(transactions))
        .filter(in_past_year)
        .groupBy("user_id", "item_id")
        .agg(
            F.count_distinct("txn_date").alias("n_days"),
            F.datediff(F.max("txn_date"), F.min("txn_date")).alias("span"),
            F.datediff(F.lit(as_of), F.max("txn_date")).alias("silent_days"),
        )
    )
    days_since_purchase = F.col("silent_days")
    n_gaps = F.col("n_days") - 1
    return (
        purchase_stats.withColumn(
            "card_in_use",
            F.min(days_since_purchase).over(Window.partitionBy("user_id"))
            <= recent_days,
        )
        .filter(
            F.col("card_in_use")
            & (F.col("n_days") >= min_days)
            & (days_since_purchase > recent_days)
        )
        .filter(days_since_purchase * n_gaps > gap_multiplier * F.col("span"))
        .select(
            "user_id",
            "item_id",
            "n_days",
            F.try_divide("span", n_gaps).alias("usual_gap_days"),
            days_since_purchase,
        )
    )
