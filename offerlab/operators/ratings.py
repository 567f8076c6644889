"""Implicit ratings: user-item preference strength inferred from purchases.

Every operator first aggregates to one row per user and item, which Spark partially does before the
shuffle. This limits skew: even the busiest account's window partition holds only one row per category.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlab.functions.digests import replace_fields_with_digest


def purchases(transactions: DataFrame) -> DataFrame:
    """Return rows with a non-null user and item, including duplicates, refunds and zero amounts."""
    return transactions.filter("user_id IS NOT NULL AND item_id IS NOT NULL")


def bought_pairs(transactions: DataFrame) -> DataFrame:
    """Return the distinct (user_id, item_id) pairs."""
    return purchases(transactions).select("user_id", "item_id").distinct()


def purchase_counts(transactions: DataFrame) -> DataFrame:
    """Count purchases per user and item as ``n_purchases``."""
    return (
        purchases(transactions)
        .groupBy("user_id", "item_id")
        .agg(F.count("*").alias("n_purchases"))
    )


def rate(pairs: DataFrame, strength_col: str = "n_purchases") -> DataFrame:
    """Add the user's ``n_items`` and a ``rating`` of ``strength_col`` divided by ``n_items``, which can exceed 1."""
    n_items = F.count("*").over(Window.partitionBy("user_id"))
    return pairs.withColumn("n_items", n_items).withColumn(
        "rating", F.col(strength_col) / F.col("n_items")
    )


def compute_purchase_ratings(transactions: DataFrame) -> DataFrame:
    """Compute the (user_id, item_id, rating) rows used for training."""
    return rate(purchase_counts(transactions)).select("user_id", "item_id", "rating")


def merge_purchase_counts(
    existing_counts: DataFrame, new_counts: DataFrame
) -> DataFrame:
    """Add ``new_counts`` to the affected users' complete ``existing_counts`` and recompute all their ratings.

    ``earlier_rating`` is null for a first purchase of the item. ``is_changed`` marks pairs whose count grew
    or whose user gained an item, which lowers all of that user's other ratings.
    """
    totals = (
        existing_counts.selectExpr(
            "user_id", "item_id", "n_purchases", "n_purchases AS n_before"
        )
        .unionByName(
            new_counts.selectExpr("user_id", "item_id", "n_purchases", "0L AS n_before")
        )
        .repartition("user_id")
        .groupBy("user_id", "item_id")
        .agg(
            F.sum("n_purchases").alias("n_purchases"),
            F.sum("n_before").alias("n_before"),
        )
    )
    n_items_before = F.count_if(F.col("n_before") > 0).over(
        Window.partitionBy("user_id")
    )
    return rate(totals.withColumn("n_items_before", n_items_before)).selectExpr(
        "user_id",
        "item_id",
        "n_purchases",
        "rating",
        "IF(n_before > 0, n_before / n_items_before, NULL) AS earlier_rating",
        "n_purchases > n_before OR n_items > n_items_before AS is_changed",
    )


def compute_net_ratings(transactions: DataFrame) -> DataFrame:
    """Compute ratings from deduplicated transactions, net of full refunds.

    Duplicate transactions count once, and a refund cancels one purchase of the same user, item, vendor
    and amount. Netting uses counts, so refunds are never joined to individual purchases.
    """
    valid_txns = purchases(transactions).filter(
        "amount != 0 AND abs(amount) < double('inf')"
    )
    counts_by_amount = (
        replace_fields_with_digest(
            valid_txns.drop("received_at"),
            keep=("user_id", "item_id", "vendor", "amount"),
        )
        .distinct()
        .groupBy("user_id", "item_id", "vendor", F.abs("amount"))
        .agg(
            F.expr("count_if(amount > 0) AS n_bought"),
            F.expr("count_if(amount < 0) AS n_refunded"),
        )
    )
    net_counts = counts_by_amount.groupBy("user_id", "item_id").agg(
        F.expr("sum(greatest(n_bought - n_refunded, 0)) AS n_net"),
        F.expr("sum(least(n_bought, n_refunded)) AS n_cancelled"),
    )
    return rate(net_counts.filter("n_net > 0"), "n_net").drop("n_items")


def compute_recency_ratings(
    transactions: DataFrame, as_of: date, half_life_days: float
) -> DataFrame:
    """Compute time-decayed ratings as of a date. Each purchase's ``weight`` halves every ``half_life_days``."""
    weight = F.pow(0.5, F.datediff(F.lit(as_of), "txn_date") / half_life_days)
    pairs = (
        purchases(transactions)
        .filter(F.col("txn_date") <= as_of)
        .groupBy("user_id", "item_id")
        .agg(F.sum(weight).alias("weight"), F.max("txn_date").alias("last_date"))
    )
    return rate(pairs, "weight").drop("n_items")


def get_latest_ratings(rating_rows: DataFrame) -> DataFrame:
    """Return the latest rating per pair from ratings file rows, dropping pairs whose latest rating is not positive."""
    latest_rating = F.max_by("rating", F.struct("file_name", "file_id", "line_no"))
    return (
        rating_rows.groupBy("user_id", "item_id")
        .agg(latest_rating.alias("rating"))
        .filter("rating > 0")
    )
