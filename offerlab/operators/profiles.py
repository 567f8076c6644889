"""Purchase history statistics for assessing training signal and deciding when to retrain."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlab.operators.ratings import purchases

# 2^14 registers: at most 16 KB per sketch, with a standard error under 1%.
_HLL_LG_CONFIG_K = 14
# Relative rank error of 1/1000.
_QUANTILE_ACCURACY = 1000


def _monthly_purchases(transactions: DataFrame) -> DataFrame:
    return (
        purchases(transactions)
        .filter("txn_date IS NOT NULL")
        .withColumn("txn_month", F.trunc("txn_date", "month"))
    )


def build_customer_profiles(transactions: DataFrame) -> DataFrame:
    """Summarize each user's purchase and item counts, top-rated item, and first and last purchase dates."""
    pair_stats = (
        purchases(transactions)
        .groupBy("user_id", "item_id")
        .agg(
            F.count("*").alias("n"),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
        )
    )
    top_item = F.expr("min(struct(-n AS minus_n, item_id))")
    return pair_stats.groupBy("user_id").agg(
        F.sum("n").alias("n_purchases"),
        F.count("*").alias("n_items"),
        F.expr("count_if(n = 1) AS n_single_items"),
        top_item["item_id"].alias("top_item_id"),
        (-top_item["minus_n"] / F.count("*")).alias("top_rating"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )


def compute_mix_drift(transactions: DataFrame) -> DataFrame:
    """Compute monthly counts of new users and pairs, and the month-over-month ``drift`` in category mix.

    Drift is the total variation distance: 0 for the same shares, 1 for no category in common.
    """
    monthly_purchases = _monthly_purchases(transactions)
    pair_first_months = monthly_purchases.groupBy("user_id", "item_id").agg(
        F.min("txn_month").alias("txn_month")
    )
    user_months = (
        pair_first_months.repartition("user_id").groupBy("user_id", "txn_month").count()
    )
    is_first_month = F.col("txn_month") == F.min("txn_month").over(
        Window.partitionBy("user_id")
    )
    new_counts = (
        user_months.withColumn("is_first", is_first_month)
        .groupBy("txn_month")
        .agg(
            F.count_if("is_first").alias("n_new_users"),
            F.sum("count").alias("n_new_pairs"),
        )
    )

    item_counts = monthly_purchases.groupBy("txn_month", "item_id").agg(
        F.count("*").alias("n")
    )
    shares = item_counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("txn_month"))
    )
    # Emit each share for its own month and negated for the next, so summing per item gives the monthly change.
    signed_shares = shares.selectExpr(
        "item_id",
        "stack(2, txn_month, share, n, 0L, add_months(txn_month, 1), -share, 0L, n) AS (txn_month, move, n, n_before)",
    )
    monthly_drift = (
        signed_shares.groupBy("txn_month", "item_id")
        .agg(*(F.sum(name).alias(name) for name in ("move", "n", "n_before")))
        .groupBy("txn_month")
        .agg(
            F.sum("n").alias("n_rows"),
            F.expr("IF(sum(n_before) > 0, sum(abs(move)) / 2, NULL) AS drift"),
        )
    )
    return (
        monthly_drift.filter("n_rows > 0")
        .join(new_counts, "txn_month", "left")
        .fillna(0, ["n_new_users", "n_new_pairs"])
        .select("txn_month", "n_rows", "n_new_users", "n_new_pairs", "drift")
    )


def buyer_sketches(transactions: DataFrame) -> DataFrame:
    """Compute the exact ``n_rows`` and a HyperLogLog ``sketch`` of buyers per item and month."""
    return (
        _monthly_purchases(transactions)
        .groupBy("item_id", "txn_month")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("user_id", _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )


def reach(sketches: DataFrame) -> DataFrame:
    """Estimate monthly distinct ``buyers`` and cumulative ``buyers_to_date`` using only the sketches."""
    cumulative_window = (
        Window.partitionBy("item_id")
        .orderBy("txn_month")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sketches.select(
        "item_id",
        "txn_month",
        "n_rows",
        F.hll_sketch_estimate("sketch").alias("buyers"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "buyers_to_date"
        ),
    )


def estimate_rating_quantiles(ratings: DataFrame) -> DataFrame:
    """Compute each item's rating count, approximate p50, p90 and p99, and maximum rating."""
    quantiles = F.percentile_approx("rating", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        ratings.groupBy("item_id")
        .agg(
            F.count("*").alias("n_ratings"),
            quantiles.alias("q"),
            F.max("rating").alias("max_rating"),
        )
        .selectExpr(
            "item_id",
            "n_ratings",
            "q[0] AS p50",
            "q[1] AS p90",
            "q[2] AS p99",
            "max_rating",
        )
    )
