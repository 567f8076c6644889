"""Deterministic holdout splits that are independent of partitioning and task retries."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlab.defaults import SEED, VALIDATION_FRACTION
from offerlab.operators.ratings import purchases
from offerlab.runtime import broadcast_if_small, materialize

_BUCKETS = 10_000


def assign_subset(
    ratings: DataFrame, validation_share: float = VALIDATION_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``subset`` column ('train' or 'validation') based on an MD5 hash of the seed, user id and item id."""
    digest = F.md5(F.concat_ws(":", F.lit(seed), "user_id", "item_id"))
    bucket = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % _BUCKETS
    is_validation = bucket >= round(_BUCKETS * (1 - validation_share))
    return ratings.withColumn(
        "subset", F.when(is_validation, "validation").otherwise("train")
    )


def get_train_validation(split_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of ``assign_subset`` into training and validation ratings."""
    return split_df.filter("subset = 'train'").drop("subset"), split_df.filter(
        "subset = 'validation'"
    ).drop("subset")


def count_purchases_by_cutoff(transactions: DataFrame, cutoff: date) -> DataFrame:
    """Count user-item purchases before (``n_earlier``) and from (``n_later``) the cutoff; add the pre-cutoff ``train_rating``."""
    is_before_cutoff = F.col("txn_date") < cutoff
    purchase_counts = (
        purchases(transactions)
        .filter("txn_date IS NOT NULL")
        .groupBy("user_id", "item_id")
        .agg(
            F.count_if(is_before_cutoff).alias("n_earlier"),
            F.count_if(~is_before_cutoff).alias("n_later"),
        )
    )
    n_earlier_items = F.count_if(F.col("n_earlier") > 0).over(
        Window.partitionBy("user_id")
    )
    return purchase_counts.withColumn("n_earlier_items", n_earlier_items).withColumn(
        "train_rating", F.expr("IF(n_earlier > 0, n_earlier / n_earlier_items, NULL)")
    )


def temporal_split(transactions: DataFrame, cutoff: date) -> DataFrame:
    """Label ``count_purchases_by_cutoff`` rows with a ``test_kind``: none, repeat, cold_user, cold_item or new."""
    train_items = materialize(
        purchases(transactions)
        .filter(F.col("txn_date") < cutoff)
        .selectExpr("item_id", "true AS sold")
        .distinct()
    )
    test_kind = (
        F.when(F.col("n_later") == 0, "none")
        .when(F.col("n_earlier") > 0, "repeat")
        .when(F.col("n_earlier_items") == 0, "cold_user")
        .when(F.col("sold").isNull(), "cold_item")
        .otherwise("new")
    )
    return (
        count_purchases_by_cutoff(transactions, cutoff)
        .join(broadcast_if_small(train_items), "item_id", "left")
        .select(
            "user_id",
            "item_id",
            "n_earlier",
            "n_later",
            "train_rating",
            test_kind.alias("test_kind"),
        )
    )
