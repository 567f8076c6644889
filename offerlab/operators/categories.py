"""Imputation of missing item ids for transactions that would otherwise be excluded from ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlab.runtime import broadcast_if_small, materialize


def infer_items(
    transactions: DataFrame, min_rows: int = 3, min_share: float = 0.9
) -> DataFrame:
    """Return the transactions that lack an item, with an inferred ``item_id`` and its ``evidence``.

    Items are inferred from the vendor and the sender's category text. A value maps to an item if it appears in
    at least ``min_rows`` labelled transactions and at least ``min_share`` of them have that item. ``evidence``
    is 'both', 'vendor' or 'category' for a match, and 'conflict' or 'none' when ``item_id`` stays null.
    """
    if min_share <= 0.5:
        raise ValueError(f"A share of {min_share} lets a clue point to several items")
    label_counts = materialize(
        transactions.filter("item_id IS NOT NULL")
        .groupBy("vendor", "category", "item_id")
        .count()
    )

    def build_item_lookup(key: str) -> DataFrame:
        item_counts = (
            label_counts.filter(F.col(key) != "")
            .groupBy(key, "item_id")
            .agg(F.sum("count").alias("n"))
        )
        meets_thresholds = (F.sum("n") >= min_rows) & (
            F.max("n") / F.sum("n") >= min_share
        )
        top_items = item_counts.groupBy(key).agg(
            F.max_by("item_id", "n").alias(f"by_{key}"),
            meets_thresholds.alias("is_clear"),
        )
        return broadcast_if_small(
            materialize(top_items.filter("is_clear").drop("is_clear"))
        )

    by_vendor = F.col("by_vendor")
    by_category = F.col("by_category")
    evidence = (
        F.when(by_vendor == by_category, "both")
        .when(by_vendor != by_category, "conflict")
        .when(by_vendor.isNotNull(), "vendor")
        .when(by_category.isNotNull(), "category")
        .otherwise("none")
    )
    return (
        transactions.filter("item_id IS NULL")
        .join(build_item_lookup("vendor"), "vendor", "left")
        .join(build_item_lookup("category"), "category", "left")
        .withColumn(
            "item_id",
            F.when(evidence != "conflict", F.coalesce(by_vendor, by_category)),
        )
        .select(*transactions.columns, evidence.alias("evidence"))
    )
