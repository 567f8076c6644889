"""Selection of target users and candidate items for offers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlab.defaults import OFFERS_PER_USER, PLACEHOLDER_USER_ID
from offerlab.operators.numbering import with_row_index
from offerlab.operators.ratings import purchase_counts, purchases


def requested_users(requests: DataFrame) -> DataFrame:
    """Return the distinct non-null ``user_id`` values."""
    return requests.filter("user_id IS NOT NULL").select("user_id").distinct()


def drop_placeholder_user(df: DataFrame) -> DataFrame:
    """Keep only rows that belong to real cardholders."""
    return df.filter(F.col("user_id") != PLACEHOLDER_USER_ID)


def candidate_items(transactions: DataFrame) -> DataFrame:
    """Return the candidate pool for all offers: every ``item_id`` bought by a real cardholder."""
    return drop_placeholder_user(purchases(transactions)).select("item_id").distinct()


def popularity(transactions: DataFrame) -> DataFrame:
    """Compute ``n_buyers`` and ``n_purchases`` for each candidate item."""
    return (
        purchase_counts(drop_placeholder_user(transactions))
        .groupBy("item_id")
        .agg(F.count("*").alias("n_buyers"), F.sum("n_purchases").alias("n_purchases"))
    )


def rank_by_popularity(transactions: DataFrame) -> DataFrame:
    """Return ``popularity`` with a 1-based ``position`` by descending buyer count."""
    ranked = with_row_index(popularity(transactions), [F.desc("n_buyers"), "item_id"])
    return ranked.withColumn("position", F.expr("int(row_index + 1)")).drop("row_index")


def most_popular(item_popularity: DataFrame, k: int = OFFERS_PER_USER) -> list[int]:
    """Return the top ``k`` item ids by descending buyer count, given the output of ``popularity``."""
    top_items = item_popularity.orderBy(F.desc("n_buyers"), "item_id").take(k)
    return [row.item_id for row in top_items]
