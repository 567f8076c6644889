"""Data quality checks for offers and their inputs. Strings are compared exactly unless noted otherwise.

Every input is aggregated per key before joining, so a high-volume account cannot skew the joins.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlab.defaults import OFFERS_PER_USER
from offerlab.functions.digests import replace_fields_with_digest, transaction_digest
from offerlab.operators.ratings import bought_pairs, purchases, rate
from offerlab.runtime import materialize

_NAME_SALT_BUCKETS = 256


def _count_by(df: DataFrame, *keys: str, name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def audit_refresh_readiness(
    requests: DataFrame,
    transactions: DataFrame,
    user_vectors: DataFrame,
    offers: DataFrame,
) -> DataFrame:
    """Report whether a refresh can serve each requested user, and whether they would lose their stored offers."""
    counts = (
        _count_by(requests.filter("user_id IS NOT NULL"), "user_id", name="n_requests")
        .join(
            _count_by(bought_pairs(transactions), "user_id", name="n_items"),
            "user_id",
            "left",
        )
        .join(_count_by(offers, "user_id", name="n_stored_offers"), "user_id", "left")
        .fillna(0, ["n_items", "n_stored_offers"])
    )
    status = (
        F.when(F.col("known"), "ready")
        .when(F.col("n_items") > 0, "needs_training")
        .otherwise("unknown")
    )
    return (
        counts.join(
            user_vectors.selectExpr("user_id", "true AS known"), "user_id", "left"
        )
        .select(*counts.columns, status.alias("status"))
        .withColumn("loses_offers", F.expr("status != 'ready' AND n_stored_offers > 0"))
    )


def audit_catalog(transactions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report each item's catalog status, description mismatches and most common transaction category text."""
    transaction_counts = _count_by(
        transactions.selectExpr("item_id", "category AS text"),
        "item_id",
        "text",
        name="n_sold",
    )
    catalog_counts = _count_by(
        catalog.selectExpr("item_id", "description AS text"),
        "item_id",
        "text",
        name="n_listed",
    )
    description_counts = (
        transaction_counts.unionByName(catalog_counts, allowMissingColumns=True)
        .filter("item_id IS NOT NULL")
        .fillna(0, ["n_sold", "n_listed"])
        .groupBy("item_id", "text")
        .agg(F.sum("n_sold").alias("n_sold"), F.sum("n_listed").alias("n_listed"))
    )
    item_stats = description_counts.groupBy("item_id").agg(
        F.sum("n_listed").alias("n_catalog_rows"),
        F.sum("n_sold").alias("n_transactions"),
        F.expr("count_if(n_listed > 0 AND text != '') AS n_names"),
        F.expr(
            "sum(IF(n_listed = 0 AND text IS NOT NULL, n_sold, 0)) AS n_other_wording"
        ),
        F.expr(
            "min(struct(-n_sold, text)) FILTER (WHERE n_sold > 0 AND text IS NOT NULL) AS usual"
        ),
    )
    status = (
        F.when(F.col("n_catalog_rows") == 0, "unlisted")
        .when(F.col("n_catalog_rows") > 1, "repeated")
        .when(F.col("n_names") == 0, "unnamed")
        .when(F.col("n_transactions") == 0, "unsold")
        .otherwise("ok")
    )
    return item_stats.withColumn("status", status).selectExpr(
        "item_id",
        "n_catalog_rows",
        "n_transactions",
        "status",
        "n_other_wording",
        "usual.text AS usual_wording",
    )


def audit_offers(
    offers: DataFrame, catalog: DataFrame, expected_count: int = OFFERS_PER_USER
) -> DataFrame:
    """Count each user's offers that are unnamed, duplicated or missing from the catalog.

    Users with any such offer, or a total other than ``expected_count``, are flagged as ``suspect``.
    """
    descriptions = catalog.selectExpr("description AS mcc", "true AS listed").distinct()
    offer_counts = _count_by(offers, "user_id", "mcc", name="n").join(
        descriptions, "mcc", "left"
    )
    user_stats = offer_counts.groupBy("user_id").agg(
        F.sum("n").alias("n_rows"),
        F.expr("sum(IF(mcc IS NULL, n, 0)) AS n_unnamed"),
        F.expr("sum(IF(mcc IS NULL, 0, n - 1)) AS n_repeated"),
        F.expr("sum(IF(mcc IS NOT NULL AND listed IS NULL, n, 0)) AS n_unlisted"),
    )
    return user_stats.withColumn(
        "suspect",
        F.expr(
            f"n_rows != {expected_count} OR n_unnamed + n_repeated + n_unlisted > 0"
        ),
    )


def find_pairs_with_duplicates(transactions: DataFrame) -> DataFrame:
    """Find user-item pairs whose rating is inflated by duplicates (rows identical apart from ``received_at``)."""
    hashed_purchases = replace_fields_with_digest(
        purchases(transactions), keep=("user_id", "item_id")
    )
    dedup_keys = [name for name in hashed_purchases.columns if name != "received_at"]
    deduplicated = hashed_purchases.groupBy(*dedup_keys).agg(
        F.count("*").alias("n_copies"),
        F.expr("min(received_at) < max(received_at) AS resent"),
    )
    pair_counts = deduplicated.groupBy("user_id", "item_id").agg(
        F.sum("n_copies").alias("n_rows"),
        F.count("*").alias("n_distinct"),
        F.count_if("resent").alias("n_resent"),
    )
    return (
        rate(pair_counts, "n_rows")
        .filter("n_rows > n_distinct")
        .selectExpr(
            *pair_counts.columns,
            "rating",
            "n_distinct / n_items AS rating_without_repeats",
        )
    )


def count_resent_lines(transactions: DataFrame) -> DataFrame:
    """Count the typed transaction rows in each file that would be double-counted on load.

    A row counts toward ``n_resent`` if it duplicates one in an earlier file of the same feed. Otherwise, a
    transaction's first occurrence counts toward ``n_new`` and the rest toward ``n_repeated``.
    """
    digest_counts = _count_by(
        transactions.withColumn("digest", transaction_digest()),
        "feed",
        "digest",
        "file_id",
        name="n",
    )
    is_first = F.col("file_id") == F.min("file_id").over(
        Window.partitionBy("feed", "digest")
    )
    return (
        digest_counts.withColumn("is_first", is_first)
        .groupBy("feed", "file_id")
        .agg(
            F.sum("n").alias("n_rows"),
            F.count_if("is_first").alias("n_new"),
            F.expr("sum(IF(is_first, n - 1, 0)) AS n_repeated"),
            F.expr("sum(IF(is_first, 0, n)) AS n_resent"),
        )
    )


def find_name_conflicts(transactions: DataFrame) -> DataFrame:
    """Find accounts with multiple last names, ignoring case and padding, and report the most frequent name.

    A single name can appear on a large share of accounts, so the per-name count and join are salted to
    avoid skew.
    """
    raw_name_counts = _count_by(
        transactions.filter("user_id IS NOT NULL"), "user_id", "last_name", name="n"
    )
    name_counts = materialize(
        raw_name_counts.filter("trim(last_name) != ''")
        .groupBy("user_id", F.lower(F.trim("last_name")).alias("name"))
        .agg(F.sum("n").alias("n"))
    )
    salt = F.pmod(F.xxhash64("user_id"), F.lit(_NAME_SALT_BUCKETS))
    salted_counts = _count_by(
        name_counts.withColumn("salt", salt), "name", "salt", name="n_part"
    )
    account_counts = salted_counts.withColumn(
        "n_other_accounts", F.sum("n_part").over(Window.partitionBy("name")) - 1
    )
    user_stats = name_counts.groupBy("user_id").agg(
        F.count("*").alias("n_names"),
        F.expr("min(struct(-n, name)).name AS name"),
        F.expr("max(n) / sum(n) AS main_share"),
    )
    return (
        user_stats.filter("n_names > 1")
        .withColumn("salt", salt)
        .join(account_counts, ["name", "salt"])
        .selectExpr(
            "user_id", "n_names", "name AS main_name", "main_share", "n_other_accounts"
        )
    )
