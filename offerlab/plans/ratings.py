"""Queries that prepare the training data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from offerlab.jobs.ratings import (
    export_ratings,
    merge_feeds,
    read_ratings,
    init_ratings,
)
from offerlab.operators.candidates import rank_by_popularity
from offerlab.operators.categories import infer_items
from offerlab.operators.numbering import assign_dense_ids
from offerlab.operators.ratings import (
    compute_net_ratings,
    purchase_counts,
    compute_purchase_ratings,
    purchases,
    rate,
    compute_recency_ratings,
)
from offerlab.operators.splits import temporal_split, assign_subset
from offerlab.plans.common import create_scratch_store
from offerlab.sources.layouts import COMPACT, WIDE
from offerlab.sources.store import Table
from offerlab.sources.warehouse import Warehouse

HOLDOUT_START = date(2024, 10, 1)
HISTORY_END = date(2024, 12, 31)

ID_INDEX = Table(
    "id_index", "side string, id bigint, idx int, is_new boolean, fits_32_bits boolean"
)


def preference_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Return user-item ratings (purchase count divided by the user's distinct item count) with both counts."""
    return rate(purchase_counts(Warehouse(spark, folder).transactions))


def net_purchase_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute user-item ratings, excluding duplicate rows and fully refunded purchases."""
    return compute_net_ratings(Warehouse(spark, folder).transactions)


def recency_weighted_ratings(
    spark: SparkSession,
    folder: str,
    as_of: date = HISTORY_END,
    half_life_days: float = 90,
) -> DataFrame:
    """Compute user-item ratings with exponential time decay, giving recent purchases more weight."""
    return compute_recency_ratings(
        Warehouse(spark, folder).transactions, as_of, half_life_days
    )


def infer_missing_categories(
    spark: SparkSession, folder: str, min_rows: int = 3, min_share: float = 0.9
) -> DataFrame:
    """Impute missing category IDs using the dominant ID for each transaction's vendor or category label."""
    return infer_items(Warehouse(spark, folder).transactions, min_rows, min_share)


def export_preferences(spark: SparkSession, folder: str) -> DataFrame:
    """Turn the wide transaction files into user,item,rating text files, and read those back."""
    warehouse = Warehouse(spark, folder)
    store = create_scratch_store(warehouse, "preferences")
    return export_ratings(store, warehouse.feed(WIDE), f"{store.path}/preferences")


def upsert_ratings_from_new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert both raw feeds into the historical ratings, and return each user-item pair with its merge action."""
    warehouse = Warehouse(spark, folder)
    store = create_scratch_store(warehouse, "ratings")
    init_ratings(store, warehouse.transactions)
    merge_feeds(store, [warehouse.feed(WIDE), warehouse.feed(COMPACT)])
    return read_ratings(store)


def train_validation_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the ratings deterministically into about 95% training and 5% validation."""
    return assign_subset(
        compute_purchase_ratings(Warehouse(spark, folder).transactions)
    )


def temporal_holdout_split(
    spark: SparkSession, folder: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Split purchases at a cutoff date so that a model can be evaluated on later purchases."""
    return temporal_split(Warehouse(spark, folder).transactions, cutoff)


def candidate_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Return the candidate categories for offers, ranked by number of buyers."""
    return rank_by_popularity(Warehouse(spark, folder).transactions)


def dense_id_index(spark: SparkSession, folder: str) -> DataFrame:
    """Map all user and item IDs to dense 32-bit indices, starting with the serving model's IDs."""
    warehouse = Warehouse(spark, folder)
    model = warehouse.model()
    store = create_scratch_store(warehouse, "id-index")
    with store.commit() as commit:
        commit.overwrite(
            ID_INDEX,
            assign_dense_ids(
                {"user": model.users, "item": model.items},
                purchases(warehouse.transactions),
            ),
        )
    return store.read(ID_INDEX)
