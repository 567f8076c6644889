"""Queries that replay a warehouse table through a streaming job, including a restart, and return the stored output."""

from pyspark.sql import DataFrame, SparkSession

from offerlab.jobs.ratings import read_ratings
from offerlab.plans.common import (
    copy_offer_store,
    create_scratch_store,
    load_serving_recommender,
)
from offerlab.runtime import new_scratch_path, setting
from offerlab.session import ROCKSDB_STATE_STORE, STATE_STORE_SETTING
from offerlab.sources.layouts import (
    COMPACT,
    WIDE,
    parse_and_validate,
    select_valid_rows,
)
from offerlab.sources.offer_store import OFFERS
from offerlab.sources.warehouse import Warehouse
from offerlab.streaming.ingest import StreamLoader
from offerlab.streaming.offers import retire_purchased_offers, serve_requests
from offerlab.streaming.online import train_online
from offerlab.streaming.purchases import (
    FIRST_PURCHASES,
    maintain_ratings,
    track_first_purchases,
)
from offerlab.streaming.replay import replay
from offerlab.streaming.weekly import WEEKLY_COUNTS, maintain_weekly_counts


def _load_purchase_events(warehouse: Warehouse) -> DataFrame:
    """Return the user, item and arrival time of every transaction."""
    return warehouse.transactions.select("user_id", "item_id", "received_at")


def stream_ingest_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the wide feed into a typed table, quarantine invalid lines, and return control totals per file."""
    loader = StreamLoader(spark, new_scratch_path(spark, "stream-ingest"), WIDE)
    replay(Warehouse(spark, folder).lines(WIDE), loader.load)
    return loader.control_totals()


def stream_preference_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the ratings table from the transaction stream."""
    warehouse = Warehouse(spark, folder)
    store = create_scratch_store(warehouse, "ratings")
    replay(
        _load_purchase_events(warehouse), lambda stream: maintain_ratings(stream, store)
    )
    return read_ratings(store).drop("action")


def stream_weekly_category_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count streamed purchases per category and week, tracking duplicate and late-arriving rows."""
    warehouse = Warehouse(spark, folder)
    store = create_scratch_store(warehouse, "weekly-counts")
    n_rows = warehouse.transactions.count()
    # Use RocksDB: the state holds every transaction, and the default provider keeps several versions on the heap.
    with setting(spark, STATE_STORE_SETTING, ROCKSDB_STATE_STORE):
        replay(
            warehouse.transactions,
            lambda stream: maintain_weekly_counts(stream, store, backlog=n_rows),
        )
    return store.read(WEEKLY_COUNTS)


def stream_first_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the wide feed and detect each customer's first purchase in a category."""
    warehouse = Warehouse(spark, folder)
    store = create_scratch_store(warehouse, "first-purchases")
    replay(
        warehouse.lines(WIDE),
        lambda lines: track_first_purchases(
            select_valid_rows(parse_and_validate(lines, WIDE)),
            store,
            warehouse.transactions,
        ),
    )
    return store.read(FIRST_PURCHASES)


def stream_offer_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh each customer's stored offers from the request stream and return the full offers table."""
    warehouse = Warehouse(spark, folder)
    store = copy_offer_store(warehouse)
    recommender = load_serving_recommender(warehouse)
    replay(
        warehouse.requests,
        lambda stream: serve_requests(stream, store, recommender, warehouse.catalog),
    )
    return store.read(OFFERS)


def stream_retire_bought_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Delete each stored offer once the customer purchases in its category, and return the remaining offers."""
    warehouse = Warehouse(spark, folder)
    store = copy_offer_store(warehouse)
    replay(
        warehouse.lines(COMPACT),
        lambda lines: retire_purchased_offers(
            select_valid_rows(parse_and_validate(lines, COMPACT)),
            store,
            warehouse.catalog,
        ),
    )
    return store.offers()


def stream_online_model_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Update the serving model online from the transaction stream and return the resulting offers."""
    warehouse = Warehouse(spark, folder)
    store = copy_offer_store(warehouse)
    replay(
        _load_purchase_events(warehouse),
        lambda stream: train_online(
            stream, store, warehouse.model(), warehouse.catalog
        ),
    )
    return store.offers()
