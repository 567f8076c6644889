"""Streaming updates to the offer store from requests and purchases. Neither job needs to read the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from offerlab.operators.offers import join_catalog
from offerlab.operators.ratings import bought_pairs
from offerlab.operators.recommender import Recommender
from offerlab.sources.offer_store import OFFERS, OfferStore, replace_offers
from offerlab.sources.store import Commit
from offerlab.streaming.batches import write_stream_to_store


def serve_requests(
    requests: DataFrame, store: OfferStore, recommender: Recommender, catalog: DataFrame
) -> DataStreamWriter:
    """Replace each requested user's offers, tagging them with that user's latest ``requested_at``.

    The streaming state holds one timestamp per user.
    """

    def refresh_offers(commit: Commit, users: DataFrame) -> None:
        replace_offers(commit, users, recommender.offers(users, catalog))

    store.bucket(OFFERS, "user_id")
    latest = (
        requests.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(F.max("requested_at").alias("requested_at"))
    )
    return write_stream_to_store(latest, store, "requests", refresh_offers)


def retire_purchased_offers(
    transactions: DataFrame, store: OfferStore, catalog: DataFrame
) -> DataStreamWriter:
    """Delete an offer once its user pays a positive amount for an item whose description matches its ``mcc``."""

    def delete_offers(commit: Commit, user_item_pairs: DataFrame) -> None:
        purchased_items = join_catalog(user_item_pairs, catalog.distinct())
        commit.replace(
            OFFERS, purchased_items.selectExpr("user_id", "description AS mcc")
        )

    store.bucket(OFFERS, "user_id")
    purchases = transactions.filter("amount > 0").select("user_id", "item_id")
    return write_stream_to_store(
        purchases, store, "retirements", delete_offers, bought_pairs
    )
