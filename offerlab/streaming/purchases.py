"""Streaming jobs that maintain the ratings and first-purchase tables, keyed by user and item."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from offerlab.jobs.ingest import PAIR_COLUMNS
from offerlab.jobs.ratings import RATINGS, merge_counts
from offerlab.operators.ratings import purchase_counts, purchases
from offerlab.runtime import broadcast_if_small, cached
from offerlab.sources.buckets import Buckets
from offerlab.sources.store import Commit, Store, Table
from offerlab.streaming.batches import write_stream_to_store

FIRST_PURCHASES = Table(
    "first_purchases",
    "user_id bigint, item_id bigint, file_id bigint, line_no bigint, txn_date date, vendor string, new_user boolean",
)
# A null item_id represents rows that identify only the user.
KNOWN_PAIRS = Table("known_pairs", "user_id bigint, item_id bigint")


def maintain_ratings(transactions: DataFrame, store: Store) -> DataStreamWriter:
    """Incrementally update the store's ratings. Each micro-batch upserts all ratings for its users."""
    store.bucket(RATINGS, "user_id")
    return write_stream_to_store(
        purchases(transactions).select(*PAIR_COLUMNS),
        store,
        "ratings",
        merge_counts,
        purchase_counts,
    )


def track_first_purchases(
    transactions: DataFrame, store: Store, history: DataFrame
) -> DataStreamWriter:
    """Maintain ``FIRST_PURCHASES``: the earliest typed row for each user-item pair not in ``history``.

    The streaming state holds the earliest row seen per pair, so a late-arriving row with an earlier date
    replaces the stored one. The history is reduced to its distinct pairs once, when the store is initialized.
    """
    if not store.has(KNOWN_PAIRS):
        known_pairs = (
            history.filter("user_id IS NOT NULL").select(*PAIR_COLUMNS).distinct()
        )
        with cached(known_pairs), store.commit() as commit:
            buckets = Buckets.for_table("user_id", known_pairs.count())
            commit.overwrite(KNOWN_PAIRS, known_pairs, buckets)
            commit.overwrite(FIRST_PURCHASES, store.read(FIRST_PURCHASES), buckets)
    earliest = F.min(F.struct("txn_date", "file_id", "line_no", "vendor")).alias(
        "earliest"
    )
    # Group by a single struct because Spark 4.1 cannot cache a batch that is sorted by its source's own columns.
    pairs = (
        transactions.groupBy(F.struct(*PAIR_COLUMNS).alias("pair"))
        .agg(earliest)
        .select("pair.*", "earliest.*")
    )
    return write_stream_to_store(
        pairs, store, "first_purchases", _upsert_first_purchases
    )


def _upsert_first_purchases(commit: Commit, pairs: DataFrame) -> None:
    known_pairs = commit.store.read(
        KNOWN_PAIRS, broadcast_if_small(pairs.select("user_id"))
    )
    n_known = F.count("is_known")
    first_purchases = (
        pairs.unionByName(
            known_pairs.withColumn("is_known", F.lit(True)), allowMissingColumns=True
        )
        .withColumn("new_user", n_known.over(Window.partitionBy("user_id")) == 0)
        .withColumn("new_pair", n_known.over(Window.partitionBy(*PAIR_COLUMNS)) == 0)
        .filter("new_pair")
    )
    commit.replace(FIRST_PURCHASES, pairs.select(*PAIR_COLUMNS), first_purchases)
