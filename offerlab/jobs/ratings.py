"""Compute ratings from transaction files, as a full export or an incremental merge into the ratings table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlab.jobs.ingest import PAIR_COLUMNS, all_files, new_files
from offerlab.operators.ratings import (
    merge_purchase_counts,
    purchase_counts,
    compute_purchase_ratings,
    rate,
)
from offerlab.runtime import broadcast_if_small, materialize
from offerlab.sources.exports import read_preferences, write_preferences
from offerlab.sources.feeds import Feed
from offerlab.sources.store import Commit, Store, Table

# ``merged_in`` is the version of the commit that last wrote the row, and ``action`` is the change it made.
RATINGS = Table(
    "ratings",
    "user_id bigint, item_id bigint, n_purchases bigint, rating double, action string, merged_in bigint",
)


def export_ratings(store: Store, transactions: Feed, path: str) -> DataFrame:
    """Overwrite the text export at ``path`` with ratings from all of a feed's files, and read it back.

    Malformed lines are written to the store's quarantine table.
    """
    with all_files(store, [transactions], PAIR_COLUMNS) as (_, rows):
        write_preferences(compute_purchase_ratings(rows), path)
    return read_preferences(store.spark, path)


def _with_commit_version(commit: Commit, ratings: DataFrame) -> DataFrame:
    commit.notes["ratings_merged_in"] = commit.version
    return ratings.withColumn("merged_in", F.lit(commit.version))


def init_ratings(store: Store, transactions: DataFrame) -> None:
    """Initialize the ratings table from a loaded transaction history."""
    ratings = rate(purchase_counts(transactions)).withColumn(
        "action", F.lit("inserted")
    )
    with store.commit() as commit:
        commit.overwrite(RATINGS, _with_commit_version(commit, ratings))


def upsert_ratings(commit: Commit, users: DataFrame, merged_ratings: DataFrame) -> None:
    """Replace the rows for ``users`` with the output of ``merge_purchase_counts``."""
    is_new = F.col("earlier_rating").isNull()
    action = (
        F.when(is_new, "inserted")
        .when(F.col("is_changed"), "updated")
        .otherwise("unchanged")
    )
    commit.replace(
        RATINGS,
        users,
        _with_commit_version(commit, merged_ratings.withColumn("action", action)),
    )


def merge_counts(commit: Commit, counts: DataFrame) -> None:
    """Merge new ``purchase_counts``, which must be cached or materialized. Only affected users' rows are updated."""
    users = counts.select("user_id").distinct()
    upsert_ratings(
        commit,
        users,
        merge_purchase_counts(
            commit.store.read(RATINGS, broadcast_if_small(users)), counts
        ),
    )


def merge_feeds(store: Store, feeds: Sequence[Feed]) -> None:
    """Merge purchase counts from the valid rows of files that have not been merged yet."""
    with new_files(store, feeds, PAIR_COLUMNS) as (commit, rows):
        merge_counts(commit, materialize(purchase_counts(rows)))


def read_ratings(store: Store) -> DataFrame:
    """Read the ratings table, with ``action`` showing how the latest merge affected each user-item pair."""
    is_latest = F.col("merged_in") == store.notes.get("ratings_merged_in")
    action = F.when(is_latest, F.col("action")).otherwise("unchanged")
    return store.read(RATINGS).withColumn("action", action).drop("merged_in")
