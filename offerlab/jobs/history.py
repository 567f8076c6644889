"""Maintain the transaction history, partitioned by purchase month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlab.functions.fields import is_finite
from offerlab.jobs.ingest import pass_over_new_files
from offerlab.sources.feeds import Feed
from offerlab.sources.layouts import WIDE
from offerlab.sources.store import Store, Table

HISTORY = Table(
    "history", f"feed string, {WIDE.schema}, txn_month string", partition_by="txn_month"
)


def _rebalance_by_month(df: DataFrame) -> DataFrame:
    """Add ``txn_month`` and rebalance on it to split skewed months and coalesce a month's few late rows into one file."""
    month = F.coalesce(F.date_format("txn_date", "yyyy-MM"), F.lit("unknown"))
    return df.withColumn("txn_month", month).hint("rebalance", "txn_month")


def init_history(store: Store, transactions: DataFrame) -> None:
    """Initialize the table from loaded transactions, with ``feed`` set to 'history'."""
    with store.commit() as commit:
        commit.overwrite(
            HISTORY,
            _rebalance_by_month(transactions.withColumn("feed", F.lit("history"))),
        )


def append_feeds(store: Store, feeds: Sequence[Feed]) -> None:
    """Append valid rows from new files. Late-arriving purchases add files to their purchase month's partition."""
    with pass_over_new_files(store, feeds) as (commit, rows):
        commit.append(HISTORY, _rebalance_by_month(rows))


def control_totals(store: Store) -> DataFrame:
    """Count rows and distinct ids and sum finite amounts per month and feed, to reconcile with source systems."""
    amount = F.when(is_finite(F.col("amount")), F.col("amount"))
    return (
        store.read(HISTORY)
        .groupBy("txn_month", "feed")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("item_id").alias("n_items"),
            F.sum(F.greatest(amount, F.lit(0.0))).alias("charged"),
            F.sum(F.greatest(-amount, F.lit(0.0))).alias("refunded"),
        )
    )
