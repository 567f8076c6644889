"""Streaming transaction counts per item and purchase week, accounting for duplicate and late rows.

Rows that differ only in ``received_at`` are duplicates of one transaction, which is late only if all of them are.
Each row emits up to two events: the transaction exists, and it arrived on time. Spark's keyed state deduplicates
these events however far apart they arrive, so a micro-batch only looks up its own rows.
Per-row lookups are too slow for a backlog with millions of rows per batch, which uses bucketed state instead.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from offerlab.functions.digests import transaction_digest
from offerlab.runtime import choose_task_count
from offerlab.sources.store import Commit, Store, Table
from offerlab.streaming.batches import write_stream_to_store
from offerlab.streaming.packs import compute_bucketed_deltas

WEEKLY_COUNTS = Table(
    "weekly_counts",
    "item_id bigint, week_start date, n_rows bigint, n_transactions bigint, n_late bigint",
)

_WEEK_KEYS = ("item_id", "week_start")
_COUNT_COLUMNS = ("n_rows", "n_transactions", "n_late")
_BUCKET_COUNT_KEY = "weekly_counts.packs"
_ROWS_PER_BUCKET = (1_000, 20_000)


def maintain_weekly_counts(
    transactions: DataFrame,
    store: Store,
    late_after_days: int = 7,
    backlog: int | None = None,
) -> DataStreamWriter:
    """Incrementally update ``WEEKLY_COUNTS``, correcting past weeks when late rows arrive.

    ``backlog`` is the approximate number of rows a new store will ingest in large batches. It sizes the state
    buckets and does not affect the counts. Omit it for small batches, which would rewrite a bucket for each row.
    """
    valid_transactions = transactions.filter(
        "item_id IS NOT NULL AND txn_date IS NOT NULL"
    )
    on_time = (
        F.datediff(F.col("received_at").cast("date"), "txn_date") <= late_after_days
    )
    records = valid_transactions.withColumn(
        "week_start", F.trunc("txn_date", "week")
    ).select(
        *_WEEK_KEYS,
        transaction_digest().alias("digest"),
        (~on_time.eqNullSafe(True)).alias("is_late"),
    )
    n_buckets = _resolve_bucket_count(store, backlog)
    deltas = (
        compute_bucketed_deltas(records, n_buckets)
        if n_buckets
        else _compute_transaction_deltas(records)
    )
    txn_deltas = deltas.selectExpr(
        *_WEEK_KEYS, "0 AS n_rows", "n_transactions", "n_late"
    )
    row_deltas = records.selectExpr(
        *_WEEK_KEYS, "1 AS n_rows", "0 AS n_transactions", "0 AS n_late"
    )
    return write_stream_to_store(
        txn_deltas.union(row_deltas),
        store,
        "weekly_counts",
        _merge_weekly_counts,
        _sum_by_week,
    )


def _resolve_bucket_count(store: Store, backlog: int | None) -> int | None:
    """Return the bucket count, if any. The initial value is persisted so restarts use the same state keys."""
    store.reload()
    if (
        backlog is not None
        and _BUCKET_COUNT_KEY not in store.notes
        and not store.has(WEEKLY_COUNTS)
    ):
        with store.commit() as commit:
            commit.notes[_BUCKET_COUNT_KEY] = choose_task_count(
                store.spark, backlog, *_ROWS_PER_BUCKET
            )
    return store.notes.get(_BUCKET_COUNT_KEY)


def _compute_transaction_deltas(records: DataFrame) -> DataFrame:
    # Every transaction is counted as late (+1), and an on-time arrival retracts that count (-1).
    late_delta = F.explode(
        F.when(F.col("is_late"), F.lit([1])).otherwise(F.lit([1, -1]))
    )
    events = records.select(*_WEEK_KEYS, "digest", late_delta.alias("n_late"))
    new_events = events.mapInArrow(_deduplicate_batches, events.schema).dropDuplicates(
        ["digest", "n_late"]
    )
    return new_events.selectExpr(
        *_WEEK_KEYS, "int(n_late > 0) AS n_transactions", "n_late"
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch to avoid skew, since streaming ``dropDuplicates`` only runs after the shuffle."""
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def _sum_by_week(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_WEEK_KEYS).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def _merge_weekly_counts(commit: Commit, changes: DataFrame) -> None:
    commit.overwrite(
        WEEKLY_COUNTS,
        _sum_by_week(changes.unionByName(commit.store.read(WEEKLY_COUNTS))),
    )
