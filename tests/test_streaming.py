"""Test streaming jobs with failures and late or out-of-order data. All purchases are synthetic."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from offerlab.jobs.ratings import RATINGS, read_ratings, init_ratings
from offerlab.plans import streams
from offerlab.plans.streams_sql import STREAM_WEEKLY_CATEGORY_COUNTS
from offerlab.runtime import create_local_df, setting
from offerlab.session import STATE_STORE_SETTING
from offerlab.sources.store import Store
from offerlab.sources.warehouse import TRANSACTION_SCHEMA
from offerlab.streaming.purchases import (
    FIRST_PURCHASES,
    maintain_ratings,
    track_first_purchases,
)
from offerlab.streaming.weekly import WEEKLY_COUNTS, maintain_weekly_counts
from tests.helpers import FileStreamSource, assert_matches_sql, rows, make_users_df

PAIR_SCHEMA = "user_id bigint, item_id bigint"
MONDAY = date(2024, 3, 4)


@pytest.mark.parametrize("published", [False, True])
def test_batch_is_applied_exactly_once_on_failure_before_or_after_commit(
    spark, tmp_path, store, monkeypatch, published
):
    source = FileStreamSource(spark, tmp_path, PAIR_SCHEMA)
    original_publish = Store._publish

    def build_writer(stream):
        return maintain_ratings(stream, Store(spark, store.path))

    def fail_publish(self, manifest):
        if published:
            original_publish(self, manifest)
        raise OSError("made-up failure")

    source.run(build_writer, [(1, 10), (1, 10)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(Store, "_publish", fail_publish)
        source.run(build_writer, [(1, 10), (1, 20)])
    source.run(build_writer, [(2, 20), (None, 20)])
    store.reload()
    assert rows(read_ratings(store).drop("action")) == [
        (1, 10, 3, 1.5),
        (1, 20, 1, 0.5),
        (2, 20, 1, 1.0),
    ]


def test_restart_fails_when_checkpoint_is_missing(spark, tmp_path, store):
    source = FileStreamSource(spark, tmp_path, PAIR_SCHEMA)
    source.run(lambda stream: maintain_ratings(stream, store), [(1, 10)])
    with pytest.raises(StreamingQueryException, match="saved progress is gone"):
        source.run(
            lambda stream: maintain_ratings(stream, store).option(
                "checkpointLocation", f"{tmp_path}/new"
            ),
            [],
        )


def test_transaction_is_not_late_if_any_duplicate_was_on_time(spark, tmp_path, store):
    def make_transaction(received_day, amount=0.0, name="Alder", initial=None):
        return (
            1,
            name,
            initial,
            None,
            amount,
            "SHOP",
            MONDAY,
            10,
            "TEA",
            datetime(2024, 3, received_day, 23),
        )

    source = FileStreamSource(spark, tmp_path, TRANSACTION_SCHEMA)
    batches = [
        (
            [
                make_transaction(12),
                make_transaction(12, name=None, initial="Alder"),
                make_transaction(12, float("nan")),
            ],
            (3, 3, 3),
        ),
        ([make_transaction(11, -0.0), make_transaction(30, float("nan"))], (5, 3, 2)),
        ([make_transaction(5), make_transaction(20)], (7, 3, 2)),
    ]
    for batch, expected_counts in batches:
        source.run(lambda stream: maintain_weekly_counts(stream, store), batch)
        assert rows(store.read(WEEKLY_COUNTS)) == [(10, MONDAY, *expected_counts)]


def test_late_batch_updates_state_only_for_new_transactions(spark, tmp_path, store):
    def make_late_transaction(user):
        return (
            user,
            None,
            None,
            None,
            1.0,
            "SHOP",
            MONDAY,
            10,
            "TEA",
            datetime(2024, 7, 1),
        )

    source = FileStreamSource(spark, tmp_path, TRANSACTION_SCHEMA)
    for batch in (
        map(make_late_transaction, range(5000)),
        [make_late_transaction(7)] * 900 + [make_late_transaction(5000)],
    ):
        (state,) = source.run(
            lambda stream: maintain_weekly_counts(stream, store), batch
        ).stateOperators
    assert (
        state.numRowsUpdated == 1
        and state.customMetrics["numDroppedDuplicateRows"] < 100
    )
    assert list(store.tables) == [WEEKLY_COUNTS.name]
    assert rows(store.read(WEEKLY_COUNTS)) == [(10, MONDAY, 5901, 5001, 5001)]


def test_replay_keeps_few_state_rows_and_uses_rocksdb(spark, tmp_path, monkeypatch):
    def make_transaction(index):
        user = index % 4000
        received_at = datetime(2024, 3, 5 + index * index % 23)
        return (
            user,
            None,
            None,
            None,
            1.0,
            "SHOP",
            date(2024, 3, 1 + user % 9),
            user % 3,
            "TEA",
            received_at,
        )

    def record_and_stop(query, original_stop=StreamingQuery.stop):
        states.extend(
            state
            for progress in query.recentProgress
            for state in progress.stateOperators
        )
        original_stop(query)

    states = []
    transactions_df = create_local_df(
        spark, map(make_transaction, range(10_000)), TRANSACTION_SCHEMA
    )
    pq.write_table(transactions_df.toArrow(), tmp_path / "card_transactions.parquet")
    monkeypatch.setattr(StreamingQuery, "stop", record_and_stop)
    hdfs_provider = (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    )
    with setting(spark, STATE_STORE_SETTING, hdfs_provider):
        counts_df = streams.stream_weekly_category_counts(spark, str(tmp_path))
        assert spark.conf.get(STATE_STORE_SETTING) == hdfs_provider
    assert_matches_sql(counts_df, tmp_path, STREAM_WEEKLY_CATEGORY_COUNTS)
    assert len(states) >= 3 and max(state.numRowsTotal for state in states) <= 10
    assert all("rocksdbGetCount" in state.customMetrics for state in states)


def test_packed_state_survives_failure_and_restarts_with_different_backlog(
    spark, tmp_path, store, monkeypatch
):
    def make_transaction(received_day, amount=0.0):
        received_at = received_day and datetime(2024, 3, received_day, 23)
        return None, None, None, None, amount, "SHOP", MONDAY, 2**40, "TEA", received_at

    def run_batch(backlog, batch):
        with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 1):
            source.run(
                lambda stream: maintain_weekly_counts(stream, store, backlog=backlog),
                batch,
            )
        return rows(store.read(WEEKLY_COUNTS))

    def fail_publish(self, manifest):
        raise OSError("made-up failure")

    source = FileStreamSource(spark, tmp_path, TRANSACTION_SCHEMA)
    first_batch = [
        *[make_transaction(12, 1.0)] * 70,
        make_transaction(11, 1.0),
        make_transaction(12),
        make_transaction(None, float("nan")),
    ]
    assert run_batch(10**9, first_batch) == [(2**40, MONDAY, 73, 3, 2)]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up failure"
    ):
        patch.setattr(Store, "_publish", fail_publish)
        run_batch(
            1,
            [
                make_transaction(11, -0.0),
                make_transaction(30, float("nan")),
                make_transaction(30, 1.0),
            ],
        )
    assert run_batch(
        None, [make_transaction(5), make_transaction(20), make_transaction(20, 2.0)]
    ) == [(2**40, MONDAY, 79, 4, 2)]


def test_late_record_with_earlier_date_replaces_first_purchase(spark, tmp_path, store):
    history_df = create_local_df(spark, [(1, 10), (2, None)], PAIR_SCHEMA)
    source = FileStreamSource(
        spark,
        tmp_path,
        f"{PAIR_SCHEMA}, file_id bigint, line_no bigint, txn_date date, vendor string",
    )
    known_row, superseded_row, retained_row = (
        (user, 10, 1, user, MONDAY, "FIRST") for user in (1, 2, 3)
    )
    earlier_row = (2, 10, 2, 1, date(2024, 1, 1), "LATE")
    same_day_row = (3, 10, 2, 2, MONDAY, "LATE")
    for batch in (
        [known_row, superseded_row, retained_row],
        [earlier_row, same_day_row],
    ):
        source.run(
            lambda stream: track_first_purchases(stream, store, history_df), batch
        )
    assert rows(store.read(FIRST_PURCHASES)) == [
        (*earlier_row, False),
        (*retained_row, True),
    ]


def test_user_lookup_scans_small_fraction_of_large_table(spark, store):
    init_ratings(
        store,
        spark.range(800_000).selectExpr(
            "xxhash64(id DIV 10) AS user_id", "id % 10 AS item_id"
        ),
    )
    store.bucket(RATINGS, "user_id")
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        matched_df = store.read(
            RATINGS, make_users_df(spark, spark.sql("SELECT xxhash64(7L)").first()[0])
        )
        assert len(matched_df.collect()) == 10
    scan = matched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 0.005 * 800_000
