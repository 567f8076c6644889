"""Tests for batch job output, idempotency and recovery after a failure."""

from dataclasses import replace
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from offerlab.jobs.catalog import MERGED_CATALOG, upsert_edition, init_catalog
from offerlab.jobs.erasure import erase_users
from offerlab.jobs.history import append_feeds, control_totals, init_history
from offerlab.jobs.ratings import merge_feeds, read_ratings, init_ratings
from offerlab.jobs.recommend import recommend_to_store
from offerlab.jobs.train import add_new_users, publish_model, retrain_if_better
from offerlab.operators.ratings import bought_pairs
from offerlab.plans import loading_sql, publishing_sql, ratings_sql
from offerlab.plans.common import copy_offer_store
from offerlab.sources import exports
from offerlab.sources.feeds import QUARANTINE
from offerlab.sources.folders import Folder
from offerlab.sources.layouts import CATALOG, COMPACT, WIDE
from offerlab.sources.models import USER_VECTORS, load_model
from offerlab.sources.warehouse import Warehouse
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    make_failing_df,
    rows,
    make_users_df,
)


def test_feeds_are_appended_to_monthly_partitions_exactly_once(tmp_path, odd, store):
    init_history(store, odd.transactions)
    append_feeds(store, [odd.feed(WIDE)])
    append_feeds(store, [odd.feed(WIDE), odd.feed(COMPACT)])
    assert_matches_sql(
        control_totals(store), odd.folder, loading_sql.CONSOLIDATE_TRANSACTION_HISTORY
    )
    assert_matches_sql(
        store.read(QUARANTINE).drop("file_name"),
        odd.folder,
        loading_sql.QUARANTINE_BAD_LINES,
    )
    partitions = {
        folder.name for folder in (tmp_path / "store/history").glob("txn_month=*")
    }
    assert {"txn_month=2024-02", "txn_month=2025-03", "txn_month=unknown"} < partitions


def test_ratings_merge_does_not_double_count_files(odd, store):
    init_ratings(store, odd.transactions)
    for layouts in ([COMPACT], [WIDE, COMPACT], [WIDE]):
        merge_feeds(store, [odd.feed(layout) for layout in layouts])
    expected_sql = f"SELECT * REPLACE ('unchanged' AS action) FROM ({ratings_sql.UPSERT_RATINGS_FROM_NEW_FILES})"
    assert_matches_sql(read_ratings(store), odd.folder, expected_sql)


def test_repeated_catalog_upsert_preserves_descriptions(odd, store):
    init_catalog(store, odd.catalog)
    upsert_edition(store, odd.feed(CATALOG))
    merged_rows = rows(store.read(MERGED_CATALOG), "item_id", "description")
    upsert_edition(store, odd.feed(CATALOG))
    assert rows(store.read(MERGED_CATALOG), "item_id", "description") == merged_rows
    assert set(rows(store.read(MERGED_CATALOG), "action")) == {
        ("kept",),
        ("unchanged",),
    }


def test_fold_in_preserves_existing_user_vectors(odd, store):
    existing_vectors = rows(publish_model(store, odd.model()).users)
    new_vectors = rows(add_new_users(store, odd.transactions))
    assert new_vectors and not rows(add_new_users(store, odd.transactions))
    assert rows(load_model(store).users) == sorted(existing_vectors + new_vectors)


def test_recommend_job_recovers_from_export_failures_without_duplicate_offers(
    odd, store, monkeypatch
):
    offer_store = copy_offer_store(odd)
    requested_users = {user for user, _ in rows(odd.requests)}
    run_job = partial(
        recommend_to_store,
        store,
        odd.feed(WIDE),
        odd.feed(CATALOG),
        odd.requests,
        offer_store,
    )
    export = exports._export
    write = DataFrameWriter.csv
    rename = Folder.rename

    def fail(*_):
        raise OSError("made-up failure")

    failure_points = {
        "before the write": (DataFrameWriter, "csv", fail),
        "during it": (
            exports,
            "_export",
            lambda ratings, path: export(make_failing_df(ratings), path),
        ),
        "just after it": (
            DataFrameWriter,
            "csv",
            lambda writer, path: fail(write(writer, path)),
        ),
        "between the renames": (
            Folder,
            "rename",
            lambda *args: (fail if args[-1] == "preferences" else rename)(*args),
        ),
    }
    run_job()
    for failure_point in failure_points.values():
        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up failure"
        ):
            patch.setattr(*failure_point)
            run_job()
    recommendations = run_job()
    exported_df = exports.read_preferences(store.spark, f"{store.path}/preferences")
    assert_matches_sql(exported_df, odd.folder, ratings_sql.EXPORT_PREFERENCES)
    new_offers = [
        (row.user_id, text, row.score)
        for row in recommendations.collect()
        for text in row.descriptions
    ]
    assert_rows(
        offer_store.offers(),
        new_offers
        + [
            offer
            for offer in rows(odd.stored_offers)
            if offer[0] not in requested_users
        ],
    )
    quarantine_keys = rows(store.read(QUARANTINE), "feed", "file_id", "line_no")
    assert len(set(quarantine_keys)) == len(quarantine_keys) and {
        feed for feed, *_ in quarantine_keys
    } == {"wide", "catalog"}


def test_retrain_replaces_stale_model_and_keeps_fresh_model(typical, store):
    publish_model(store, typical.model())
    inputs = typical.transactions, typical.arrivals(WIDE, "user_id", "item_id")
    assert [trial.chosen for trial in retrain_if_better(store, *inputs)] == [
        False,
        True,
    ]
    assert rows(load_model(store).items, "item_id") == sorted(
        set(rows(bought_pairs(typical.transactions), "item_id"))
    )
    assert [trial.chosen for trial in retrain_if_better(store, *inputs)] == [
        True,
        False,
    ]
    assert store.version == 2


def test_interrupted_erasure_resumes_and_never_writes_erased_rows(
    spark, tmp_path, odd, monkeypatch
):
    path = str(tmp_path / "next")
    rename = Folder.rename

    def fail_on_offers_rename(folder, old_name, new_name):
        if new_name == "stored_offers.parquet":
            raise OSError("made-up failure")
        rename(folder, old_name, new_name)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="made-up failure"
    ):
        patch.setattr(Folder, "rename", fail_on_offers_rename)
        erase_users(odd, odd.requests, path)
    assert_matches_sql(
        erase_users(odd, odd.requests, path), odd.folder, publishing_sql.ERASE_CUSTOMERS
    )
    written_ids = {
        row.get("user_id")
        for file in tmp_path.glob("next/*/part-*")
        for row in pq.read_table(file).to_pylist()
    }
    assert written_ids & {user for user, _ in rows(odd.requests)} <= {0, None}
    rerun_report = erase_users(
        Warehouse(spark, path), odd.requests, str(tmp_path / "again")
    )
    assert rows(rerun_report, "n_erased") == [(0,)] * 6
    for existing_path in (path, odd.folder):
        with pytest.raises(FileExistsError):
            erase_users(odd, make_users_df(spark, 1), existing_path)
