"""Test the physical plan properties that affect scalability: scans, shuffles and broadcasts."""

import re
from pathlib import Path

import pytest

from offerlab import runtime
from offerlab.functions.blocks import pack_blocks
from offerlab.jobs.history import HISTORY, init_history
from offerlab.jobs.ingest import load_feed, typed_table
from offerlab.jobs.ratings import RATINGS, merge_feeds, init_ratings
from offerlab.operators import rating_matrix
from offerlab.operators.equations import Objective
from offerlab.operators.ratings import compute_purchase_ratings
from offerlab.operators.training import train
from offerlab.plans.campaigns import featured_vendors
from offerlab.plans.ratings import (
    net_purchase_ratings,
    preference_ratings,
    temporal_holdout_split,
)
from offerlab.plans.reports import customer_purchase_profile, repeated_transactions
from offerlab.plans.serving import top_offers_all_users
from offerlab.runtime import CHECKPOINT_SETTING, broadcast_if_small, setting
from offerlab.sources.feeds import QUARANTINE
from offerlab.sources.layouts import WIDE
from tests.helpers import rows, make_users_df


@pytest.fixture
def plan_of(spark, capsys):
    """Yield a function that returns a DataFrame's plan, with auto-broadcast disabled to simulate large tables."""

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.maxMetadataStringLength", 1000),
    ):
        yield explain


def get_shuffle_keys(plan):
    """Return the hash partitioning keys of each shuffle, in execution order."""
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?)\)", plan)
    ][::-1]


def test_ratings_prune_columns_and_aggregate_before_shuffle(spark, typical, plan_of):
    plan = plan_of(preference_ratings(spark, typical.folder))
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint>" in plan
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(item_id)]" in plan
    assert get_shuffle_keys(plan) == [["user_id", "item_id"], ["user_id"]]
    assert "partial_count" in plan.rpartition("Exchange")[2]


def test_net_ratings_shuffle_no_text_except_vendor_and_avoid_amount_skew(
    spark, odd, plan_of
):
    plan = plan_of(net_purchase_ratings(spark, odd.folder))
    post_shuffle, _, pre_shuffle = plan.rpartition("Exchange")
    assert set(get_shuffle_keys(plan)[0]) == {
        "user_id",
        "item_id",
        "vendor",
        "amount",
        "digest",
    }
    assert "HashAggregate" in pre_shuffle and not re.search(
        "last_name|first_initial|memo|category", post_shuffle
    )


def test_repeated_transactions_drop_text_and_aggregate_before_shuffle(
    spark, odd, plan_of
):
    plan = plan_of(repeated_transactions(spark, odd.folder))
    post_shuffle, _, pre_shuffle = plan.rpartition("Exchange")
    assert get_shuffle_keys(plan)[0] == ["user_id", "item_id", "digest"]
    assert "partial_count" in pre_shuffle and not re.search(
        "last_name|first_initial|memo|vendor|category", post_shuffle
    )


def test_profiles_aggregate_before_shuffle_and_compute_top_count_once(
    spark, odd, plan_of
):
    plan = plan_of(customer_purchase_profile(spark, odd.folder))
    assert get_shuffle_keys(plan) == [["user_id", "item_id"], ["user_id"]]
    assert "partial_count" in plan.rpartition("Exchange")[2]
    assert plan.count("partial_min(struct(") == 1 and "partial_max(n#" not in plan


def test_pack_blocks_adds_no_shuffle(typical, plan_of):
    ratings_df = compute_purchase_ratings(typical.transactions).selectExpr(
        "*", "false AS held_out"
    )
    assert get_shuffle_keys(plan_of(pack_blocks(ratings_df))) == get_shuffle_keys(
        plan_of(ratings_df)
    )


def test_training_reads_checkpointed_blocks_only_once(spark, odd):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    matrix = rating_matrix.RatingMatrix(compute_purchase_ratings(odd.transactions))
    files = [
        file
        for rdd_dir in set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
        for file in rdd_dir.glob("part-*")
    ]
    for file in files:
        file.write_bytes(b"made-up damage")
    assert files and train(matrix, [Objective(2)], iterations=2).losses()[0] > 0


def test_featured_vendors_join_does_not_shuffle_by_item(spark, odd, plan_of):
    assert ["item_id"] not in get_shuffle_keys(
        plan_of(featured_vendors(spark, odd.folder))
    )


def test_scoring_all_users_needs_no_join_or_shuffle(spark, typical, plan_of):
    plan = plan_of(top_offers_all_users(spark, typical.folder))
    assert "EqualTo(model_rank,8)" in plan and not re.search(
        "Exchange|Join|Cartesian", plan
    )


def test_load_feed_does_not_persist_input(odd, store, monkeypatch):
    monkeypatch.setattr(type(odd.catalog), "persist", None)
    load_feed(store, odd.feed(WIDE))
    assert (
        store.read(typed_table(WIDE)).count() + store.read(QUARANTINE).count()
        == odd.lines(WIDE).count()
    )


def test_lines_are_split_once_without_python_udfs(typical, plan_of):
    plan = plan_of(typical.arrivals(WIDE, "user_id", "item_id").filter("user_id > 0"))
    assert plan.count("split(") == 1 and not re.search("Python|Arrow|Exchange", plan)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(10_000, True), (100, False)])
def test_derived_lookup_is_broadcast_only_within_limit(
    spark, typical, plan_of, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(runtime, "_MAX_BROADCAST_NUMBERS", limit)
    plan = plan_of(temporal_holdout_split(spark, typical.folder))
    assert (
        ("BroadcastHashJoin" in plan)
        == is_broadcast
        == (["item_id"] not in get_shuffle_keys(plan))
    )


def test_user_lookup_filters_stored_ratings_before_shuffle(spark, odd, store, plan_of):
    init_ratings(store, odd.transactions)
    merge_feeds(store, [odd.feed(WIDE)])
    matched_df = store.read(RATINGS, broadcast_if_small(make_users_df(spark, 1, 7)))
    shuffle_subplans = plan_of(matched_df).split("Exchange hashpartitioning")[1:]
    assert len(shuffle_subplans) == 2 and all(
        "BroadcastHashJoin" in subplan for subplan in shuffle_subplans
    )
    assert (
        rows(matched_df)
        == [row for row in rows(store.read(RATINGS)) if row[0] in (1, 7)]
        != []
    )


def test_history_month_filter_prunes_partitions(odd, store, plan_of):
    init_history(store, odd.transactions)
    plan = plan_of(store.read(HISTORY).filter("txn_month = '2024-02'"))
    assert re.search(r"PartitionFilters: \[[^\]]*= 2024-02", plan)
