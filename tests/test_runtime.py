"""Test scratch paths, collect limits, task counts and caching."""

from types import SimpleNamespace

import pytest

from offerlab.runtime import (
    CHECKPOINT_SETTING,
    cached,
    collect_if_small,
    new_scratch_path,
    get_shared_folder,
    choose_task_count,
)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "trial")
    second_path = new_scratch_path(spark, "trial")
    assert first_path != second_path and first_path.startswith(
        spark.conf.get(CHECKPOINT_SETTING)
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_if_small_returns_none_above_limit(spark):
    assert collect_if_small(spark.range(5), 5).num_rows == 5
    assert collect_if_small(spark.range(10**15), 5) is None


def test_task_count_scales_with_row_count(spark):
    assert [
        choose_task_count(spark, n_rows, 10, 1000) for n_rows in (0, 19, 10**9)
    ] == [1, 1, 10**6]


def test_cached_coalesces_small_df_and_restores_session_state(spark):
    original_conf = spark.conf.getAll
    counts_df = spark.range(100).selectExpr("id % 50 AS id").groupBy("id").count()
    with cached(counts_df):
        with cached(counts_df):
            assert counts_df.select("id").rdd.getNumPartitions() == 1
        assert counts_df.storageLevel.useMemory
    assert not counts_df.storageLevel.useMemory and spark.conf.getAll == original_conf
