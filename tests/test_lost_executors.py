"""Tests that jobs produce the same result when all executor state is lost mid-run."""

import numpy as np

from offerlab.jobs.ingest import new_files, typed_table
from offerlab.operators import rating_matrix
from offerlab.operators.equations import Objective
from offerlab.operators.numbering import with_row_index
from offerlab.operators.rating_matrix import RatingMatrix
from offerlab.operators.ratings import compute_purchase_ratings
from offerlab.operators.training import create_trainer
from offerlab.runtime import setting
from offerlab.sources.feeds import Feed
from offerlab.sources.layouts import RATING
from tests.dense import DenseALS, stack_vectors
from tests.helpers import rows, write_lines


def simulate_executor_loss(spark):
    """Drop all cached blocks and shuffle output, as on executor loss. Return the number of cached RDDs dropped."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    rdd_ids = list(spark.sparkContext._jsc.getPersistentRDDs())
    for rdd_id in rdd_ids:
        spark_env.blockManager().master().removeRdd(rdd_id, True)
    return len(rdd_ids)


def test_line_numbers_are_stable_when_files_are_reread(spark, tmp_path, store):
    feed = Feed(
        write_lines(
            tmp_path / "ratings.csv", [f"{number},1,1" for number in range(1, 501)]
        ),
        RATING,
    )
    with setting(spark, "spark.sql.files.maxPartitionBytes", 700), new_files(
        store, [feed]
    ) as (commit, loaded_df):
        commit.wait()
        # With fewer executors, a new plan would split the file at different offsets.
        spark.conf.set("spark.sql.files.maxPartitionBytes", 1100)
        assert simulate_executor_loss(spark) > 0
        commit.append(typed_table(RATING), loaded_df)
    assert rows(store.read(typed_table(RATING)), "line_no", "user_id") == [
        (number, number) for number in range(1, 501)
    ]


def test_training_recovers_from_shared_storage(spark, either_way, odd, monkeypatch):
    monkeypatch.setattr(rating_matrix, "MIN_RATINGS_PER_TASK", 1)
    ratings = compute_purchase_ratings(odd.transactions)
    initial_item_vectors = odd.model().items
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        trainer = create_trainer(
            RatingMatrix(ratings), [Objective(8)], initial_item_vectors
        )
        for _ in range(2):
            trainer.step()
            simulate_executor_loss(spark)
    dense_als, (model,) = DenseALS.of(rows(ratings)), trainer.models()
    expected = dense_als.iterate(
        stack_vectors(dict(rows(initial_item_vectors)), dense_als.item_ids, 8), 2
    )
    for vectors, matrix in zip((model.users, model.items), expected):
        np.testing.assert_allclose(
            [features for _, features in rows(vectors)], matrix, atol=1e-9
        )


def test_row_indexes_remain_contiguous(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        indexed_df = with_row_index(
            spark.range(900).selectExpr("id", "id % 3 AS side").repartition(5),
            ["id"],
            ["side"],
        )
    simulate_executor_loss(spark)
    assert rows(indexed_df, "id", "row_index") == [
        (number, number // 3) for number in range(900)
    ]
