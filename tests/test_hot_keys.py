"""Tests that Spark can split a shuffled hot key, holding a third of all rows, across multiple tasks."""

from collections import Counter
from contextlib import ExitStack

import pytest
from pyspark.sql import functions as F

from offerlab import runtime
from offerlab.jobs.history import HISTORY, init_history
from offerlab.operators.categories import infer_items
from offerlab.operators.evaluation import residuals
from offerlab.operators.model import FactorModel
from offerlab.runtime import setting

N_ROWS = 60_000

# Lower the thresholds so Spark treats this small dataset as too large to broadcast or process in one task.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.files.minPartitionNum": 16,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame of ``id``, ``rating`` and ``key``, where ``key`` is 0 in every third row."""
    with ExitStack() as stack:
        for name, value in LARGE_DATA_CONF.items():
            stack.enter_context(setting(spark, name, value))
        yield spark.range(0, N_ROWS, 1, 16).selectExpr(
            "id", "sin(id) AS rating", "IF(id % 3 = 0, 0, id % 499) AS key"
        )


def assert_not_skewed(df, n_rows, partition_expr):
    partition_sizes = Counter(
        df.withColumn("place", partition_expr).toArrow()["place"].to_pylist()
    ).values()
    assert sum(partition_sizes) == n_rows and max(partition_sizes) < n_rows / 8


def test_scoring_splits_skewed_item_across_tasks(spark, skewed):
    users = spark.range(N_ROWS).selectExpr(
        "id AS user_id", "array(cos(id)) AS features"
    )
    model = FactorModel(
        1, users, spark.range(499).selectExpr("id AS item_id", "array(1D) AS features")
    )
    scored_df = residuals(
        model, skewed.selectExpr("id AS user_id", "key AS item_id", "rating")
    )
    assert_not_skewed(scored_df, N_ROWS, F.spark_partition_id())


def test_history_write_splits_skewed_month_across_tasks(odd, store, skewed):
    purchases = skewed.selectExpr(
        "id AS user_id",
        "rating AS amount",
        "date'2024-01-01' + int(key * 3) AS txn_date",
    )
    init_history(
        store,
        purchases.unionByName(odd.transactions.limit(0), allowMissingColumns=True),
    )
    assert_not_skewed(store.read(HISTORY), N_ROWS, F.input_file_name())


def test_item_inference_splits_skewed_vendor_across_tasks(spark, skewed, monkeypatch):
    monkeypatch.setattr(runtime, "_MAX_BROADCAST_NUMBERS", 0)
    labeled_df = skewed.selectExpr(
        "id", "rating", "string(key) AS vendor", "string(key) AS category", "key"
    )
    transactions = labeled_df.withColumnRenamed("key", "item_id").union(
        labeled_df.withColumn("key", F.lit(None))
    )
    assert_not_skewed(infer_items(transactions), N_ROWS, F.spark_partition_id())
