"""Tests for data skew handling and recovery from executor loss."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from offerlab.llm import queries
from offerlab.llm.components import find_hubs, large_star, small_star
from offerlab.llm.frames import skew_aware_lookup, checkpoint_to_parquet
from offerlab.runtime import setting
from tests.helpers import rows
from tests.llm.helpers import make_docs_df, random_text, write_corpus
from tests.test_lost_executors import simulate_executor_loss


@pytest.fixture
def plain_shuffles(spark):
    """Disable automatic broadcast joins and adaptive query execution so Spark cannot mitigate skew itself."""
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        yield


def test_lookup_spreads_hot_key_across_partitions(spark, plain_shuffles):
    skewed = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = checkpoint_to_parquet(
        skewed.groupBy("key")
        .agg(F.count("*").alias("copies"))
        .selectExpr("*", "-key AS value"),
        "table",
    )
    actual = rows(
        skew_aware_lookup(skewed, lookup_df, "key", "value", F.col("id")).select(
            "*", F.spark_partition_id()
        )
    )
    assert all(value == -key for _, key, value, _ in actual)
    assert (
        len(actual) == 30_000
        and max(Counter(row[-1] for row in actual).values()) < 4200
    )


@pytest.mark.parametrize("step", [large_star, small_star])
@pytest.mark.parametrize("centre", [0, 15_000, 30_000])
def test_star_step_spreads_hub_edges_across_partitions(
    spark, plain_shuffles, step, centre
):
    leaves = spark.range(30_001).filter(F.col("id") != centre)
    edges = leaves.selectExpr(
        f"greatest(id, {centre}) AS high", f"least(id, {centre}) AS low"
    )
    actual = rows(step(edges, find_hubs(edges)).select("*", F.spark_partition_id()))
    assert (
        len(actual) == 30_000
        and max(Counter(row[-1] for row in actual).values()) < 4200
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.deduplicated_passages,
        queries.simhash_groups,
        queries.shard_placement,
        queries.surrogate_texts,
    ],
)
def test_recomputes_from_shared_storage_after_executor_loss(spark, tmp_path, query):
    # The IP addresses are synthetic.
    docs = [
        (doc_id, f"{random_text(doc_id % 7, 20)} 192.0.2.{doc_id % 3}")
        for doc_id in range(60)
    ]
    result = query(spark, write_corpus(tmp_path, documents=make_docs_df(spark, docs)))
    before = sorted(result.collect())
    simulate_executor_loss(spark)
    assert sorted(result.collect()) == before and len(before) == 60
