"""Rating matrix storage for iterative jobs."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlab.functions.blocks import (
    MAX_BLOCK_RATINGS,
    count_ratings_per_item,
    pack_blocks,
)
from offerlab.runtime import (
    collect_if_small,
    materialize,
    max_broadcast_items,
    choose_task_count,
)

# Each task emits partial sums for every item. With fewer ratings, transferring them costs more than computing them.
MIN_RATINGS_PER_TASK = 80_000
MAX_RATINGS_PER_TASK = 20_000_000


class RatingMatrix:
    """One positive rating per user-item pair, materialized in shared storage.

    Ratings whose ``subset`` is 'validation' are flagged ``held_out``.

    ``items`` holds (item_id, n_ratings, n_held_out). With at most ``max_items`` items, each task can keep
    per-item state in memory and ``is_packed`` is true: jobs scan ``blocks``, and ``item_ids`` lists all ids
    in ascending order. Otherwise, jobs join against ``rows``.
    """

    def __init__(self, ratings: DataFrame, max_items: int = MAX_BLOCK_RATINGS):
        spark = ratings.sparkSession
        is_held_out = (
            F.col("subset") == "validation"
            if "subset" in ratings.columns
            else F.lit(False)
        )
        self._ratings = ratings.filter("rating > 0").select(
            "user_id", "item_id", "rating", is_held_out.alias("held_out")
        )
        self.max_items = min(max_items, max_broadcast_items(spark), MAX_BLOCK_RATINGS)
        blocks = materialize(pack_blocks(self._ratings), keep=True)
        item_counts = collect_if_small(count_ratings_per_item(blocks), self.max_items)
        self.is_packed = item_counts is not None
        if self.is_packed:
            self.items = spark.createDataFrame(item_counts)
            self.blocks = _repartition_blocks(
                blocks, int(item_counts["n_ratings"].to_numpy().sum())
            )
            self.item_ids = item_counts["item_id"].sort().to_numpy()
        else:
            self.items = materialize(count_ratings_per_item(blocks))
            self.blocks = self.item_ids = None

    @cached_property
    def rows(self) -> DataFrame:
        """The ratings as (user_id, item_id, rating, held_out)."""
        return materialize(self._ratings, keep=True)

    def count_users(self) -> int:
        """Count the users with at least one rating."""
        if self.is_packed:
            return self.blocks.selectExpr("coalesce(sum(n_users), 0)").first()[0]
        return self.rows.select("user_id").distinct().count()

    def count_training_ratings(self) -> int:
        """Count the ratings that are not held out."""
        return self.items.selectExpr(
            "coalesce(sum(n_ratings - n_held_out), 0)"
        ).first()[0]


def _repartition_blocks(blocks: DataFrame, n_ratings: int) -> DataFrame:
    """Repartition blocks by compute cost per pass, since the upstream shuffle sized partitions only by bytes."""
    n_tasks = choose_task_count(
        blocks.sparkSession, n_ratings, MIN_RATINGS_PER_TASK, MAX_RATINGS_PER_TASK
    )
    if n_tasks >= 2 * blocks.rdd.getNumPartitions():
        return materialize(blocks.repartition(n_tasks), keep=True)
    return blocks.coalesce(n_tasks)
