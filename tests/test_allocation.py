"""Test allocation of limited-supply offers when there are too many users for a single task."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlab.operators import scoring
from offerlab.operators.allocation import allocate
from offerlab.runtime import BROADCAST_ITEMS_SETTING, setting
from tests.helpers import assert_rows, make_vectors_df

# Small integer factors make most scores tie.
USER_FACTORS = np.random.default_rng(0).integers(-2, 3, (1200, 3)).astype(float)
ITEM_FACTORS = np.random.default_rng(1).integers(-2, 3, (12, 3)).astype(float)


def allocate_sequentially(supply, k):
    scores = USER_FACTORS @ ITEM_FACTORS.T
    preference_rank = Counter()
    user_grants = Counter()
    item_grants = Counter()
    for user, item in sorted(np.ndindex(scores.shape), key=lambda pair: -scores[pair]):
        preference_rank[user] += 1
        if user_grants[user] < k and item_grants[item] < supply:
            user_grants[user], item_grants[item] = (
                user_grants[user] + 1,
                item_grants[item] + 1,
            )
            yield user, user_grants[user], item, float(
                scores[user, item]
            ), preference_rank[user]


@pytest.mark.parametrize("max_broadcast_items", [10_000, 5])
def test_repartitions_large_user_partition_by_candidate_list_size(
    spark, monkeypatch, max_broadcast_items
):
    monkeypatch.setattr(scoring, "_KEPT_ENTRIES_PER_TASK", (1000, 1000), raising=False)
    users_df = make_vectors_df(spark, "user", dict(enumerate(USER_FACTORS))).coalesce(1)
    with setting(spark, BROADCAST_ITEMS_SETTING, max_broadcast_items):
        grants_df = allocate(
            users_df,
            make_vectors_df(spark, "item", dict(enumerate(ITEM_FACTORS))),
            one_in=4,
            k=2,
        )
    user_partitions = (
        grants_df.select("user_id", F.spark_partition_id().alias("task"))
        .distinct()
        .collect()
    )
    assert max(Counter(row.task for row in user_partitions).values()) <= 150
    assert_rows(grants_df, allocate_sequentially(supply=300, k=2))
