"""Test scoring and neighbour search against dense score matrices, using enough rows to span many chunks."""

import numpy as np
import pytest

from offerlab.operators import co_purchases, neighbours
from offerlab.operators.neighbours import find_similar_users
from offerlab.operators.scoring import ItemScorer
from offerlab.operators.segments import segment_users
from offerlab.runtime import BROADCAST_ITEMS_SETTING, create_local_df, setting
from tests.dense import top_k_by_score
from tests.helpers import (
    assert_rows,
    make_model,
    make_ratings_df,
    rows,
    make_vectors_df,
)

# Use small integer factors so that most scores tie.
USER_FACTORS = np.random.default_rng(0).integers(-2, 3, (2500, 3)).astype(float)
ITEM_FACTORS = np.random.default_rng(1).integers(-2, 3, (300, 3)).astype(float)
EXCLUSION_MASK = (
    np.random.default_rng(2).random((len(USER_FACTORS), len(ITEM_FACTORS))) < 0.02
)
EXCLUSION_MASK[0] = EXCLUSION_MASK[:, 0] = True


@pytest.fixture(params=[10_000, 70])
def scorer(request, spark):
    with setting(spark, BROADCAST_ITEMS_SETTING, request.param):
        return ItemScorer(make_vectors_df(spark, "item", dict(enumerate(ITEM_FACTORS))))


@pytest.fixture
def users(spark):
    return make_vectors_df(spark, "user", dict(enumerate(USER_FACTORS))).repartition(2)


@pytest.fixture
def excluded(spark):
    return create_local_df(
        spark,
        [*np.argwhere(EXCLUSION_MASK).tolist(), (5, 999), (9999, 5)],
        "user_id bigint, item_id bigint",
    )


def get_top_k_per_row(scores, eligible_mask, k):
    return [
        (row, position, *entry)
        for row in range(len(scores))
        for position, entry in enumerate(
            top_k_by_score(
                scores[row, eligible_mask[row]], np.flatnonzero(eligible_mask[row]), k
            ),
            1,
        )
    ]


def test_top_items(scorer, users, excluded):
    assert rows(scorer.top_items(users, 4, excluded)) == get_top_k_per_row(
        USER_FACTORS @ ITEM_FACTORS.T, ~EXCLUSION_MASK, 4
    )


def test_top_users(scorer, users, excluded):
    top_users = rows(
        scorer.top_users(users, 4, excluded),
        "item_id",
        "position",
        "user_id",
        "score",
        "n_eligible",
    )
    n_eligible = (~EXCLUSION_MASK).sum(axis=0)
    assert top_users == [
        (*row, n_eligible[row[0]])
        for row in get_top_k_per_row(
            ITEM_FACTORS @ USER_FACTORS.T, ~EXCLUSION_MASK.T, 4
        )
    ]


def test_scorer_returns_empty_results_without_items(spark, users, excluded):
    scorer = ItemScorer(make_vectors_df(spark, "item", {}))
    assert rows(scorer.shortlists(users, 4, excluded)) == [
        (user, []) for user in range(len(USER_FACTORS))
    ]
    assert rows(scorer.top_users(users, 4)) == rows(scorer.rank_all(users)) == []


def test_neighbour_search_handles_many_duplicate_vectors(spark):
    vectors = np.random.default_rng(3).normal(size=(3000, 8))
    vectors[::3] = vectors[0]
    neighbour_rows = rows(
        find_similar_users(
            make_vectors_df(spark, "user", dict(enumerate(vectors))),
            8,
            k=5,
            leaf_size=128,
        )
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -np.inf)
    user_ids, _, neighbour_ids, similarities = map(np.array, zip(*neighbour_rows))
    assert (
        len(set(zip(user_ids, neighbour_ids)))
        == len(neighbour_rows)
        == 5 * len(vectors)
    )
    np.testing.assert_allclose(
        similarities, cosines[user_ids, neighbour_ids], atol=1e-9
    )
    assert np.mean(similarities >= np.sort(cosines)[user_ids, -5] - 1e-9) >= 0.92


def make_random_user_factors(spark, n_users):
    return make_vectors_df(
        spark,
        "user",
        dict(enumerate(np.random.default_rng(4).normal(size=(n_users, 8)))),
    )


def test_neighbour_search_is_independent_of_parallelism(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_LEAVES_PER_CELL", 2)
    results = []
    for n_tasks in (1, 7):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", n_tasks)
        with (
            setting(spark, "spark.sql.shuffle.partitions", n_tasks),
            setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"),
        ):
            results.append(
                rows(
                    find_similar_users(
                        make_random_user_factors(spark, 900).repartition(n_tasks),
                        8,
                        3,
                        0.9,
                        leaf_size=128,
                    )
                )
            )
    assert results[0] == results[1] and len(results[0]) == 2700


@pytest.mark.parametrize("n_users", [2, 11])
def test_neighbour_search_returns_all_pairs_for_small_inputs(spark, n_users):
    pairs = rows(
        find_similar_users(make_random_user_factors(spark, n_users), 8, k=10),
        "user_id",
        "neighbour_id",
    )
    assert pairs == [
        (user, neighbour)
        for user in range(n_users)
        for neighbour in range(n_users)
        if neighbour != user
    ]


def test_neighbour_search_raises_below_target_recall(spark):
    with pytest.raises(RuntimeError, match="2 trees reach a recall of only"):
        find_similar_users(
            make_random_user_factors(spark, 500), 8, k=3, leaf_size=8, max_trees=2
        )


def test_blockwise_co_purchase_offers_match_broadcast_result(spark, monkeypatch):
    monkeypatch.setattr(co_purchases, "_USERS_PER_GROUP", (1, 100))
    purchase_mask = np.random.default_rng(5).random((400, 60)) < 1 / np.arange(1, 61)
    ratings_df = make_ratings_df(
        spark,
        [
            (user, item, 1.0 + user % 3)
            for user, item in np.argwhere(purchase_mask).tolist()
        ],
    )
    expected = rows(co_purchases.affinity_offers(ratings_df))
    with setting(spark, BROADCAST_ITEMS_SETTING, 25):
        assert_rows(co_purchases.affinity_offers(ratings_df), expected)


def test_segment_count_is_capped_by_distinct_vectors(spark):
    model = make_model(spark, 2, {9: [0, 1], 4: [0, 0], 5: [0, 1], 6: [-0.0, 0]}, {})
    segmentation = segment_users(model, k=3)
    assert rows(segmentation.members) == [
        (4, 1, 0.0),
        (5, 2, 0.0),
        (6, 1, 0.0),
        (9, 2, 0.0),
    ]
    assert rows(segmentation.centres) == [(1, 2, [0, 0], None), (2, 2, [0, 1], None)]


def test_no_empty_segments_when_most_vectors_are_identical(spark):
    vectors = dict.fromkeys(range(500), [1.0, 1.0]) | {
        500 + step: [1.0, 1 + step * 1e-9] for step in range(1, 7)
    }
    sizes = rows(
        segment_users(make_model(spark, 2, vectors, {1: [1, 0]}), k=4).centres,
        "segment",
        "n_users",
    )
    assert [segment for segment, _ in sizes] == [1, 2, 3, 4] and sum(
        size for _, size in sizes
    ) == len(vectors)
