"""Test online learning against a dense recomputation and on held-out purchases."""

from collections import Counter

import numpy as np
import pytest

from offerlab.operators.candidates import candidate_items
from offerlab.operators.evaluation import ranking_metrics
from offerlab.operators.ratings import bought_pairs, compute_purchase_ratings
from offerlab.operators.recommender import Recommender
from offerlab.operators.training import fit
from offerlab.plans.common import copy_offer_store
from offerlab.plans.streams import stream_online_model_updates
from offerlab.sources.layouts import WIDE
from offerlab.sources.models import load_model
from offerlab.sources.warehouse import Warehouse
from offerlab.streaming.online import train_online
from offerlab.streaming.replay import replay
from tests.dense import DenseALS, top_k_by_score, stack_vectors
from tests.helpers import FileStreamSource, assert_rows, rows

RANK = 8


def rated(pairs):
    counts = Counter(pairs)
    n_items = Counter(user for user, _ in counts)
    return [
        (user, item, count / n_items[user]) for (user, item), count in counts.items()
    ]


def compute_dense_update(
    user_factors, item_factors, initial_item_factors, history, active_users
):
    """Apply one batch in place, building the item normal equations from the full history instead of running sums."""
    active_als = DenseALS.of(
        [triple for triple in rated(history) if triple[0] in active_users], item_factors
    )
    user_factors.update(
        zip(
            active_als.user_ids,
            active_als.best_users(
                stack_vectors(item_factors, active_als.item_ids, RANK)
            ),
        )
    )
    known_als = DenseALS.of(
        [triple for triple in rated(history) if triple[0] in user_factors]
    )
    seen_factors = stack_vectors(user_factors, known_als.user_ids, RANK)
    unseen_factors = stack_vectors(
        user_factors, user_factors.keys() - set(known_als.user_ids), RANK
    )
    for item, ratings in zip(known_als.item_ids, known_als.ratings.T):
        weighted = seen_factors.T * (1 + ratings)
        unseen_gram = unseen_factors.T @ unseen_factors
        lhs = (
            weighted @ seen_factors
            + unseen_gram
            + 0.01 * np.count_nonzero(ratings) * np.eye(RANK)
        )
        item_factors[item] = np.linalg.solve(
            lhs,
            weighted @ (ratings > 0)
            + unseen_gram @ stack_vectors(initial_item_factors, [item], RANK)[0],
        )


def test_incremental_updates_match_full_recomputation(spark, tmp_path, odd):
    store = copy_offer_store(odd)
    source = FileStreamSource(spark, tmp_path, "user_id bigint, item_id bigint")
    user_factors, item_factors, initial_item_factors = (
        dict(rows(factors_df))
        for factors_df in (odd.model().users, odd.model().items, odd.model().items)
    )
    pairs = [
        pair
        for pair in rows(odd.transactions, "user_id", "item_id")
        if None not in pair
    ]
    catalog, expected_offers, history = rows(odd.catalog), rows(odd.stored_offers), []
    for batch in (pairs[:400:2], pairs[1:400:2] + pairs[400::2], pairs[401::2]):
        source.run(
            lambda stream: train_online(stream, store, odd.model(), odd.catalog), batch
        )
        history += batch
        compute_dense_update(
            user_factors,
            item_factors,
            initial_item_factors,
            history,
            {user for user, _ in batch},
        )
        candidates = sorted(
            {item for user, item in history if user != 0} & item_factors.keys()
        )
        for user in {user for user, _ in batch} & user_factors.keys():
            top_scores = dict(
                top_k_by_score(
                    stack_vectors(item_factors, candidates, RANK) @ user_factors[user],
                    candidates,
                    10,
                )
            )
            expected_offers = [offer for offer in expected_offers if offer[0] != user]
            expected_offers += [
                (user, text, top_scores[item])
                for item, text in catalog
                if item in top_scores
            ]
    model = load_model(store)
    for factors_df, expected in (
        (model.users, user_factors),
        (model.items, item_factors),
    ):
        actual = dict(rows(factors_df))
        assert actual.keys() == expected.keys()
        np.testing.assert_allclose(
            stack_vectors(actual, actual, RANK),
            stack_vectors(expected, actual, RANK),
            atol=1e-8,
        )
    assert_rows(store.offers(), expected_offers, tolerance=1e-8)


def test_single_pass_ndcg_beats_stale_model_and_is_close_to_retraining(typical):
    store = copy_offer_store(typical)
    candidates_df = candidate_items(typical.transactions)
    replay(
        typical.transactions,
        lambda stream: train_online(stream, store, typical.model(), typical.catalog),
    )
    holdout_df = bought_pairs(typical.arrivals(WIDE, "user_id", "item_id"))
    stale_ndcg, online_ndcg, retrained_ndcg = (
        ranking_metrics(Recommender(model, candidates_df), holdout_df)
        .first()
        .ndcg_at_10
        for model in (
            typical.model(),
            load_model(store),
            fit(compute_purchase_ratings(typical.transactions)),
        )
    )
    assert online_ndcg > stale_ndcg and online_ndcg > 0.9 * retrained_ndcg


@pytest.mark.parametrize("warehouse", ["odd", "single_row", "empty"], indirect=True)
def test_updates_offers_only_for_users_with_purchases(spark, warehouse):
    data = Warehouse(spark, warehouse)
    offers = rows(stream_online_model_updates(spark, warehouse))
    active_users = {user for user, _ in rows(bought_pairs(data.transactions))}
    inactive_user_offers = [
        offer for offer in rows(data.stored_offers) if offer[0] not in active_users
    ]
    assert [
        offer for offer in offers if offer[0] not in active_users
    ] == inactive_user_offers
    assert {text for user, text, _ in offers if user in active_users} <= {
        text for _, text in rows(data.catalog)
    }
