"""Test ALS training against a dense reference implementation and Spark ML's ALS."""

from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from offerlab.functions import blocks, heavy_ratings
from offerlab.jobs.train import train_on_rating_files, train_with_checkpoints
from offerlab.operators import rating_matrix
from offerlab.operators.equations import (
    Objective,
    solve_item_vectors,
    solve_user_vectors,
)
from offerlab.operators.rating_matrix import RatingMatrix
from offerlab.operators.selection import RankSearch, fit_best_rank, search_ranks
from offerlab.operators.splits import get_train_validation, assign_subset
from offerlab.operators.training import fit, create_trainer
from offerlab.runtime import setting
from offerlab.sources.feeds import Feed
from offerlab.sources.layouts import RATING
from offerlab.sources.store import Store
from tests.dense import DenseALS, top_k_by_score, stack_vectors
from tests.helpers import make_ratings_df, rows, make_vectors_df, write_lines

N_TASTES = 3


@pytest.fixture(scope="module")
def triples():
    """Users rate most items in their preference group. User 0 rates every item, and every user rates item 0."""
    rng = np.random.default_rng(0)
    return [
        (user, item, float(rng.uniform(0.1, 3)))
        for user in range(90)
        for item in range(24)
        if user == 0
        or item == 0
        or rng.random() < (0.8 if user % N_TASTES == item % N_TASTES else 0.03)
    ]


def collect_feature_matrix(vectors_df):
    return np.array([features for _, features in rows(vectors_df)])


def make_random_item_factors(rank):
    return dict(enumerate(np.random.default_rng(1).normal(size=(22, rank))))


def test_jointly_trained_objectives_match_dense_reference(spark, either_way, triples):
    objectives = [Objective(2), Objective(4, penalty=0.3, alpha=15.0)]
    initial_factors = make_random_item_factors(4)
    ratings = RatingMatrix(make_ratings_df(spark, triples))
    trainer = create_trainer(
        ratings, objectives, make_vectors_df(spark, "item", initial_factors)
    )
    trainer.step()
    trainer.step()
    for objective, model, loss in zip(
        objectives, trainer.models(), trainer.losses(), strict=True
    ):
        dense = DenseALS.of(triples, penalty=objective.penalty, alpha=objective.alpha)
        user_factors, item_factors = dense.iterate(
            stack_vectors(initial_factors, dense.item_ids, 4)[:, : objective.rank], 2
        )
        np.testing.assert_allclose(
            collect_feature_matrix(model.users), user_factors, atol=1e-9
        )
        np.testing.assert_allclose(
            collect_feature_matrix(model.items), item_factors, atol=1e-9
        )
        assert loss == pytest.approx(dense.loss(user_factors, item_factors), rel=1e-9)


def test_factors_match_spark_ml_given_same_initialization(spark, triples):
    ratings_df = make_ratings_df(spark, triples)
    als = ALS(
        rank=4,
        regParam=0.01,
        alpha=1.0,
        implicitPrefs=True,
        userCol="user_id",
        itemCol="item_id",
        seed=0,
    )
    initial_model, expected_model = (
        als.setNumBlocks(2).setMaxIter(iterations).fit(ratings_df)
        for iterations in (1, 10)
    )
    trainer = create_trainer(
        RatingMatrix(ratings_df),
        [Objective(4)],
        initial_model.itemFactors.toDF("item_id", "features"),
    )
    for _ in range(9):
        trainer.step()
    (model,) = trainer.models()
    np.testing.assert_allclose(
        collect_feature_matrix(model.items),
        collect_feature_matrix(expected_model.itemFactors),
        atol=1e-4,
    )
    # Spark ML updates user factors last in each iteration, while our trainer updates item factors last.
    user_factors_df = solve_user_vectors(ratings_df, model.items, Objective(4))
    np.testing.assert_allclose(
        collect_feature_matrix(user_factors_df),
        collect_feature_matrix(expected_model.userFactors),
        atol=1e-4,
    )


def test_unrated_items_score_higher_within_user_preference_group(spark, triples):
    model = fit(make_ratings_df(spark, triples), Objective(N_TASTES))
    scores = collect_feature_matrix(model.users) @ collect_feature_matrix(model.items).T
    unrated = DenseALS.of(triples).ratings == 0
    same_group = np.equal.outer(np.arange(90) % N_TASTES, np.arange(24) % N_TASTES)
    assert np.percentile(scores[unrated & same_group], 5) > np.percentile(
        scores[unrated & ~same_group], 95
    )


def solve_item_factors_exactly(dense, user_factors, item_index):
    """Solve for one item's factors by Gauss-Jordan elimination, using fractions to stay exact for any weight."""
    to_fraction = np.vectorize(Fraction, otypes=[object])
    ratings = to_fraction(dense.ratings[:, item_index])
    vectors = to_fraction(user_factors)
    rank = user_factors.shape[1]
    ridge = to_fraction(dense.penalty * np.count_nonzero(ratings) * np.eye(rank))
    weighted = vectors.T * (1 + ratings)
    augmented = np.column_stack([weighted @ vectors + ridge, weighted @ (ratings > 0)])
    for pivot in range(rank):
        pivot_row = augmented[pivot] / augmented[pivot, pivot]
        augmented -= np.outer(augmented[:, pivot], pivot_row)
        augmented[pivot] = pivot_row
    return augmented[:, -1].astype(float)


def test_fit_with_heavy_ratings_matches_exact_solution(
    spark, either_way, triples, monkeypatch
):
    monkeypatch.setattr(blocks, "MAX_BLOCK_RATINGS", 60)
    # Users 90 and 91 have identical ratings.
    heavy_triples = [
        (1, 24, 1e15),
        (2, 25, 1e28),
        (90, 1, 1e300),
        (91, 1, 1e300),
        (92, 2, 1.7e308),
        (93, 3, 2e6),
    ]
    dense = DenseALS.of(triples + heavy_triples)
    model = fit(
        make_ratings_df(spark, triples + heavy_triples), Objective(3), iterations=1
    )
    user_factors = collect_feature_matrix(model.users)
    item_factors = collect_feature_matrix(model.items)
    np.testing.assert_allclose(
        item_factors,
        [solve_item_factors_exactly(dense, user_factors, item) for item in range(26)],
        atol=1e-7,
    )


def test_overdetermined_heavy_ratings_match_exact_solution(spark):
    heavy_triples = [
        (user, item, weight * 3.0**user)
        for item, weight in enumerate((1e15, 1e28, 1e300))
        for user in range(7)
    ]
    user_factors = np.random.default_rng(2).normal(size=(7, 3))
    ratings_df = make_ratings_df(spark, heavy_triples).repartition(3)
    user_factors_df = make_vectors_df(spark, "user", dict(enumerate(user_factors)))
    expected = [
        solve_item_factors_exactly(DenseALS.of(heavy_triples), user_factors, item)
        for item in range(3)
    ]
    np.testing.assert_allclose(
        collect_feature_matrix(
            solve_item_vectors(ratings_df, user_factors_df, Objective(3))
        ),
        expected,
        atol=1e-12,
    )


def test_heavy_rating_path_matches_dense_factors_and_loss(
    spark, either_way, triples, monkeypatch
):
    monkeypatch.setattr(heavy_ratings, "_HEAVY_FROM", 1.0)
    dense = DenseALS.of(triples)
    initial_factors = make_random_item_factors(3)
    ratings = RatingMatrix(make_ratings_df(spark, triples))
    trainer = create_trainer(
        ratings, [Objective(3)], make_vectors_df(spark, "item", initial_factors)
    )
    trainer.step()
    user_factors, item_factors = dense.iterate(
        stack_vectors(initial_factors, dense.item_ids, 3), 1
    )
    np.testing.assert_allclose(
        collect_feature_matrix(trainer.models()[0].items), item_factors, atol=1e-9
    )
    assert trainer.losses() == [
        pytest.approx(dense.loss(user_factors, item_factors), rel=1e-9)
    ]


def test_training_converges_on_file_with_heavy_ratings(tmp_path, store, triples):
    ratings = [*triples, (90, 1, 1e15), (91, 2, 1e28)]
    path = write_lines(
        tmp_path / "ratings.csv", [",".join(map(str, rating)) for rating in ratings]
    )
    dense = DenseALS.of(ratings)
    model = train_on_rating_files(store, Feed(path, RATING))
    user_factors = collect_feature_matrix(model.users)
    item_factors = collect_feature_matrix(model.items)
    transposed = replace(dense, ratings=dense.ratings.T)
    next_user_factors = np.array(
        [
            solve_item_factors_exactly(transposed, item_factors, user)
            for user in range(92)
        ]
    )
    next_item_factors = np.array(
        [
            solve_item_factors_exactly(dense, next_user_factors, item)
            for item in range(24)
        ]
    )
    assert (
        0.98 * dense.loss(user_factors, item_factors)
        < dense.loss(next_user_factors, next_item_factors)
        < len(ratings)
    )


def test_fit_depends_on_seed_but_not_partitioning(spark, triples):
    ratings_df = make_ratings_df(spark, triples)
    runs = [(ratings_df, 0), (ratings_df.repartition(7), 0), (ratings_df, 1)]
    baseline, repartitioned, reseeded = (
        collect_feature_matrix(fit(df, Objective(3), 2, seed).items)
        for df, seed in runs
    )
    np.testing.assert_allclose(baseline, repartitioned, atol=1e-10)
    assert not np.allclose(baseline, reseeded, atol=1e-3)


def test_best_rank_is_refitted_on_train_and_validation_ratings(spark, triples):
    ratings_df = make_ratings_df(spark, triples)
    rank_search = RankSearch((1, N_TASTES, 20))
    assert [
        trial.chosen
        for trial in search_ranks(RatingMatrix(assign_subset(ratings_df)), rank_search)
    ] == [False, True, False]
    model = fit_best_rank(ratings_df, rank_search)
    assert model.rank == N_TASTES
    np.testing.assert_allclose(
        collect_feature_matrix(model.items),
        DenseALS.of(triples).best_items(collect_feature_matrix(model.users)),
        atol=1e-9,
    )


def test_resume_skips_completed_iterations_and_rejects_changed_objective(
    spark, tmp_path, triples
):
    ratings = RatingMatrix(make_ratings_df(spark, triples))
    initial_factors_df = make_vectors_df(spark, "item", make_random_item_factors(2))
    for iterations in (1, 3, 3):
        train_with_checkpoints(
            Store(spark, tmp_path),
            ratings,
            initial_factors_df,
            Objective(2),
            iterations,
        )
    assert Store(spark, tmp_path).version == 3
    with pytest.raises(ValueError, match="was trained for"):
        train_with_checkpoints(
            Store(spark, tmp_path),
            ratings,
            initial_factors_df,
            Objective(2, alpha=5.0),
            4,
        )


@pytest.mark.parametrize("coalesced", [False, True])
def test_holdout_training_across_tasks_and_blocks_matches_dense_reference(
    spark, either_way, triples, monkeypatch, coalesced
):
    monkeypatch.setattr(blocks, "MAX_BLOCK_RATINGS", 30)
    monkeypatch.setattr(rating_matrix, "MIN_RATINGS_PER_TASK", 1)
    # These new users and items have one rating each, so some appear only in the validation set.
    singleton_ratings = [
        triple
        for new_id in range(100, 110)
        for triple in ((new_id, 1, 2.0), (1, new_id, 0.5))
    ]
    split_df = assign_subset(
        make_ratings_df(spark, triples + singleton_ratings), validation_share=0.4
    )
    initial_factors = make_random_item_factors(3)
    initial_factors_df = make_vectors_df(spark, "item", initial_factors)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", coalesced):
        trainer = create_trainer(
            RatingMatrix(split_df), [Objective(3)], initial_factors_df, hold_out=True
        )
        trainer.step()
        trainer.step()
    train_rows, validation_rows = map(rows, get_train_validation(split_df))
    dense, (model,) = DenseALS.of(train_rows), trainer.models()
    user_factors, item_factors = dense.iterate(
        stack_vectors(initial_factors, dense.item_ids, 3), 2
    )
    scorable = [
        (dense.user_ids.index(user), dense.item_ids.index(item), rating)
        for user, item, rating in validation_rows
        if user in dense.user_ids and item in dense.item_ids
    ]
    errors = [
        user_factors[row] @ item_factors[column] - rating
        for row, column, rating in scorable
    ]
    unrated_scores = np.where(
        dense.ratings > 0, -np.inf, (user_factors[:, None] * item_factors).sum(axis=2)
    )
    hits = [
        column
        in dict(top_k_by_score(unrated_scores[row], range(len(item_factors)), 10))
        for row, column, _ in scorable
    ]
    assert len(dense.user_ids) < 100 and len(dense.item_ids) < 34
    np.testing.assert_allclose(
        collect_feature_matrix(model.users), user_factors, atol=1e-9
    )
    np.testing.assert_allclose(
        collect_feature_matrix(model.items), item_factors, atol=1e-9
    )
    assert trainer.losses() == [
        pytest.approx(dense.loss(user_factors, item_factors), rel=1e-9)
    ]
    assert trainer.validation_errors() == [
        (len(errors), pytest.approx(np.mean(np.square(errors)), rel=1e-9))
    ]
    assert trainer.validation_recalls() == [
        (len(hits), pytest.approx(np.mean(hits), rel=1e-9))
    ]


def test_pack_blocks_respects_size_limit_and_splits_only_oversized_users(
    spark, triples, monkeypatch
):
    monkeypatch.setattr(blocks, "MAX_BLOCK_RATINGS", 20)
    ratings_df = make_ratings_df(spark, triples).selectExpr(
        "*", "rating > 2 AS held_out"
    )
    rating_blocks = list(
        blocks.unpack_blocks(blocks.pack_blocks(ratings_df).toArrow().to_batches())
    )
    unpacked_rows = [
        rating
        for block in rating_blocks
        for rating in zip(
            block.user_ids[block.rows],
            block.item_ids[block.columns],
            block.ratings,
            block.held_out,
        )
    ]
    assert (
        sorted(unpacked_rows) == rows(ratings_df)
        and max(len(block.ratings) for block in rating_blocks) == 20
    )
    assert sorted(user for block in rating_blocks for user in block.user_ids) == [
        0,
        *range(90),
    ]


@pytest.mark.parametrize("settings", [{"rank": 0}, {"penalty": 0.0}, {"alpha": -1.0}])
def test_objective_rejects_settings_without_unique_minimum(settings):
    with pytest.raises(ValueError):
        Objective(**settings)
