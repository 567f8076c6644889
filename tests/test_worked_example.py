"""Test each pipeline stage, from raw lines to stored offers, against hand-calculated results."""

import pytest
from offerlab.operators.candidates import candidate_items, requested_users
from offerlab.operators.evaluation import MetricResult, mean_squared_error
from offerlab.operators.ratings import compute_purchase_ratings
from offerlab.operators.recommender import Recommender
from offerlab.operators.selection import select_best_trial
from offerlab.runtime import create_local_df
from offerlab.sources.layouts import (
    CATALOG,
    COMPACT,
    WIDE,
    parse_and_validate,
    select_valid_rows,
)
from tests import example
from tests.helpers import make_model, make_ratings_df, rows, make_users_df


def parse_valid_lines(spark, lines, layout):
    raw_df = create_local_df(spark, [(line,) for line in lines], "raw_line string")
    return select_valid_rows(parse_and_validate(raw_df, layout)).drop("feed")


@pytest.fixture
def recommender(spark, either_way):
    model = make_model(spark, 2, example.USER_VECTORS, example.ITEM_VECTORS)
    return Recommender(
        model, candidate_items(make_ratings_df(spark, example.RATINGS)), k=2
    )


@pytest.fixture
def requests(spark):
    return make_users_df(spark, 1, 2, 2, 9, None)


def test_wide_and_compact_layouts_parse_to_same_rows(spark):
    assert rows(parse_valid_lines(spark, example.WIDE_LINES, WIDE)) == rows(
        parse_valid_lines(spark, example.COMPACT_LINES, COMPACT)
    )


def test_ratings_count_repeats_and_refunds_normalized_by_distinct_items(spark):
    assert (
        rows(
            compute_purchase_ratings(parse_valid_lines(spark, example.WIDE_LINES, WIDE))
        )
        == example.RATINGS
    )


def test_catalog_keeps_items_without_description(spark):
    assert set(rows(parse_valid_lines(spark, example.CATALOG_LINES, CATALOG))) == set(
        example.CATALOG_ROWS
    )


def test_candidates_exclude_items_rated_only_by_placeholder_user(spark):
    assert rows(candidate_items(make_ratings_df(spark, example.RATINGS))) == [
        (10,),
        (20,),
        (30,),
        (40,),
    ]


def test_top_k_includes_purchased_items_and_breaks_ties_by_lowest_id(
    recommender, requests
):
    top_k_df = recommender.top(requested_users(requests))
    assert rows(top_k_df) == [
        (1, 1, 10, 1.0),
        (1, 2, 20, 0.5),
        (2, 1, 20, 1.0),
        (2, 2, 40, 0.75),
    ]


def test_top_k_can_exclude_purchased_items(spark, recommender, requests):
    top_k_df = recommender.top(
        requested_users(requests), unseen_in=make_ratings_df(spark, example.RATINGS)
    )
    assert rows(top_k_df) == [
        (1, 1, 30, 0.5),
        (1, 2, 40, 0.0),
        (2, 1, 40, 0.75),
        (2, 2, 30, 0.25),
    ]


def test_mean_squared_error_ignores_unknown_users_and_items(spark):
    model = make_model(spark, 2, example.USER_VECTORS, example.ITEM_VECTORS)
    validation_df = make_ratings_df(
        spark, [*example.RATINGS, (9, 10, 5.0), (1, 99, 5.0)]
    )
    assert mean_squared_error(model, validation_df) == (6, pytest.approx(10.28125 / 6))


@pytest.mark.parametrize(
    ("errors", "winner"),
    [
        ((0.2, 0.1, 0.1), 1),
        ((None, None, None), 0),
        ((None, 0.3, 0.2), 2),
        ((0.0, 0.0, 0.1), 0),
    ],
)
def test_selects_first_trial_with_lowest_error(errors, winner):
    trials = select_best_trial([MetricResult(1, error) for error in errors])
    assert [index for index, trial in enumerate(trials) if trial.chosen] == [winner]
