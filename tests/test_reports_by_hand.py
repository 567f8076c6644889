"""Test queries on small warehouses against hand-computed results. All purchases are synthetic."""

from datetime import date, datetime

import pytest

from offerlab.plans import campaigns, evaluation, ratings, reports, serving
from tests.helpers import assert_rows, rows
from tests.warehouses import write_warehouse

RECEIVED_AT = datetime(2025, 1, 1)
# The first two item IDs that fall in the validation split for user 1.
HELD_OUT_ITEMS = 3, 89


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: query(
        spark, str(write_warehouse(tmp_path, **tables))
    )


def bought(
    user,
    item,
    txn_date=date(2024, 1, 1),
    amount=5.0,
    vendor="SHOP",
    received=RECEIVED_AT,
):
    return user, None, None, None, amount, vendor, txn_date, item, None, received


def make_factor_rows(vectors):
    return [
        (id_, 8, [*vector, *[0.0] * (8 - len(vector))])
        for id_, vector in vectors.items()
    ]


def requests(*users):
    return [(user, RECEIVED_AT) for user in users]


def wide(*purchases, file_id=1):
    lines = (
        f"{user},a,b,c,Alder,A,,{amount},SHOP,3/4/2025,d,TEA,{item}"
        for user, item, amount in purchases
    )
    return [(file_id, line_no, line) for line_no, line in enumerate(lines, 1)]


def test_varied_offers_prefer_diverse_items_to_near_duplicates_of_top_item(run):
    basis_vectors = [
        [float(dim == axis) for dim in range(1, 8)] for axis in range(1, 8)
    ]
    diverse_vectors = [
        [0.1, *(sign * value for value in vector)]
        for sign in (1, -1)
        for vector in basis_vectors
    ][:9]
    item_vectors = {
        1: [50.0],
        2: [50.0],
        3: [49.0, 1.0],
        **dict(enumerate(diverse_vectors, 10)),
    }
    offers_df = run(
        campaigns.varied_offers,
        card_transactions=[bought(1, item) for item in item_vectors],
        user_factors=make_factor_rows({1: [1.0]}),
        item_factors=make_factor_rows(item_vectors),
        offer_requests=requests(1),
    )
    assert rows(offers_df, "position", "item_id") == list(
        enumerate([1, *range(10, 19)], 1)
    )


def test_featured_vendor_prefers_user_favourite_and_falls_back_to_most_buyers(run):
    visits = [
        (1, "OWN"),
        (1, "OWN"),
        (1, "WIDE"),
        (3, "WIDE"),
        (3, "LOYAL"),
        (3, "LOYAL"),
        (3, "LOYAL"),
        (0, "LOYAL"),
    ]
    featured_df = run(
        campaigns.featured_vendors,
        card_transactions=[bought(user, 10, vendor=vendor) for user, vendor in visits]
        + [bought(3, 20, vendor="")],
        user_factors=make_factor_rows({1: [1.0], 2: [1.0]}),
        item_factors=make_factor_rows({10: [2.0], 20: [1.0]}),
        offer_requests=requests(1, 2),
    )
    null_vendor_rows = [(user, 2, 20, None, False) for user in (1, 2)]
    assert_rows(
        featured_df,
        [(1, 1, 10, "OWN", True), (2, 1, 10, "WIDE", False), *null_vendor_rows],
    )


def test_win_back_targets_only_lapsed_recurring_purchases_of_active_users(run):
    weekly_dates = [date(2024, 10, day) for day in (1, 8, 15, 22, 22)]
    purchase_dates = {
        (1, 10): weekly_dates,
        (1, 20): weekly_dates[:3],
        (1, 30): [date(2024, month, 1) for month in (1, 4, 7, 10)],
        (1, 40): [date(2024, 12, 20)],
        (2, 10): weekly_dates,
    }
    history = [
        bought(*pair, txn_date)
        for pair, dates in purchase_dates.items()
        for txn_date in dates
    ]
    assert_rows(
        run(campaigns.win_back_offers, card_transactions=history), [(1, 10, 4, 7.0, 70)]
    )


def test_duplicate_lines_count_as_repeated_within_file_and_resent_across_files(run):
    lines = wide((1, 10, 5), (1, 10, "5.0"), (2, 10, 5)) + wide(
        (1, 10, 5), (1, 10, 5), (1, 10, 6), file_id=2
    )
    assert_rows(
        run(reports.resent_feed_lines, wide_lines=lines),
        [("wide", 1, 3, 2, 1, 0), ("wide", 2, 3, 1, 0, 2)],
    )


def test_calibration_bins_scores_for_users_with_later_purchases(run):
    calibration_df = run(
        evaluation.score_calibration,
        card_transactions=[bought(1, 10), bought(3, 20)],
        wide_lines=wide((1, 10, 5), (2, 20, 5)),
        user_factors=make_factor_rows({1: [1.0], 2: [1.125], 3: [1.0]}),
        item_factors=make_factor_rows({10: [2.0], 20: [0.25]}),
    )
    assert_rows(
        calibration_df,
        [
            (True, 10, 1, 2.0, 1, 1.0),
            (False, 10, 1, 2.25, 0, 0.0),
            (False, 3, 2, 0.265625, 1, 0.5),
        ],
    )


def test_net_ratings_deduplicate_rows_and_match_refunds_by_amount_and_vendor(run):
    history = [
        bought(1, 10),
        bought(1, 10, received=datetime(2025, 2, 1)),
        bought(1, 10, date(2024, 1, 2)),
    ]
    history += [
        bought(1, 10, date(2024, 1, 3)),
        bought(1, 10, amount=-5.0),
        bought(1, 10, amount=-4.0),
    ]
    history += [
        bought(1, 20),
        bought(1, 20, amount=-5.0, vendor=None),
        bought(1, 30),
        bought(1, 30, amount=-5.0),
    ]
    assert_rows(
        run(ratings.net_purchase_ratings, card_transactions=history),
        [(1, 10, 2, 1, 1.0), (1, 20, 1, 0, 0.5)],
    )


def test_profile_counts_duplicates_and_null_dates_and_breaks_ties_by_lowest_item_id(
    run,
):
    outlier_date = date(1970, 1, 1)
    default_date = date(2024, 1, 1)
    min_item_id = -(2**63)
    history = [
        bought(1, 5, outlier_date),
        bought(1, 10),
        bought(1, 10),
        bought(1, 20, None),
        bought(1, 20, amount=-5.0),
    ]
    history += [
        bought(0, 10, None),
        bought(0, min_item_id, None),
        bought(0, None),
        bought(2, None),
        bought(None, 10),
    ]
    assert_rows(
        run(reports.customer_purchase_profile, card_transactions=history),
        [
            (0, 2, 2, 2, min_item_id, 0.5, None, None),
            (1, 5, 3, 1, 10, 2 / 3, outlier_date, default_date),
        ],
    )


def test_drift_compares_each_month_with_previous_calendar_month(run):
    pairs_by_month = {
        1: [(1, 10), (1, 10), (1, 10), (1, 20)],
        2: [(1, 20), (2, 30)],
        4: [(2, 10)],
    }
    history = [
        bought(*pair, date(2024, month, 9))
        for month, pairs in pairs_by_month.items()
        for pair in pairs
    ]
    assert_rows(
        run(reports.category_mix_drift, card_transactions=history),
        [
            (date(2024, 1, 1), 4, 1, 2, None),
            (date(2024, 2, 1), 2, 1, 1, 0.75),
            (date(2024, 4, 1), 1, 0, 1, None),
        ],
    )


def test_offer_explanation_uses_another_category_weighted_by_rating(run):
    explanations_df = run(
        serving.explain_offers,
        card_transactions=[
            bought(1, 10),
            bought(1, 20),
            bought(1, 20),
            bought(1, 20),
            bought(2, 30),
        ],
        user_factors=make_factor_rows({1: [1.0]}),
        item_factors=make_factor_rows({10: [4.0], 20: [2.0], 30: [1.0]}),
        offer_requests=requests(1),
    )
    assert_rows(
        explanations_df,
        [
            (1, 1, 10, True, 20, 12.0),
            (1, 2, 20, True, 10, 4.0),
            (1, 3, 30, False, 20, 3.0),
        ],
    )


def test_take_up_counts_recipients_who_purchased_any_category_matching_offer_text(run):
    take_up_df = run(
        evaluation.offer_take_up,
        stored_offers=[(user, "TEA", 0.5) for user in (1, 1, 2, 3, 4)]
        + [(1, "tea", 0.5), (1, None, 0.5)],
        category_catalog=[(10, "TEA"), (11, "TEA")],
        wide_lines=wide((1, 10, 5), (1, 11, 5), (2, 10, 5), (3, 10, -5), (9, 10, 5)),
        card_transactions=[bought(2, 11)],
    )
    assert_rows(take_up_df, [("TEA", 4, 2, 1, 0.5), ("tea", 1, 0, 0, 0.0)])


def test_exposure_counts_recommendations_for_users_with_opposite_factors(run):
    exposure_df = run(
        evaluation.offer_exposure,
        card_transactions=[
            *(bought(1, item) for item in range(1, 13)),
            bought(0, 1),
            bought(0, 99),
        ],
        user_factors=make_factor_rows({1: [1.0], 2: [-1.0]}),
        item_factors=make_factor_rows({item: [float(item)] for item in range(1, 12)}),
    )
    shared_item_rows = [(item, 1, 2, 0, 1, 0.1) for item in range(2, 11)]
    assert_rows(
        exposure_df,
        [
            (1, 2, 1, 1, 0, 0.05),
            *shared_item_rows,
            (11, 1, 1, 1, 1, 0.05),
            (12, 1, 0, 0, 0, 0.0),
        ],
    )


def test_percentile_rank_counts_higher_scores_and_half_of_ties(run):
    first_item, second_item = HELD_OUT_ITEMS
    percentiles_df = run(
        evaluation.expected_percentile_rank,
        card_transactions=[bought(1, first_item)] * 3
        + [bought(1, second_item), bought(1, 1)],
        user_factors=make_factor_rows({1: [1.0]}),
        item_factors=make_factor_rows(
            {first_item: [3.0], second_item: [1.0], 1: [3.0]}
        ),
    )
    assert_rows(
        percentiles_df,
        [(8, 2, 0.625, 0.4375), (10, 0, None, None), (12, 0, None, None)],
    )
