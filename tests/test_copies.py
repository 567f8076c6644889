"""Tests for duplicate transaction detection. All purchases, names and malformed strings are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from offerlab.operators.audits import find_pairs_with_duplicates
from offerlab.operators.ratings import compute_net_ratings
from offerlab.runtime import create_local_df
from offerlab.sources.warehouse import TRANSACTION_SCHEMA
from tests.helpers import assert_rows

PURCHASE = {
    "user_id": 1,
    "last_name": "Alder",
    "first_initial": "A",
    "memo": "tea",
    "amount": 5.0,
    "vendor": "SHOP",
    "txn_date": date(2024, 1, 1),
    "item_id": 10,
    "category": "TEA",
    "received_at": datetime(2024, 1, 2),
}
RECEIVED_LATER = {"received_at": datetime(2024, 2, 1)}
TEXT_COLUMNS = ["last_name", "first_initial", "memo", "vendor", "category"]
NULL_ID_OVERRIDES = [{"user_id": None}, {"item_id": None}] * 2

# Each entry is a pair of field overrides that produce two similar but distinct transactions.
NEAR_DUPLICATES = [
    *(
        ({name: None}, {name: text})
        for name in TEXT_COLUMNS
        for text in ("", "null", "-1")
    ),
    *(
        ({name: "café"}, {name: text})
        for name in TEXT_COLUMNS
        for text in ("CAFÉ", "café ", "café\0", "cafe\u0301")
    ),
    (
        {"last_name": "ab", "first_initial": "c"},
        {"last_name": "a", "first_initial": "bc"},
    ),
    (
        {"last_name": "a|b", "first_initial": "c"},
        {"last_name": "a", "first_initial": "b|c"},
    ),
    (
        {"last_name": "a", "first_initial": None},
        {"last_name": None, "first_initial": "a"},
    ),
    ({"memo": "x" * 10_000 + "a"}, {"memo": "x" * 10_000 + "b"}),
    ({"memo": b"caf\xe9"}, {"memo": b"caf\xe8"}),
    ({"amount": 0.3}, {"amount": 0.1 + 0.2}),
    ({"txn_date": None}, {"txn_date": date(1969, 12, 31)}),
    ({"txn_date": None}, {"txn_date": date(1970, 1, 1)}),
]


@pytest.fixture
def history(spark):
    """Return a factory that builds transactions from overrides to ``PURCHASE``. Bytes values may be invalid UTF-8."""

    def build_transactions(*overrides):
        records = [tuple((PURCHASE | override).values()) for override in overrides]
        raw_df = create_local_df(
            spark, records, TRANSACTION_SCHEMA.replace("string", "binary")
        )
        return raw_df.withColumns(
            {name: F.col(name).cast("string") for name in TEXT_COLUMNS}
        )

    return build_transactions


@pytest.fixture
def near_copies(history):
    """Return transactions with one user per near-duplicate pair, plus a later duplicate of each pair's first row."""
    user_overrides = [
        (first, second, first | RECEIVED_LATER) for first, second in NEAR_DUPLICATES
    ]
    return history(
        *(
            override | {"user_id": user}
            for user, overrides in enumerate(user_overrides)
            for override in overrides
        )
    )


def test_net_ratings_treat_near_duplicates_as_distinct(near_copies):
    assert_rows(
        compute_net_ratings(near_copies),
        [(user, 10, 2, 0, 2.0) for user in range(len(NEAR_DUPLICATES))],
    )


def test_duplicate_refund_with_null_fields_cancels_one_purchase(history):
    null_fields = dict.fromkeys([*TEXT_COLUMNS, "txn_date"])
    refund = null_fields | {"amount": -5.0}
    transactions = history(
        null_fields,
        null_fields,
        null_fields | {"memo": ""},
        refund,
        refund | RECEIVED_LATER,
    )
    assert_rows(compute_net_ratings(transactions), [(1, 10, 1, 1, 1.0)])


def test_net_ratings_require_both_ids_and_finite_nonzero_amount(history):
    invalid_amounts = [
        {"amount": amount} for amount in (None, 0.0, -0.0, float("nan"), float("inf"))
    ]
    assert_rows(compute_net_ratings(history(*NULL_ID_OVERRIDES, *invalid_amounts)), [])
    assert_rows(compute_net_ratings(history()), [])


def test_net_ratings_deduplication_includes_extra_columns(history):
    transactions = history({}, RECEIVED_LATER, RECEIVED_LATER).withColumn(
        "terminal", F.month("received_at")
    )
    assert_rows(compute_net_ratings(transactions), [(1, 10, 2, 0, 2.0)])


def test_duplicate_audit_treats_near_duplicates_as_distinct(near_copies):
    assert_rows(
        find_pairs_with_duplicates(near_copies),
        [(user, 10, 3, 2, 1, 3.0, 2.0) for user in range(len(NEAR_DUPLICATES))],
    )


def test_duplicate_audit_matches_on_nulls_nans_and_signed_zeros(history):
    null_fields = dict.fromkeys([*TEXT_COLUMNS, "amount", "txn_date"])
    amounts = [
        {"amount": amount}
        for amount in (
            0.0,
            -0.0,
            float("nan"),
            -float("nan"),
            float("inf"),
            -float("inf"),
        )
    ]
    transactions = history(
        null_fields, null_fields | RECEIVED_LATER, *amounts, {"item_id": 20}
    )
    assert_rows(find_pairs_with_duplicates(transactions), [(1, 10, 8, 5, 1, 4.0, 2.5)])


def test_duplicate_audit_requires_both_ids(history):
    assert_rows(find_pairs_with_duplicates(history(*NULL_ID_OVERRIDES)), [])
    assert_rows(find_pairs_with_duplicates(history()), [])


def test_duplicate_audit_compares_extra_columns(history):
    transactions = history({}, RECEIVED_LATER, RECEIVED_LATER).withColumn(
        "terminal", F.month("received_at")
    )
    assert_rows(find_pairs_with_duplicates(transactions), [(1, 10, 3, 2, 0, 3.0, 2.0)])
