"""Test item inference against held-out item IDs and on synthetic vendors."""

import pytest

from offerlab.operators.categories import infer_items
from offerlab.runtime import create_local_df
from tests.helpers import assert_rows


def test_infers_masked_items_with_high_coverage_and_precision(typical):
    labelled_df = typical.transactions.filter("item_id IS NOT NULL").withColumnRenamed(
        "item_id", "true_id"
    )
    masked_df = labelled_df.selectExpr(
        "*", "IF(pmod(xxhash64(user_id, txn_date), 10) = 0, NULL, true_id) AS item_id"
    )
    n_masked, n_inferred, n_correct = (
        infer_items(masked_df)
        .selectExpr("count(*)", "count(item_id)", "count_if(item_id = true_id)")
        .first()
    )
    assert (
        n_masked > 1000
        and n_inferred > 0.95 * n_masked
        and n_correct > 0.995 * n_inferred
    )


def test_infers_item_only_from_unambiguous_and_consistent_signals(spark):
    labelled = [("TEA LTD", "TEA", 1)] * 9 + [
        ("TEA LTD", "ROPE", 2),
        ("RARE", "ROPE", 2),
        ("RARE", "ROPE", 2),
    ]
    labelled += [("", "MIXED", 3)] * 3 + [(None, "MIXED", 4)]
    expected = [
        ("TEA LTD", "TEA", 1, "both"),
        ("TEA LTD", None, 1, "vendor"),
        ("TEA LTD", None, 1, "vendor"),
        ("RARE", "TEA", 1, "category"),
        ("TEA LTD", "ROPE", None, "conflict"),
        ("tea ltd", "MIXED", None, "none"),
        ("", None, None, "none"),
    ]
    unlabelled = [(vendor, category, None) for vendor, category, *_ in expected]
    transactions_df = create_local_df(
        spark, labelled + unlabelled, "vendor string, category string, item_id bigint"
    )
    assert_rows(infer_items(transactions_df), expected)


def test_rejects_min_share_below_strict_majority(odd):
    with pytest.raises(ValueError, match="several items"):
        infer_items(odd.transactions, min_share=0.5)
