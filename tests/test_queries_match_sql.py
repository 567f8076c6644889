"""Test that every query with reference SQL returns the same columns, types and rows as DuckDB."""

import pytest

from offerlab.plans.directory import QUERIES
from tests.helpers import assert_matches_sql, get_reference_sql

QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]
ITEM_MATRIX_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if "features" in get_reference_sql(name) or "co_purchase" in name
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, warehouse, name):
    assert_matches_sql(
        QUERIES[name](spark, warehouse), warehouse, get_reference_sql(name)
    )


@pytest.mark.parametrize("warehouse", ["odd_in_blocks"], indirect=True)
@pytest.mark.parametrize("name", ITEM_MATRIX_QUERIES)
def test_query_matches_sql_without_broadcast(spark, warehouse, name):
    assert_matches_sql(
        QUERIES[name](spark, warehouse), warehouse, get_reference_sql(name)
    )
