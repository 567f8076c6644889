"""Queries that profile and audit the data used to generate offers."""

from pyspark.sql import DataFrame, SparkSession

from offerlab.operators.audits import (
    audit_catalog,
    find_name_conflicts,
    audit_offers,
    audit_refresh_readiness,
    find_pairs_with_duplicates,
    count_resent_lines,
)
from offerlab.operators.candidates import drop_placeholder_user
from offerlab.operators.co_purchases import co_purchases
from offerlab.operators.profiles import (
    buyer_sketches,
    build_customer_profiles,
    compute_mix_drift,
    estimate_rating_quantiles,
    reach,
)
from offerlab.operators.ratings import bought_pairs, compute_purchase_ratings
from offerlab.plans.common import create_scratch_store
from offerlab.runtime import union_all
from offerlab.sources.layouts import (
    COMPACT,
    WIDE,
    parse_and_validate,
    select_valid_rows,
)
from offerlab.sources.store import Table
from offerlab.sources.warehouse import Warehouse

BUYER_SKETCHES = Table(
    "buyer_sketches", "item_id bigint, txn_month date, n_rows bigint, sketch binary"
)


def customer_purchase_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each customer's purchases, including distinct category count and top-rated category."""
    return build_customer_profiles(Warehouse(spark, folder).transactions)


def category_co_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Compute shared buyer counts, Jaccard similarity and lift for pairs of categories."""
    return co_purchases(
        bought_pairs(drop_placeholder_user(Warehouse(spark, folder).transactions))
    )


def category_mix_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly drift in the category distribution, with counts of new users and user-item pairs."""
    return compute_mix_drift(Warehouse(spark, folder).transactions)


def approx_category_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Write a sketch of each category's buyers per month, and estimate its reach from the sketches."""
    warehouse = Warehouse(spark, folder)
    store = create_scratch_store(warehouse, "sketches")
    with store.commit() as commit:
        commit.overwrite(BUYER_SKETCHES, buyer_sketches(warehouse.transactions))
    return reach(store.read(BUYER_SKETCHES))


def approx_rating_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate rating quantiles per category, to help tune the confidence weight used in training."""
    return estimate_rating_quantiles(
        compute_purchase_ratings(Warehouse(spark, folder).transactions)
    )


def request_readiness(spark: SparkSession, folder: str) -> DataFrame:
    """Report which requested users a refresh can serve and which would lose their offers without replacement."""
    warehouse = Warehouse(spark, folder)
    return audit_refresh_readiness(
        warehouse.requests,
        warehouse.transactions,
        warehouse.model().users,
        warehouse.stored_offers,
    )


def catalog_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the catalog for missing, duplicate or unnamed categories and label mismatches with transactions."""
    warehouse = Warehouse(spark, folder)
    return audit_catalog(warehouse.transactions, warehouse.catalog)


def stored_offer_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Flag customers whose stored offers are incomplete, duplicated or stale."""
    warehouse = Warehouse(spark, folder)
    return audit_offers(warehouse.stored_offers, warehouse.catalog)


def repeated_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Return ratings inflated by duplicate transactions, alongside their deduplicated values."""
    return find_pairs_with_duplicates(Warehouse(spark, folder).transactions)


def resent_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count, before loading, the rows in each transaction file that duplicate a row in the same or an earlier file."""
    warehouse = Warehouse(spark, folder)
    return count_resent_lines(
        union_all(
            select_valid_rows(parse_and_validate(warehouse.lines(layout), layout))
            for layout in (WIDE, COMPACT)
        )
    )


def cardholder_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts with multiple cardholder names, whose offers would mix several people's preferences."""
    return find_name_conflicts(Warehouse(spark, folder).transactions)
