"""Queries that ingest the warehouse's raw files."""

from pyspark.sql import DataFrame, SparkSession

from offerlab.jobs.catalog import MERGED_CATALOG, upsert_edition, init_catalog
from offerlab.jobs.history import append_feeds, control_totals, init_history
from offerlab.jobs.ingest import (
    validate_feeds,
    build_file_report,
    load_feed,
    load_whole_files,
    recover_lines,
    typed_table,
)
from offerlab.plans.common import create_scratch_store
from offerlab.sources.feeds import QUARANTINE
from offerlab.sources.layouts import CATALOG, COMPACT, RATING, WIDE, Layout
from offerlab.sources.warehouse import Warehouse


def _ingest_and_read(warehouse: Warehouse, layout: Layout) -> DataFrame:
    store = create_scratch_store(warehouse, layout.name)
    load_feed(store, warehouse.feed(layout))
    return store.read(typed_table(layout))


def ingest_wide_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the wide transaction files (13 or more fields) into a typed table."""
    return _ingest_and_read(Warehouse(spark, folder), WIDE)


def ingest_compact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the compact transaction files (9 fields) into a typed table with the same schema as the wide table."""
    return _ingest_and_read(Warehouse(spark, folder), COMPACT)


def load_ratings_file(spark: SparkSession, folder: str) -> DataFrame:
    """Load the user,item,rating files into a typed table."""
    return _ingest_and_read(Warehouse(spark, folder), RATING)


def load_category_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Load the id,description catalog file into a typed table."""
    return _ingest_and_read(Warehouse(spark, folder), CATALOG).drop("file_id")


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each malformed transaction line with its first validation error, so it can be fixed upstream."""
    warehouse = Warehouse(spark, folder)
    store = create_scratch_store(warehouse, "quarantine")
    validate_feeds(store, [warehouse.feed(WIDE), warehouse.feed(COMPACT)])
    return store.read(QUARANTINE).drop("file_name")


def repair_quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Recover quarantined transactions with unambiguous format errors, such as semicolon delimiters or ISO dates."""
    warehouse = Warehouse(spark, folder)
    store = create_scratch_store(warehouse, "repairs")
    validate_feeds(store, [warehouse.feed(WIDE), warehouse.feed(COMPACT)])
    return recover_lines(store, [WIDE, COMPACT])


def load_files_all_or_nothing(spark: SparkSession, folder: str) -> DataFrame:
    """Load only fully valid transaction files, and report the first malformed line of each rejected file."""
    warehouse = Warehouse(spark, folder)
    store = create_scratch_store(warehouse, "whole-files")
    load_whole_files(store, warehouse.feed(WIDE))
    return build_file_report(store, WIDE)


def merge_catalog_edition(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the new version of the catalog file into the existing catalog, keeping one description per category."""
    warehouse = Warehouse(spark, folder)
    store = create_scratch_store(warehouse, "catalog")
    init_catalog(store, warehouse.catalog)
    upsert_edition(store, warehouse.feed(CATALOG))
    return store.read(MERGED_CATALOG)


def consolidate_transaction_history(spark: SparkSession, folder: str) -> DataFrame:
    """Append both raw feeds to the month-partitioned history table, and return its control totals."""
    warehouse = Warehouse(spark, folder)
    store = create_scratch_store(warehouse, "history")
    init_history(store, warehouse.transactions)
    append_feeds(store, [warehouse.feed(WIDE), warehouse.feed(COMPACT)])
    return control_totals(store)
