"""Commands that ingest files into tables or convert them to ratings."""

from argparse import Namespace

from pyspark.sql import SparkSession

from offerlab.cli.arguments import (
    STORE_ARG,
    TEXT_OUTPUT_ARG,
    WORKSPACE_ARG,
    CommandRegistry,
    argument,
    feed_arguments,
    feed_from_args,
)
from offerlab.jobs.catalog import upsert_edition
from offerlab.jobs.history import append_feeds
from offerlab.jobs.ingest import (
    validate_feeds,
    load_feed,
    load_whole_files,
    recover_lines,
)
from offerlab.jobs.ratings import export_ratings, merge_feeds
from offerlab.sources.layouts import CATALOG, COMPACT, RATING, WIDE
from offerlab.sources.store import Store

command = CommandRegistry()

_TRANSACTIONS = feed_arguments("transactions", WIDE, COMPACT)
_WHOLE_FILES = argument(
    "--whole-files",
    action="store_true",
    help="let one malformed line refuse its whole file",
)


@command(
    feed_arguments("files", WIDE, COMPACT, RATING, CATALOG), STORE_ARG, _WHOLE_FILES
)
def load(spark: SparkSession, args: Namespace) -> None:
    """Append files to a typed table, skipping those already loaded."""
    job = load_whole_files if args.whole_files else load_feed
    job(Store(spark, args.store), feed_from_args(args))


@command(_TRANSACTIONS, STORE_ARG)
def check(spark: SparkSession, args: Namespace) -> None:
    """Validate transaction files without loading them, and quarantine lines that would fail a strict run."""
    validate_feeds(Store(spark, args.store), [feed_from_args(args)])


@command(STORE_ARG)
def repair(spark: SparkSession, args: Namespace) -> None:
    """After 'load', reprocess quarantined transaction lines that can be repaired unambiguously."""
    recover_lines(Store(spark, args.store), [WIDE, COMPACT])


@command(_TRANSACTIONS, STORE_ARG)
def append_history(spark: SparkSession, args: Namespace) -> None:
    """Append new transaction files to the history table, partitioned by month."""
    append_feeds(Store(spark, args.store), [feed_from_args(args)])


@command(feed_arguments("catalog", CATALOG), STORE_ARG)
def merge_catalog(spark: SparkSession, args: Namespace) -> None:
    """Upsert a catalog edition, keeping one description per category."""
    upsert_edition(Store(spark, args.store), feed_from_args(args))


@command(_TRANSACTIONS, STORE_ARG)
def merge_ratings(spark: SparkSession, args: Namespace) -> None:
    """Aggregate new transaction files and merge the counts into a stored ratings table."""
    merge_feeds(Store(spark, args.store), [feed_from_args(args)])


@command(_TRANSACTIONS, TEXT_OUTPUT_ARG, WORKSPACE_ARG)
def export_preferences(spark: SparkSession, args: Namespace) -> None:
    """Turn transaction files into user,item,rating lines."""
    export_ratings(Store(spark, args.workspace), feed_from_args(args), args.output)
