"""Streaming commands that read from an inbox: a landing directory into which complete Parquet files are moved."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from offerlab.cli.arguments import (
    MODEL_ARG,
    STORE_ARG,
    TOP_K_ARG,
    WAREHOUSE_ARG,
    CommandRegistry,
    argument,
    model_from_args,
    recommender_from_args,
)
from offerlab.sources.feeds import ARCHIVE_SCHEMA
from offerlab.sources.layouts import (
    COMPACT,
    LAYOUTS,
    WIDE,
    parse_and_validate,
    select_valid_rows,
)
from offerlab.sources.offer_store import OfferStore
from offerlab.sources.store import Store
from offerlab.sources.warehouse import REQUEST_SCHEMA, TRANSACTION_SCHEMA, Warehouse
from offerlab.streaming.ingest import StreamLoader
from offerlab.streaming.offers import retire_purchased_offers, serve_requests
from offerlab.streaming.online import train_online
from offerlab.streaming.purchases import maintain_ratings, track_first_purchases
from offerlab.streaming.weekly import maintain_weekly_counts

command = CommandRegistry()

_LAYOUT = argument(
    "--layout",
    choices=[WIDE.name, COMPACT.name],
    default=WIDE.name,
    help="default: %(default)s",
)


def _add_inbox_arguments(parser: ArgumentParser) -> None:
    parser.add_argument("inbox", help="the folder in which Parquet files arrive")
    parser.add_argument(
        "--every",
        type=int,
        metavar="SECONDS",
        help="keep running, instead of ending once caught up",
    )
    parser.add_argument(
        "--files-per-batch",
        type=int,
        default=1000,
        metavar="N",
        help="default: %(default)s",
    )


def _read_inbox_stream(spark: SparkSession, args: Namespace, schema: str) -> DataFrame:
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", args.files_per_batch)
        .parquet(args.inbox)
    )


def _read_parsed_inbox_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return select_valid_rows(
        parse_and_validate(
            _read_inbox_stream(spark, args, ARCHIVE_SCHEMA), LAYOUTS[args.layout]
        )
    )


def _run_stream(args: Namespace, writer: DataStreamWriter) -> None:
    """Run the stream until all available data is processed or, with ``--every``, until it fails or is interrupted."""
    trigger = (
        {"processingTime": f"{args.every} seconds"}
        if args.every
        else {"availableNow": True}
    )
    query = writer.trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@command(
    _add_inbox_arguments,
    argument("output", help="the folder of the two Parquet tables"),
    _LAYOUT,
)
def stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Append incoming transaction lines to a typed table, quarantining malformed lines."""
    loader = StreamLoader(spark, args.output, LAYOUTS[args.layout])
    lines = _read_inbox_stream(spark, args, ARCHIVE_SCHEMA)
    _run_stream(args, loader.load(lines))


@command(_add_inbox_arguments, STORE_ARG)
def stream_ratings(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a ratings table as transactions arrive."""
    _run_stream(
        args,
        maintain_ratings(
            _read_inbox_stream(spark, args, TRANSACTION_SCHEMA),
            Store(spark, args.store),
        ),
    )


@command(_add_inbox_arguments, STORE_ARG)
def stream_weekly_counts(spark: SparkSession, args: Namespace) -> None:
    """Count incoming transactions per category and week, identifying duplicate and late records."""
    _run_stream(
        args,
        maintain_weekly_counts(
            _read_inbox_stream(spark, args, TRANSACTION_SCHEMA),
            Store(spark, args.store),
        ),
    )


@command(WAREHOUSE_ARG, _add_inbox_arguments, STORE_ARG, _LAYOUT)
def stream_first_purchases(spark: SparkSession, args: Namespace) -> None:
    """Record incoming transactions that are a customer's first purchase in a category."""
    history = Warehouse(spark, args.warehouse).transactions
    _run_stream(
        args,
        track_first_purchases(
            _read_parsed_inbox_stream(spark, args), Store(spark, args.store), history
        ),
    )


@command(WAREHOUSE_ARG, _add_inbox_arguments, STORE_ARG, MODEL_ARG, TOP_K_ARG)
def stream_requests(spark: SparkSession, args: Namespace) -> None:
    """Replace each customer's offers as their requests arrive."""
    warehouse = Warehouse(spark, args.warehouse)
    requests = _read_inbox_stream(spark, args, REQUEST_SCHEMA)
    _run_stream(
        args,
        serve_requests(
            requests,
            OfferStore(spark, args.store),
            recommender_from_args(warehouse, args),
            warehouse.catalog,
        ),
    )


@command(WAREHOUSE_ARG, _add_inbox_arguments, STORE_ARG, _LAYOUT)
def stream_retire(spark: SparkSession, args: Namespace) -> None:
    """Remove a customer's offer when an incoming transaction shows they made a purchase in its category."""
    catalog = Warehouse(spark, args.warehouse).catalog
    _run_stream(
        args,
        retire_purchased_offers(
            _read_parsed_inbox_stream(spark, args),
            OfferStore(spark, args.store),
            catalog,
        ),
    )


@command(WAREHOUSE_ARG, _add_inbox_arguments, STORE_ARG, MODEL_ARG)
def stream_learn(spark: SparkSession, args: Namespace) -> None:
    """Train the serving model online on incoming transactions, and publish updated offers."""
    warehouse = Warehouse(spark, args.warehouse)
    transactions = _read_inbox_stream(spark, args, TRANSACTION_SCHEMA)
    _run_stream(
        args,
        train_online(
            transactions,
            OfferStore(spark, args.store),
            model_from_args(warehouse, args),
            warehouse.catalog,
        ),
    )
