"""Store maintenance commands: initialize a store from the warehouse, and read or compact its tables."""

from argparse import Namespace

from pyspark.sql import SparkSession

from offerlab.cli.arguments import (
    OUTPUT_ARG,
    STORE_ARG,
    WAREHOUSE_ARG,
    CommandRegistry,
    UsageError,
    argument,
    write_or_show,
)
from offerlab.jobs.catalog import MERGED_CATALOG, init_catalog
from offerlab.jobs.history import HISTORY, init_history
from offerlab.jobs.ratings import RATINGS, init_ratings
from offerlab.jobs.train import publish_model
from offerlab.sources.models import ITEM_VECTORS
from offerlab.sources.offer_store import OFFERS, OfferStore
from offerlab.sources.store import Store, Table
from offerlab.sources.warehouse import Warehouse

command = CommandRegistry()

# Maps each content type to the table that must not exist yet and the job that initializes it.
_STARTS = {
    "offers": (OFFERS, lambda store, warehouse: store.append(warehouse.stored_offers)),
    "history": (
        HISTORY,
        lambda store, warehouse: init_history(store, warehouse.transactions),
    ),
    "ratings": (
        RATINGS,
        lambda store, warehouse: init_ratings(store, warehouse.transactions),
    ),
    "catalog": (
        MERGED_CATALOG,
        lambda store, warehouse: init_catalog(store, warehouse.catalog),
    ),
    "model": (
        ITEM_VECTORS,
        lambda store, warehouse: publish_model(store, warehouse.model()),
    ),
}
_FOLDER = argument("store", help="its folder")
_TABLE = argument("name", help="such as offers or quarantine")


def _table(store: Store, name: str) -> Table:
    if name not in store.tables:
        raise UsageError(
            f"{store.path} has no table {name}; it has {', '.join(store.tables) or 'none'}"
        )
    return store.tables[name]


@command(argument("content", choices=_STARTS), WAREHOUSE_ARG, STORE_ARG)
def start(spark: SparkSession, args: Namespace) -> None:
    """Initialize a store from the warehouse so that other jobs can update it incrementally."""
    store, (target_table, initialize) = (
        OfferStore(spark, args.store),
        _STARTS[args.content],
    )
    if store.has(target_table):
        raise UsageError(f"{args.store} already holds its {args.content}")
    initialize(store, Warehouse(spark, args.warehouse))


@command(_FOLDER, _TABLE, OUTPUT_ARG)
def table(spark: SparkSession, args: Namespace) -> None:
    """Read the current rows of a store's table."""
    store = Store(spark, args.store)
    write_or_show(store.read(_table(store, args.name)), args)


@command(_FOLDER, _TABLE)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact a table fragmented by many commits, and list the directories that are no longer referenced."""
    store = Store(spark, args.store)
    target_table = _table(store, args.name)
    store.compact(target_table)
    print("\n".join(store.unused_folders(target_table)))
