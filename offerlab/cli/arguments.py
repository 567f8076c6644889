"""Command registration and shared CLI arguments."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from offerlab.defaults import ITERATIONS, OFFERS_PER_USER, RANKS, SEED
from offerlab.operators.candidates import candidate_items
from offerlab.operators.model import FactorModel
from offerlab.operators.recommender import Recommender
from offerlab.operators.selection import RankSearch
from offerlab.sources.feeds import Feed
from offerlab.sources.layouts import LAYOUTS, Layout
from offerlab.sources.models import load_model
from offerlab.sources.store import Store
from offerlab.sources.warehouse import Warehouse

Argument = Callable[[ArgumentParser], object]
Command = Callable[[SparkSession, Namespace], None]


class UsageError(ValueError):
    """Raised when arguments parse successfully but are invalid in combination."""


class CommandRegistry:
    """Decorator that registers commands, using the function name as the command name and the docstring as help."""

    def __init__(self) -> None:
        self._arguments: dict[Command, tuple[Argument, ...]] = {}

    def __call__(self, *arguments: Argument) -> Callable[[Command], Command]:
        def register(handler: Command) -> Command:
            self._arguments[handler] = arguments
            return handler

        return register

    def add_to(self, subparsers: Any) -> None:
        """Add a subparser for each registered command."""
        for handler, arguments in self._arguments.items():
            text = inspect.getdoc(handler)
            parser = subparsers.add_parser(
                handler.__name__.replace("_", "-"),
                help=text.splitlines()[0],
                description=text,
            )
            parser.set_defaults(run=handler)
            for add_argument in arguments:
                add_argument(parser)


def argument(*names: str, **options: Any) -> Argument:
    """Return a deferred ``add_argument`` call that can be applied to any command's parser."""
    return lambda parser: parser.add_argument(*names, **options)


def positive(text: str) -> int:
    """Parse an argument as a positive integer."""
    if int(text) < 1:
        raise ArgumentTypeError("must be at least 1")
    return int(text)


WAREHOUSE_ARG = argument("warehouse", help="the folder of the warehouse tables")
STORE_ARG = argument(
    "--store",
    required=True,
    metavar="DIR",
    help="the store that the job keeps its tables in",
)
WORKSPACE_ARG = argument(
    "--workspace",
    required=True,
    metavar="DIR",
    help="the store for the quarantine and the model",
)
TEXT_OUTPUT_ARG = argument(
    "output", help="the folder of the text files; an earlier export there is replaced"
)
OUTPUT_ARG = argument(
    "--output",
    metavar="DIR",
    help="write all rows to this new Parquet folder instead of showing some",
)
MODEL_ARG = argument(
    "--model",
    metavar="DIR",
    help="a workspace whose model serves instead of the warehouse's",
)
TOP_K_ARG = argument(
    "--top",
    type=positive,
    default=OFFERS_PER_USER,
    metavar="K",
    help="items per user (%(default)s)",
)
ITERATIONS_ARG = argument(
    "--iterations",
    type=positive,
    default=ITERATIONS,
    metavar="N",
    help="per fit (%(default)s)",
)


def feed_arguments(name: str, *layouts: Layout) -> Argument:
    """Define arguments for the input path, layout and malformed-line handling. The first layout is the default."""

    def add_arguments(parser: ArgumentParser) -> None:
        parser.add_argument(
            "files",
            metavar=name,
            help="a text file, folder or glob, or a .parquet archive of lines",
        )
        parser.add_argument(
            "--strict",
            action="store_true",
            help="fail on a malformed line instead of quarantining it",
        )
        parser.add_argument(
            "--max-malformed",
            type=float,
            default=1.0,
            metavar="SHARE",
            help="fail if a greater share is malformed",
        )
        if len(layouts) > 1:
            parser.add_argument(
                "--layout",
                choices=[layout.name for layout in layouts],
                help="default: %(default)s",
            )
        parser.set_defaults(layout=layouts[0].name)

    return add_arguments


def feed_from_args(args: Namespace) -> Feed:
    """Build a ``Feed`` from the arguments defined by ``feed_arguments``."""
    return Feed(args.files, LAYOUTS[args.layout], args.strict, args.max_malformed)


def search_arguments(parser: ArgumentParser) -> None:
    """Add the rank search arguments to the parser."""
    parser.add_argument(
        "--ranks",
        type=positive,
        nargs="+",
        default=RANKS,
        metavar="R",
        help="to try %(default)s",
    )
    parser.add_argument(
        "--seed",
        type=int,
        default=SEED,
        help="of the split and the random start (%(default)s)",
    )
    ITERATIONS_ARG(parser)


def rank_search_from_args(args: Namespace) -> RankSearch:
    """Build a ``RankSearch`` from the arguments defined by ``search_arguments``."""
    return RankSearch(args.ranks, args.iterations, args.seed)


def model_from_args(warehouse: Warehouse, args: Namespace) -> FactorModel:
    """Load the model specified by ``MODEL_ARG``, defaulting to the warehouse's serving model."""
    return (
        load_model(Store(warehouse.spark, args.model))
        if args.model
        else warehouse.model()
    )


def recommender_from_args(warehouse: Warehouse, args: Namespace) -> Recommender:
    """Build a ``Recommender`` from ``MODEL_ARG`` and ``TOP_K_ARG``, with candidates from the transaction history."""
    return Recommender(
        model_from_args(warehouse, args),
        candidate_items(warehouse.transactions),
        args.top,
    )


def write_or_show(df: DataFrame, args: Namespace) -> None:
    """Write ``df`` as Parquet to the ``OUTPUT_ARG`` directory if set; otherwise show the first rows."""
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=60)
