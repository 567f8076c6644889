"""Command-line interface. Each job has a subcommand, and ``query`` runs the predefined queries."""

import argparse
import logging
from collections.abc import Sequence

from offerlab.cli import loading, models, offers, queries, stores, streams
from offerlab.cli.arguments import UsageError
from offerlab.session import build_session
from offerlab.sources.feeds import ChangedFileError, MalformedLineError


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The parsed namespace exposes the selected command's handler as ``run``."""
    parser = argparse.ArgumentParser(
        prog="offerlab", description="Turn card transactions into ranked offers."
    )
    subparsers = parser.add_subparsers(
        title="commands", metavar="COMMAND", required=True
    )
    for module in (offers, models, loading, streams, stores, queries):
        module.command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On invalid arguments or input, exit with an error message instead of a traceback."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("offerlab").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except UsageError as error:
        parser.error(str(error))
    except (
        MalformedLineError,
        ChangedFileError,
        FileExistsError,
        FileNotFoundError,
    ) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
