"""Commands that list and run the predefined queries."""

import inspect
from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession

from offerlab.cli.arguments import (
    OUTPUT_ARG,
    WAREHOUSE_ARG,
    CommandRegistry,
    UsageError,
    argument,
    write_or_show,
)
from offerlab.plans.directory import QUERIES, Query

command = CommandRegistry()

_NAME = argument(
    "name", choices=QUERIES, metavar="name", help="one that 'queries' lists"
)
_SET = argument(
    "--set",
    action="append",
    default=[],
    metavar="NAME=VALUE",
    help="change a parameter of the query",
)


def _get_query_parameters(run: Query) -> dict[str, inspect.Parameter]:
    """Return the query's optional parameters, which exclude the session and the warehouse path."""
    return {
        name: param
        for name, param in inspect.signature(run).parameters.items()
        if param.default is not param.empty
    }


def _parse_parameter_values(run: Query, assignments: list[str]) -> dict[str, object]:
    parameters = _get_query_parameters(run)
    values = {}
    for name, _, raw_value in (assignment.partition("=") for assignment in assignments):
        if name not in parameters:
            raise UsageError(
                f"{run.__name__} has no parameter {name}; it has {', '.join(parameters) or 'none'}"
            )
        param_type = parameters[name].annotation
        try:
            values[name] = (
                date.fromisoformat(raw_value)
                if param_type is date
                else param_type(raw_value)
            )
        except ValueError as error:
            raise UsageError(f"{name}: {error}") from error
    return values


@command()
def queries(spark: SparkSession, args: Namespace) -> None:
    """List the predefined queries and their parameters."""
    for name, run in QUERIES.items():
        defaults = (
            f"[{param.name}={param.default}]"
            for param in _get_query_parameters(run).values()
        )
        print(f"{name}: {inspect.getdoc(run).splitlines()[0]}", *defaults)


@command(_NAME, WAREHOUSE_ARG, _SET, OUTPUT_ARG)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a warehouse."""
    run = QUERIES[args.name]
    write_or_show(
        run(spark, args.warehouse, **_parse_parameter_values(run, args.set)), args
    )
