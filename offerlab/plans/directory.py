"""Registry of queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from offerlab.plans import (
    campaigns,
    evaluation,
    loading,
    publishing,
    ratings,
    reports,
    serving,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        loading,
        ratings,
        training,
        serving,
        campaigns,
        publishing,
        evaluation,
        reports,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
