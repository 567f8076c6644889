"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlab.llm.frames import skew_aware_lookup, checkpoint_to_parquet


def find_component_roots(links: DataFrame) -> DataFrame:
    """Return ``node, root`` for every non-root node with an edge. A root is the smallest node in its component.

    ``links`` is an edge list with integer columns ``high > low``. No step increases the edge count, and a path
    converges in a number of steps logarithmic in its length. Adjacency lists are never collected: the minimum
    neighbour is aggregated before the shuffle, and edges of high-degree nodes are salted for the lookup join.
    """
    links = checkpoint_to_parquet(links.select("high", "low").distinct(), "links")
    steps = cycle((large_star, small_star))
    while True:
        hubs = find_hubs(links)
        if hubs.filter("least < node").isEmpty():
            return links.select(F.col("high").alias("node"), F.col("low").alias("root"))
        links = checkpoint_to_parquet(next(steps)(links, hubs).distinct(), "links")


def find_hubs(links: DataFrame) -> DataFrame:
    """Return each ``node`` with degree (``copies``) above 1, and the minimum of it and its neighbours (``least``).

    Once ``least`` equals ``node`` for every hub, each component is a star centred on its root.
    """
    endpoints = links.select(F.explode(F.array("high", "low")).alias("node"), "low")
    nodes = endpoints.groupBy("node").agg(
        F.min("low").alias("least"), F.count("*").alias("copies")
    )
    return checkpoint_to_parquet(nodes.filter("copies > 1"), "hubs")


def large_star(links: DataFrame, hubs: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return _with_min_neighbor(links, hubs, "low", salt="high").select(
        "high", F.col("least").alias("low")
    )


def small_star(links: DataFrame, hubs: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return _with_min_neighbor(links, hubs, "high", salt="low").select(
        node.alias("high"), F.col("least").alias("low")
    )


def _with_min_neighbor(
    links: DataFrame, hubs: DataFrame, endpoint: str, salt: str
) -> DataFrame:
    """Add ``least`` for one endpoint of each edge. A non-hub endpoint has only this edge, so it defaults to ``low``."""
    joined = skew_aware_lookup(
        links, hubs.withColumnRenamed("node", endpoint), endpoint, "least", F.col(salt)
    )
    return joined.withColumn("least", F.coalesce("least", "low"))
