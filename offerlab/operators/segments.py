"""User segmentation by k-means clustering of the user vectors."""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from offerlab.defaults import SEED
from offerlab.functions.arrays import slice_batches, to_matrix
from offerlab.functions.vectors import distance
from offerlab.operators.model import FactorModel
from offerlab.operators.scoring import ItemScorer
from offerlab.runtime import cached, create_local_df, map_concurrently

_NUM_RESTARTS = 3
_MAX_ITERATIONS = 30
_USERS_PER_SLICE = 1024

Centroids = list[list[float]]


class Segmentation(NamedTuple):
    """``members`` holds (user_id, segment, distance), ``centres`` (segment, n_users, features, lead_item_id)."""

    members: DataFrame
    centres: DataFrame


def _assign_clusters(users: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the index of the nearest centroid (``cluster``) and the squared distance to it (``squared``)."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, _USERS_PER_SLICE):
            sq_distances = (
                (to_matrix(batch["features"])[:, None] - centroids) ** 2
            ).sum(axis=2)
            yield batch.append_column(
                "cluster", sq_distances.argmin(axis=1)
            ).append_column("squared", sq_distances.min(axis=1))

    return users.mapInArrow(
        assign_batches, f"{users.schema.toDDL()}, cluster bigint, squared double"
    )


def _fit_best_kmeans(users: DataFrame, k: int, seed: int) -> Centroids:
    """Return the lowest-cost centroids over several restarts, since one fit can reach a poor local optimum."""
    features_df = users.select(array_to_vector("features").alias("features"))

    def fit(restart: int) -> tuple[float, Centroids]:
        model = KMeans(k=k, seed=seed + restart, maxIter=_MAX_ITERATIONS, tol=0.0).fit(
            features_df
        )
        return model.summary.trainingCost, [
            centroid.tolist() for centroid in model.clusterCenters()
        ]

    return min(map_concurrently(users.sparkSession, fit, range(_NUM_RESTARTS)))[1]


def _reseed_empty_clusters(
    users: DataFrame, centroids: Centroids, k: int, rank: int
) -> tuple[Centroids, list[Row]]:
    """Reseed empty clusters with the farthest vectors until ``k`` are non-empty or no cluster can be split."""
    mean_exprs = ", ".join(f"avg(features[{dim}])" for dim in range(rank))
    while True:
        assignments = _assign_clusters(users, centroids)
        clusters = (
            assignments.groupBy("cluster")
            .agg(
                F.min("user_id").alias("first"),
                F.count("*").alias("size"),
                F.expr(f"array({mean_exprs}) AS mean"),
            )
            .collect()
        )
        if len(clusters) >= k:
            return centroids, clusters
        splittable = (
            assignments.groupBy("cluster")
            .agg(F.expr("min(features) != max(features) AS mixed"))
            .filter("mixed")
        )
        farthest_user = (
            assignments.join(splittable, "cluster", "left_semi")
            .orderBy(F.desc("squared"), "user_id")
            .first()
        )
        if farthest_user is None:
            return centroids, clusters
        centroids = [centroids[row.cluster] for row in sorted(clusters)] + [
            farthest_user.features
        ]


def segment_users(model: FactorModel, k: int, seed: int = SEED) -> Segmentation:
    """Cluster users into ``k`` non-empty segments, or one per distinct vector if there are fewer than ``k``.

    Segments are numbered from 1 in order of their lowest user id. Each centroid is the mean of its
    segment's vectors, and ``lead_item_id`` is the top-scoring item for that centroid.
    """
    spark = model.users.sparkSession
    centroids, clusters = [[0.0] * model.rank], []
    with cached(model.users.select("user_id", "features")) as users:
        distinct_vectors = [
            row.features for row in users.select("features").distinct().take(k + 1)
        ]
        if distinct_vectors:
            centroids = (
                distinct_vectors
                if len(distinct_vectors) <= k
                else _fit_best_kmeans(users, k, seed)
            )
            centroids, clusters = _reseed_empty_clusters(
                users, centroids, k, model.rank
            )
    numbered_clusters = enumerate(sorted(clusters, key=lambda row: row.first), start=1)
    centroids_df = create_local_df(
        spark,
        [
            (row.cluster, segment, row.size, row.mean)
            for segment, row in numbered_clusters
        ],
        "cluster bigint, segment int, n_users bigint, centre array<double>",
    )
    members = (
        _assign_clusters(model.users, centroids)
        .join(F.broadcast(centroids_df), "cluster")
        .select(
            "user_id",
            "segment",
            distance("features", "centre", model.rank).alias("distance"),
        )
    )
    centroids_df = centroids_df.selectExpr("segment", "n_users", "centre AS features")
    top_items = (
        ItemScorer(model.items)
        .top_items(centroids_df, 1)
        .selectExpr("segment", "item_id AS lead_item_id")
    )
    return Segmentation(members, centroids_df.join(top_items, "segment", "left"))
