"""Incremental alternating least squares (ALS) training on a transaction stream, without full retraining.

Each micro-batch updates its users' ratings and solves their vectors exactly with the item vectors fixed. The
item normal equations are running sums over users, so the batch subtracts its users' previous contributions,
adds their new ones, and re-solves every item. This is equivalent to a full item step over all users seen so
far, at the cost of one batch. Offers are then refreshed for the batch's users. All writes share one commit.

Users in the initial model who have not yet appeared in the stream are *dormant*. Their ratings are unknown, so
their initial scores are used instead. This regularizes each item toward its initial vector, its *anchor*, so
that a small first batch cannot destabilize the model. The effect weakens as more users become active.
"""

from functools import partial
from operator import add

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from offerlab.functions.vectors import dot_with
from offerlab.jobs.ingest import PAIR_COLUMNS
from offerlab.jobs.ratings import RATINGS, upsert_ratings
from offerlab.operators.candidates import candidate_items
from offerlab.operators.equations import (
    Objective,
    add_equations,
    gram_matrices,
    gram_matrix,
    normal_equations,
    solve_equations,
)
from offerlab.operators.model import FactorModel
from offerlab.operators.ratings import merge_purchase_counts, purchase_counts, purchases
from offerlab.operators.recommender import Recommender
from offerlab.runtime import broadcast_if_small, cached, materialize
from offerlab.sources.models import ITEM_VECTORS, USER_VECTORS, load_model, save_model
from offerlab.sources.offer_store import OFFERS, OfferStore, replace_offers
from offerlab.sources.store import Commit, Table
from offerlab.streaming.batches import write_stream_to_store

ANCHORS = Table("anchors", ITEM_VECTORS.schema)
ITEM_EQUATIONS = Table(
    "item_equations", "item_id bigint, n_ratings bigint, terms array<double>"
)
POOL = Table("pool", "item_id bigint")


def train_online(
    transactions: DataFrame,
    store: OfferStore,
    initial_model: FactorModel,
    catalog: DataFrame,
) -> DataStreamWriter:
    """Incrementally update the model and offers in ``store``. ``initial_model`` only seeds a new store."""
    if not store.has(ANCHORS):
        with store.commit() as commit:
            save_model(commit, initial_model)
            commit.overwrite(ANCHORS, initial_model.items)
            gram = gram_matrix(initial_model.users, initial_model.rank).tolist()
            commit.notes.update(user_gram=gram, dormant_gram=gram)
    for table in (RATINGS, USER_VECTORS, OFFERS):
        store.bucket(table, "user_id")
    pairs = purchases(transactions).select(*PAIR_COLUMNS)
    return write_stream_to_store(
        pairs,
        store,
        "online_model",
        partial(_train_on_batch, catalog=catalog),
        purchase_counts,
    )


def _train_on_batch(commit: Commit, counts: DataFrame, catalog: DataFrame) -> None:
    store = commit.store
    model = load_model(commit.store)
    candidates = store.read(POOL).unionByName(candidate_items(counts)).distinct()
    commit.overwrite(POOL, candidates)
    active_users = counts.select("user_id").distinct()
    lookup_keys = broadcast_if_small(active_users)
    # The cached ratings stay partitioned by user, so the steps below do not reshuffle them.
    with cached(
        merge_purchase_counts(store.read(RATINGS, lookup_keys), counts)
    ) as ratings:
        upsert_ratings(commit, active_users, ratings)
        users = _update_users(
            commit, model, ratings, store.read(USER_VECTORS, lookup_keys)
        )
        items = _update_items(commit, model, ratings.join(users, "user_id"))
        updated_model = FactorModel(
            model.rank, users.select("user_id", "features"), items
        )
        replace_offers(
            commit, users, Recommender(updated_model, candidates).offers(None, catalog)
        )
        commit.wait()


def _update_users(
    commit: Commit, model: FactorModel, ratings: DataFrame, previous_vectors: DataFrame
) -> DataFrame:
    """Solve the batch's user vectors and return the new ``features`` alongside ``earlier_features``.

    Users who have only purchased items without a vector keep their previous vector, if any.
    """
    objective = Objective(model.rank)
    equations = normal_equations(
        ratings.join(model.items, "item_id"), "user_id", objective
    )
    solved = solve_equations(
        equations, "user_id", gram_matrix(model.items, model.rank), objective.penalty
    )
    users = materialize(
        ratings.groupBy("user_id")
        .agg(F.expr("count(earlier_rating) = 0 AS was_dormant"))
        .join(
            previous_vectors.withColumnRenamed("features", "earlier_features"),
            "user_id",
            "left",
        )
        .join(solved, "user_id", "left")
        .withColumn("features", F.coalesce("features", "earlier_features"))
        .filter("features IS NOT NULL")
    )
    commit.replace(USER_VECTORS, users.select("user_id"), users)

    vectors = users.selectExpr(
        "features",
        "earlier_features",
        "IF(was_dormant, earlier_features, NULL) AS woken",
    )
    new_gram, previous_gram, activated_gram = gram_matrices(vectors, model.rank)
    commit.notes["user_gram"] = (
        commit.notes["user_gram"] + new_gram - previous_gram
    ).tolist()
    commit.notes["dormant_gram"] = (
        commit.notes["dormant_gram"] - activated_gram
    ).tolist()
    return users


def _update_items(
    commit: Commit, model: FactorModel, ratings_with_features: DataFrame
) -> DataFrame:
    """Replace the batch users' contributions to the item equations, re-solve, and return all item vectors."""
    objective = Objective(model.rank)
    signed_ratings = ratings_with_features.selectExpr(
        "item_id",
        "stack(2, 1, rating, features, -1, earlier_rating, earlier_features) AS (sign, rating, features)",
    )
    deltas = normal_equations(signed_ratings.dropna(), "item_id", objective)
    equations = materialize(
        add_equations(commit.store.read(ITEM_EQUATIONS), deltas, "item_id")
    )
    commit.overwrite(ITEM_EQUATIONS, equations)

    anchored = _add_anchor_terms(
        equations, commit.store.read(ANCHORS), commit.notes["dormant_gram"]
    )
    solved = solve_equations(
        anchored, "item_id", np.array(commit.notes["user_gram"]), objective.penalty
    )
    items = materialize(
        solved.unionByName(model.items.join(equations, "item_id", "left_anti"))
    )
    commit.overwrite(ITEM_VECTORS, items)
    return items


def _add_anchor_terms(
    equations: DataFrame, anchors: DataFrame, dormant_gram: list[list[float]]
) -> DataFrame:
    """Add the product of the dormant users' Gram matrix and the item's anchor to each right-hand side."""
    anchor_terms = [
        F.coalesce(dot_with("features", row), F.lit(0.0)) for row in dormant_gram
    ]
    padded = F.concat(
        F.array_repeat(F.lit(0.0), F.size("terms") - len(anchor_terms)),
        F.array(*anchor_terms),
    )
    return equations.join(anchors, "item_id", "left").withColumn(
        "terms", F.zip_with("terms", padded, add)
    )
