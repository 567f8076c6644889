"""End-to-end pipeline from transaction files to recommendations: compute ratings, tune rank, train, score, publish.

``workspace`` stores a run's intermediate artifacts: quarantined lines, the parsed catalog and the model.
``requests`` holds the ``user_id`` of each user to generate recommendations for.
"""

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlab.defaults import OFFERS_PER_USER
from offerlab.jobs.ingest import PAIR_COLUMNS, all_files
from offerlab.jobs.train import publish_model
from offerlab.operators.candidates import candidate_items, requested_users
from offerlab.operators.offers import collect_descriptions, with_descriptions
from offerlab.operators.ratings import compute_purchase_ratings
from offerlab.operators.recommender import Recommender
from offerlab.operators.selection import RankSearch, fit_best_rank
from offerlab.runtime import cached, materialize
from offerlab.sources.exports import (
    read_recommendations,
    write_preferences,
    write_recommendations,
)
from offerlab.sources.feeds import Feed
from offerlab.sources.offer_store import OfferTarget
from offerlab.sources.store import Store, Table

DESCRIPTIONS = Table("descriptions", "item_id bigint, descriptions array<string>")


@dataclass(frozen=True)
class RecommendOptions:
    """Recommendation settings. ``k`` is the number of items per user, and ``unseen_only`` excludes past purchases."""

    k: int = OFFERS_PER_USER
    unseen_only: bool = False
    search: RankSearch = RankSearch()


def _train_and_rank(
    workspace: Store, ratings: DataFrame, users: DataFrame, options: RecommendOptions
) -> DataFrame:
    model = publish_model(workspace, fit_best_rank(ratings, options.search))
    recommender = Recommender(model, candidate_items(ratings), options.k)
    top_items = recommender.top(
        users, unseen_in=ratings if options.unseen_only else None
    )
    return top_items.withColumn("model_rank", F.lit(model.rank))


def recommend_to_store(
    workspace: Store,
    transactions: Feed,
    catalog: Feed,
    requests: DataFrame,
    target: OfferTarget,
    options: RecommendOptions = RecommendOptions(),
) -> DataFrame:
    """Replace all requested users' offers in ``target``, writing one offer per top item and catalog line.

    The ratings are exported to the workspace's ``preferences`` folder. Returns the top items with their
    ``descriptions`` and the selected ``model_rank``.
    """
    columns = (*PAIR_COLUMNS, "description")
    users = requested_users(requests)
    # The ratings outlive the parsed lines. Unlike a checkpoint, caching keeps them partitioned by user for training.
    with ExitStack() as stack:
        with all_files(workspace, [transactions, catalog], columns) as (commit, rows):
            commit.overwrite(
                DESCRIPTIONS,
                collect_descriptions(rows.filter(F.col("feed") == catalog.layout.name)),
            )
            purchases = rows.filter(F.col("feed") == transactions.layout.name)
            ratings = stack.enter_context(cached(compute_purchase_ratings(purchases)))
        write_preferences(ratings, f"{workspace.path}/preferences")
        top_items = _train_and_rank(workspace, ratings, users, options)
        top_items = materialize(
            with_descriptions(top_items, workspace.read(DESCRIPTIONS))
        )
    target.replace(
        users,
        top_items.selectExpr(
            "user_id", "explode(descriptions) AS mcc", "score AS rating"
        ),
    )
    return top_items.select(
        "user_id", "position", "item_id", "score", "descriptions", "model_rank"
    )


def recommend_to_text(
    workspace: Store,
    transactions: Feed,
    requests: DataFrame,
    path: str,
    options: RecommendOptions = RecommendOptions(),
) -> DataFrame:
    """Overwrite the text export at ``path`` with the requested users' top items, and read it back."""
    with ExitStack() as stack:
        with all_files(workspace, [transactions], PAIR_COLUMNS) as (_, rows):
            ratings = stack.enter_context(cached(compute_purchase_ratings(rows)))
        write_recommendations(
            _train_and_rank(workspace, ratings, requested_users(requests), options),
            path,
        )
    return read_recommendations(workspace.spark, path)
