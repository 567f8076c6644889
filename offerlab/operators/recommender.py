"""Generate and explain top-k recommendations from a factor model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlab.defaults import OFFERS_PER_USER
from offerlab.functions.shortlists import explode_top_k_lists
from offerlab.functions.vectors import dot
from offerlab.operators.candidates import drop_placeholder_user
from offerlab.operators.model import FactorModel
from offerlab.operators.offers import to_stored_offers, join_catalog
from offerlab.operators.ratings import bought_pairs
from offerlab.operators.scoring import ItemScorer
from offerlab.runtime import union_all


class Recommender:
    """Top-k recommender for a model and a pool of candidate items (see ``candidate_items``).

    The ``users`` argument must be unique on ``user_id``, and its other columns are passed through. It defaults
    to all users in the model. Users without a vector get no recommendations. No score threshold is applied.
    """

    def __init__(
        self, model: FactorModel, candidates: DataFrame, k: int = OFFERS_PER_USER
    ):
        if k < 1:
            raise ValueError(f"The number of offers per user must be positive, not {k}")
        self.model = model
        self.k = k
        self._scorer = ItemScorer(model.items.join(candidates, "item_id", "left_semi"))

    def _vectors(self, users: DataFrame | None) -> DataFrame:
        return (
            self.model.users
            if users is None
            else self.model.users.join(users, "user_id")
        )

    def _shortlists(
        self, users: DataFrame | None, unseen_in: DataFrame | None
    ) -> DataFrame:
        if users is not None and unseen_in is not None:
            unseen_in = bought_pairs(unseen_in).join(users, "user_id", "left_semi")
        return self._scorer.shortlists(self._vectors(users), self.k, excluded=unseen_in)

    def top(
        self, users: DataFrame | None = None, unseen_in: DataFrame | None = None
    ) -> DataFrame:
        """Return top-k (user_id, position, item_id, score) rows, excluding items the user bought in ``unseen_in``."""
        return explode_top_k_lists(self._shortlists(users, unseen_in), "item_id")

    def lists(
        self, users: DataFrame | None = None, unseen_in: DataFrame | None = None
    ) -> DataFrame:
        """Like ``top``, but return one row per user with an ``items`` array of ids in descending score order."""
        return (
            self._shortlists(users, unseen_in)
            .withColumn("items", F.col("best.id"))
            .drop("best")
        )

    def offers(self, users: DataFrame | None, catalog: DataFrame) -> DataFrame:
        """Return (user_id, mcc, rating) rows. The top-k items are selected before the catalog join."""
        return to_stored_offers(join_catalog(self.top(users), catalog))

    def full_ranking(self, users: DataFrame) -> DataFrame:
        """Like ``top``, but rank every candidate item."""
        return self._scorer.rank_all(self._vectors(users))

    def top_or_popular(self, users: DataFrame, popular_ids: list[int]) -> DataFrame:
        """Like ``top``, with a ``source`` column. Users without a vector get ``popular_ids`` with null scores."""
        fallback = F.posexplode(F.lit(popular_ids).cast("array<bigint>"))
        cold_start = users.join(self.model.users, "user_id", "left_anti").select(
            "user_id", fallback
        )
        return union_all(
            [
                self.top(users).selectExpr(
                    "user_id", "position", "item_id", "'model' AS source", "score"
                ),
                cold_start.selectExpr(
                    "user_id",
                    "pos + 1 AS position",
                    "col AS item_id",
                    "'popular' AS source",
                    "NULL AS score",
                ),
            ]
        )

    def audiences(self, transactions: DataFrame, size: int) -> DataFrame:
        """Return each item's top ``size`` users by score, out of ``n_prospects`` cardholders who have not bought it."""
        top_users = self._scorer.top_users(
            drop_placeholder_user(self.model.users), size, bought_pairs(transactions)
        )
        return top_users.selectExpr(
            "item_id", "position", "user_id", "score", "n_eligible AS n_prospects"
        )


def explain(top_items: DataFrame, ratings: DataFrame, model: FactorModel) -> DataFrame:
    """Return each recommendation's ``already_bought`` flag and the other rated item with the highest ``support``.

    A rated item's ``support`` is its rating times the dot product of both items' vectors. Each rating
    is joined only to its user's top-k items, so the cost is linear in the number of ratings.
    """
    offered = top_items.join(
        model.items.selectExpr("item_id", "features AS offered"), "item_id"
    )
    history = ratings.join(model.items, "item_id").selectExpr(
        "user_id", "item_id AS rated_id", "rating", "features"
    )
    with_support = offered.join(history, "user_id", "left").withColumn(
        "support", F.col("rating") * dot("offered", "features", model.rank)
    )
    top_contributor = F.expr(
        "min(struct(-support, rated_id, support)) FILTER (WHERE rated_id != item_id)"
    )
    return (
        with_support.groupBy("user_id", "position", "item_id")
        .agg(
            F.expr("max(rated_id <=> item_id) AS already_bought"),
            top_contributor.alias("because"),
        )
        .selectExpr(
            "user_id",
            "position",
            "item_id",
            "already_bought",
            "because.rated_id AS because_item_id",
            "because.support",
        )
    )
