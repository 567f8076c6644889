"""Latent factor model with one vector per user and one per item."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from offerlab.functions.vectors import dot


@dataclass(frozen=True)
class FactorModel:
    """Factor vectors of length ``rank`` for ``users`` (user_id, features) and ``items`` (item_id, features).

    Newly trained and persisted models both use this representation, so they share all scoring code.
    """

    rank: int
    users: DataFrame
    items: DataFrame

    def with_vectors(self, pairs: DataFrame) -> DataFrame:
        """Add ``user_vector``, ``item_vector`` and ``score`` to the pairs that have both vectors."""
        return (
            pairs.join(
                self.users.selectExpr("user_id", "features AS user_vector"), "user_id"
            )
            .join(
                self.items.selectExpr("item_id", "features AS item_vector"), "item_id"
            )
            .withColumn("score", dot("user_vector", "item_vector", self.rank))
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add a ``score`` to each (user_id, item_id) row. Rows missing either vector are dropped."""
        return self.with_vectors(pairs).select(*pairs.columns, "score")
