"""Reference ALS implementation that applies the model's definition directly to a dense user-item matrix."""

from dataclasses import dataclass

import numpy as np


@dataclass
class DenseALS:
    user_ids: list
    item_ids: list
    ratings: np.ndarray
    penalty: float = 0.01
    alpha: float = 1.0

    @classmethod
    def of(cls, triples, item_ids=None, **hyperparams):
        """From (user, item, rating). Given ``item_ids``, ratings of other items are left out."""
        item_ids = sorted(
            {item for _, item, _ in triples} if item_ids is None else item_ids
        )
        item_index = {item: index for index, item in enumerate(item_ids)}
        filtered_triples = [triple for triple in triples if triple[1] in item_index]
        user_index = {
            user: index
            for index, user in enumerate(
                sorted({user for user, _, _ in filtered_triples})
            )
        }
        ratings = np.zeros((len(user_index), len(item_index)))
        for user, item, rating in filtered_triples:
            ratings[user_index[user], item_index[item]] = rating
        return cls(list(user_index), item_ids, ratings, **hyperparams)

    def _best(self, ratings, fixed_factors):
        vectors = np.zeros((len(ratings), fixed_factors.shape[1]))
        for index, row in enumerate(ratings):
            weighted = fixed_factors.T * (1 + self.alpha * row)
            ridge = (
                self.penalty * np.count_nonzero(row) * np.eye(fixed_factors.shape[1])
            )
            vectors[index] = np.linalg.solve(
                weighted @ fixed_factors + ridge, weighted @ (row > 0)
            )
        return vectors

    def best_users(self, items):
        return self._best(self.ratings, items)

    def best_items(self, users):
        return self._best(self.ratings.T, users)

    def iterate(self, items, iterations):
        for _ in range(iterations):
            users = self.best_users(items)
            items = self.best_items(users)
        return users, items

    def fit(self, rank, seed=5):
        initial_items = np.random.default_rng(seed).normal(
            size=(len(self.item_ids), rank)
        ) / np.sqrt(rank)
        return self.iterate(initial_items, 10)

    def loss(self, users, items):
        is_rated = self.ratings > 0
        errors = (1 + self.alpha * self.ratings) * (is_rated - users @ items.T) ** 2
        l2_term = is_rated.sum(axis=1) @ (users**2).sum(axis=1) + is_rated.sum(
            axis=0
        ) @ (items**2).sum(axis=1)
        return errors.sum() + self.penalty * l2_term


def stack_vectors(vectors, ids, rank):
    """Stack a dict of vectors into a matrix ordered by ``ids``, filling missing vectors with zeros."""
    return np.array([vectors.get(id_, [0.0] * rank) for id_ in ids], float).reshape(
        -1, rank
    )


def top_k_by_score(scores, ids, k):
    """Return the top ``k`` (id, score) pairs by score, breaking ties by ascending id."""
    return sorted(
        zip(ids, map(float, scores)), key=lambda entry: (-entry[1], entry[0])
    )[:k]
