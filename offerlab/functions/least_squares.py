"""Normal equations for one factor vector of the implicit-feedback model, with the opposite factors held fixed.

With G the Gram matrix, the sum of v v' over all fixed vectors v, the optimal vector x for an id with n ratings solves

    (G + sum(alpha r v v') + penalty n I) x = sum((1 + alpha r) v)

where the sums run over its ratings r (Hu, Koren and Volinsky, ICDM 2008). An id's *terms* are the first
sum, with the second appended as an extra row. Terms are additive across tasks and batches.
"""

import numpy as np

from offerlab.functions.heavy_ratings import HeavyRows, is_heavy

_STACK_GROWTH = 1.25


def light_rating_weights(ratings: np.ndarray, alpha: float) -> np.ndarray:
    """Return each rating's confidence above the baseline of 1, or 0 for ratings handled by ``HeavyRows``."""
    return alpha * np.where(is_heavy(ratings, alpha), 0, ratings)


class GroupedRatings:
    """Ratings grouped by owner, the user or item being solved for. Both user and item ids are row indices here.

    Owners with similar rating counts are bucketed so that numpy can multiply their matrices in one batched call.
    Shorter matrices are padded with ratings that point to a zero vector appended after the fixed vectors.
    """

    def __init__(self, owners: np.ndarray, fixed_ids: np.ndarray, ratings: np.ndarray):
        self.n_ratings = np.bincount(owners)
        self._unsorted = (owners, fixed_ids, ratings)
        order = np.argsort(owners, kind="stable")
        fixed_ids = np.append(fixed_ids[order], -1)
        ratings = np.append(ratings[order], 0)
        starts = np.cumsum(self.n_ratings) - self.n_ratings
        bucket_ids = np.log1p(self.n_ratings) // np.log(_STACK_GROWTH)
        self._stacks = []
        for bucket_id in np.unique(bucket_ids):
            members = np.flatnonzero(bucket_ids == bucket_id)
            offsets = np.arange(self.n_ratings[members].max())
            indices = np.where(
                offsets < self.n_ratings[members, None],
                starts[members, None] + offsets,
                -1,
            )
            self._stacks.append((members, fixed_ids[indices], ratings[indices]))

    def terms(self, vectors: np.ndarray, alpha: float) -> np.ndarray:
        """Compute each owner's normal equation terms from the fixed ``vectors``."""
        rank = vectors.shape[1]
        padded = np.vstack([vectors, np.zeros(rank)])
        terms = np.empty((len(self.n_ratings), rank + 1, rank))
        for members, fixed_ids, ratings in self._stacks:
            factors = padded.take(fixed_ids, axis=0)
            weights = light_rating_weights(ratings[..., None], alpha)
            terms[members, :rank] = (weights * factors).mT @ factors
            terms[members, rank:] = (1 + weights).mT @ factors
        return terms

    def heavy_rows(self, vectors: np.ndarray, alpha: float) -> HeavyRows:
        """Build least-squares rows for the heavy rating weights that ``terms`` excludes."""
        heavy_indices = np.flatnonzero(is_heavy(self._unsorted[-1], alpha))
        owners, fixed_ids, ratings = (
            values[heavy_indices] for values in self._unsorted
        )
        return HeavyRows.of(owners, vectors[fixed_ids], ratings, alpha)


def solve(
    terms: np.ndarray,
    heavy: HeavyRows,
    n_ratings: np.ndarray,
    gram: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Solve for each id's factor vector, given its ``terms`` and ``heavy`` rows."""
    diagonal = np.arange(len(gram))
    lhs = terms[:, :-1] + gram
    lhs[:, diagonal, diagonal] += penalty * n_ratings[:, None]
    vectors = np.linalg.solve(lhs, terms[:, -1, :, None])[..., 0]
    if len(heavy.owners):
        owners, owner_vectors = heavy.solve(lhs, terms[:, -1])
        vectors[owners] = owner_vectors
    return vectors


def upper_triangle_indices(rank: int) -> list[tuple[int, int]]:
    """Return the upper triangle's (row, column) indices in row-major order. Spark sums only these entries."""
    return [(row, column) for row in range(rank) for column in range(row, rank)]


def pack(terms: np.ndarray) -> np.ndarray:
    """Flatten each id's terms into one row: the upper triangle of the first sum, followed by the second sum."""
    rows, columns = np.triu_indices(terms.shape[-1])
    return np.hstack([terms[:, rows, columns], terms[:, -1]])


def unpack_symmetric(packed: np.ndarray, rank: int) -> np.ndarray:
    """Rebuild symmetric matrices from their packed upper triangles. Trailing values become extra rows."""
    rows, columns = np.triu_indices(rank)
    matrix_indices = np.empty((rank, rank), np.intp)
    matrix_indices[rows, columns] = matrix_indices[columns, rows] = np.arange(len(rows))
    extra_indices = np.arange(len(rows), packed.shape[-1]).reshape(-1, rank)
    return packed.take(np.vstack([matrix_indices, extra_indices]), axis=-1)
