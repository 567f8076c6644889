"""Heavy ratings, whose weights would cause precision loss or overflow in the normal equations.

A heavy rating gets weight 0 in the normal equations. Its actual weight w is applied through the least-squares row
sqrt(w) * (v, 1). Rows are combined with Givens rotations, which stay accurate across very different magnitudes.
Both formulations minimise the same loss.
"""

from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from offerlab.functions.arrays import positions_within_groups, to_lists, unnest

# At this weight, direct summation is still accurate to about eight significant digits.
_HEAVY_FROM = 1e6
_ROUNDING = 16 * np.finfo(float).eps

Ratings = TypeVar("Ratings", np.ndarray, Column)


def is_heavy(ratings: Ratings, alpha: float) -> Ratings:
    return ratings / _HEAVY_FROM * alpha > 1


class HeavyRows(NamedTuple):
    """Least-squares rows (a, b). Each adds (a x - b)^2 to the loss of the vector x whose index is in ``owners``."""

    owners: np.ndarray
    rows: np.ndarray

    @classmethod
    def none(cls, rank: int) -> "HeavyRows":
        return cls(np.empty(0, np.intp), np.empty((0, rank + 1)))

    @classmethod
    def of(
        cls, owners: np.ndarray, vectors: np.ndarray, ratings: np.ndarray, alpha: float
    ) -> "HeavyRows":
        """Build rows from heavy ratings and their corresponding fixed factor vectors."""
        sqrt_weights = np.sqrt(alpha) * np.sqrt(ratings)[:, None]
        return cls(owners, np.hstack([sqrt_weights * vectors, sqrt_weights]))

    @classmethod
    def from_lists(cls, lists: pa.ListArray, rank: int) -> "HeavyRows":
        owners, values = unnest(lists)
        return cls(owners[:: rank + 1], values.to_numpy().reshape(-1, rank + 1))

    def to_lists(self, n_owners: int) -> pa.ListArray:
        """Serialize to one flat list per owner, with at most rank + 1 rows regardless of its rating count."""
        owners, rows = self.reduced()
        return to_lists(
            rows.ravel(), np.bincount(owners, minlength=n_owners) * rows.shape[1]
        )

    def renumbered(self, index_map: np.ndarray) -> "HeavyRows":
        return HeavyRows(index_map[self.owners], self.rows)

    def merged(self, other: "HeavyRows") -> "HeavyRows":
        return HeavyRows(*map(np.concatenate, zip(self, other))).reduced()

    def costs(self, vectors: np.ndarray) -> np.ndarray:
        """Return each owner's sum of squared residuals, given the owners' ``vectors``."""
        residuals = (
            np.vecdot(self.rows[:, :-1], vectors[self.owners]) - self.rows[:, -1]
        )
        return np.bincount(self.owners, residuals**2, len(vectors))

    def reduced(self) -> "HeavyRows":
        """Reduce each owner's rows to upper triangular form with the same loss, sorted by owner."""
        if not len(self.owners):
            return self
        order = np.lexsort((-np.abs(self.rows).max(axis=1), self.owners))
        owners = self.owners[order]
        rows = self.rows[order]
        positions = positions_within_groups(owners)
        for column in range(rows.shape[1]):
            # Tree-reduce each owner's remaining rows so that only the first is nonzero in this column.
            for stride in 2 ** np.arange(int(positions.max()).bit_length()):
                lower = np.flatnonzero(
                    (positions > column)
                    & ((positions - column) % (2 * stride) == stride)
                )
                rows[lower - stride], rows[lower] = _apply_givens_rotation(
                    rows[lower - stride], rows[lower], column
                )
        return HeavyRows(
            owners[positions < rows.shape[1]], rows[positions < rows.shape[1]]
        )

    def solve(self, lhs: np.ndarray, rhs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Solve these rows jointly with the other terms' normal equations, and return the owners and their vectors."""
        owners = np.unique(self.owners)
        rank = rhs.shape[1]
        cholesky = np.linalg.cholesky(lhs[owners])
        light_rows = np.concatenate(
            [cholesky.mT, np.linalg.solve(cholesky, rhs[owners, :, None])], axis=2
        )
        combined = self.merged(
            HeavyRows(np.repeat(owners, rank), light_rows.reshape(-1, rank + 1))
        )
        triangular = combined.rows.reshape(-1, rank + 1, rank + 1)[:, :rank]
        triangular /= np.abs(triangular).max(axis=2, keepdims=True)
        return (
            owners,
            np.linalg.solve(triangular[..., :rank], triangular[..., rank:])[..., 0],
        )


def _apply_givens_rotation(
    upper: np.ndarray, lower: np.ndarray, column: int
) -> tuple[np.ndarray, np.ndarray]:
    """Rotate each pair of rows to zero out ``column`` in the lower row."""
    norm = np.hypot(upper[:, [column]], lower[:, [column]])
    cos, sin = (
        rows[:, [column]] / np.where(norm > 0, norm, 1) for rows in (upper, lower)
    )
    cos[norm == 0] = 1
    new_lower = cos * lower - sin * upper
    # Zero out rounding errors from linearly dependent rows, which would otherwise act as another heavy row.
    new_lower[np.abs(new_lower) <= _ROUNDING * np.abs(sin * upper)] = new_lower[
        :, column
    ] = 0
    return cos * upper + sin * lower, new_lower
