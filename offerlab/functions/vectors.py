"""Expressions over vector columns of a known length.

They are unrolled, because Spark generates code for plain arithmetic but interprets higher-order functions.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _sum(terms: Iterable[str]) -> Column:
    return F.expr(" + ".join(["0D", *terms]))


def dot(left: str, right: str, rank: int) -> Column:
    """Compute the dot product in double precision, summing left to right to match ``arrays.pairwise_dot``."""
    return _sum(f"double({left}[{dim}]) * {right}[{dim}]" for dim in range(rank))


def dot_with(vector_col: str, constant_vector: Sequence[float]) -> Column:
    """Compute the dot product of a vector column and a constant vector."""
    return _sum(
        f"{vector_col}[{dim}] * ({float(value)!r}D)"
        for dim, value in enumerate(constant_vector)
    )


def distance(left: str, right: str, rank: int) -> Column:
    """Compute the Euclidean distance between two vector columns."""
    return F.sqrt(
        _sum(f"pow(double({left}[{dim}]) - {right}[{dim}], 2)" for dim in range(rank))
    )


def divide_vector(vector_col: str, divisor_col: str, rank: int) -> Column:
    """Divide each vector element by the value of another column."""
    return F.expr(
        f"array({', '.join(f'{vector_col}[{dim}] / {divisor_col}' for dim in range(rank))})"
    )


def random_vector(key: str, rank: int, seed: int, scale: float) -> Column:
    """Generate a vector of uniform values from ``-scale`` to ``scale``, deterministic for a given key and seed."""
    elements = (
        f"xxhash64({seed}L, {key}, {dim}) * {scale / 2**63!r}D" for dim in range(rank)
    )
    return F.expr(f"array({', '.join(elements)})")
