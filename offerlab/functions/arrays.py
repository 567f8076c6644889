"""Moving vectors between Arrow batches and numpy, and the dense arithmetic that tasks do on them."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

_GROUPS_PER_RESULT = 8


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in non-empty pieces of at most ``max_rows``, which bounds a task's dense arrays."""
    step = max(1, max_rows)
    for batch in batches:
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as a matrix of doubles, one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy().astype(np.float64, copy=False)
    return values.reshape(len(vectors), -1 if len(vectors) else 0)


def to_lists(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Consecutive runs of ``values`` as a list column."""
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_vectors(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a list column."""
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def unnest(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """The row number and the value of every element of a list column. Null lists have no elements."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), lists.flatten()


def pairwise_dot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The dot product of every row of ``left`` with every row of ``right``.

    The terms are added left to right, which a BLAS product does not promise. Equal vectors therefore
    get equal scores wherever they lie, and ties break the same way under any partitioning.
    """
    scores = np.zeros((len(left), len(right)))
    term = np.empty_like(scores)
    for left_values, right_values in zip(
        left.T, np.ascontiguousarray(right.T), strict=True
    ):
        scores += np.multiply.outer(left_values, right_values, out=term)
    return scores


def positions_within_groups(groups: np.ndarray) -> np.ndarray:
    """For sorted group numbers, each element's place within its group, from 0."""
    sizes = np.bincount(groups)
    return np.arange(len(groups)) - (np.cumsum(sizes) - sizes)[groups]


def top_k_indices(merits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the ``k`` highest cells of every row, best first.

    The lower column wins a tie, and cells of minus infinity are never chosen.
    """
    n_rows, n_columns = merits.shape
    floor = np.finfo(merits.dtype).min
    if k < n_columns:
        # The k-th highest of some groups' maxima is quick to find, and few cells more than k reach it.
        group_size = max(1, n_columns // (_GROUPS_PER_RESULT * k))
        n_groups = n_columns // group_size
        peaks = (
            merits[:, : group_size * n_groups]
            .reshape(n_rows, group_size, n_groups)
            .max(axis=1)
        )
        floor = np.maximum(floor, np.partition(peaks, -k, axis=1)[:, -k, None])
    rows, columns = np.divmod(np.flatnonzero(merits >= floor), n_columns)
    chosen = np.lexsort((-merits[rows, columns], rows))[
        positions_within_groups(rows) < k
    ]
    return rows[chosen], columns[chosen]
