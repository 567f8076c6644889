"""Rating blocks: each row stores all ratings for a few thousand users as a small sparse matrix.

Iterative jobs pack the ratings once. Spark then transfers a few binary values per block instead of
one row per rating, and tasks read them without conversion.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlab.functions.arrays import slice_batches, to_lists

# Sized so that row and column indices fit in 16 bits. Only users who exceed this limit span multiple blocks.
MAX_BLOCK_RATINGS = 1 << 16

_ARRAY_TYPES = {
    "user_ids": "<i8",
    "rows": "<u2",
    "columns": "<u2",
    "ratings": "<f8",
    "held_out": "?",
}
_ITEM_FIELDS = ("item_id", "n_ratings", "n_held_out")
_SCHEMA = ", ".join(
    [
        *(f"{name} binary" for name in _ARRAY_TYPES),
        "n_users bigint",
        f"items array<struct<{', '.join(f'{name}: bigint' for name in _ITEM_FIELDS)}>>",
    ]
)


class Block(NamedTuple):
    """Sparse rating matrix in COO format: ``rows`` indexes into ``user_ids`` and ``columns`` into ``item_ids``.

    Ids and row indices are sorted in ascending order.
    """

    user_ids: np.ndarray
    item_ids: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    ratings: np.ndarray
    held_out: np.ndarray

    def subset(self, mask: np.ndarray) -> "Block":
        """Filter ratings by a boolean mask, dropping users and items with no remaining ratings."""
        user_ids, rows = _reindex_ids(self.user_ids, self.rows[mask])
        item_ids, columns = _reindex_ids(self.item_ids, self.columns[mask])
        return Block(
            user_ids, item_ids, rows, columns, self.ratings[mask], self.held_out[mask]
        )

    def dense_slices(
        self, item_ids: np.ndarray, max_users: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield user ids and a dense rating matrix per batch of users. Columns follow the sorted ``item_ids``."""
        columns = np.searchsorted(item_ids, self.item_ids)[self.columns]
        for start in range(0, len(self.user_ids), max_users):
            user_ids = self.user_ids[start : start + max_users]
            batch_slice = slice(*np.searchsorted(self.rows, [start, start + max_users]))
            ratings = np.zeros((len(user_ids), len(item_ids)))
            ratings[self.rows[batch_slice] - start, columns[batch_slice]] = (
                self.ratings[batch_slice]
            )
            yield user_ids, ratings


def _reindex_ids(ids: np.ndarray, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    is_used = np.bincount(indices, minlength=len(ids)) > 0
    return ids[is_used], (np.cumsum(is_used) - 1).astype(indices.dtype)[indices]


def pack_blocks(ratings: DataFrame) -> DataFrame:
    """Pack (user_id, item_id, rating, held_out) rows into one row per block.

    Ratings already partitioned by user, such as the output of a per-user aggregation, are not shuffled again.
    """
    position = F.row_number().over(Window.partitionBy("user_id").orderBy("item_id")) - 1
    indexed_df = ratings.select(
        "user_id", "item_id", "rating", "held_out", position.alias("place")
    )
    return indexed_df.mapInArrow(
        lambda batches: map(_pack_block, _split_at_user_boundaries(batches)), _SCHEMA
    )


def count_ratings_per_item(blocks: DataFrame) -> DataFrame:
    """Count total (``n_ratings``) and held-out (``n_held_out``) ratings per item."""
    by_item = blocks.select(F.inline("items")).groupBy("item_id")
    return by_item.agg(
        F.sum("n_ratings").alias("n_ratings"), F.sum("n_held_out").alias("n_held_out")
    )


def unpack_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize a task's batches of ``pack_blocks`` output into blocks."""
    for row in slice_batches(batches, 1):
        arrays = {
            name: np.frombuffer(row[name][0].as_buffer(), dtype)
            for name, dtype in _ARRAY_TYPES.items()
        }
        yield Block(
            item_ids=row["items"].flatten().field("item_id").to_numpy(), **arrays
        )


def _split_at_user_boundaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = pa.table({})
    for batch in batches:
        buffer = pa.Table.from_batches([*buffer.to_batches(), batch])
        while len(buffer) > MAX_BLOCK_RATINGS:
            last_user_start = (
                MAX_BLOCK_RATINGS - buffer["place"][MAX_BLOCK_RATINGS].as_py()
            )
            split_index = last_user_start if last_user_start > 0 else MAX_BLOCK_RATINGS
            yield buffer[:split_index]
            buffer = buffer[split_index:]
    if len(buffer):
        yield buffer


def _pack_block(ratings: pa.Table) -> pa.RecordBatch:
    held_out = ratings["held_out"].to_numpy()
    user_ids, rows = np.unique(ratings["user_id"].to_numpy(), return_inverse=True)
    item_ids, columns = np.unique(
        ratings["item_id"].to_numpy().astype(np.int64), return_inverse=True
    )
    block = Block(
        user_ids, item_ids, rows, columns, ratings["rating"].to_numpy(), held_out
    )
    counts = np.bincount(columns), np.bincount(
        columns[held_out], minlength=len(item_ids)
    )
    items = pa.StructArray.from_arrays([item_ids, *counts], names=_ITEM_FIELDS)
    arrays = {
        name: [getattr(block, name).astype(dtype).tobytes()]
        for name, dtype in _ARRAY_TYPES.items()
    }
    return pa.record_batch(
        arrays
        | {"n_users": [len(user_ids)], "items": to_lists(items, np.array([len(items)]))}
    )
