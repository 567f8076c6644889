"""Distributed detection of duplicate windows across document blocks, and of each window's first occurrence.

Each block sends the keys (``names``) of its distinct windows to hash buckets, in one packed row per bucket, and
receives one status byte per window. With millions of buckets, each row would hold a single key, and a passage
common to all blocks would skew its bucket with millions of rows. Above ``MAX_RECEIVERS`` buckets, blocks therefore
send to *relays* for pre-aggregation. Each relay handles a subset of the blocks and a range of buckets (its *lanes*),
and deduplicates keys before forwarding them. The number of rows that any task reads or writes then grows only
with the square root of the corpus size.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from offerlab.llm.words import from_bytes, lengths_to_offsets, text_bytes

MAX_RECEIVERS = 4096

ALONE, SHARED, SEEN_BEFORE = 0, 1, 2
ANNOUNCEMENTS = (
    "receiver bigint, sender bigint, names binary, first_ids binary, lanes binary"
)

_ANSWERS = "receiver bigint, sender bigint, verdicts binary"


@dataclass(frozen=True)
class Census:
    """Hash partitioning for one duplicate detection pass. A single lane disables relays without affecting results."""

    n_buckets: int
    n_lanes: int
    name_type: type

    @classmethod
    def over(cls, n_buckets: int, key_dtype: type) -> "Census":
        return cls(
            n_buckets,
            math.isqrt(n_buckets) + 1 if n_buckets > MAX_RECEIVERS else 1,
            key_dtype,
        )

    def announce(
        self,
        block_id: int,
        hashes: np.ndarray,
        names: np.ndarray,
        first_ids: np.ndarray | None,
    ) -> pa.Table:
        """Build the messages for a block's distinct windows, bucketed by ``hashes``, which must be sorted ascending.

        ``first_ids`` holds each window's minimum id within the block. If it is None, no window is marked ``SEEN_BEFORE``.
        """
        buckets = ((hashes >> 32) * np.uint64(self.n_buckets) >> 32).astype(np.int64)
        names = names.astype(self.name_type)
        if self.n_lanes == 1:
            return _build_window_messages(block_id, buckets, names, first_ids)
        lanes = buckets % self.n_lanes
        return _build_window_messages(
            block_id,
            buckets - lanes + block_id % self.n_lanes,
            names,
            first_ids,
            lanes.astype(np.uint16),
        )

    def answer(self, messages_df: DataFrame) -> DataFrame:
        """Compute duplicate statuses for all blocks' messages. Use ``decode_responses`` to unpack one ``sender``'s rows."""
        if self.n_lanes == 1:
            return self._judge(messages_df)
        responses_by_relay = self._judge(self.relay(messages_df)).groupBy("sender")
        cogrouped = messages_df.groupBy("receiver").cogroup(responses_by_relay)
        return cogrouped.applyInArrow(
            lambda rows, responses: _ReceivedWindows(rows, self.name_type).answers(
                decode_responses(responses)
            ),
            _ANSWERS,
        )

    def relay(self, messages_df: DataFrame) -> DataFrame:
        """Deduplicate windows within each relay and return the messages to forward to the buckets."""
        messages_by_relay = messages_df.groupBy("receiver")
        return messages_by_relay.applyInArrow(
            lambda rows: _ReceivedWindows(rows, self.name_type).passed_on(self.n_lanes),
            ANNOUNCEMENTS,
        )

    def _judge(self, messages_df: DataFrame) -> DataFrame:
        return messages_df.groupBy("receiver").applyInArrow(
            lambda rows: _ReceivedWindows(rows, self.name_type).answers(), _ANSWERS
        )


def decode_responses(responses: pa.Table) -> np.ndarray:
    """Return one sender's window statuses, in the order the windows were sent."""
    return _unpack_binary(responses.sort_by("receiver")["verdicts"], np.uint8)


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all integer ``columns``."""
    run_starts = np.flatnonzero(
        np.any(
            [np.diff(values, prepend=~values[:1]) != 0 for values in columns], axis=0
        )
    )
    return run_starts, np.diff(run_starts, append=len(columns[0]))


class _ReceivedWindows:
    """Windows received by a bucket or relay, sorted by lane and key regardless of input row order."""

    def __init__(self, rows: pa.Table, key_dtype: type):
        self._rows = rows
        self._names = _unpack_binary(rows["names"], key_dtype)
        self._lanes = _unpack_binary(rows["lanes"], np.uint16)
        ids = _unpack_binary(rows["first_ids"], np.int64)
        self._order, group_keys = np.argsort(self._names), [self._names]
        if len(self._lanes):
            self._order = self._order[
                np.argsort(self._lanes[self._order], kind="stable")
            ]
            group_keys.append(self._lanes)
        self._firsts, self._counts = find_equal_runs(
            *(key[self._order] for key in group_keys)
        )
        self._ids = ids[self._order] if len(ids) else None
        self._first_ids = (
            np.minimum.reduceat(self._ids, self._firsts) if len(ids) else None
        )

    def passed_on(self, n_lanes: int) -> pa.Table:
        relay_id = self._rows["receiver"][0].as_py()
        distinct_indices = self._order[self._firsts]
        buckets = (
            self._lanes[distinct_indices].astype(np.int64)
            + relay_id
            - relay_id % n_lanes
        )
        return _build_window_messages(
            relay_id, buckets, self._names[distinct_indices], self._first_ids
        )

    def answers(self, bucket_statuses: np.ndarray | int = ALONE) -> pa.Table:
        """Build each sender's response: ``SHARED`` if another sender has the window, ``SEEN_BEFORE`` if at a smaller id."""
        statuses = np.empty(len(self._names), np.uint8)
        group_statuses = np.maximum(
            np.uint8(SHARED) * (self._counts > 1), bucket_statuses
        )
        statuses[self._order] = np.repeat(group_statuses, self._counts)
        if self._ids is not None:
            statuses[
                self._order[self._ids > np.repeat(self._first_ids, self._counts)]
            ] = SEEN_BEFORE
        window_counts = (
            pc.binary_length(self._rows["names"]).to_numpy() // self._names.itemsize
        )
        return self._rows.select(["receiver", "sender"]).append_column(
            "verdicts", _pack_binary(statuses, window_counts)
        )


def _build_window_messages(
    sender: int,
    receivers: np.ndarray,
    names: np.ndarray,
    first_ids: np.ndarray | None,
    lanes: np.ndarray | None = None,
) -> pa.Table:
    """Pack windows into one message row per receiver. ``receivers`` must be sorted ascending."""
    run_starts, counts = find_equal_runs(receivers)
    payload = {"names": names, "first_ids": first_ids, "lanes": lanes}
    packed = {
        column: _pack_binary(values, counts) for column, values in payload.items()
    }
    return pa.table(
        {
            "receiver": receivers[run_starts],
            "sender": np.full(len(run_starts), sender, np.int64),
            **packed,
        }
    )


def _pack_binary(values: np.ndarray | None, counts: np.ndarray) -> pa.BinaryArray:
    if values is None:
        return pa.nulls(len(counts), pa.binary())
    return from_bytes(values, lengths_to_offsets(counts) * values.itemsize).cast(
        pa.binary()
    )


def _unpack_binary(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return text_bytes(column.combine_chunks())[0].view(dtype)
