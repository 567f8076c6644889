"""Streaming deduplication with bucketed state, for micro-batches of millions of rows.

Keyed state costs one lookup and one write per key. Each bucket (the ``pack`` column) covers an equal range of digests
and stores those seen so far as one state value, so a large batch costs one lookup per bucket instead of two per row.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# With digests truncated to 128 bits, the collision probability across a trillion transactions is below 1e-14.
_DIGEST_DTYPE = np.dtype("S16")
_RECORD_DTYPE = np.dtype(
    [
        ("digest", _DIGEST_DTYPE),
        ("is_late", "?"),
        ("item_id", "<i8"),
        ("week_start", "<i4"),
    ]
)
# Emit one row of arrays per bucket, because stateful function output has a high per-row conversion cost.
_CHANGES_SCHEMA = "item_id array<bigint>, week_start array<int>, n_transactions array<int>, n_late array<int>"
_STATE_SCHEMA = "known binary, late binary"
_BATCHES_PER_CHUNK = 32


def compute_bucketed_deltas(records: DataFrame, n_buckets: int) -> DataFrame:
    """Compute weekly ``n_transactions`` and ``n_late`` deltas from a stream of (item_id, week_start, digest, is_late).

    ``n_buckets`` must not change for the lifetime of the streaming state.
    """
    compact = records.withColumns(
        {
            "week_start": F.unix_date("week_start"),
            "digest": F.substring("digest", 1, _DIGEST_DTYPE.itemsize),
        }
    )
    bucketed = compact.mapInArrow(
        lambda batches: _group_into_buckets(batches, n_buckets),
        "pack bigint, copies binary",
    )
    deltas = bucketed.groupBy("pack").applyInPandasWithState(
        _update_bucket_state,
        _CHANGES_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    exploded = deltas.select(F.inline(F.arrays_zip(*deltas.columns)))
    return exploded.withColumn("week_start", F.date_from_unix_date("week_start"))


def _deduplicate_transactions(records: np.ndarray) -> np.ndarray:
    """Return one record per transaction, sorted by digest. A transaction is late only if all its records are."""
    on_time_first = records[np.argsort(records["is_late"], kind="stable")]
    return on_time_first[np.unique(on_time_first["digest"], return_index=True)[1]]


def _group_into_buckets(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Serialize each chunk as one row per bucket, deduplicating before the shuffle to avoid skew from resent rows."""
    record_arrays = (
        np.rec.fromarrays(
            [
                batch[name].to_numpy(zero_copy_only=False)
                for name in _RECORD_DTYPE.names
            ],
            dtype=_RECORD_DTYPE,
        )
        for batch in batches
    )
    while chunk := list(islice(record_arrays, _BATCHES_PER_CHUNK)):
        records = _deduplicate_transactions(np.concatenate(chunk))
        prefixes = records["digest"].astype("S4").view(">u4").astype(np.int64)
        bucket_ids, offsets = np.unique((prefixes * n_buckets) >> 32, return_index=True)
        payloads = [
            group.tobytes()
            for group in np.split(records.view(f"V{_RECORD_DTYPE.itemsize}"), offsets)[
                1:
            ]
        ]
        yield pa.record_batch(
            {"pack": bucket_ids, "copies": pa.array(payloads, pa.binary())}
        )


def _update_bucket_state(
    _: tuple, parcels: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Count a bucket's new transactions, and retract the late count when an on-time duplicate arrives."""
    records = np.empty(0, _RECORD_DTYPE)
    for chunk in parcels:
        records = _deduplicate_transactions(
            np.frombuffer(
                b"".join([records.tobytes(), *chunk["copies"]]), _RECORD_DTYPE
            )
        )
    seen_digests, late_digests = (
        np.frombuffer(buffer, _DIGEST_DTYPE) for buffer in state.getOption or (b"", b"")
    )
    digests = records["digest"]
    is_new = ~np.isin(digests, seen_digests, assume_unique=True)
    is_no_longer_late = ~records["is_late"] & np.isin(
        digests, late_digests, assume_unique=True
    )
    late_deltas = (is_new & records["is_late"]).astype(np.int32) - is_no_longer_late
    if (is_changed := is_new | is_no_longer_late).any():
        updated_late_digests = np.setxor1d(
            late_digests, digests[late_deltas != 0], assume_unique=True
        )
        state.update(
            (
                seen_digests.tobytes() + digests[is_new].tobytes(),
                updated_late_digests.tobytes(),
            )
        )
        deltas = {name: records[name] for name in ("item_id", "week_start")}
        deltas |= {"n_transactions": is_new.astype(np.int32), "n_late": late_deltas}
        yield pd.DataFrame(
            {name: [values[is_changed].tolist()] for name, values in deltas.items()}
        )
