from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from offerlab.llm.window_census import (
    ALONE,
    ANNOUNCEMENTS,
    SEEN_BEFORE,
    SHARED,
    Census,
    decode_responses,
)

N_BLOCKS, N_BUCKETS, N_LANES = 120, 30, 6


@pytest.fixture(scope="module")
def blocks():
    """Return the window hashes and first document IDs of each block. One window occurs in every block."""
    rng = np.random.default_rng(1)
    windows = rng.integers(0, 2**64, 3000, np.uint64)
    block_hashes = [
        np.unique(np.append(rng.choice(windows, 40), windows[0]))
        for _ in range(N_BLOCKS)
    ]
    return [(hashes, rng.integers(-5, 5, len(hashes))) for hashes in block_hashes]


def build_announcements_df(spark, census, blocks):
    tables = [
        census.announce(block_id, hashes, ~hashes, first_ids)
        for block_id, (hashes, first_ids) in enumerate(blocks)
    ]
    return spark.createDataFrame(pa.concat_tables(tables), ANNOUNCEMENTS)


def get_max_rows_per_receiver(df):
    return df.groupBy("receiver").count().agg({"count": "max"}).first()[0]


@pytest.mark.parametrize("n_lanes", [1, N_LANES, N_LANES + 1])
def test_window_statuses_match_brute_force_with_and_without_relays(
    spark, blocks, n_lanes
):
    ids_by_window = defaultdict(list)
    for hashes, first_ids in blocks:
        for window, first_id in zip(hashes, first_ids):
            ids_by_window[window].append(first_id)

    def get_expected_status(window, first_id):
        return (
            SEEN_BEFORE
            if first_id > min(ids_by_window[window])
            else SHARED if len(ids_by_window[window]) > 1 else ALONE
        )

    census = Census(N_BUCKETS, n_lanes, np.uint64)
    responses = census.answer(build_announcements_df(spark, census, blocks)).toArrow()
    for block_id, (hashes, first_ids) in enumerate(blocks):
        assert decode_responses(
            responses.filter(pc.field("sender") == block_id)
        ).tolist() == list(map(get_expected_status, hashes, first_ids))


def test_relays_pre_aggregate_a_window_shared_by_all_blocks(spark, blocks):
    direct, relayed = (
        Census(N_BUCKETS, n_lanes, np.uint64) for n_lanes in (1, N_LANES)
    )
    relay_input_df = build_announcements_df(spark, relayed, blocks)
    assert (
        get_max_rows_per_receiver(build_announcements_df(spark, direct, blocks))
        == N_BLOCKS
    )
    assert get_max_rows_per_receiver(relay_input_df) == N_BLOCKS // N_LANES
    assert get_max_rows_per_receiver(relayed.relay(relay_input_df)) == N_LANES


def test_rows_per_block_stay_bounded_for_large_corpus():
    windows = np.unique(np.random.default_rng(1).integers(0, 2**64, 350_000, np.uint64))
    assert (
        Census.over(12_000_000, np.uint32)
        .announce(47_000_000, windows, windows, None)
        .num_rows
        < 3500
    )
