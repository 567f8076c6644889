import math
import struct
import zlib
from collections import Counter, defaultdict
from dataclasses import astuple, replace

import pytest
import xxhash

from offerlab.llm import queries
from offerlab.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    with_slots,
    write_shards,
)
from tests.helpers import rows
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    read_table_rows,
    write_corpus,
)

UNEVEN_SHARDS = [
    Shard(0, 0, 0, 3),
    Shard(0, 0, 1),
    Shard(0, 1, 2, 2),
    Shard(1, 0, 3, 4),
    Shard(1, 5, 4, 0),
]


def places(spark, tree, n_docs=20_000):
    return [
        row[1:] for row in rows(assign_shards(spark.range(n_docs).toDF("doc_id"), tree))
    ]


def get_tree_path(doc_id, tree):
    def compute_rendezvous_score(path):
        hash_value = 42
        for part in (
            struct.pack("<i", 0),
            "/".join(map(str, path)).encode(),
            struct.pack("<q", doc_id),
        ):
            hash_value = xxhash.xxh64_intdigest(part, hash_value)
        weight = sum(leaf.weight for leaf in tree if astuple(leaf)[: len(path)] == path)
        return (
            math.log(((hash_value >> 11) + 1) / 2**53) / weight if weight else -math.inf
        )

    path = ()
    for depth in range(3):
        path = max(
            {
                astuple(leaf)[: depth + 1]
                for leaf in tree
                if astuple(leaf)[:depth] == path
            },
            key=compute_rendezvous_score,
        )
    return path


def test_assignment_selects_highest_rendezvous_score_at_each_level(spark):
    assert places(spark, UNEVEN_SHARDS, 300) == [
        get_tree_path(doc_id, UNEVEN_SHARDS) for doc_id in range(300)
    ]


def test_shard_sizes_are_proportional_to_weights(spark):
    counts = Counter(shard for *_, shard in places(spark, UNEVEN_SHARDS))
    assert [counts[leaf.shard] / 2000 for leaf in UNEVEN_SHARDS] == pytest.approx(
        [leaf.weight for leaf in UNEVEN_SHARDS], rel=0.06
    )


def test_rebalancing_moves_rows_only_to_nodes_with_increased_weight(spark):
    tree = build_uniform_tree(24)
    reweighted_tree = [
        replace(leaf, weight=5) if leaf.shard == 13 else leaf for leaf in tree
    ]
    moves = [
        (old, new)
        for old, new in zip(places(spark, tree), places(spark, reweighted_tree))
        if old != new
    ]
    for old, new in moves:
        depth = next(level for level in range(3) if old[level] != new[level]) + 1
        assert new[:depth] == (1, 1, 13)[:depth]
    assert moves


@pytest.mark.parametrize("n_shards", [1, 8, 11, 12, 15])
def test_adding_a_shard_rebalances_evenly_and_moves_rows_only_to_new_shard(
    spark, n_shards
):
    before, after = (
        places(spark, build_uniform_tree(count)) for count in (n_shards, n_shards + 1)
    )
    assert {new[2] for old, new in zip(before, after) if old != new} == {n_shards}
    assert list(Counter(after).values()) == pytest.approx(
        [20_000 / (n_shards + 1)] * (n_shards + 1), rel=0.1
    )


def test_query_satisfies_key_based_sharding_invariants(spark, corpus, tmp_path):
    docs = read_table_rows(corpus, "documents", "doc_id", "text") + [
        (doc_id, text) for doc_id in (None, 7, 7) for text in EDGE_CASE_TEXTS
    ]
    placements = queries.shard_placement(
        spark, write_corpus(tmp_path, documents=make_docs_df(spark, docs))
    ).collect()
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    assert Counter(row[:4] for row in placements) == Counter(
        (doc_id, len(payload) + 16, zlib.crc32(payload), "key")
        for doc_id, payload in encoded_docs
    )
    slots_by_shard = defaultdict(list)
    for row in placements:
        slots_by_shard[row.shard].append(row.slot)
    assert sorted(slots_by_shard) == list(range(40)) and all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert {row.grown_shard for row in placements if row.grown_shard != row.shard} == {
        40
    }
    assert len({(row.doc_id, row.shard) for row in placements}) == len(
        {doc_id for doc_id, _ in docs}
    )


def test_slots_are_independent_of_partitioning(spark):
    sharded_df = assign_shards(
        make_docs_df(spark, [(n % 150, str(n % 200)) for n in range(900)]),
        UNEVEN_SHARDS,
    )
    assert rows(with_slots(sharded_df.repartition(1), strips=7)) == rows(
        with_slots(sharded_df.repartition(5), strips=7)
    )


def test_writes_one_partition_directory_per_shard(spark, tmp_path):
    sharded_df = assign_shards(
        make_docs_df(spark, [(n, str(n)) for n in range(200)]), UNEVEN_SHARDS
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert rows(spark.read.parquet(str(tmp_path / "shards"))) == rows(sharded_df)
    assert (tmp_path / "shards/region=0/rack=1/shard=2").is_dir()


@pytest.mark.parametrize(
    "tree",
    [[], [Shard(0, 0, 0, 0)], [Shard(0, 0, 0, -1)], [Shard(0, 0, 1), Shard(1, 0, 1)]],
)
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(ValueError):
        assign_shards(make_docs_df(spark, []), tree)
