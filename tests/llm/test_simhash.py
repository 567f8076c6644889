import random
from itertools import combinations

import pytest
import xxhash

from offerlab.llm import frames, queries
from offerlab.llm.components import find_component_roots
from offerlab.llm.simhash import (
    drop_near_duplicates,
    find_hamming_pairs,
    near_duplicate_groups,
)
from offerlab.runtime import create_local_df
from tests.helpers import assert_rows, rows
from tests.llm.helpers import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_text,
    space_words,
    read_table_rows,
    write_corpus,
)


def fingerprint(text):
    words = space_words((text or "").translate(ASCII_LOWER))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join("01"[2 * votes.count("1") > len(votes)] for votes in zip(*hashes)),
        2,
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_groups_match_all_pairs_comparison(spark, corpus, tmp_path, monkeypatch):
    monkeypatch.setattr(frames, "HOT_KEYS", 3)
    texts = (
        [text for (text,) in read_table_rows(corpus, "documents", "text")]
        + EDGE_CASE_TEXTS
        + ["TWO words", random_text(1, 40_000)]
    )
    texts += [f"{random_text(2, 150)} {number}" for number in range(60)]
    fingerprints = [fingerprint(text) for text in texts]
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    roots = find_connected_components(range(len(texts)), edges)
    groups_df = queries.simhash_groups(
        spark, write_corpus(tmp_path, documents=make_docs_df(spark, enumerate(texts)))
    )
    assert_rows(
        groups_df,
        [
            (doc_id, f"{simhash:016x}", roots[doc_id])
            for doc_id, simhash in enumerate(fingerprints)
        ],
    )


@pytest.mark.parametrize(
    ("distance", "bucket_limit"), [(0, 256), (1, 4), (2, 256), (2, 2), (5, 20)]
)
def test_finds_all_hamming_pairs_in_skewed_buckets(spark, distance, bucket_limit):
    rng = random.Random(distance)
    centres = [0, 1 << 63, rng.getrandbits(64)]
    unsigned = {
        centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4)))
        for centre in centres * 200
    }
    fingerprints = sorted(value - (value >> 63 << 64) for value in unsigned)
    fingerprints_df = create_local_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    expected_pairs = {
        (b, a)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    }
    assert (
        set(rows(find_hamming_pairs(fingerprints_df, distance, bucket_limit)))
        == expected_pairs
    )


def test_finds_connected_components_in_long_chains_and_star_graphs(spark):
    nodes = [-(2**63), 2**63 - 1, *range(-150, 150)]
    random.Random(0).shuffle(nodes)
    edges = [
        *zip(nodes[:200], nodes[1:201]),
        *((nodes[-1], leaf) for leaf in nodes[210:-1]),
    ]
    edges_df = create_local_df(
        spark, [(max(edge), min(edge)) for edge in edges * 2], "high bigint, low bigint"
    )
    roots = find_connected_components(nodes, edges)
    assert_rows(
        find_component_roots(edges_df),
        [(node, root) for node, root in roots.items() if node != root],
    )


def test_handles_null_and_duplicate_ids(spark):
    first, second, third = (random_text(seed, 50) for seed in range(3))
    docs_df = make_docs_df(
        spark,
        [
            (None, first),
            (5, first),
            (5, second),
            (3, second),
            (3, second),
            (None, third),
        ],
    )
    groups_df = near_duplicate_groups(docs_df).select("doc_id", "component_id")
    assert_rows(groups_df, [(None, 5), (5, 5), (5, 3), (3, 3), (3, 3), (None, None)])


def test_deduplication_keeps_one_row_per_group(spark):
    long_text = random_text(1, 3000)
    short_text = random_text(2, 50)
    null_id_text = random_text(3, 50)
    docs = [
        (4, long_text + " more"),
        (9, long_text),
        (9, long_text),
        (2, short_text),
        (2, short_text),
        (None, short_text),
        (7, None),
        (8, ""),
    ]
    docs += [
        (None, null_id_text),
        (None, null_id_text),
        (2, "the same id with another text"),
    ]
    deduplicated_df = drop_near_duplicates(make_docs_df(spark, docs))
    assert_rows(
        deduplicated_df,
        [
            (4, long_text + " more"),
            (2, short_text),
            (7, None),
            (None, null_id_text),
            docs[-1],
        ],
    )
