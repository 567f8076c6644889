"""Near-duplicate detection by SimHash (Charikar, 2002) and multi-index hashing (Norouzi et al., 2012)."""

import json
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlab.llm.components import find_component_roots
from offerlab.llm.frames import (
    with_arrow_columns,
    filter_by_keys,
    skew_aware_lookup,
    row_key,
    checkpoint_to_parquet,
    drop_duplicate_docs,
)
from offerlab.llm.words import (
    NON_SPACE,
    Words,
    hash_strings,
    join_words,
    lengths_to_offsets,
    concat_ranges,
)
from offerlab.runtime import broadcast_if_small, union_all

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
MAX_BUCKET_SIZE = 256

_FINGERPRINT_BITS = 64
_HASH_SEED = 42
_MAX_SUPPORTED_DISTANCE = 7
_BUCKET_JOIN_KEYS = ["fixed", "bucket"]


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint``, a 64-bit SimHash with the bits that are set in more than half of a text's shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle is treated
    as a single shingle. Null texts and texts with no words get fingerprint 0.
    """
    return with_arrow_columns(
        docs,
        "fingerprint bigint",
        partial(_compute_fingerprints, shingle_words=shingle_words),
        "text",
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row. Only ``doc_id`` and ``text`` are read.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is
    the smallest id in the connected component. Null and empty texts are connected through fingerprint 0, and long
    texts are not truncated. Rows that share an id are fingerprinted independently. ``component_id`` is null only
    if every id in the component is null.
    """
    fingerprints = _checkpoint_fingerprints(docs, shingle_words)
    return _with_canonical_keys(fingerprints, max_distance).select(
        "key.doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each of the ``near_duplicate_groups``, with all its columns.

    Ties on id are broken by text digest. Rows with the same id and text are deduplicated to one.
    """
    fingerprints = _checkpoint_fingerprints(docs, shingle_words)
    key_counts = (
        _with_canonical_keys(fingerprints, max_distance)
        .groupBy("key", "keeper")
        .agg(F.count("*").alias("copies"))
    )
    duplicates = checkpoint_to_parquet(
        key_counts.filter("key != keeper OR copies > 1"), "surplus"
    )
    canonical_docs = filter_by_keys(docs, duplicates.filter("key != keeper"), "anti")
    return drop_duplicate_docs(canonical_docs, duplicates.filter("key = keeper"))


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return ``high, low`` for all fingerprint pairs within the given Hamming distance. Pairs may be repeated.

    The input must be checkpointed and have distinct ``fingerprint`` values. Each half of a fingerprint is the key
    of a hash table. Two close fingerprints are close in at least one half, so each fingerprint probes a small
    Hamming ball around both of its halves and verifies the candidates.

    Buckets with more than ``bucket_limit`` fingerprints are not joined directly. Instead, the search is repeated
    inside them on the halves of the remaining free bits. No pairs are lost, and the search terminates because
    a bucket with ``b`` free bits holds at most ``2 ** b`` fingerprints.
    """
    if not 0 <= max_distance <= _MAX_SUPPORTED_DISTANCE or bucket_limit < 2:
        raise ValueError(
            f"The distance must be 0 to {_MAX_SUPPORTED_DISTANCE}, and the bucket limit at least 2"
        )
    fingerprint = F.col("fingerprint")
    empty_mask = F.lit(0).alias("fixed")
    entries = fingerprints.select(empty_mask, fingerprint.alias("low"))
    probes = fingerprints.select(
        empty_mask,
        fingerprint.alias("high"),
        fingerprint.alias("target"),
        F.lit(max_distance).alias("budget"),
    )
    free_ranges, pair_dfs = [range(_FINGERPRINT_BITS)], []
    while True:
        entries, probes = _bucket_entries(entries, free_ranges), _expand_probes(
            probes, free_ranges, max_distance
        )
        hot_buckets = checkpoint_to_parquet(
            entries.groupBy(_BUCKET_JOIN_KEYS)
            .count()
            .filter(F.col("count") > bucket_limit),
            "crowded",
        )
        if hot_buckets.isEmpty():
            return union_all(
                [*pair_dfs, _join_and_verify_pairs(probes, entries, max_distance)]
            )
        hot_buckets = broadcast_if_small(hot_buckets.select(_BUCKET_JOIN_KEYS))
        pair_dfs.append(
            _join_and_verify_pairs(
                *(
                    side.join(hot_buckets, _BUCKET_JOIN_KEYS, "anti")
                    for side in (probes, entries)
                ),
                max_distance,
            )
        )
        entries, probes = (
            checkpoint_to_parquet(
                side.join(hot_buckets, _BUCKET_JOIN_KEYS, "semi"), "crowd"
            )
            for side in (entries, probes)
        )
        free_ranges = [
            half for free_bits in free_ranges for half in _split_bit_range(free_bits)
        ]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray]:
    words = Words(texts, NON_SPACE, lower_ascii=True)
    nonempty_rows = np.flatnonzero(words.counts)
    lengths = np.minimum(words.counts[nonempty_rows], shingle_words)
    shingle_counts = words.counts[nonempty_rows] - lengths + 1
    shingles = join_words(
        words.strings(),
        concat_ranges(words.firsts[nonempty_rows], shingle_counts),
        np.repeat(lengths, shingle_counts),
    )
    hashes = hash_strings(shingles, _HASH_SEED)
    offsets = lengths_to_offsets(shingle_counts)[:-1]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(_FINGERPRINT_BITS):
        votes = np.add.reduceat((hashes >> bit) & 1, offsets)
        fingerprints[nonempty_rows[2 * votes > shingle_counts]] |= np.uint64(1 << bit)
    return (fingerprints.view(np.int64),)


def _checkpoint_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    texts = docs.select(row_key().alias("key"), "text")
    return checkpoint_to_parquet(
        with_fingerprints(texts, shingle_words).drop("text"), "fingerprints"
    )


def _with_canonical_keys(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``keeper``, the smallest key in each row's component (null ids last). Equal fingerprints share one node."""
    sort_key = F.struct(F.isnull("key.doc_id").alias("unnamed"), "key")
    nodes = checkpoint_to_parquet(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), F.count("*").alias("copies")
        ),
        "nodes",
    )
    roots = find_component_roots(
        find_hamming_pairs(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = roots.union(
        roots.select(F.col("root").alias("fingerprint"), "root").distinct()
    )
    duplicate_nodes = nodes.join(members, "fingerprint", "left").filter(
        "root IS NOT NULL OR copies > 1"
    )
    duplicate_nodes = checkpoint_to_parquet(
        duplicate_nodes.withColumn("root", F.coalesce("root", "fingerprint")), "shared"
    )
    keys_by_root = duplicate_nodes.groupBy("root").agg(
        F.min("first")["key"].alias("keeper"), F.count("*").alias("copies")
    )
    keys_by_fingerprint = skew_aware_lookup(
        duplicate_nodes.drop("first"),
        checkpoint_to_parquet(keys_by_root, "firsts"),
        "root",
        "keeper",
        salt=F.col("fingerprint"),
    )
    joined = skew_aware_lookup(
        fingerprints,
        checkpoint_to_parquet(keys_by_fingerprint, "keepers"),
        "fingerprint",
        "keeper",
        salt=F.xxhash64("key"),
    )
    return joined.withColumn("keeper", F.coalesce("keeper", "key"))


def _split_bit_range(bits: range) -> tuple[range, range]:
    """Return the upper and lower halves of a bit range."""
    return bits[len(bits) // 2 :], bits[: len(bits) // 2]


def _bitmask(bits: range | tuple[int, ...]) -> int:
    """Return a signed 64-bit mask with the given bits set."""
    return sum(
        -(1 << bit) if bit == _FINGERPRINT_BITS - 1 else 1 << bit for bit in bits
    )


def _hamming_ball_probes(free_bits: range, budget: int) -> list[dict[str, int]]:
    """Return the bit flips to probe in each half of ``free_bits``, each with its resulting fixed-bit mask.

    With at most ``budget`` differing bits, either the upper half has at most ``budget // 2`` or the lower has
    at most ``(budget - 1) // 2``.
    """
    return [
        {"fixed": ~_bitmask(free_bits) | _bitmask(half), "flip": _bitmask(flipped_bits)}
        for half, radius in zip(
            _split_bit_range(free_bits), (budget // 2, (budget - 1) // 2)
        )
        for n_flips in range(radius + 1)
        for flipped_bits in combinations(half, n_flips)
    ]


def _select_by_fixed_bits(
    values_by_range: dict[range, list], element_type: str
) -> Column:
    """Look up the list whose free-bit range is the complement of the row's ``fixed`` mask."""
    lookup_json = json.dumps(
        {~_bitmask(free_bits): values for free_bits, values in values_by_range.items()}
    )
    return F.from_json(F.lit(lookup_json), f"map<string, array<{element_type}>>")[
        F.col("fixed").cast("string")
    ]


def _bucket_entries(entries: DataFrame, free_ranges: list[range]) -> DataFrame:
    """Assign each fingerprint to two buckets, one for each half of its free bits."""
    masks = {
        free_bits: [
            ~_bitmask(free_bits) | _bitmask(half)
            for half in _split_bit_range(free_bits)
        ]
        for free_bits in free_ranges
    }
    exploded = entries.select(
        F.explode(_select_by_fixed_bits(masks, "bigint")).alias("fixed"), "low"
    )
    return exploded.withColumn("bucket", F.col("low").bitwiseAND(F.col("fixed")))


def _expand_probes(
    probes: DataFrame, free_ranges: list[range], max_distance: int
) -> DataFrame:
    """Expand each probe to one row per bucket in its Hamming balls.

    ``target`` is the fingerprint with the flips so far applied, and ``budget`` is the number of flips remaining.
    """
    hamming_balls = {
        free_bits: [
            _hamming_ball_probes(free_bits, budget)
            for budget in range(max_distance + 1)
        ]
        for free_bits in free_ranges
    }
    flips = F.inline(
        _select_by_fixed_bits(
            hamming_balls, "array<struct<fixed bigint, flip bigint>>"
        )[F.col("budget")]
    )
    expanded = probes.select("high", "target", "budget", flips).withColumns(
        {
            "target": F.col("target").bitwiseXOR(F.col("flip")),
            "budget": F.col("budget") - F.bit_count("flip"),
        }
    )
    # Only the larger fingerprint of a pair needs to find the other, so skip probes that increase the upper half.
    is_needed = (
        F.col("fixed") != _bitmask(_split_bit_range(range(_FINGERPRINT_BITS))[0])
    ) | (F.col("target") <= F.col("high"))
    return (
        expanded.filter(is_needed)
        .drop("flip")
        .withColumn("bucket", F.col("target").bitwiseAND(F.col("fixed")))
    )


def _join_and_verify_pairs(
    probes: DataFrame, entries: DataFrame, max_distance: int
) -> DataFrame:
    distance = F.bit_count(F.col("high").bitwiseXOR(F.col("low")))
    return (
        probes.join(entries, _BUCKET_JOIN_KEYS)
        .filter("high > low")
        .filter(distance <= max_distance)
        .select("high", "low")
    )
