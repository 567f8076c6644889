import math

import numpy as np
import pytest

from offerlab.llm import queries
from offerlab.llm.kd_tree import NO_SCORE, KdTree, TopKBuffer
from offerlab.llm.top_k import quantise, top_k_search
from tests.helpers import assert_rows
from tests.llm.helpers import make_docs_df, read_table_rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_top_k(embeddings, k, query_stride):
    vectors = [
        (vec_id, [math.floor(256 * x) for x in vector])
        for vec_id, vector in embeddings
        if None not in (vec_id, vector)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    for query_id, query in (row for row in vectors if row[0] % query_stride == 0):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id)
            for vec_id, v in vectors
            if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        )


def search(spark, embeddings, k, query_stride, **search_options):
    embeddings_df = make_docs_df(spark, embeddings, EMBEDDINGS_SCHEMA).selectExpr(
        "*", "1 AS vector", "NULL AS row", "'x' AS shard"
    )
    vectors_df = quantise(embeddings_df)
    return top_k_search(
        vectors_df,
        vectors_df.filter(f"vec_id % {query_stride} = 0"),
        k,
        **search_options,
    )


def shortlists(k, min_scores):
    return TopKBuffer(k, np.array(min_scores), np.zeros(len(min_scores), int))


def test_query_matches_brute_force(spark, corpus):
    embeddings = read_table_rows(corpus, "embeddings", "vec_id", "embedding")
    assert_rows(
        queries.nearest_vectors(spark, corpus),
        list(brute_force_top_k(embeddings, 5, 50)),
    )


@pytest.mark.parametrize("k", [4, 70])
def test_handles_ties_duplicates_and_invalid_rows_across_many_shards(spark, k):
    rows = list(
        enumerate(
            (np.random.default_rng(0).integers(-2, 3, (300, 3)) / 100).tolist(), -20
        )
    )
    rows += rows[:30] + [
        (None, [1.0, 1.0, 1.0]),
        (500, None),
        (510, [1.0, None, 1.0]),
        (520, [math.nan, 1.0, 1.0]),
    ]
    rows += [
        (530, [-math.inf, 0.0, 0.0]),
        (540, []),
        (550, [0.5]),
        (2**63 - 1, [0.5, 0.0, 0.0, 9.0]),
    ]
    assert_rows(
        search(spark, rows, k, 5, max_numbers=200, leaf_size=6),
        list(brute_force_top_k(rows, k, 5)),
    )


@pytest.mark.parametrize("n_rows", [0, 1, 3])
def test_handles_small_inputs_and_scores_exceeding_double_precision(spark, n_rows):
    rows = [(vec_id, [3e6 + 1 / 256, 1e6 + vec_id / 256]) for vec_id in range(n_rows)]
    assert_rows(search(spark, rows, 5, 1), list(brute_force_top_k(rows, 5, 1)))


def test_raises_on_integer_score_overflow():
    points = np.full((2, 2), 2**40)
    with pytest.raises(OverflowError):
        KdTree(np.arange(2), points, 4).search(
            np.arange(2), points, shortlists(1, [NO_SCORE] * 2)
        )


def test_bounding_boxes_and_propagated_score_threshold_prune_most_points():
    points = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3))
    tree = KdTree(np.arange(20_000), points, 16)
    query_ids = np.array([-1])
    top_k = shortlists(5, [NO_SCORE])
    n_scored = tree.search(query_ids, points[:1], top_k)
    assert (
        top_k.scores[0].tolist() == sorted(points @ points[0], reverse=True)[:5]
        and n_scored < 200
    )
    assert (
        tree.search(query_ids, points[:1], shortlists(5, top_k.scores[:, 0])) < n_scored
    )


def test_scores_only_lowest_ids_among_duplicate_vectors():
    points = np.ones((5000, 8), int)
    top_k = shortlists(3, [NO_SCORE])
    assert (
        KdTree(np.arange(5000)[::-1], points, 16).search(
            np.array([1]), points[:1], top_k
        )
        <= 16
    )
    assert top_k.ids.tolist() == [[0, 2, 3]]
