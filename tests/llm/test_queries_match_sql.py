"""Check that corpus queries with a DuckDB SQL equivalent return the same types and rows as that SQL."""

import math

import pytest

from offerlab.llm import queries, queries_sql
from tests.helpers import assert_matches_sql
from tests.llm.helpers import EDGE_CASE_TEXTS, make_docs_df, random_text, write_corpus


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    passage = random_text(1, 20)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        f"{random_text(2, 380)} {passage}",
        f"{random_text(3, 381)}\n{passage}",
        "Two, WORDS!",
    ]
    benchmark_items = [
        (9, passage),
        (10, passage),
        (11, "two words"),
        (12, None),
        (13, " - "),
    ]
    vectors = [
        None,
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [0.0, 0.0],
        [-0.001, 0.5],
        *[[0.5, 0.25]] * 7,
    ]
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=make_docs_df(spark, enumerate(texts)),
        benchmark=make_docs_df(spark, benchmark_items, "item_id bigint, text string"),
        embeddings=make_docs_df(
            spark,
            zip(range(0, 1000, 25), vectors),
            "vec_id bigint, embedding array<float>",
        ),
    )


@pytest.mark.parametrize("tables", ["corpus", "odd_corpus"])
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.deduplicated_passages, queries_sql.DEDUPLICATED_PASSAGES_SQL),
        (queries.nearest_vectors, queries_sql.NEAREST_VECTORS_SQL),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["deduplicated_passages", "nearest_vectors", "benchmark_overlap"],
)
def test_query_matches_sql(request, spark, tables, query, sql):
    corpus_dir = request.getfixturevalue(tables)
    assert_matches_sql(query(spark, corpus_dir).drop("longest_repeat"), corpus_dir, sql)
