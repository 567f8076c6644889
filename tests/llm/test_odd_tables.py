"""Edge-case tests for every operator: empty tables, nulls, duplicate rows and column name collisions."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerlab.llm import queries
from offerlab.llm.decontamination import find_contamination
from offerlab.llm.noisy_or import NoisyOrModel
from offerlab.llm.pieces import decode_pieces, encode_pieces
from offerlab.llm.pii import pseudonymize_pii
from offerlab.llm.secret_scan import scan_secrets
from offerlab.llm.sharding import assign_shards, build_uniform_tree, with_slots
from offerlab.llm.simhash import near_duplicate_groups
from offerlab.llm.substring_dedup import remove_repeated_passages
from offerlab.llm.token_counts import count_tokens
from offerlab.llm.toxicity import score_toxicity
from tests.llm.helpers import make_docs_df, physical_plan, write_corpus

# Each operator and the columns it adds.
OPERATORS = {
    "pieces": (lambda docs: decode_pieces(encode_pieces(docs)), "piece_ids decoded"),
    "passages": (
        remove_repeated_passages,
        "n_words n_removed removed kept_text longest_repeat",
    ),
    "secrets": (scan_secrets, "secrets"),
    "simhash": (near_duplicate_groups, "fingerprint component_id"),
    "shards": (
        lambda docs: with_slots(assign_shards(docs, build_uniform_tree(5))),
        "region rack shard slot",
    ),
    "toxicity": (
        lambda docs: score_toxicity(
            docs, NoisyOrModel(np.ones(1, np.uint64), np.ones(1), -3.0)
        ),
        "toxicity offending",
    ),
    "contamination": (
        lambda docs: find_contamination(
            docs, docs.sparkSession.sql("SELECT 1 AS item_id, 'write to' AS text")
        ),
        "n_words hits item_ids n_hit contaminated",
    ),
    "tokens": (
        lambda docs: count_tokens(docs, "piece_bpe_32k.model"),
        "n_bytes n_tokens",
    ),
    "surrogates": (lambda docs: pseudonymize_pii(docs, "made-up key"), "surrogates"),
}
QUERIES = [
    member
    for member in vars(queries).values()
    if getattr(member, "__module__", "") == queries.__name__
]
SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "labels": "doc_id bigint, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>",
}
INTERNAL_COLUMN_NAMES = "result key Found more row mentions chosen strip offsets count copies entity start salt".split()


@pytest.fixture(scope="module")
def corpora(spark, tmp_path_factory):
    """Return paths to all-null corpora, keyed by the number of rows per table."""
    return {
        n_rows: write_corpus(
            tmp_path_factory.mktemp("corpus"),
            **{
                name: make_docs_df(spark, [(None, None)] * n_rows, schema)
                for name, schema in SCHEMAS.items()
            },
        )
        for n_rows in (0, 2)
    }


@pytest.mark.parametrize("n_rows", [0, 2])
@pytest.mark.parametrize("query", QUERIES)
def test_query_row_count_for_empty_and_all_null_tables(spark, corpora, query, n_rows):
    assert len(query(spark, corpora[n_rows]).collect()) == (
        0 if query is queries.nearest_vectors else n_rows
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operator_overwrites_output_columns_and_preserves_others(spark, name):
    operator, output_columns = OPERATORS[name]
    # The email address is synthetic.
    base_df = make_docs_df(
        spark,
        [
            (1, "write to kim@example.org"),
            (None, "write to me"),
            (2, None),
            (None, None),
        ]
        * 2,
    )
    extra_columns = {
        column: F.lit("mine")
        for column in (*output_columns.split(), *INTERNAL_COLUMN_NAMES, "dotted.name")
    }
    docs = base_df.withColumns(extra_columns | {"lang": F.lit(None).cast("string")})
    result = operator(docs)
    actual = result.collect()
    assert sorted(row.doc_id or 0 for row in actual) == [0, 0, 0, 0, 1, 1, 2, 2]
    assert not any(
        row[column] == "mine" for row in actual for column in output_columns.split()
    )
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", physical_plan(result))
    if name != "simhash":
        assert result.columns == docs.columns
        assert all(
            row[column] == "mine"
            for row in actual
            for column in (*INTERNAL_COLUMN_NAMES, "dotted.name")
        )
