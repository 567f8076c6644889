"""The insults and the password in these tests are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from offerlab.llm.frames import checkpoint_to_parquet
from offerlab.llm.pieces import decode_pieces
from offerlab.llm.tables import read_table
from tests.helpers import rows
from tests.llm.helpers import make_docs_df, random_text, write_corpus
from tests.llm.test_toxicity import (
    LABELS_SCHEMA,
    TRAINING_DOCUMENTS,
    TRAINING_LABELS,
    make_document_text,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
ITEM = random_text("item", 20)
LONG = random_text("long", 50_000)
PLANTED_DOCUMENTS = [
    (300, make_document_text(300, "zorkface")),
    (301, make_document_text(300)),
    (310, LONG),
    (311, LONG + " again"),
    (320, f"{random_text(9000, 30)} {ITEM}"),
    (330, "é password: hunter22 ok"),
    (330, "é password: hunter22 ok"),
    (340, None),
    (341, ""),
    (None, "a text without an id"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    docs = [
        (doc_id, text, None, "web", text and len(text) or None)
        for doc_id, text in TRAINING_DOCUMENTS + PLANTED_DOCUMENTS
    ]
    conflicting_columns = {
        name: F.lit("mine")
        for name in ("row", "key", "toxicity", "fingerprint", "contaminated", "secrets")
    }
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=make_docs_df(spark, docs, DOCUMENTS_SCHEMA).withColumns(
            conflicting_columns
        ),
        labels=make_docs_df(spark, TRAINING_LABELS, LABELS_SCHEMA),
        benchmark=make_docs_df(spark, [(1, ITEM)], "item_id bigint, text string"),
    )


def test_each_stage_affects_only_expected_rows_and_preserves_schema(spark, folder):
    docs_df, affected_ids = read_table(spark, folder, "documents"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, checkpoint_to_parquet(
            stage(spark, docs_df, folder), "stage"
        )
        assert docs_df.schema == input_df.schema
        affected_ids.append(
            sorted(row.doc_id for row in input_df.exceptAll(docs_df).collect())
        )
    assert affected_ids == [[*range(0, 240, 4), 300], [311, 330, 341], [320], [330]]
    assert rows(docs_df.filter("doc_id = 330"), "text", "n_chars", "secrets") == [
        ("é password: [SECRET] ok", 23, "mine")
    ]


def test_pipeline_output_decodes_to_retained_documents(spark, folder):
    rows_by_id = {
        row.doc_id: row
        for row in decode_pieces(corpus_pipeline.run(spark, folder)).collect()
    }
    assert set(rows_by_id) == {
        doc_id for doc_id, toxic in TRAINING_LABELS if not toxic
    } | {301, 310, 330, 340, None}
    assert all(
        row.decoded == row.text and row.n_pieces == len(row.piece_ids or ())
        for row in rows_by_id.values()
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_produces_empty_output(spark, folder, stage):
    assert (
        stage(spark, make_docs_df(spark, [], DOCUMENTS_SCHEMA), folder).collect() == []
    )
