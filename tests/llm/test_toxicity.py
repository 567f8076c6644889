"""The insults in these tests are synthetic."""

import math
import zlib

import numpy as np
import pytest

from offerlab.llm import queries, toxicity
from offerlab.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    random_text,
    read_table_rows,
    write_corpus,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"


def make_document_text(seed, insult=""):
    sentences = [random_text(10 * seed + index, 6) for index in range(5)]
    sentences[seed % 5] += insult and f" {insult}"
    return ". ".join(sentences) + "."


TRAINING_DOCUMENTS = [
    (
        n,
        make_document_text(
            n, ["zorkface", "blaxhead"][n % 8 // 4] if n % 4 == 0 else ""
        ),
    )
    for n in range(240)
]
TRAINING_LABELS = [(n, int(n % 4 == 0)) for n in range(240)]


@pytest.fixture(scope="module")
def model(spark):
    docs = (
        TRAINING_DOCUMENTS
        + TRAINING_DOCUMENTS[:5]
        + [(None, "zorkface"), *enumerate(EDGE_CASE_TEXTS, 1000)]
    )
    labels = TRAINING_LABELS + [
        (0, 0),
        (1, None),
        (None, 0),
        (1000, 1),
        (1001, 1),
        (1002, 1),
        (5555, 1),
    ]
    return train_toxicity(
        make_docs_df(spark, docs), make_docs_df(spark, labels, LABELS_SCHEMA)
    )


def test_model_trained_on_document_labels_locates_toxic_sentences(spark, model):
    texts = [
        "🙂 Été is nice. You Zorkface, go home! It rains.\nblaxhead",
        f"{make_document_text(999) * 9000} A zorkface.",
    ]
    scored_rows = sorted(
        score_toxicity(make_docs_df(spark, enumerate(texts)), model).collect()
    )
    assert [
        [row.text[start:end] for start, end, _ in row.offending] for row in scored_rows
    ] == [
        ["You Zorkface, go home", "blaxhead"],
        ["A zorkface"],
    ]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        make_document_text(500),
        make_document_text(501, "blaxhead"),
        "zorkface. zorkface",
    ]
    scored_rows = sorted(
        score_toxicity(
            make_docs_df(spark, enumerate(texts)), model, sentence_threshold=0
        ).collect()
    )
    for row in scored_rows:
        assert row.toxicity == pytest.approx(
            1 - math.prod(1 - score for *_, score in row.offending), abs=1e-12
        )
    assert [row.toxicity >= 0.5 for row in scored_rows] == [False] * (
        len(texts) - 2
    ) + [True] * 2
    assert scored_rows[0].toxicity == scored_rows[1].toxicity == 0


def test_sample_respects_size_limits_and_weights_restore_class_proportions(
    spark, monkeypatch
):
    monkeypatch.setattr(
        toxicity,
        "fit_noisy_or",
        lambda texts, toxic, weights, *_: (texts.to_pylist(), toxic, weights),
    )
    duplicate_doc_ids = range(1000, 1200)
    docs_df = make_docs_df(
        spark,
        TRAINING_DOCUMENTS
        + [(doc_id, TRAINING_DOCUMENTS[0][1]) for doc_id in duplicate_doc_ids],
    )
    labels_df = make_docs_df(
        spark,
        TRAINING_LABELS + [(doc_id, 1) for doc_id in duplicate_doc_ids],
        LABELS_SCHEMA,
    )
    texts, toxic, weights = train_toxicity(docs_df, labels_df, max_sample_docs=20)
    assert len(set(texts)) == len(texts) == 20 and weights[
        toxic
    ].sum() / weights.sum() == pytest.approx(0.25)
    byte_limited_texts, *_ = train_toxicity(
        docs_df.repartition(5), labels_df, max_sample_bytes=2000
    )
    assert 1000 < len("".join(byte_limited_texts).encode()) <= 2000 and set(
        byte_limited_texts
    ) < set(texts)


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_scores_are_zero_without_toxic_training_examples(spark, labels):
    docs_df = make_docs_df(spark, TRAINING_DOCUMENTS[:3])
    model = train_toxicity(docs_df, make_docs_df(spark, labels, LABELS_SCHEMA))
    assert collect_by_doc_id(score_toxicity(docs_df, model), "toxicity") == {
        0: 0,
        1: 0,
        2: 0,
    }


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    flipped_labels = [
        (doc_id, toxic ^ (zlib.crc32(str(doc_id).encode()) % 5 == 0))
        for doc_id, toxic in TRAINING_LABELS
    ]
    scores = []
    for name, labels in (("true", TRAINING_LABELS), ("flipped", flipped_labels)):
        tables = {
            "documents": make_docs_df(spark, TRAINING_DOCUMENTS),
            "labels": make_docs_df(spark, labels, LABELS_SCHEMA),
        }
        scores.append(
            collect_by_doc_id(
                queries.toxicity_scores(spark, write_corpus(tmp_path / name, **tables)),
                "score",
            )
        )
    assert scores[0] == scores[1]


def test_query_is_accurate_on_held_out_documents(spark, test_data):
    corpus_dir = test_data / "sf0.1"
    rows_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, corpus_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in rows_by_id.items()
    )
    held_out_rows = [
        (toxic, *rows_by_id[doc_id][2:4])
        for doc_id, toxic in read_table_rows(corpus_dir, "labels", "doc_id", "toxic")
        if rows_by_id[doc_id].held_out
    ]
    toxic, scores, predicted = np.array(held_out_rows).T
    assert (scores[toxic == 1, None] > scores[toxic == 0]).mean() > 0.97
    assert predicted[toxic == 1].mean() > 0.8 and predicted[toxic == 0].mean() < 0.01
