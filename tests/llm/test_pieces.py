import math
import random
import struct
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from offerlab.llm import pieces, queries
from offerlab.llm.piece_lattice import PieceVocabulary
from offerlab.llm.pieces import MODEL_FILE, decode_pieces, encode_pieces
from offerlab.llm.vocabularies import read_vocabulary
from tests.llm.helpers import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_docs_df,
    random_text,
    sha256,
    read_table_rows,
)


@pytest.fixture(scope="module")
def library(tokenizer_folder):
    return SentencePieceProcessor(model_file=str(tokenizer_folder / MODEL_FILE))


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary(read_vocabulary(MODEL_FILE))


def field(number, value):
    """Encode a protobuf field containing a float, a small integer or a short byte string."""
    if isinstance(value, float):
        return struct.pack("<Bf", number << 3 | 5, value)
    tag = number << 3 | 2 * isinstance(value, bytes)
    tag_bytes = bytes([tag]) if tag < 128 else bytes([tag & 127 | 128, tag >> 7])
    return tag_bytes + (
        bytes([len(value)]) + value if isinstance(value, bytes) else bytes([value])
    )


@pytest.fixture(scope="module")
def unigram_model():
    """Build a serialized unigram model with byte fallback and synthetic pieces and scores."""
    normal = 1
    unknown = 2
    byte = 6
    rng = random.Random(0)
    stems = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("abé", repeat=size)
    ]
    entries = [
        ("<unk>", 0.0, unknown),
        *((f"<0x{value:02X}>", 0.0, byte) for value in range(256)),
    ]
    entries += [
        (name, -rng.uniform(2, 9), normal)
        for name in ["▁", "a▁b", *stems, *(f"▁{stem}" for stem in stems)]
    ]
    piece_fields = (
        field(1, field(1, name.encode()) + field(2, score) + field(3, kind))
        for name, score, kind in entries
    )
    trainer_spec = field(3, 1) + field(35, 1)
    normalizer_spec = field(4, 0)
    return b"".join(piece_fields) + field(2, trainer_spec) + field(3, normalizer_spec)


def encode_with_sampling(model, texts, alpha):
    return pieces._encode(
        pa.array(texts), pa.array(range(len(texts))), PieceVocabulary(model), alpha
    ).to_pylist()


def enumerate_segmentations(processor, text):
    if not text:
        yield ()
    for size in range(1, len(text) + 1):
        if (piece_id := processor.piece_to_id(text[:size])) != processor.unk_id():
            yield from (
                (piece_id, *rest)
                for rest in enumerate_segmentations(processor, text[size:])
            )


@pytest.mark.parametrize("alpha", [0.0, 0.1])
def test_samples_segmentations_in_proportion_to_likelihood(
    spark, library, vocabulary, alpha
):
    segmentations = list(enumerate_segmentations(library, "▁the▁été"))
    weights = np.array(
        [
            math.exp(alpha * vocabulary.log_probabilities[list(ids)].sum())
            for ids in segmentations
        ]
    )
    docs = spark.range(40_000).selectExpr("id AS doc_id", "'the été' AS text")
    observed = Counter(
        map(
            tuple,
            collect_by_doc_id(encode_pieces(docs, alpha=alpha), "piece_ids").values(),
        )
    )
    expected = 40_000 * weights / weights.sum()
    chi_square = sum(
        (observed[ids] - mean) ** 2 / mean for ids, mean in zip(segmentations, expected)
    )
    assert set(observed) <= set(segmentations) and chi_square < len(
        segmentations
    ) + 4 * math.sqrt(2 * len(segmentations))


def test_large_alpha_selects_most_likely_segmentation(spark, library, vocabulary):
    best = max(
        enumerate_segmentations(library, "▁unthinking"),
        key=lambda ids: vocabulary.log_probabilities[list(ids)].sum(),
    )
    assert collect_by_doc_id(
        encode_pieces(make_docs_df(spark, [(1, "unthinking")]), alpha=1e4), "piece_ids"
    ) == {1: list(best)}


def test_most_likely_unigram_pieces_match_sentencepiece(unigram_model):
    processor = SentencePieceProcessor(model_proto=unigram_model)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aabbé z漢", k=rng.randint(1, 30))) for _ in range(300)
    ]
    # Ignore order, since permutations of the same pieces are equally likely.
    assert list(map(sorted, encode_with_sampling(unigram_model, texts, 1e6))) == list(
        map(sorted, processor.encode(texts))
    )


def test_unigram_sampling_uses_model_scores(unigram_model):
    processor = SentencePieceProcessor(model_proto=unigram_model)
    segmentations = list(map(tuple, processor.nbest_encode_as_ids("aba bé", 512)))
    weights = np.exp(
        [0.3 * sum(processor.get_score(list(ids))) for ids in segmentations]
    )
    observed = Counter(
        map(tuple, encode_with_sampling(unigram_model, ["aba bé"] * 100_000, 0.3))
    )
    chi_square = sum(
        (observed[ids] - mean) ** 2 / mean
        for ids, mean in zip(segmentations, 100_000 * weights / weights.sum())
    )
    assert set(observed) <= set(segmentations) and chi_square < len(
        segmentations
    ) + 4 * math.sqrt(2 * len(segmentations))


def test_sampling_depends_on_key_and_seed_but_not_other_rows(spark):
    docs = make_docs_df(
        spark,
        [(doc_id, random_text(0, 300)) for doc_id in (None, 1, 2)]
        + [(3, random_text(1, 900))],
    )
    sampled = collect_by_doc_id(encode_pieces(docs.coalesce(1)), "piece_ids")
    assert collect_by_doc_id(encode_pieces(docs.filter("doc_id = 2")), "piece_ids") == {
        2: sampled[2]
    }
    assert collect_by_doc_id(encode_pieces(docs), "piece_ids") == sampled
    assert (
        sampled[None]
        != sampled[1]
        != sampled[2]
        != collect_by_doc_id(encode_pieces(docs, seed=1), "piece_ids")[2]
    )


def test_edge_case_and_long_texts_round_trip_with_both_decoders(spark, library):
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                random_text(2, 2000) * 200,
                "a" * 300_000,
                "漢🙂é" * 9000,
                " " * 5000,
                "\n\n a ",
            ]
        )
    )
    decoded = (
        decode_pieces(encode_pieces(make_docs_df(spark, texts.items())))
        .toArrow()
        .to_pylist()
    )
    assert {row["doc_id"]: row["decoded"] for row in decoded} == texts
    assert all(
        library.decode(row["piece_ids"]) == row["text"]
        for row in decoded
        if row["text"]
    )
    assert {row["text"]: row["piece_ids"] for row in decoded if not row["text"]} == {
        None: None,
        "": [],
    }


@settings(deadline=None, max_examples=60)
@given(st.lists(st.none() | st.text() | st.text(" ▁ab\n"), min_size=1))
def test_arbitrary_text_round_trips(vocabulary, texts):
    ids = pieces._encode(
        pa.array(texts, pa.string()), pa.array(range(len(texts))), vocabulary, 0.1
    )
    assert pieces._decode(ids, vocabulary).cast(pa.string()).to_pylist() == texts


def test_decode_handles_special_and_invalid_ids(spark, library):
    ids = [
        library.bos_id(),
        library.piece_to_id("▁the"),
        None,
        -5,
        10**6,
        library.piece_to_id("<0xFF>"),
    ]
    decoded = decode_pieces(
        make_docs_df(spark, [(1, ids)], "doc_id bigint, piece_ids array<int>")
    )
    assert collect_by_doc_id(decoded, "decoded") == {1: "the\N{REPLACEMENT CHARACTER}"}


def test_query_round_trips_every_document(spark, corpus, library):
    texts = dict(read_table_rows(corpus, "documents", "doc_id", "text"))
    actual = queries.sampled_pieces(spark, corpus).toArrow().to_pylist()
    assert {row["doc_id"]: library.decode(row["piece_ids"]) for row in actual} == texts
    assert all(
        row["lossless"] and row["decoded_sha256"] == sha256(texts[row["doc_id"]])
        for row in actual
    )
