"""SentencePiece encoding with sampled segmentations (subword regularization; Kudo, 2018) and lossless decoding."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlab.functions.arrays import to_lists
from offerlab.llm.frames import SLICE_BYTES, with_arrow_columns
from offerlab.llm.piece_lattice import Lattice, PieceVocabulary
from offerlab.llm.vocabularies import read_vocabulary
from offerlab.llm.words import balanced_slices, from_bytes, combine_hashes, text_bytes

MODEL_FILE = "piece_bpe_32k.model"

_SPACE, _NOTHING = (pa.scalar(text, pa.large_binary()) for text in (b" ", b""))


def encode_pieces(
    docs: DataFrame,
    model_file: str | Path = MODEL_FILE,
    alpha: float = 0.5,
    seed: int = 0,
    key: str = "doc_id",
    and_decode: bool = False,
) -> DataFrame:
    """Add ``piece_ids``, a segmentation sampled with probability proportional to ``likelihood ** alpha``.

    A forward pass sums over all segmentations and a backward pass samples one. An ``alpha`` of 0 samples uniformly,
    and a large value gives the most likely segmentation. Sampling depends only on the row's ``key``, its text and
    ``seed``, so reruns and duplicate rows give the same pieces; change the seed for a new epoch. Null keys are valid.

    Texts are not normalized, and characters without a piece, including a literal ``▁``, use byte fallback, so
    decoding is lossless. Null text gives null, empty text gives an empty array, and long texts are not truncated.
    No shuffle is needed. ``and_decode`` also adds the output of ``decode_pieces`` in the same Python worker.
    """
    if not 0 <= alpha < float("inf"):
        raise ValueError("alpha must be finite and not negative")
    vocabulary = PieceVocabulary(read_vocabulary(model_file))

    def encode(texts: pa.Array, keys: pa.Array) -> tuple[pa.Array, ...]:
        ids = _encode(texts, keys, vocabulary, alpha)
        return (
            (ids, _decode(ids, vocabulary).view(pa.large_string()))
            if and_decode
            else (ids,)
        )

    schema = (
        "piece_ids array<int>, decoded string" if and_decode else "piece_ids array<int>"
    )
    return with_arrow_columns(
        docs, schema, encode, "text", F.xxhash64(F.lit(seed), key)
    )


def decode_pieces(encoded: DataFrame, model_file: str | Path = MODEL_FILE) -> DataFrame:
    """Decode ``piece_ids`` into a ``decoded`` column. A null array gives null, and an empty array an empty string.

    Control pieces and null or unknown ids are skipped. Invalid UTF-8 sequences, which the encoder never
    produces, are replaced with U+FFFD.
    """
    vocabulary = PieceVocabulary(read_vocabulary(model_file))
    decoded = with_arrow_columns(
        encoded, "decoded binary", lambda ids: [_decode(ids, vocabulary)], "piece_ids"
    )
    return decoded.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def _encode(
    texts: pa.Array, keys: pa.Array, vocabulary: PieceVocabulary, alpha: float
) -> pa.ListArray:
    raw = texts.cast(pa.large_binary())
    if vocabulary.adds_space:
        raw = pc.if_else(
            pc.equal(raw, _NOTHING),
            raw,
            pc.binary_join_element_wise(_SPACE, raw, _NOTHING),
        )
    data, offsets = text_bytes(raw)
    bounds = vocabulary.word_bounds(data, offsets)
    words = from_bytes(data, bounds)
    sampled_ids = np.full(len(data), -1, np.int32)
    for batch in balanced_slices(np.diff(bounds), 2 * SLICE_BYTES):
        ends = bounds[1:][batch]
        rows = np.searchsorted(offsets, ends) - 1
        seeds = combine_hashes(
            keys.to_numpy().view(np.uint64)[rows],
            (ends - offsets[rows]).astype(np.uint64),
        )
        encoded_words = words[batch].dictionary_encode()
        Lattice(encoded_words.dictionary, vocabulary, alpha).sample(
            encoded_words.indices.to_numpy(), seeds, ends, sampled_ids
        )
    last_byte_offsets = np.flatnonzero(sampled_ids >= 0)
    list_offsets = pa.array(np.searchsorted(last_byte_offsets, offsets), pa.int32())
    return pa.ListArray.from_arrays(
        list_offsets, sampled_ids[last_byte_offsets], mask=texts.is_null()
    )


def _decode(id_lists: pa.ListArray, vocabulary: PieceVocabulary) -> pa.LargeBinaryArray:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.spellings)))
    piece_bytes = vocabulary.spellings.take(valid_ids).fill_null(_NOTHING)
    texts = pc.binary_join(
        to_lists(piece_bytes, id_lists.value_lengths().fill_null(0).to_numpy()),
        _NOTHING,
    )
    if vocabulary.adds_space:
        texts = pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, b""), texts
        )
    return pc.if_else(id_lists.is_valid(), texts, None)
