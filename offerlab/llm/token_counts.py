"""Count tokens in Arrow batches using the tokenizer's native library. Only the counts are returned to Spark."""

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from offerlab.llm.frames import with_arrow_columns
from offerlab.llm.vocabularies import read_vocabulary
from offerlab.llm.words import balanced_slices

_SINGLE_SPACE_PATTERN = r"(?<=\S)[ \n](?=\S)"
_PUNCTUATION_AFTER_WORD_PATTERN = r"""(?<=[^\W_])[,.;:!?"/+=()\[\]{}，。、；：！？]"""
_PROBE_CHARS = 64


class _JsonEncoder:
    """Encoder for a ``tokenizers`` file. The chunk after a split keeps its leading space or punctuation mark."""

    boundaries = re.compile(
        f"{_SINGLE_SPACE_PATTERN}|{_PUNCTUATION_AFTER_WORD_PATTERN}"
    )
    skipped_at_cut = 0

    def __init__(self, content: bytes):
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def lengths(self, texts: list[str]) -> list[int]:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return [
            len(tokens)
            for tokens in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]


class _SentencePieceEncoder:
    """Encoder for a ``sentencepiece`` model. If it adds a prefix space, the whitespace at each split is skipped."""

    boundaries = re.compile(_SINGLE_SPACE_PATTERN)

    def __init__(self, content: bytes):
        self._processor = SentencePieceProcessor(model_proto=content)
        self.skipped_at_cut = len(self._processor.normalize("a")) - 1

    def ids(self, text: str) -> list[int]:
        return self._processor.encode(text)

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(ids) for ids in self._processor.encode(texts, num_threads=1)]


_ENCODERS = {".json": _JsonEncoder, ".model": _SentencePieceEncoder}


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    batch_bytes: int = 1 << 17,
    chunk_chars: int = 1 << 13,
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens``, without BOS/EOS tokens, truncation or padding.

    ``tokenizer_file`` is a tokenizers ``.json`` file or a sentencepiece ``.model`` file. Special tokens within a
    text follow that library's default handling. Texts are encoded in batches of about ``batch_bytes``, and long
    texts in chunks of about ``chunk_chars``; neither setting affects the counts. A segment with no safe split
    point is encoded as one chunk.

    A null text counts as empty: 0 bytes and 0 tokens. Only ``text`` is read, so rows with null ids and duplicate
    rows are counted like any others.
    """
    suffix = Path(tokenizer_file).suffix
    if suffix not in _ENCODERS:
        raise ValueError(f"{tokenizer_file} is not a {' or '.join(_ENCODERS)} file")
    encoder = _ENCODERS[suffix](read_vocabulary(tokenizer_file))

    def count_bytes_and_tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        texts = texts.fill_null("")
        chunks_by_row = [
            list(_split_into_chunks(text, encoder, chunk_chars))
            for text in texts.to_pylist()
        ]
        chunks = [chunk for row_chunks in chunks_by_row for chunk in row_chunks]
        batches = balanced_slices(
            np.array([len(chunk.encode()) for chunk in chunks]), batch_bytes
        )
        lengths = [
            length for batch in batches for length in encoder.lengths(chunks[batch])
        ]
        row_indices = np.repeat(
            np.arange(len(texts)), [len(row_chunks) for row_chunks in chunks_by_row]
        )
        return pc.binary_length(texts), np.bincount(row_indices, lengths)

    return with_arrow_columns(
        docs, "n_bytes bigint, n_tokens bigint", count_bytes_and_tokens, "text"
    )


def _split_into_chunks(
    text: str, encoder: _JsonEncoder | _SentencePieceEncoder, chunk_chars: int
) -> Iterator[str]:
    """Split at token boundaries: between words, or before punctuation to support texts without spaces.

    Each split is first validated on the surrounding text, in case a token or tokenizer rule spans it.
    """
    start, search_from = 0, chunk_chars
    while boundary := encoder.boundaries.search(text, search_from):
        split_at = boundary.start()
        before = text[max(start, split_at - _PROBE_CHARS) : split_at]
        after = text[split_at : split_at + _PROBE_CHARS]
        if encoder.ids(before) + encoder.ids(
            after[encoder.skipped_at_cut :]
        ) == encoder.ids(before + after):
            yield text[start:split_at]
            start = split_at + encoder.skipped_at_cut
            search_from = split_at + chunk_chars
        else:
            search_from = split_at + 1
    yield text[start:]
