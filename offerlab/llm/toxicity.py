"""Score documents for toxicity and locate toxic sentences, using a model trained only on document-level labels."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlab.llm.frames import with_arrow_columns, row_key, checkpoint_to_parquet
from offerlab.llm.noisy_or import NoisyOrModel, Sentences, fit_noisy_or, sigmoid
from offerlab.llm.words import (
    lengths_to_offsets,
    is_utf8_start_byte,
    to_struct_lists,
    text_bytes,
)
from offerlab.runtime import create_local_df

THRESHOLD = 0.5

_SCORES = "toxicity double, offending array<struct<start int, end int, score double>>"
_SAMPLE = "key struct<doc_id bigint, digest bigint>, toxic boolean, weight double"


def is_held_out(n_folds: int = 5) -> Column:
    """Return whether a row's ``doc_id`` is in the held-out test fold. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == 0,
        F.lit(False),
    )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_sample_docs: int = 10_000,
    max_sample_bytes: int = 16 << 20,
    penalty: float = 0.3,
    steps: int = 80,
) -> NoisyOrModel:
    """Fit a sentence-level model to the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Training uses a stratified sample of at most ``max_sample_docs`` whole documents and ``max_sample_bytes`` of
    text, with half of each limit per label. Sampling is by text hash, so it is deterministic, and sample weights
    restore the original class proportions.

    Labels with a null id or value are ignored, and an id with conflicting labels is treated as toxic. Null and
    empty texts are skipped, and duplicate texts count once per label. Without toxic examples, the model flags
    nothing as toxic.
    """
    non_null_labels = labels.filter(F.col("toxic").isNotNull())
    doc_labels = non_null_labels.groupBy("doc_id").agg(
        F.bool_or(F.col("toxic").cast("boolean")).alias("toxic")
    )
    doc_sizes = docs.select(
        "doc_id", row_key().alias("key"), F.octet_length("text").alias("n_bytes")
    ).filter("n_bytes > 0")
    duplicate_groups = (
        doc_sizes.distinct()
        .join(doc_labels, "doc_id")
        .groupBy("key.digest", "n_bytes", "toxic")
    )
    labelled_docs = checkpoint_to_parquet(
        duplicate_groups.agg(F.min("key").alias("key")), "labelled"
    )
    sampled_keys = create_local_df(
        docs.sparkSession,
        _sample_by_label(labelled_docs, max_sample_docs // 2, max_sample_bytes // 2),
        _SAMPLE,
    )
    texts = (
        docs.select(row_key().alias("key"), "text")
        .join(F.broadcast(sampled_keys), "key")
        .distinct()
    )
    sample = texts.select("key.digest", "text", "toxic", "weight").toArrow()
    sample = sample.sort_by([("digest", "ascending"), ("toxic", "ascending")])
    is_toxic = sample["toxic"].to_numpy()
    weights = sample["weight"].to_numpy()
    return fit_noisy_or(
        sample["text"].combine_chunks(),
        is_toxic,
        weights / weights.min(initial=np.inf),
        penalty,
        steps,
    )


def score_toxicity(
    docs: DataFrame, model: NoisyOrModel, sentence_threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``toxicity``, the probability that any sentence is toxic, and ``offending``, the flagged sentences.

    Each flagged sentence has a ``start`` and ``end`` in code points, spanning its first to last word, and a
    ``score`` at or above the threshold. Long texts are not truncated. Null texts and texts with no words score 0.
    Only ``text`` is read, so rows with null ids and duplicate rows are scored like any others. No shuffle is needed.
    """
    return with_arrow_columns(
        docs,
        _SCORES,
        partial(_score_batch, model=model, threshold=sentence_threshold),
        "text",
    )


def _sample_by_label(
    labelled_docs: DataFrame, max_docs: int, max_bytes: int
) -> list[tuple[dict, bool, float]]:
    """Sample documents in hash order up to the per-label limits, returning ``(key, label, weight)`` tuples."""
    sample = []
    for label, n_docs in labelled_docs.groupBy("toxic").count().collect():
        eligible_docs = labelled_docs.filter(
            (F.col("toxic") == label) & (F.col("n_bytes") <= max_bytes)
        )
        candidates = eligible_docs.orderBy("digest").limit(max_docs).toArrow()
        keys = (
            candidates["key"]
            .filter(np.cumsum(candidates["n_bytes"].to_numpy()) <= max_bytes)
            .to_pylist()
        )
        sample += [(key, label, n_docs / len(keys)) for key in keys]
    return sample


def _score_batch(
    texts: pa.Array, model: NoisyOrModel, threshold: float
) -> tuple[np.ndarray, pa.ListArray]:
    sentences = Sentences(texts)
    logits = model.logits(sentences)
    scores = sigmoid(logits)
    is_toxic = scores >= threshold
    (data, offsets), rows = text_bytes(texts), sentences.rows[is_toxic]
    byte_to_char = lengths_to_offsets(is_utf8_start_byte(data))
    start, end = (
        byte_to_char[byte_offsets[is_toxic]] - byte_to_char[offsets[rows]]
        for byte_offsets in (sentences.starts, sentences.ends)
    )
    toxic_spans = to_struct_lists(
        rows, len(texts), start=start, end=end, score=scores[is_toxic]
    )
    return np.abs(np.expm1(-sentences.evidence(logits))), toxic_spans
