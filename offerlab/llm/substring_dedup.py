"""Substring deduplication: remove passages that occur in an earlier document, doubling the window at each level.

A repeated window consists of shorter repeated windows. Each level therefore keeps only the text *segments* in
which every window of its length also occurs in another row, and the next level searches only those segments for
windows twice as long. The first level scans the whole corpus but shuffles only four bytes per window.

Each level has three steps: blocks of whole documents send their distinct windows to a ``Census``, it responds
with one status byte per window, and the blocks convert the responses into segments. A block sends each window
once, however often it occurs, and window positions are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlab.functions.arrays import unnest
from offerlab.llm.frames import (
    with_arrow_columns,
    join_as_struct,
    row_key,
    unused_column_name,
    checkpoint_to_parquet,
    drop_duplicate_docs,
)
from offerlab.llm.window_census import (
    ALONE,
    ANNOUNCEMENTS,
    SEEN_BEFORE,
    Census,
    find_equal_runs,
    decode_responses,
)
from offerlab.llm.words import (
    NON_SPACE,
    Words,
    find_consecutive_runs,
    span_coverage_mask,
    from_bytes,
    join_words,
    lengths_to_offsets,
    to_struct_lists,
    text_bytes,
    window_hashes,
)
from offerlab.runtime import choose_task_count, union_all

WINDOW_WORDS = 13

# Limits on the bytes of text held by one block, and on the bytes of text whose windows one bucket compares.
MIN_BLOCK_BYTES = 1 << 19
MAX_BLOCK_BYTES = 1 << 21
MAX_BUCKET_BYTES = 1 << 23

_LAST_ID = np.iinfo(np.int64).max
_STRETCHES = "key struct<doc_id bigint, digest bigint>, start int, end int, seen_before boolean, text binary"
_RESULT = "n_words bigint, n_removed bigint, removed array<struct<start int, end int>>, kept_text string"


def remove_repeated_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS, max_length: int | None = None
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared by hash, without normalisation. All windows are evaluated
    against the original input. Adds ``n_words``, ``n_removed``, the ``removed`` word spans, and ``kept_text``,
    which omits those words and their trailing whitespace. ``longest_repeat`` is the largest of the doubled window
    lengths at which the row shares a window with another row, or 0; it distinguishes boilerplate from large-scale
    copying. Doubling continues until no windows remain, or up to ``max_length``, which affects no other column.

    A null text has no words and stays null, and a text shorter than a window is unchanged. Long texts are not
    truncated. Rows with the same id are not deduplicated against each other, and duplicate rows get the same
    result. A null id is treated as the largest possible id.
    """
    if window_words < 1 or (max_length or window_words) < window_words:
        raise ValueError("A window needs a word, and max_length must reach the window")
    repeats = (
        union_all(_iter_levels(docs.select("doc_id", "text"), window_words, max_length))
        .groupBy("key")
        .agg(
            F.collect_list(
                F.when(F.col("seen_before"), F.struct("start", "end"))
            ).alias("cuts"),
            F.max("length").alias("longest"),
        )
    )
    repeats_col = unused_column_name(docs, "found")
    deduplicated = with_arrow_columns(
        join_as_struct(docs, repeats, repeats_col),
        _RESULT,
        _remove_spans,
        "text",
        F.col(repeats_col)["cuts"],
    )
    return deduplicated.withColumn(
        "longest_repeat", F.coalesce(F.col(repeats_col)["longest"], F.lit(0))
    ).drop(repeats_col)


def _iter_levels(
    docs: DataFrame, window: int, max_length: int | None
) -> Iterator[DataFrame]:
    """Yield each level's segments, starting at length ``window``. A prefilter level uses half that, rounded up."""
    docs_by_key = docs.groupBy(row_key().alias("key"))
    key_stats = checkpoint_to_parquet(
        docs_by_key.agg(
            F.count("*").alias("copies"), F.max(F.octet_length("text")).alias("n_bytes")
        ),
        "rows",
    )
    segments = drop_duplicate_docs(docs, key_stats).select(
        row_key().alias("key"), F.lit(0).alias("start"), "text"
    )
    length = (window + 1) // 2
    n_bytes = key_stats.agg(F.sum("n_bytes")).first()[0] or 0
    while length <= window or (n_bytes and length <= (max_length or length)):
        n_buckets = choose_task_count(
            docs.sparkSession, n_bytes, MIN_BLOCK_BYTES, MAX_BUCKET_BYTES
        )
        # In the prefilter, a collision only passes an extra segment to the next level, so 32-bit fingerprints suffice.
        level = _Level(
            length,
            window,
            Census.over(n_buckets, np.uint32 if length < window else np.uint64),
        )
        repeated_segments = checkpoint_to_parquet(
            level.run(segments, n_bytes), "stretches"
        )
        if length >= window:
            yield repeated_segments.drop("text").withColumn("length", F.lit(length))
        segments = repeated_segments.filter("text IS NOT NULL")
        length = level.next_length
        n_bytes = segments.agg(F.sum(F.octet_length("text"))).first()[0] or 0


@dataclass(frozen=True)
class _Level:
    length: int
    window: int
    census: Census

    @property
    def next_length(self) -> int:
        return self.window if self.length < self.window else 2 * self.length

    def run(self, segments: DataFrame, n_bytes: int) -> DataFrame:
        n_blocks = choose_task_count(
            segments.sparkSession, n_bytes, MIN_BLOCK_BYTES, MAX_BLOCK_BYTES
        )
        with_key_hash = segments.select(
            "key", "start", "text", F.xxhash64("key").alias("owner")
        )
        blocks = with_key_hash.withColumn(
            "block", F.pmod("owner", F.lit(n_blocks))
        ).groupBy("block")
        responses = self.census.answer(
            blocks.applyInArrow(lambda block: self._announce(block), ANNOUNCEMENTS)
        )
        return blocks.cogroup(responses.groupBy("sender")).applyInArrow(
            lambda block, block_responses: self._survivors(block, block_responses),
            _STRETCHES,
        )

    def _announce(self, segments: pa.Table) -> pa.Table:
        """Build requests for the block's distinct windows. At length ``window``, include their minimum document ids."""
        block = _WindowBlock(segments, self.length)
        # Buckets and fingerprints use independent hashes, so only windows in the same bucket can collide.
        fingerprints = window_hashes(~block.word_hashes, self.length)[
            block.places[block.firsts]
        ]
        first_ids = block.first_ids() if self.length == self.window else None
        return self.census.announce(
            segments["block"][0].as_py(), block.distinct, fingerprints, first_ids
        )

    def _survivors(self, segments: pa.Table, responses: pa.Table) -> pa.Table:
        block = _WindowBlock(segments, self.length)
        statuses = decode_responses(responses)
        starts, n_words = block.stretches_of(
            np.repeat((statuses != ALONE) | block.in_several_rows(), block.counts)
        )
        is_long_enough = n_words >= self.next_length
        if self.length < self.window:
            return block.table(
                starts[is_long_enough],
                n_words[is_long_enough],
                is_long_enough[is_long_enough],
                seen_before=False,
            )
        shared_segments = block.table(
            starts, n_words, is_long_enough, seen_before=False
        )
        if self.length > self.window:
            return shared_segments
        seen_before_in_block = block.doc_ids() > np.repeat(
            block.first_ids(), block.counts
        )
        starts, n_words = block.stretches_of(
            seen_before_in_block | np.repeat(statuses == SEEN_BEFORE, block.counts)
        )
        return pa.concat_tables(
            [
                shared_segments,
                block.table(
                    starts, n_words, np.zeros(len(starts), bool), seen_before=True
                ),
            ]
        )


class _WindowBlock:
    """The windows in a block of segments, sorted by hash so that their order is independent of row order."""

    def __init__(self, segments: pa.Table, length: int):
        self._stretches, self._length = segments, length
        self._words = Words(segments["text"].combine_chunks(), NON_SPACE)
        self._rows, self.word_hashes = self._words.rows(), self._words.hashes()
        hashes = window_hashes(self.word_hashes, length)
        positions = self._words.window_starts(length)
        self.places = positions[np.argsort(hashes[positions])]
        self.firsts, self.counts = find_equal_runs(hashes[self.places])
        self.distinct = hashes[self.places[self.firsts]]

    def doc_ids(self) -> np.ndarray:
        """Return the document id of each window."""
        ids = pc.struct_field(self._stretches["key"], "doc_id").fill_null(_LAST_ID)
        return ids.to_numpy()[self._rows[self.places]]

    def first_ids(self) -> np.ndarray:
        """Return the minimum document id for each distinct window."""
        return np.minimum.reduceat(self.doc_ids(), self.firsts)

    def in_several_rows(self) -> np.ndarray:
        key_hashes = self._stretches["owner"].to_numpy()[self._rows[self.places]]
        return np.minimum.reduceat(key_hashes, self.firsts) != np.maximum.reduceat(
            key_hashes, self.firsts
        )

    def stretches_of(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and word count of each run of consecutive windows selected by ``chosen``."""
        starts, n_windows = find_consecutive_runs(
            np.sort(self.places[chosen]), self._rows
        )
        return starts, n_windows + self._length - 1

    def table(
        self,
        starts: np.ndarray,
        n_words: np.ndarray,
        include_text: np.ndarray,
        seen_before: bool,
    ) -> pa.Table:
        rows = self._rows[starts]
        starts_in_doc = (
            self._stretches["start"].to_numpy()[rows]
            + starts
            - self._words.firsts[rows]
        )
        texts = join_words(self._words.strings(), starts, n_words * include_text).cast(
            pa.binary()
        )
        return pa.table(
            {
                "key": self._stretches["key"]
                .take(rows)
                .cast(pa.struct({"doc_id": pa.int64(), "digest": pa.int64()})),
                "start": starts_in_doc.astype(np.int32),
                "end": (starts_in_doc + n_words).astype(np.int32),
                "seen_before": np.full(len(rows), seen_before),
                "text": pc.if_else(include_text, texts, None),
            }
        )


def _remove_spans(
    texts: pa.Array, cuts: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, pa.Array, pa.Array]:
    words = Words(texts, NON_SPACE)
    word_rows, (span_rows, spans) = words.rows(), unnest(cuts)
    starts, ends = (
        words.firsts[span_rows] + field.to_numpy() for field in spans.flatten()
    )
    starts, lengths = find_consecutive_runs(
        np.flatnonzero(span_coverage_mask(starts, ends, len(word_rows))), word_rows
    )
    rows = word_rows[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[starts + lengths],
        words.text_offsets[rows + 1],
    )
    keep_mask = ~span_coverage_mask(words.starts[starts], byte_ends, len(words.data))
    kept_texts = from_bytes(
        words.data[keep_mask], lengths_to_offsets(keep_mask)[words.text_offsets]
    ).view(pa.large_string())
    starts = starts - words.firsts[rows]
    removed_spans = to_struct_lists(
        rows, len(texts), start=starts, end=starts + lengths
    )
    return (
        words.counts,
        np.bincount(rows, lengths, len(texts)),
        removed_spans,
        pc.if_else(texts.is_valid(), kept_texts, None),
    )
