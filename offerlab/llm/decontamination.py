"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of word shingles, sorted by ascending corpus frequency. A passage that
meets the containment threshold must contain one of the rarest few, so only that prefix is joined with the
document shingles. Candidates are then pruned by length and position filters and verified word by word.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlab.functions.arrays import positions_within_groups, to_lists, unnest
from offerlab.llm.frames import (
    SLICE_BYTES,
    with_arrow_columns,
    join_as_struct,
    row_key,
    unused_column_name,
    checkpoint_to_parquet,
)
from offerlab.llm.spans import merge_spans
from offerlab.llm.words import (
    ALPHANUMERIC,
    Words,
    balanced_slices,
    find_consecutive_runs,
    span_coverage_mask,
    lengths_to_offsets,
    concat_ranges,
    to_struct_lists,
    window_hashes,
)
from offerlab.runtime import union_all

# Benchmark windows are sent to tasks in partitions of this size. Each partition costs two corpus scans.
MAX_PART_BYTES = 32 << 20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UNKNOWN, _PADDING = -1, -2
_CANDIDATE_BATCH_SIZE = 1 << 17
_MATCHES_SCHEMA = (
    "n_words bigint, hits array<struct<start int, end int>>, item_ids array<string>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching a window and for flagging a document as contaminated.

    A window is ``window_words`` consecutive words of an item, or all of a shorter item. It matches a passage of
    equal length that has at least ``min_containment`` of its shingles at the same offsets; 1 requires an exact match.
    A document is contaminated if matching passages cover at least ``min_hit_percent`` of its words.
    """

    window_words: int = 13
    shingle_words: int = 5
    min_containment: float = 1.0
    min_hit_percent: int = 5

    def __post_init__(self):
        if not (
            1 <= self.shingle_words <= self.window_words
            and 0 < self.min_containment <= 1
        ):
            raise ValueError(
                "A shingle must fit a window, and the containment must be above 0 and at most 1"
            )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Add ``n_words``, ``hits`` (matched word spans), ``n_hit``, the matched ``item_ids`` and ``contaminated``.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of digits, letters and non-ASCII characters,
    with A to Z lowercased. The corpus is scanned twice, to count shingles and to join them, without a shuffle.
    A benchmark too large for that is split into partitions, whose matches are joined back with a shuffle.

    Null and empty documents or items have no words and match nothing. Long texts are not truncated.
    Item ids are cast to strings, sorted and deduplicated; a null id becomes the empty string. Documents with
    null or duplicate ids are each evaluated on their own text.
    """
    first_part, *other_parts = _partition_benchmark(benchmark, rule.window_words)
    matches = _match_benchmark_part(docs, first_part, rule)
    if other_parts:
        texts = docs.select(row_key().alias("key"), "text")
        hits = [
            checkpoint_to_parquet(
                _match_benchmark_part(texts, part, rule)
                .filter(F.size("hits") > 0)
                .drop("text"),
                "hits",
            )
            for part in other_parts
        ]
        matches = _merge_hits(matches, union_all(hits))
    n_hit = F.aggregate(
        "hits",
        F.lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )
    is_contaminated = (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= rule.min_hit_percent * F.col("n_words")
    )
    return matches.withColumns(
        {"item_ids": F.sort_array("item_ids"), "n_hit": n_hit}
    ).withColumn("contaminated", is_contaminated)


def _partition_benchmark(benchmark: DataFrame, window_size: int) -> list[DataFrame]:
    """Hash-partition the distinct ``item_id, words`` windows into one or more DataFrames of bounded size."""
    words = F.regexp_extract_all(
        F.translate("text", ascii_uppercase, ascii_lowercase), F.lit(_WORD_PATTERN), 0
    )
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.select(item_id.alias("item_id"), words.alias("all"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - window_size + 1, F.lit(1)))
    window = F.explode(
        F.transform(starts, lambda start: F.slice("all", start, window_size))
    ).alias("words")
    windows = checkpoint_to_parquet(
        items.filter(F.size("all") > 0).select("item_id", window).distinct(), "windows"
    )
    row_bytes = F.octet_length(F.concat_ws(" ", "item_id", "words")) + 8 * window_size
    n_parts = (windows.agg(F.sum(row_bytes)).first()[0] or 0) // MAX_PART_BYTES + 1
    return [
        windows.filter(F.pmod(F.xxhash64("item_id", "words"), n_parts) == part)
        for part in range(n_parts)
    ]


def _match_benchmark_part(
    docs: DataFrame, part: DataFrame, rule: ContaminationRule
) -> DataFrame:
    windows = _BenchmarkWindows(part.toArrow(), rule)
    return with_arrow_columns(
        docs,
        _MATCHES_SCHEMA,
        _PrefixIndex(windows, _count_corpus_shingles(docs, windows)).search,
        "text",
    )


def _merge_hits(matches: DataFrame, extra_hits: DataFrame) -> DataFrame:
    extra_col = unused_column_name(matches, "more")
    hits_by_key = extra_hits.groupBy("key").agg(
        *(F.flatten(F.collect_set(name)).alias(name) for name in ("hits", "item_ids"))
    )
    merged = join_as_struct(matches, hits_by_key, extra_col).withColumns(
        {
            name: F.coalesce(F.array_union(name, F.col(extra_col)[name]), name)
            for name in ("hits", "item_ids")
        }
    )
    return merged.withColumn(
        "hits", merge_spans(F.col("hits.start"), F.col("hits.end"))
    ).drop(extra_col)


class _BenchmarkWindows:
    """The distinct windows of a benchmark partition, encoded as rows of word ids, with their items and shingles."""

    def __init__(self, part: pa.Table, rule: ContaminationRule):
        self.rule = rule
        rows, words = unnest(part["words"].combine_chunks())
        encoded_words = words.cast(pa.large_binary()).dictionary_encode()
        self.vocabulary = encoded_words.dictionary
        padded = np.full((part.num_rows, rule.window_words), _PADDING, np.int32)
        padded[rows, positions_within_groups(rows)] = encoded_words.indices.to_numpy()
        self.words, window_ids, self.n_items = np.unique(
            padded, axis=0, return_inverse=True, return_counts=True
        )
        items = part["item_id"].combine_chunks().dictionary_encode()
        self.item_ids = items.dictionary
        self.items = items.indices.to_numpy()[np.argsort(window_ids)]
        self.first_items = lengths_to_offsets(self.n_items)

        self.lengths = (self.words != _PADDING).sum(axis=1)
        sizes = np.minimum(self.lengths, rule.shingle_words)
        self.n_shingles = self.lengths - sizes + 1
        self._sizes = np.unique(sizes).tolist()
        positions = concat_ranges(
            np.arange(len(sizes)) * rule.window_words, self.n_shingles
        )
        hashes = np.empty(len(positions), np.uint64)
        for size in self._sizes:
            size_mask = np.repeat(sizes == size, self.n_shingles)
            hashes[size_mask] = window_hashes(
                self.words.ravel().astype(np.uint64), size
            )[positions[size_mask]]
        self.shingle_hashes, shingle_ids = np.unique(hashes, return_inverse=True)
        self.shingles = shingle_ids.astype(np.int32)

    def read(self, texts: pa.Array) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize ``texts`` and return the words, their ids, and the position and id of each benchmark shingle found."""
        words = Words(texts, ALPHANUMERIC, lower_ascii=True)
        word_ids = (
            pc.index_in(words.strings(), self.vocabulary).fill_null(_UNKNOWN).to_numpy()
        )
        n_unknown = lengths_to_offsets(word_ids == _UNKNOWN)
        matches = [np.empty((2, 0), np.int64)]
        for size in self._sizes:
            positions = words.window_starts(size)
            positions = positions[n_unknown[positions] == n_unknown[positions + size]]
            hashes = window_hashes(word_ids.astype(np.uint64), size)[positions]
            shingle_ids = np.searchsorted(self.shingle_hashes[:-1], hashes)
            matches.append(
                np.stack([positions, shingle_ids])[
                    :, self.shingle_hashes[shingle_ids] == hashes
                ]
            )
        return words, word_ids, *np.concatenate(matches, axis=1)


def _count_corpus_shingles(docs: DataFrame, windows: _BenchmarkWindows) -> np.ndarray:
    """Count the occurrences of each benchmark shingle across all documents."""
    n_shingles = len(windows.shingle_hashes)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_shingles, np.int64)
        for batch in batches:
            for rows in balanced_slices(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy(), SLICE_BYTES
            ):
                np.add.at(totals, windows.read(batch["text"][rows])[-1], 1)
        yield pa.record_batch(
            {"shingle": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    counts = (
        docs.select("text")
        .mapInArrow(count_partition, "shingle bigint, n bigint")
        .groupBy("shingle")
        .sum("n")
        .toArrow()
    )
    return np.bincount(counts[0].to_numpy(), counts[1].to_numpy(), n_shingles)


class _PrefixIndex:
    """Inverted index from each shingle to the windows whose prefix contains it, with its offset in each."""

    def __init__(self, windows: _BenchmarkWindows, corpus_counts: np.ndarray):
        self._windows = windows
        self._needed = np.ceil(
            np.round(windows.rule.min_containment * windows.n_shingles, 9)
        )
        window_ids = np.repeat(np.arange(len(windows.words)), windows.n_shingles)
        offsets = positions_within_groups(window_ids)
        frequency_order = np.lexsort(
            (windows.shingles, corpus_counts[windows.shingles], window_ids)
        )
        # A matching passage must contain at least one of the window's (size - needed + 1) rarest shingles.
        prefixes = frequency_order[
            offsets <= (windows.n_shingles - self._needed)[window_ids]
        ]
        postings = prefixes[np.argsort(windows.shingles[prefixes])]
        self._owners = window_ids[postings]
        self._offsets = offsets[postings]
        self._first_postings = lengths_to_offsets(
            np.bincount(windows.shingles[postings], minlength=len(corpus_counts))
        )

    def search(self, texts: pa.Array) -> tuple[np.ndarray, pa.ListArray, pa.ListArray]:
        """Return each text's word count, the spans covered by matching windows, and those windows' item ids."""
        words, word_ids, positions, shingle_ids = self._windows.read(texts)
        word_rows = words.rows()
        posting_starts = self._first_postings[shingle_ids]
        counts = self._first_postings[shingle_ids + 1] - posting_starts
        is_hit = np.zeros(len(word_ids), bool)
        matched_pairs = np.empty((0, 2), np.int64)
        for batch in balanced_slices(counts, _CANDIDATE_BATCH_SIZE):
            postings = concat_ranges(posting_starts[batch], counts[batch])
            shingle_starts = np.repeat(positions[batch], counts[batch])
            window_ids = self._owners[postings]
            starts = shingle_starts - self._offsets[postings]
            rows = word_rows[shingle_starts]
            ends = starts + self._windows.lengths[window_ids]
            # Length and position filter: once aligned on the shingle, the window must lie within the text.
            is_match = (starts >= words.firsts[rows]) & (
                ends <= words.firsts[rows] + words.counts[rows]
            )
            is_match[is_match] = self._contained(
                word_ids, starts[is_match], window_ids[is_match]
            )
            is_hit |= span_coverage_mask(
                starts[is_match], ends[is_match], len(word_ids)
            )
            matched_pairs = np.unique(
                np.concatenate(
                    [matched_pairs, np.column_stack([rows, window_ids])[is_match]]
                ),
                axis=0,
            )
        starts, lengths = find_consecutive_runs(np.flatnonzero(is_hit), word_rows)
        rows = word_rows[starts]
        starts = starts - words.firsts[rows]
        hits = to_struct_lists(rows, len(texts), start=starts, end=starts + lengths)
        return words.counts, hits, self._items(*matched_pairs.T, len(texts))

    def _contained(
        self, word_ids: np.ndarray, starts: np.ndarray, window_ids: np.ndarray
    ) -> np.ndarray:
        """Check each candidate passage against the containment threshold, comparing words rather than hashes."""
        expected = self._windows.words[window_ids]
        passages = word_ids.take(
            starts[:, None] + np.arange(expected.shape[1]), mode="clip"
        )
        word_matches = (passages == expected) | (expected == _PADDING)
        shingle_matches = sliding_window_view(
            word_matches, self._windows.rule.shingle_words, axis=1
        ).all(axis=2)
        shingle_matches &= (
            np.arange(shingle_matches.shape[1])
            < self._windows.n_shingles[window_ids, None]
        )
        return shingle_matches.sum(axis=1) >= self._needed[window_ids]

    def _items(
        self, rows: np.ndarray, window_ids: np.ndarray, n_rows: int
    ) -> pa.ListArray:
        windows = self._windows
        pairs = np.empty(0, np.int64)
        counts = windows.n_items[window_ids]
        n_items = max(1, len(windows.item_ids))
        for batch in balanced_slices(counts, _CANDIDATE_BATCH_SIZE):
            items = windows.items[
                concat_ranges(windows.first_items[window_ids[batch]], counts[batch])
            ]
            pairs = np.union1d(
                pairs, np.repeat(rows[batch], counts[batch]) * n_items + items
            )
        return to_lists(
            windows.item_ids.take(pairs % n_items),
            np.bincount(pairs // n_items, minlength=n_rows),
        )
