"""Ingest feeds. Typed rows, quarantined lines and the loaded files registry are updated in a single commit."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlab.runtime import broadcast_if_small, create_local_df, materialize, union_all
from offerlab.sources.feeds import (
    QUARANTINE,
    Feed,
    check_malformed_limit,
    open_feeds,
    pass_over_feed,
)
from offerlab.sources.layouts import Layout, select_malformed_lines, select_valid_rows
from offerlab.sources.repairs import repair_lines
from offerlab.sources.store import Commit, Store, Table

_FILE_KEY_COLUMNS = ("feed", "file_id", "file_name", "stamp")
_FILE_COUNTS_SCHEMA = (
    "feed string, file_id bigint, file_name string, n_lines bigint, n_bad bigint"
)

LOADED_FILES = Table(
    "loaded_files", f"{_FILE_COUNTS_SCHEMA}, stamp bigint, checksum bigint"
)
FILE_VALIDATION_RESULTS = Table(
    "verdicts",
    f"{_FILE_COUNTS_SCHEMA}, first_bad_line_no bigint, first_bad_line string",
)

PAIR_COLUMNS = ("user_id", "item_id")


def typed_table(layout: Layout) -> Table:
    """Return the target table for a layout's valid rows."""
    return Table(
        f"{layout.name}_rows", f"file_id bigint, line_no bigint, {layout.schema}"
    )


def _count_lines_per_file(parsed: DataFrame, lines_per_row: str = "1") -> DataFrame:
    return parsed.groupBy(*_FILE_KEY_COLUMNS).agg(
        F.expr(f"sum({lines_per_row}) AS n_lines"),
        F.expr(f"sum(IF(reason IS NULL, 0, {lines_per_row})) AS n_bad"),
        F.expr("sum(checksum) AS checksum"),
    )


def _summarize_validation(parsed: DataFrame) -> DataFrame:
    """Materialize a single-pass summary with one row per malformed line and one for each file's valid lines."""
    bad_line_no = F.when(F.isnotnull("reason"), F.col("line_no")).alias("line_no")
    groups = parsed.groupBy(*_FILE_KEY_COLUMNS, bad_line_no, "reason", "raw_line")
    return materialize(
        groups.agg(F.count("*").alias("copies"), F.sum("checksum").alias("checksum"))
    )


def _read_loaded_files(store: Store) -> DataFrame | None:
    return store.read(LOADED_FILES) if store.has(LOADED_FILES) else None


@contextmanager
def new_files(
    store: Store, feeds: Sequence[Feed], columns: Sequence[str] | None = None
) -> Iterator[tuple[Commit, DataFrame]]:
    """Yield a commit and the valid rows of files that have not been ingested yet.

    The same commit quarantines malformed lines and marks the files as loaded, so any writes the caller adds
    to it are applied exactly once per file.
    """
    reader = open_feeds(
        store.spark, feeds, columns, skip_files=_read_loaded_files(store)
    )
    with reader as parsed, store.commit() as commit:
        commit.append(QUARANTINE, select_malformed_lines(parsed))
        commit.append(LOADED_FILES, _count_lines_per_file(parsed))
        yield commit, select_valid_rows(parsed)


@contextmanager
def pass_over_new_files(
    store: Store, feeds: Sequence[Feed]
) -> Iterator[tuple[Commit, DataFrame]]:
    """Like ``new_files``, for callers that read full rows once. Lines are parsed twice instead of being cached."""
    with ExitStack() as stack:
        readers = (
            pass_over_feed(store.spark, feed, _read_loaded_files(store))
            for feed in feeds
        )
        parsed = union_all(map(stack.enter_context, readers))
        for feed in feeds:
            check_malformed_limit(feed, parsed)
        summary = _summarize_validation(parsed)
        malformed = summary.filter("reason IS NOT NULL").withColumn(
            "copy", F.expr("explode(sequence(1, copies))")
        )
        with store.commit() as commit:
            commit.append(QUARANTINE, malformed)
            commit.append(LOADED_FILES, _count_lines_per_file(summary, "copies"))
            yield commit, select_valid_rows(parsed)


@contextmanager
def all_files(
    store: Store, feeds: Sequence[Feed], columns: Sequence[str] | None = None
) -> Iterator[tuple[Commit, DataFrame]]:
    """Like ``new_files``, for jobs that do a full reload on each run. Replaces the feeds' quarantined lines."""
    feed_names = create_local_df(
        store.spark, [(feed.layout.name,) for feed in feeds], "feed string"
    )
    with open_feeds(store.spark, feeds, columns) as parsed, store.commit() as commit:
        commit.replace(QUARANTINE, feed_names, select_malformed_lines(parsed))
        yield commit, select_valid_rows(parsed)


def load_feed(store: Store, feed: Feed) -> None:
    """Append valid rows from new files to ``typed_table``, and quarantine malformed lines.

    Each line is written directly to its target table, so executors do not cache a copy of the feed.
    """
    target = typed_table(feed.layout)
    table_name = F.when(F.isnull("reason"), target.name).otherwise(QUARANTINE.name)
    with pass_over_feed(
        store.spark, feed, _read_loaded_files(store)
    ) as parsed, store.commit() as commit:
        written = commit.append_split(
            [target, QUARANTINE], parsed.withColumn("table", table_name)
        )
        check_malformed_limit(feed, written)
        commit.append(LOADED_FILES, _count_lines_per_file(written))


def validate_feeds(store: Store, feeds: Sequence[Feed]) -> None:
    """Quarantine every line that would fail a strict run, without loading any rows."""
    with all_files(store, feeds, columns=()):
        pass


def load_whole_files(store: Store, feed: Feed) -> None:
    """Load only new files that have no malformed lines. Rejected files are revalidated on the next run.

    Validation and loading are separate passes, so executors do not cache a copy of the feed.
    """
    file_key = ["feed", "file_id"]
    with pass_over_feed(
        store.spark, feed, _read_loaded_files(store)
    ) as parsed, store.commit() as commit:
        check_malformed_limit(feed, parsed)
        summary = _summarize_validation(parsed)
        first_errors = (
            select_malformed_lines(summary)
            .groupBy(*file_key)
            .agg(
                F.min("line_no").alias("first_bad_line_no"),
                F.min_by("raw_line", "line_no").alias("first_bad_line"),
            )
        )
        results = materialize(
            _count_lines_per_file(summary, "copies").join(
                first_errors, file_key, "left"
            )
        )
        accepted = results.filter("n_bad = 0")
        commit.append(LOADED_FILES, accepted)
        commit.replace(FILE_VALIDATION_RESULTS, results.select(*file_key), results)
        accepted_ids = broadcast_if_small(accepted.select("file_id"))
        commit.append(
            typed_table(feed.layout),
            select_valid_rows(parsed).join(accepted_ids, "file_id", "left_semi"),
        )


def build_file_report(store: Store, layout: Layout) -> DataFrame:
    """Return each file's latest ``load_whole_files`` validation result and its row count in the typed table."""
    loaded_counts = store.read(typed_table(layout)).groupBy("file_id").count()
    results = (
        store.read(FILE_VALIDATION_RESULTS)
        .filter(F.col("feed") == layout.name)
        .drop("feed", "file_name")
    )
    return results.join(loaded_counts, "file_id", "left").selectExpr(
        *results.columns, "n_bad = 0 AS accepted", "coalesce(count, 0) AS n_loaded"
    )


def recover_lines(store: Store, layouts: Sequence[Layout]) -> DataFrame:
    """Move repairable transaction lines from quarantine to their typed tables, and return them.

    If a line is quarantined again, e.g. by ``validate_feeds``, recovering it replaces its existing row.
    """
    quarantine = store.read(QUARANTINE)
    recovered = materialize(
        union_all(repair_lines(quarantine, layout) for layout in layouts)
    )
    with store.commit() as commit:
        commit.replace(QUARANTINE, recovered.select("feed", "file_id", "line_no"))
        for layout in layouts:
            layout_rows = recovered.filter(F.col("feed") == layout.name)
            commit.replace(
                typed_table(layout),
                layout_rows.select("file_id", "line_no"),
                layout_rows,
            )
    return recovered
