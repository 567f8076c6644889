"""Feed readers for headerless text files and Parquet archives of their raw lines."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlab.runtime import (
    broadcast_if_small,
    cached,
    collect_if_small,
    materialize,
    setting,
    union_all,
)
from offerlab.sources.layouts import Layout, select_malformed_lines, parse_and_validate
from offerlab.sources.store import Table

ARCHIVE_SCHEMA = "file_id bigint, line_no bigint, raw_line string"

QUARANTINE = Table(
    "quarantine",
    "feed string, file_name string, file_id bigint, line_no bigint, reason string, raw_line string",
)

_FILE_IDENTITY = (
    "_metadata.file_path AS file_name",
    "xxhash64(_metadata.file_path) AS file_id",
)
_STAMP = "xxhash64(_metadata.file_size, _metadata.file_modification_time) AS stamp"
# An archive is a Parquet file or a directory of Parquet files.
_ARCHIVE_NAME = r"\A.*?\.parquet(?=/|\z)"
_MAX_LISTED_FILES = 50_000
_MIN_SPLITS = "spark.sql.files.minPartitionNum"

_log = logging.getLogger(__name__)


class MalformedLineError(ValueError):
    """A feed exceeds its limit on malformed lines."""


class ChangedFileError(ValueError):
    """A previously loaded file has changed. Skipping it would lose rows, and reloading it would create duplicates."""


@dataclass(frozen=True)
class Feed:
    """The location, layout and validation settings of an input feed.

    A path that ends in ``.parquet`` is an archive with one row per line (``ARCHIVE_SCHEMA``; the archive
    of a single file may omit ``file_id``). Any other path is a text file, a directory or a glob, with
    LF or CRLF line endings. A missing ``file_id`` defaults to a hash of the full path, stored in ``file_name``.
    For both formats, ordering by (file_name, file_id, line_no) restores the order in which lines were sent.

    Jobs quarantine malformed lines. They fail instead, before changing anything, if the feed is ``strict``
    or if the fraction of malformed lines exceeds ``max_malformed``, for example when the layout is wrong.
    """

    path: str
    layout: Layout
    strict: bool = False
    max_malformed: float = 1.0

    @property
    def is_archive(self) -> bool:
        return self.path.rstrip("/").endswith(".parquet")


def to_feed_lines(archive: DataFrame) -> DataFrame:
    """Convert a stream of archive rows to the input schema of ``parse_and_validate``."""
    return archive.selectExpr(
        "string(NULL) AS file_name",
        "coalesce(file_id, 0) AS file_id",
        "line_no",
        "raw_line",
    )


def _lines(spark: SparkSession, feed: Feed, file_filter: str = "true") -> DataFrame:
    """Read a feed's raw lines. For text files, ``line_no`` is only meaningful within each ``split``.

    A text file's ``stamp`` hashes its size and modification time. Summing ``checksum`` gives the file's checksum.
    """
    if feed.is_archive:
        file_name = F.when(
            F.isnull("file_id"),
            F.regexp_extract("_metadata.file_path", _ARCHIVE_NAME, 0),
        )
        file_columns = file_name.alias("file_name"), F.coalesce(
            "file_id", F.xxhash64(file_name)
        ).alias("file_id")
        # Only the first filter is pushed down to the Parquet reader.
        archive = (
            spark.read.schema(ARCHIVE_SCHEMA)
            .parquet(feed.path)
            .filter(f"file_id IS NULL OR {file_filter}")
        )
        lines = archive.select(*file_columns, "line_no", "raw_line").filter(file_filter)
        lines = lines.selectExpr("*", "bigint(NULL) AS stamp", "bigint(NULL) AS split")
    else:
        lines = (
            spark.read.text(feed.path)
            .selectExpr(
                *_FILE_IDENTITY,
                "value AS raw_line",
                _STAMP,
                "_metadata.file_block_start AS split",
            )
            .filter(file_filter)
            .withColumn("line_no", F.monotonically_increasing_id())
        )
    return lines.withColumn("checksum", F.hash("raw_line"))


def _read_file_lines(spark: SparkSession, feed: Feed, files: DataFrame) -> DataFrame:
    """Read the lines of the given files. Filtering on their ids lets Spark skip the other text files."""
    file_ids = collect_if_small(files.select("file_id"), _MAX_LISTED_FILES)
    if file_ids is None:
        return _lines(spark, feed).join(
            broadcast_if_small(files.select("file_id")), "file_id", "left_semi"
        )
    id_literals = ", ".join(
        f"{file_id}L" for file_id in file_ids["file_id"].to_pylist()
    )
    return _lines(
        spark, feed, f"file_id IN ({id_literals})" if id_literals else "false"
    )


def _read_new_lines(
    spark: SparkSession, feed: Feed, known_files: DataFrame | None
) -> DataFrame:
    """Read the lines of new files, after verifying that previously loaded files are unchanged.

    A known text file is re-read only if its ``stamp`` differs. Archived files have none, so they are always re-read.
    """
    if known_files is None:
        return _lines(spark, feed)
    if feed.is_archive:
        listing = _lines(spark, feed)
    else:
        listing = (
            spark.read.format("binaryFile")
            .load(feed.path)
            .selectExpr(*_FILE_IDENTITY, _STAMP)
        )
    known = known_files.filter(F.col("feed") == feed.layout.name).select(
        "file_id", F.struct("*").alias("known")
    )
    files = materialize(
        listing.select("file_id", "stamp").distinct().join(known, "file_id", "left")
    )
    files_to_verify = files.filter(
        "known IS NOT NULL AND (stamp = known.stamp) IS NOT TRUE"
    )
    file_stats = (
        _read_file_lines(spark, feed, files_to_verify)
        .groupBy("file_id")
        .agg(F.count("*"), F.sum("checksum"))
    )
    comparison = file_stats.toDF("file_id", "n_lines", "checksum").join(
        files_to_verify, "file_id"
    )
    if changed := comparison.filter(
        "n_lines != known.n_lines OR checksum != known.checksum"
    ).first():
        raise ChangedFileError(
            f"The {feed.layout.name} file {changed.known.file_name or changed.file_id} has changed since it was loaded "
            f"({changed.known.n_lines} lines then, {changed.n_lines} now). Take it out of {feed.path}, and send "
            "what is new as a new file."
        )
    return _read_file_lines(spark, feed, files.filter("known IS NULL"))


def _repartition_for_parsing(lines: DataFrame) -> DataFrame:
    """Repartition to parallelize parsing when the input has few partitions, as with a large gzip file."""
    is_underpartitioned = (
        2 * lines.rdd.getNumPartitions()
        < lines.sparkSession.sparkContext.defaultParallelism
    )
    return lines.repartition("file_id", "line_no") if is_underpartitioned else lines


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Number the lines of each text file from 1, using per-split counts to avoid shuffling the lines."""
    split_stats = (
        lines.filter("split IS NOT NULL")
        .groupBy("feed", "file_id", "split")
        .agg(F.max("line_no").alias("last"), F.count("*").alias("n_lines"))
    )
    running_count = F.sum("n_lines").over(
        Window.partitionBy("feed", "file_id").orderBy("split")
    )
    offsets = split_stats.select(
        "feed", "file_id", "split", (running_count - F.col("last")).alias("shift")
    )
    return (
        lines.join(
            broadcast_if_small(materialize(offsets)),
            ["feed", "file_id", "split"],
            "left",
        )
        .withColumn("line_no", F.expr("line_no + coalesce(shift, 0)"))
        .drop("shift")
    )


def check_malformed_limit(feed: Feed, parsed_lines: DataFrame) -> None:
    """Raise MalformedLineError, reporting the first malformed line, if the feed exceeds its limit."""
    tolerance = 0 if feed.strict else feed.max_malformed
    if tolerance >= 1:
        return
    lines = parsed_lines.filter(F.col("feed") == feed.layout.name)
    n_lines, n_malformed = lines.selectExpr("count(*)", "count(reason)").first()
    summary = (
        f"{n_malformed} of the {n_lines} lines read from {feed.path} are malformed"
    )
    if n_malformed > tolerance * n_lines:
        line = (
            select_malformed_lines(lines)
            .orderBy("file_name", "file_id", "line_no")
            .first()
        )
        raise MalformedLineError(
            f"Line {line.line_no} of {line.feed} file {line.file_name or line.file_id} "
            f"is malformed ({line.reason}): {line.raw_line!r}. {summary}."
        )
    _log.log(logging.WARNING if n_malformed else logging.INFO, summary)


@contextmanager
def open_feeds(
    spark: SparkSession,
    feeds: Sequence[Feed],
    columns: Sequence[str] | None = None,
    skip_files: DataFrame | None = None,
) -> Iterator[DataFrame]:
    """Yield the parsed and validated lines of ``feeds``, cached so they are read and parsed only once.

    ``skip_files`` holds the feed, file_id, file_name, stamp, n_lines and checksum of files to skip. On entry,
    raises ChangedFileError if one of those files has changed, or MalformedLineError, reporting the first
    malformed line, if a feed exceeds its limit.
    """

    def parse_feed(feed: Feed) -> DataFrame:
        return parse_and_validate(
            _repartition_for_parsing(_read_new_lines(spark, feed, skip_files)),
            feed.layout,
            columns,
        )

    # Caching also pins the file splits, which text file line numbers depend on.
    with cached(union_all(map(parse_feed, feeds))) as parsed_lines:
        if not all(feed.is_archive for feed in feeds):
            parsed_lines = _add_line_numbers(parsed_lines)
        for feed in feeds:
            check_malformed_limit(feed, parsed_lines)
        yield parsed_lines.drop("split")


@contextmanager
def pass_over_feed(
    spark: SparkSession, feed: Feed, skip_files: DataFrame | None = None
) -> Iterator[DataFrame]:
    """Like ``open_feeds``, but uncached, for single-pass use. The caller must run ``check_malformed_limit``.

    Text files are scanned twice; the first scan only counts the lines in each split.
    """
    # Both scans must use the same file splits, even if executors are added or removed between them.
    with setting(
        spark,
        _MIN_SPLITS,
        spark.conf.get(_MIN_SPLITS, None) or spark.sparkContext.defaultParallelism,
    ):
        lines = _read_new_lines(spark, feed, skip_files)
        if not feed.is_archive:
            lines = _add_line_numbers(lines.withColumn("feed", F.lit(feed.layout.name)))
        yield parse_and_validate(
            _repartition_for_parsing(lines.drop("feed", "split")), feed.layout
        )
