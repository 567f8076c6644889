"""Tests for text file ingestion. The malformed lines and the corrupt file are synthetic."""

import gzip
import os
from contextlib import nullcontext
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from offerlab.jobs.history import HISTORY, append_feeds
from offerlab.jobs.ingest import (
    LOADED_FILES,
    validate_feeds,
    build_file_report,
    load_feed,
    load_whole_files,
    recover_lines,
    typed_table,
)
from offerlab.runtime import setting
from offerlab.sources import feeds
from offerlab.sources.feeds import (
    QUARANTINE,
    ChangedFileError,
    Feed,
    MalformedLineError,
)
from offerlab.sources.layouts import CATALOG, COMPACT, RATING, WIDE
from offerlab.sources.store import Store
from tests import example
from tests.helpers import run_duckdb, rows, to_tuples, write_lines


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


def read_loaded_ratings(store):
    return rows(store.read(typed_table(RATING)), "user_id", "item_id", "rating")


@pytest.mark.parametrize(
    ("layout", "end"),
    [(WIDE, "\n"), (COMPACT, "\r\n"), (RATING, "\r\n"), (CATALOG, "\n")],
)
def test_text_files_and_parquet_archive_load_same_rows(
    spark, tmp_path, folders, inbox, layout, end
):
    file_id_expr = "'only'" if layout is CATALOG else "file_id"
    query = f"SELECT {file_id_expr} AS file, list(raw_line ORDER BY line_no) FROM {layout.name}_lines GROUP BY file"
    for name, lines in to_tuples(run_duckdb(folders["odd"], query)):
        write_lines(inbox / f"feed {name}.csv", [*lines, ""], end)
    text_store = Store(spark, tmp_path / "text")
    archive_store = Store(spark, tmp_path / "archive")
    load_feed(text_store, Feed(str(inbox), layout))
    load_feed(
        archive_store, Feed(f"{folders['odd']}/{layout.name}_lines.parquet", layout)
    )
    for table in (typed_table(layout), QUARANTINE):
        text_rows, archive_rows = (
            rows(store.read(table).drop("file_id", "file_name"))
            for store in (text_store, archive_store)
        )
        assert text_rows == archive_rows != []


def test_lines_are_numbered_across_file_splits(spark, store, inbox):
    for name, n_lines in (("long", 900), ("short", 3)):
        write_lines(
            inbox / name,
            [f"{number},{n_lines},1" for number in range(1, n_lines + 1)],
            "\r\n",
        )
    with setting(spark, "spark.sql.files.maxPartitionBytes", 700), setting(
        spark, "spark.sql.files.openCostInBytes", 0
    ):
        load_feed(store, Feed(str(inbox), RATING))
    numbered_rows = rows(store.read(typed_table(RATING)), "line_no", "user_id")
    assert len(numbered_rows) == 903 and all(
        line_no == expected for line_no, expected in numbered_rows
    )


def test_gzip_file_is_parsed_in_parallel_and_preserves_line_numbers(
    spark, store, inbox, monkeypatch
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 8)
    inbox.mkdir()
    (inbox / "a.gz").write_bytes(
        gzip.compress("".join(f"{number},1,1\n" for number in range(1, 301)).encode())
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        load_feed(store, Feed(str(inbox), RATING))
    loaded_df = store.read(typed_table(RATING))
    assert rows(loaded_df, "line_no", "user_id") == [
        (number, number) for number in range(1, 301)
    ]
    assert len(loaded_df.inputFiles()) > 1


def test_malformed_lines_are_quarantined_with_first_validation_error(store, inbox):
    expected_reasons = {
        "  ": "blank",
        "1;Alder;A": "too_few_fields",
        "id,name,initial,memo,amount,vendor,day,item,category": "bad_user_id",
        "1,Alder,A,,$5,SHOP,3/4/2021,x,TEA": "bad_item_id",
        "1,Alder,A,,$5,SHOP,7/3/13,10,TEA": "bad_amount",
        "1,Alder,A,,5,SHOP,02/30/2013,10,TEA": "bad_date",
    }
    feed = Feed(
        write_lines(inbox / "a.csv", [*expected_reasons, "1,,,,5,,3/4/2021,10,"]),
        COMPACT,
    )
    for _ in range(2):
        validate_feeds(store, [feed])
        assert rows(store.read(QUARANTINE), "raw_line", "reason") == sorted(
            expected_reasons.items()
        )


def test_strict_mode_reports_first_malformed_line_and_loads_nothing(store, inbox):
    write_lines(inbox / "a.csv", example.WIDE_LINES)
    write_lines(
        inbox / "b.csv", [*example.WIDE_LINES[:2], example.COMPACT_LINES[0], "", "x"]
    )
    with pytest.raises(
        MalformedLineError,
        match=r"Line 3 of wide file \S+/b.csv is malformed \(too_few_fields\)",
    ):
        load_feed(store, Feed(str(inbox), WIDE, strict=True))
    assert store.version == 0


def test_enforces_max_malformed_ratio(store, inbox):
    path = write_lines(inbox / "a", ["1,10,1", "2,10,1", "oops", "3,10,1"])
    with pytest.raises(MalformedLineError, match="Line 3 .* 1 of the 4 lines"):
        load_feed(store, Feed(path, RATING, max_malformed=0.2))
    load_feed(store, Feed(path, RATING, max_malformed=0.25))
    assert store.version == 1 and len(read_loaded_ratings(store)) == 3


@pytest.mark.parametrize("max_listed", [0, 100])
def test_rerun_loads_only_new_files(store, inbox, monkeypatch, max_listed):
    monkeypatch.setattr(feeds, "_MAX_LISTED_FILES", max_listed)
    write_lines(inbox / "a", ["1,10,1", "oops"])
    load_feed(store, Feed(str(inbox), RATING))
    write_lines(inbox / "b #2", ["oops", "1,10,1", "2,20,2"])
    for _ in range(2):
        load_feed(store, Feed(str(inbox), RATING))
        assert read_loaded_ratings(store) == [(1, 10, 1.0), (1, 10, 1.0), (2, 20, 2.0)]
        assert rows(store.read(QUARANTINE), "line_no") == [(1,), (2,)]
        assert rows(store.read(LOADED_FILES), "n_lines", "n_bad") == [(2, 1), (3, 1)]


def test_loaded_file_with_same_size_and_mtime_is_not_reread(store, inbox):
    inbox.mkdir()
    gzip_path = inbox / "a.gz"
    gzip_path.write_bytes(gzip.compress(b"1,10,1"))
    load_feed(store, Feed(str(inbox), RATING))
    original_stat = gzip_path.stat()
    gzip_path.write_bytes(bytes(original_stat.st_size))
    os.utime(gzip_path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
    write_lines(inbox / "b", ["2,20,2"])
    load_feed(store, Feed(str(inbox), RATING))
    assert read_loaded_ratings(store) == [(1, 10, 1.0), (2, 20, 2.0)]


@pytest.mark.parametrize("load", [load_feed, load_whole_files])
def test_changed_content_raises_and_mtime_only_change_is_skipped(store, inbox, load):
    for mtime, lines in enumerate(
        [["1,10,1"], ["1,10,1", "2,20,2", "oops"], ["1,10,2"], ["1,10,1"]], 1
    ):
        os.utime(write_lines(inbox / "a.csv", lines), (mtime, mtime))
        with (
            nullcontext()
            if lines == ["1,10,1"]
            else pytest.raises(ChangedFileError, match=r"/a\.csv has changed")
        ):
            load(store, Feed(str(inbox), RATING))
    assert read_loaded_ratings(store) == [(1, 10, 1.0)]


def test_archives_are_identified_by_path_and_checked_for_content_changes(
    store, tmp_path
):
    def make_archive(name, line, **columns):
        pq.write_table(
            pa.table({"line_no": [1], "raw_line": [line], **columns}),
            tmp_path / f"{name}.parquet",
        )
        return Feed(f"{tmp_path}/{name}.parquet", RATING)

    for feed in (
        first := make_archive("a", "1,10,1"),
        make_archive("b", "2,20,2"),
        make_archive("c", "3,30,3", file_id=[7]),
        first,
    ):
        load_feed(store, feed)
    assert read_loaded_ratings(store) == [(1, 10, 1.0), (2, 20, 2.0), (3, 30, 3.0)]
    with pytest.raises(ChangedFileError, match="file 7 has changed"):
        load_feed(store, make_archive("d", "4,40,4", file_id=[7]))


def test_rejected_file_is_loaded_after_repair(store, inbox):
    write_lines(inbox / "good", ["1,10,1"])
    write_lines(inbox / "bad", ["2,20,2", "3,30,NaN"])
    load_whole_files(store, Feed(str(inbox), RATING))
    assert set(rows(build_file_report(store, RATING).drop("file_id"))) == {
        (1, 0, None, None, True, 1),
        (2, 1, 2, "3,30,NaN", False, 0),
    }
    write_lines(inbox / "bad", ["2,20,2", "3,30,3"])
    load_whole_files(store, Feed(str(inbox), RATING))
    assert rows(build_file_report(store, RATING), "accepted", "n_loaded") == [
        (True, 1),
        (True, 2),
    ]
    assert read_loaded_ratings(store) == [(1, 10, 1.0), (2, 20, 2.0), (3, 30, 3.0)]


@pytest.mark.parametrize(
    ("load", "table"),
    [
        (load_feed, typed_table(WIDE)),
        (load_whole_files, typed_table(WIDE)),
        (lambda store, feed: append_feeds(store, [feed]), HISTORY),
    ],
)
def test_full_rows_are_loaded_once_without_caching(
    spark, store, inbox, monkeypatch, load, table
):
    monkeypatch.setattr(
        type(spark.range(0)), "persist", lambda *_: pytest.fail("The feed was cached")
    )
    feed = Feed(
        write_lines(
            inbox / "a.csv", ["1,x,x,x,Alder,A,memo,5,TEA LTD,3/4/2021,x,TEA,10"] * 2
        ),
        WIDE,
    )
    for _ in range(2):
        load(store, feed)
    assert rows(store.read(table), "user_id", "memo") == [(1, "memo")] * 2


def test_history_append_quarantines_all_duplicate_malformed_lines(store, tmp_path):
    lines = {
        "line_no": [1, 1, 2, 3],
        "raw_line": ["oops"] * 3 + ["1,x,x,x,Alder,A,,5,TEA LTD,3/4/2021,x,TEA,10"],
    }
    pq.write_table(pa.table(lines), archive_path := f"{tmp_path}/lines.parquet")
    with pytest.raises(MalformedLineError, match="Line 1 "):
        append_feeds(store, [Feed(archive_path, WIDE, strict=True)])
    append_feeds(store, [Feed(archive_path, WIDE)])
    assert rows(store.read(QUARANTINE), "line_no", "raw_line") == [
        (1, "oops"),
        (1, "oops"),
        (2, "oops"),
    ]
    assert (
        rows(store.read(LOADED_FILES), "n_lines", "n_bad") == [(4, 3)]
        and store.read(HISTORY).count() == 1
    )


def test_repaired_lines_move_from_quarantine_to_table_exactly_once(store, inbox):
    repairable_lines = {
        "1;Alder;A;;-1250.00;TEA LTD;3/4/2021;10;TEA": "semicolons",
        "1,x,x,x,Alder,A,,-1250.00,TEA LTD,3/4/2021,x,TEA,10": "other_layout",
        '1,Alder,A,,"-1,250.00",TEA LTD,3/4/2021,10,TEA': "quoted_comma",
        '1,Alder,A,,-1250.00,"TEA, LTD",3/4/2021,10,TEA': "quoted_comma",
        "1,Alder,A,,-$1250.00,TEA LTD,3/4/2021,10,TEA": "dollar_sign",
        "1,Alder,A,,-1250.00,TEA LTD,2021-03-04T09:00,10,TEA": "iso_date",
        "1.0,Alder,A,,-1250.00,TEA LTD,3/4/2021,10.00,TEA": "decimal_id",
    }
    unrepairable_lines = [
        '1,Alder,A,,"12,50",TEA LTD,3/4/2021,10,TEA',
        "9007199254740993.0,Alder,A,,5,TEA LTD,3/4/2021,10,TEA",
        "1,Alder,A,,5,TEA LTD,3/4/21,10,TEA",
        "1,Alder,A,,5,TEA LTD,2021-02-30,10,TEA",
        "1,Alder,A,,$5,TEA LTD,2021-03-04,10,TEA",
    ]
    feed = Feed(
        write_lines(inbox / "a.csv", [*repairable_lines, *unrepairable_lines]), COMPACT
    )
    load_feed(store, feed)
    assert rows(recover_lines(store, [COMPACT]), "line_no", "repair") == list(
        enumerate(repairable_lines.values(), 1)
    )
    assert rows(recover_lines(store, [COMPACT])) == []
    validate_feeds(store, [feed])
    recover_lines(store, [COMPACT])
    assert rows(store.read(typed_table(COMPACT)), *COMPACT.columns) == [
        (1, "Alder", "A", "", -1250.0, vendor, date(2021, 3, 4), 10, "TEA")
        for vendor in ["TEA LTD"] * 6 + ["TEA, LTD"]
    ]
    assert [
        line for _, line in rows(store.read(QUARANTINE), "line_no", "raw_line")
    ] == unrepairable_lines
