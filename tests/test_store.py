"""Test that commits are atomic and that their cost is proportional to the size of the change."""

import random
import shutil
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from offerlab.runtime import create_local_df
from offerlab.sources import buckets
from offerlab.sources.store import ConcurrentCommitError, Store, Table
from tests.helpers import assert_rows, make_failing_df, rows

NOTES = Table("notes", "key bigint, text string")
OTHER_TABLE = Table("other", NOTES.schema)
PARTITIONED_BY_TEXT = Table("by_text", NOTES.schema, partition_by="text")


@pytest.fixture
def frame(spark):
    return lambda *records: create_local_df(spark, records, NOTES.schema)


@pytest.fixture
def store(spark, tmp_path, frame):
    store = Store(spark, tmp_path, max_deletions=3)
    with store.commit() as commit:
        commit.append(NOTES, frame((1, "a"), (2, "b")))
    return store


def test_missing_directory_reads_as_empty_store(spark, tmp_path):
    store = Store(spark, tmp_path / "absent")
    assert (store.version, store.tables, rows(store.read(NOTES))) == (0, {}, [])
    assert store.read(NOTES).dtypes == [("key", "bigint"), ("text", "string")]


def test_failed_write_rolls_back_entire_commit(spark, store, frame):
    with pytest.raises(Exception, match="made-up failure"), store.commit() as commit:
        commit.overwrite(NOTES, frame((3, "c")))
        commit.append(OTHER_TABLE, make_failing_df(frame((4, "d"))))
        commit.notes["done"] = True
    for reader in (store, Store(spark, store.path)):
        assert (rows(reader.read(NOTES)), reader.tables, reader.notes) == (
            [(1, "a"), (2, "b")],
            {"notes": NOTES},
            {},
        )


@pytest.mark.parametrize("table", [OTHER_TABLE, PARTITIONED_BY_TEXT])
def test_files_from_aborted_commit_are_ignored(store, frame, table):
    with pytest.raises(KeyboardInterrupt), store.commit() as commit:
        commit.append(table, frame((1, "x"), (2, "y")))
        commit.wait()
        raise KeyboardInterrupt
    with store.commit() as commit:
        commit.append(table, frame((3, "x")))
    assert rows(store.read(table)) == [(3, "x")]


def test_reader_keeps_snapshot_until_reload(spark, store, frame):
    reader = Store(spark, store.path)
    with store.commit() as commit:
        commit.overwrite(NOTES, frame((3, "c")))
    assert rows(reader.read(NOTES)) == [(1, "a"), (2, "b")]
    reader.reload()
    assert rows(reader.read(NOTES)) == [(3, "c")]


def test_concurrent_commit_is_rejected(spark, store, frame):
    stale_writer = Store(spark, store.path)
    with store.commit() as commit:
        commit.overwrite(NOTES, frame((3, "first")))
    with pytest.raises(ConcurrentCommitError), stale_writer.commit() as commit:
        commit.overwrite(NOTES, frame((4, "second")))
    assert rows(Store(spark, store.path).read(NOTES)) == [(3, "first")]


def test_replace_does_not_rewrite_existing_files(store, frame):
    files_before = set(store.read(NOTES).inputFiles())
    with store.commit() as commit:
        commit.replace(NOTES, frame((1, None)).select("key"), frame((1, "new")))
    assert files_before < set(store.read(NOTES).inputFiles())
    assert rows(store.read(NOTES)) == [(1, "new"), (2, "b")]


@pytest.mark.parametrize("bucketed", [False, True])
def test_random_replacements_match_in_memory_reference(
    store, frame, monkeypatch, bucketed
):
    monkeypatch.setattr(buckets, "MIN_BUCKETS", 2)
    if bucketed:
        store.bucket(NOTES, "key")
    rng, expected = random.Random(3), [(1, "a"), (2, "b")]
    for _ in range(10):
        keys, new_rows = (
            [(rng.choice([1, 2, 3, None]), rng.choice("ab")) for _ in range(n)]
            for n in (2, 4)
        )
        n_key_cols = rng.choice([1, 2])
        with store.commit() as commit:
            commit.replace(
                NOTES,
                frame(*keys).select(["key", "text"][:n_key_cols]),
                frame(*new_rows),
            )
        deleted_keys = {key[:n_key_cols] for key in keys if key[0] is not None}
        expected = [
            row for row in expected if row[:n_key_cols] not in deleted_keys
        ] + new_rows
        assert_rows(store.read(NOTES), expected)
    assert_rows(
        store.read(NOTES, frame((2, None)).select("key")),
        [row for row in expected if row[0] == 2],
    )
    data_dirs = {
        path.rpartition("/")[0].partition("/bucket=")[0]
        for path in store.read(NOTES).inputFiles()
    }
    assert len(data_dirs) <= 2 * (store.max_deletions + bucketed) + 1


def test_commit_rewrites_at_most_one_bucket(spark, store, frame):
    with store.commit() as commit:
        commit.overwrite(NOTES, frame(*((key, "old") for key in range(800))))
    store.bucket(NOTES, "key")
    initial_files = set(store.read(NOTES).inputFiles())
    for key in range(11):
        files_before = set(store.read(NOTES).inputFiles())
        with store.commit() as commit:
            commit.replace(NOTES, frame((key, None)).select("key"), frame((key, "new")))
        new_files = set(store.read(NOTES).inputFiles()) - files_before
        assert (
            sum(pq.read_metadata(urlparse(file).path).num_rows for file in new_files)
            < 150
        )
    assert rows(store.read(NOTES)) == [
        (key, "new" if key < 11 else "old") for key in range(800)
    ]
    assert not initial_files & set(store.read(NOTES).inputFiles())
    for keys in ([], range(0, 900, 9), range(5, 900)):
        keys_df = frame(*((key, None) for key in keys)).select("key")
        assert rows(store.read(NOTES, keys_df), "key") == [
            (key,) for key in keys if key < 800
        ]


def test_commit_rejects_second_write_to_same_table(store, frame):
    with pytest.raises(ValueError, match="already"), store.commit() as commit:
        commit.append(NOTES, frame((3, "c")))
        commit.replace(NOTES, frame((3, "c")).select("key"))


@pytest.mark.parametrize("table", [OTHER_TABLE, PARTITIONED_BY_TEXT])
def test_unreferenced_files_can_be_deleted_after_compaction(
    spark, tmp_path, store, frame, table
):
    stale_reader = Store(spark, store.path)
    for key, text in ((1, "x"), (2, "y"), (1, "z")):
        with store.commit() as commit:
            commit.replace(table, frame((key, text)).select("key"), frame((key, text)))
    assert store.unused_folders(table) == []
    store.compact(table)
    with store.commit() as commit:
        commit.append(table, frame((3, "in flight")))
        commit.wait()
        unused_folders = store.unused_folders(table)
    assert len(unused_folders) == 5
    for folder in unused_folders:
        shutil.rmtree(urlparse(folder).path)
    for manifest in sorted(tmp_path.glob("_versions/*.json"))[:-1]:
        manifest.unlink()
    stale_reader.reload()
    for reader in (stale_reader, Store(spark, store.path)):
        assert rows(reader.read(table)) == [(1, "z"), (2, "y"), (3, "in flight")]
