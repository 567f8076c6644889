"""Versioned Parquet tables with atomic multi-table commits.

A commit writes new directories, then publishes a small versioned manifest that lists the active ones.
Readers rely only on manifests, so a run that fails at any point leaves the previous version intact.
Deletes are stored as tombstones and applied at read time (merge-on-read), so the cost of a commit scales
with the size of the change, not the size of the table::

    _versions/00000002.json
    offers/commit_id=00000001-3f2a9c1e/part-....parquet
    offers/commit_id=00000002-77b0d4aa/part-....parquet
    offers.deleted/commit_id=00000002-77b0d4aa/part-....parquet

A store supports one writer at a time. Files are never modified or removed, so readers get snapshot isolation.
"""

import copy
import json
import logging
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from offerlab.runtime import create_local_df
from offerlab.sources.buckets import Buckets
from offerlab.sources.folders import Folder

_log = logging.getLogger(__name__)


class ConcurrentCommitError(RuntimeError):
    """Another writer changed the store after this one opened it."""


@dataclass(frozen=True)
class Table:
    """A table's name, schema and optional partition column."""

    name: str
    schema: str
    partition_by: str | None = None

    @cached_property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def conform(self, df: DataFrame) -> DataFrame:
        """Select, order and cast the columns of ``df`` to match the table schema."""
        return df.selectExpr(
            *(f"CAST({c.name} AS {c.dataType.simpleString()})" for c in self.struct)
        )


@dataclass
class Manifest:
    """The metadata for one version of a store."""

    version: int = 0
    # Table name -> the fields of its ``Table``.
    tables: dict[str, dict[str, Any]] = field(default_factory=dict)
    # Table name -> ids of the commits that wrote its current data.
    written: dict[str, list[str]] = field(default_factory=dict)
    # Table name -> comma-separated key columns -> ids of the commits that deleted earlier rows by those keys.
    deleted: dict[str, dict[str, list[str]]] = field(default_factory=dict)
    # Small metadata values committed atomically with the tables, such as the last batch applied.
    notes: dict[str, Any] = field(default_factory=dict)
    # Table name -> the fields of its ``Buckets``, if it is bucketed.
    bucketed: dict[str, dict[str, Any]] = field(default_factory=dict)

    def buckets(self, table: Table) -> Buckets | None:
        """Return a table's bucket spec, which its tombstones share."""
        spec = self.bucketed.get(table.name.removesuffix(".deleted"))
        return Buckets(**spec) if spec and spec["key"] in table.struct.names else None


def _manifest_name(version: int) -> str:
    return f"_versions/{version:08d}.json"


class Store:
    """The tables under one directory, as of its latest commit. A missing directory is an empty store.

    Once a table has ``max_deletions`` delete commits, the next one compacts it to keep reads cheap. For a
    bucketed table, each commit compacts only one bucket.
    """

    def __init__(self, spark: SparkSession, path: str, max_deletions: int = 32):
        self.spark = spark
        self.max_deletions = max_deletions
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._manifest = self._load_latest()

    def reload(self) -> None:
        """Refresh to the latest version if another writer has committed."""
        current_exists, next_exists = (
            self._folder.exists(_manifest_name(self.version + offset))
            for offset in (0, 1)
        )
        if next_exists or not current_exists:
            self._manifest = self._load_latest()

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest.version

    @property
    def notes(self) -> dict[str, Any]:
        """The metadata committed alongside the tables."""
        return self._manifest.notes

    @property
    def tables(self) -> dict[str, Table]:
        """The tables that have been written, by name."""
        return {name: Table(**fields) for name, fields in self._manifest.tables.items()}

    def has(self, table: Table) -> bool:
        """Return whether any commit has written the table."""
        return table.name in self._manifest.written

    def read(self, table: Table, lookup_keys: DataFrame | None = None) -> DataFrame:
        """Read a snapshot of the table at this version, unaffected by later commits.

        If ``lookup_keys`` is given, semi-join the table to it on all of its columns. This happens before
        tombstones are applied, so keys with a broadcast hint avoid shuffling the table. For a bucketed
        table, only the matching buckets and Parquet pages are read.
        """
        if not self.has(table):
            return create_local_df(self.spark, [], table.schema)
        buckets = self._manifest.buckets(table)
        can_prune = (
            buckets and lookup_keys is not None and buckets.key in lookup_keys.columns
        )
        return self._rows(
            table,
            buckets.holding(lookup_keys) if can_prune else F.lit(True),
            lookup_keys,
        )

    @contextmanager
    def commit(self) -> Iterator["Commit"]:
        """Stage changes in a ``with`` block and publish them on exit, unless the block or any write raises."""
        manifest = copy.deepcopy(self._manifest)
        manifest.version += 1
        with ThreadPoolExecutor() as pool:
            commit = Commit(self, manifest, pool)
            yield commit
            commit.wait()
        self._publish(manifest)

    def compact(self, table: Table, key: str | None = None) -> None:
        """Rewrite a table in one commit, merging small files and applying tombstones.

        If the table is bucketed, or a bucket ``key`` is given, the bucket count is derived from its current size.
        """
        df = self.read(table)
        key = key or self._manifest.bucketed.get(table.name, {}).get("key")
        if key and table.partition_by:
            raise ValueError(
                f"{table.name} has a folder per {table.partition_by} and cannot be bucketed as well"
            )
        with self.commit() as commit:
            if key:
                commit.overwrite(table, df, Buckets.for_table(key, df.count()))
            else:
                commit.overwrite(
                    table, df.hint("rebalance", *filter(None, [table.partition_by]))
                )

    def bucket(self, table: Table, key: str) -> None:
        """Bucket a table by ``key`` for frequent small lookups and updates, unless it is already bucketed."""
        if table.name not in self._manifest.bucketed:
            self.compact(table, key)

    def unused_folders(self, table: Table) -> list[str]:
        """List a table's directories that can be expired because only older versions or failed commits use them."""
        deletions = self._manifest.deleted.get(table.name, {}).values()
        active_commit_ids = set(self._manifest.written.get(table.name, [])).union(
            *deletions
        )
        prefix = f"{table.name}/*" if table.partition_by else table.name
        paths = [
            *self._folder.paths(f"{prefix}/commit_id=*"),
            *self._folder.paths(f"{table.name}.deleted/commit_id=*"),
        ]

        def is_unused(commit_id: str) -> bool:
            return (
                commit_id not in active_commit_ids
                and int(commit_id.partition("-")[0]) <= self.version
            )

        return [path for path in paths if is_unused(path.rpartition("=")[2])]

    def _rows(
        self, table: Table, bucket_filter: Column, lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        df = _filter_by_keys(
            self._scan(table, self._manifest.written[table.name], bucket_filter),
            lookup_keys,
        )
        for key_list, commit_ids in self._manifest.deleted.get(table.name, {}).items():
            keys = key_list.split(",")
            tombstones = _filter_by_keys(
                self._scan(_tombstone_table(table, keys), commit_ids, bucket_filter),
                lookup_keys,
            )
            key_conditions = [df[key] == tombstones[key] for key in keys]
            df = df.join(
                tombstones,
                [*key_conditions, df["commit_id"] < tombstones["commit_id"]],
                "left_anti",
            )
        return df.select(*table.struct.names)

    def _scan(
        self, table: Table, commit_ids: list[str], bucket_filter: Column
    ) -> DataFrame:
        """Read the given commits' rows and ``commit_id``, ignoring tombstones. ``bucket_filter`` prunes buckets."""
        root = f"{self.path}/{table.name}"
        buckets = self._manifest.buckets(table)
        partition_schema = (
            "commit_id string, bucket int" if buckets else "commit_id string"
        )
        reader = self.spark.read.schema(f"{table.schema}, {partition_schema}").option(
            "basePath", root
        )
        if table.partition_by:
            return reader.parquet(root).filter(F.col("commit_id").isin(commit_ids))
        df = reader.parquet(
            *(f"{root}/commit_id={commit_id}" for commit_id in commit_ids)
        )
        return df.filter(buckets.in_force() & bucket_filter) if buckets else df

    def _load_latest(self) -> Manifest:
        name = self._folder.last_name("_versions/*.json")
        return (
            Manifest(**json.loads(self._folder.read_text(f"_versions/{name}")))
            if name
            else Manifest()
        )

    def _publish(self, manifest: Manifest) -> None:
        try:
            self._folder.publish_text(
                _manifest_name(manifest.version), json.dumps(asdict(manifest))
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"{self.path} already has a version {manifest.version}"
            ) from error
        self._manifest = manifest
        _log.info("Published version %d of %s", manifest.version, self.path)


def _filter_by_keys(df: DataFrame, keys: DataFrame | None) -> DataFrame:
    can_filter = keys is not None and set(keys.columns) <= set(df.columns)
    return df.join(keys, keys.columns, "left_semi") if can_filter else df


def _tombstone_table(table: Table, keys: list[str]) -> Table:
    table_schema = table.struct
    key_schema = ", ".join(
        f"{key} {table_schema[key].dataType.simpleString()}" for key in keys
    )
    return Table(f"{table.name}.deleted", key_schema)


class Commit:
    """The staged changes for one version, at most one per table. Their Spark writes run concurrently."""

    def __init__(self, store: Store, manifest: Manifest, pool: ThreadPoolExecutor):
        self.store = store
        self.version = manifest.version
        self.notes = manifest.notes
        self._draft = manifest
        self._pool = pool
        # Ids sort by version. The random suffix keeps a retry from colliding with files left by a failed attempt.
        self._id = f"{manifest.version:08d}-{uuid.uuid4().hex[:8]}"
        self._changed: set[str] = set()
        self._writes: list[Future] = []

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._claim(table)
        self._add(table, df)

    def append_split(self, tables: Sequence[Table], df: DataFrame) -> DataFrame:
        """Append each row to the table named in its ``table`` column, in one pass, and return the written rows.

        The tables must be neither partitioned nor bucketed.
        """
        folder = self.store._folder
        staging_dir = f"_split/{self._id}"
        df.write.partitionBy("table").parquet(f"{folder.path}/{staging_dir}")
        for table in tables:
            self._claim(table)
            self._enlist(table)
            folder.make(table.name)
            folder.make(f"{staging_dir}/table={table.name}")
            folder.rename(
                f"{staging_dir}/table={table.name}",
                f"{table.name}/commit_id={self._id}",
            )
        output_paths = (
            f"{folder.path}/{table.name}/commit_id={self._id}" for table in tables
        )
        return self.store.spark.read.schema(df.drop("table").schema).parquet(
            *output_paths
        )

    def overwrite(
        self, table: Table, df: DataFrame, buckets: Buckets | None = None
    ) -> None:
        """Overwrite the table with ``df``. If given, ``buckets`` becomes the table's new bucket spec."""
        self._claim(table)
        if buckets:
            self._draft.bucketed[table.name] = asdict(buckets)
        self._draft.written.pop(table.name, None)
        self._draft.deleted.pop(table.name, None)
        self._add(table, df)

    def replace(
        self, table: Table, keys: DataFrame, df: DataFrame | None = None
    ) -> None:
        """Delete the rows that match ``keys`` on all of its columns, then append ``df`` if given.

        A null key matches nothing.
        """
        deletions = self._draft.deleted.setdefault(table.name, {})
        self._claim(table)
        if sum(map(len, deletions.values())) >= self.store.max_deletions:
            retained_df = self._take_oldest_part(table).join(
                keys, keys.columns, "left_anti"
            )
            df = (
                retained_df
                if df is None
                else retained_df.unionByName(table.conform(df))
            )
        if self._draft.written.get(table.name):
            self._write(_tombstone_table(table, keys.columns), keys)
            deletions.setdefault(",".join(keys.columns), []).append(self._id)
        if df is not None:
            self._add(table, df)

    def wait(self) -> None:
        """Block until all submitted writes finish, without publishing the commit."""
        for future in self._writes:
            future.result()

    def _take_oldest_part(self, table: Table) -> DataFrame:
        """Invalidate the least recently compacted bucket, or the whole table if unbucketed, and return its rows."""
        buckets = self._draft.buckets(table)
        rewrite_ids = buckets.rewritten_in if buckets else [""]
        oldest_bucket = rewrite_ids.index(min(rewrite_ids))
        rewrite_ids[oldest_bucket] = self._id
        min_commit_id = min(rewrite_ids)
        deletions = self._draft.deleted[table.name]
        self._draft.written[table.name] = [
            cid for cid in self._draft.written[table.name] if cid >= min_commit_id
        ]
        for key_list in list(deletions):
            if active_commit_ids := [
                cid for cid in deletions.pop(key_list) if cid > min_commit_id
            ]:
                deletions[key_list] = active_commit_ids
        return self.store._rows(table, F.col("bucket") == oldest_bucket)

    def _claim(self, table: Table) -> None:
        if table.name in self._changed:
            raise ValueError(f"This commit has already changed {table.name}")
        self._changed.add(table.name)

    def _add(self, table: Table, df: DataFrame) -> None:
        self._write(table, df)
        self._enlist(table)

    def _enlist(self, table: Table) -> None:
        self._draft.tables[table.name] = asdict(table)
        self._draft.written.setdefault(table.name, []).append(self._id)

    def _write(self, table: Table, df: DataFrame) -> None:
        df = table.conform(df)
        path = f"{self.store.path}/{table.name}"
        if table.partition_by:
            writer = df.withColumn("commit_id", F.lit(self._id)).write.mode("append")
            writer = writer.partitionBy(table.partition_by, "commit_id")
        else:
            buckets = self._draft.buckets(table)
            writer = buckets.writer(df) if buckets else df.write
            path = f"{path}/commit_id={self._id}"
        write_parquet = inheritable_thread_target(self.store.spark)(
            DataFrameWriter.parquet
        )
        self._writes.append(self._pool.submit(write_parquet, writer, path))
