"""JDBC access to the SQL table that serves offers.

Spark's JDBC writer cannot delete by key, and it commits once per task. Executors therefore load staging
tables in parallel, and a single database transaction applies the changes to the target table. No rows pass
through the driver.
"""

import logging
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager, suppress
from itertools import pairwise
from urllib.parse import urlparse

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlab.runtime import cached, materialize, new_scratch_path
from offerlab.sources.offer_store import OFFER_COLUMNS

JDBC_CONF_PREFIX = "spark.offerlab.jdbc."

_COLUMNS = ("UserID", "MCC", "Rating")
_MAX_COPY_ATTEMPTS = 3
_DEFAULT_CONNECTIONS = 8

_log = logging.getLogger(__name__)


class OfferDatabase:
    """Client for a (UserID, MCC, Rating) table, limited to ``connections`` concurrent tasks.

    ``properties`` are Spark JDBC options, such as ``user`` and ``password``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str = "recommendations",
        properties: Mapping[str, str] | None = None,
        connections: int = _DEFAULT_CONNECTIONS,
    ):
        if not re.fullmatch(r"\w+(\.\w+)*", table):
            raise ValueError(f"{table!r} is not a plain table name")
        self.url = url
        self._spark = spark
        self._table = table
        self._connections = connections
        self._properties = dict(properties or {})

    def create(self, offers: DataFrame) -> None:
        """Create the table from ``offers`` and index it by user ID. The table must not already exist."""
        self._copy(offers.select(*OFFER_COLUMNS).toDF(*_COLUMNS), self._table)
        self._index(self._table)

    def offers(self, spread_like: DataFrame | None = None) -> DataFrame:
        """Read the table lazily, so each action on the result sees the current rows.

        Each task reads one range of the user ID index. Partition bounds are quantiles of the user IDs in
        ``spread_like`` if available, and evenly spaced otherwise.
        """
        user_col = self._quoted(self._own_columns())[0]
        bounds = [] if spread_like is None else self._quantiles(spread_like)
        return self._read(
            [
                *_range_predicates(user_col, bounds or self._even_bounds(user_col)),
                f"{user_col} IS NULL",
            ]
        )

    def offers_of(self, users: DataFrame) -> DataFrame:
        """Return a snapshot of the offers for ``users``, filtered in the database against a staging table."""
        target_key = self._quoted(self._own_columns())[0]
        staging_key = self._quoted(_COLUMNS)[0]
        with self._staged_users(users) as table:
            predicates = _range_predicates(staging_key, self._quantiles(users))
            return materialize(
                self._read(
                    [
                        f"{target_key} IN (SELECT {staging_key} FROM {table} WHERE {predicate})"
                        for predicate in predicates
                    ]
                )
            )

    def append(self, offers: DataFrame) -> None:
        """Insert ``offers`` in one transaction."""
        with self._insertion(offers) as insert_sql:
            self.execute(insert_sql)

    def withdraw(self, users: DataFrame) -> None:
        """Delete all offers for ``users`` in one transaction."""
        with self._deletion(users) as delete_sql:
            self.execute(delete_sql)

    def replace(self, users: DataFrame, offers: DataFrame) -> None:
        """Delete all offers for ``users`` and insert ``offers`` in one transaction."""
        with self._deletion(users) as delete_sql, self._insertion(offers) as insert_sql:
            self.execute(delete_sql, insert_sql)

    def execute(self, *statements: str) -> None:
        """Execute ``statements`` in one transaction. On failure, roll back and re-raise."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise

    @contextmanager
    def _deletion(self, users: DataFrame) -> Iterator[str]:
        """Stage ``users`` and yield the statement that deletes their offers."""
        target_key = self._quoted(self._own_columns())[0]
        staging_key = self._quoted(_COLUMNS)[0]
        with self._staged_users(users) as table:
            yield f"DELETE FROM {self._table} WHERE {target_key} IN (SELECT {staging_key} FROM {table})"

    @contextmanager
    def _insertion(self, offers: DataFrame) -> Iterator[str]:
        """Stage ``offers`` and yield the statement that inserts them."""
        target_cols = ", ".join(self._quoted(self._own_columns()))
        staging_cols = ", ".join(self._quoted(_COLUMNS))
        with self._staged(offers.select(*OFFER_COLUMNS).toDF(*_COLUMNS)) as table:
            yield f"INSERT INTO {self._table} ({target_cols}) SELECT {staging_cols} FROM {table}"

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self._properties)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()

    def _read(self, predicates: list[str]) -> DataFrame:
        rows = self._spark.read.jdbc(
            self.url, self._table, predicates=predicates, properties=self._properties
        )
        typed = rows.selectExpr(
            "bigint(UserID) AS user_id",
            "string(MCC) AS mcc",
            "double(Rating) AS rating",
        )
        return typed.coalesce(self._connections)

    def _quantiles(self, users: DataFrame) -> list[int]:
        probabilities = [
            index / self._connections for index in range(self._connections)
        ]
        return (
            users.agg(F.percentile_approx("user_id", probabilities)).first()[0] or []
        )[1:]

    def _even_bounds(self, user_col: str) -> list[int]:
        low, high = (
            self._number(f"SELECT {agg}({user_col}) FROM {self._table}")
            for agg in ("MIN", "MAX")
        )
        return [
            low + (high - low) * index // self._connections
            for index in range(1, self._connections)
        ]

    def _own_columns(self) -> tuple[str, ...]:
        """Return the target table's three column names, cased as they are in the database."""
        names = self._spark.read.jdbc(
            self.url, self._table, properties=self._properties
        ).columns
        names_by_lowercase = {name.lower(): name for name in names}
        return tuple(names_by_lowercase[name.lower()] for name in _COLUMNS)

    def _quoted(self, names: tuple[str, ...]) -> list[str]:
        with self._connection() as connection:
            quote = connection.getMetaData().getIdentifierQuoteString()
        return [f"{quote}{name}{quote}" for name in names]

    def _index(self, table: str) -> None:
        self.execute(
            f"CREATE INDEX {table.rpartition('.')[2]}_user ON {table} ({self._quoted(_COLUMNS)[0]})"
        )

    def _number(self, query: str) -> int:
        with self._connection() as connection:
            result = connection.createStatement().executeQuery(query)
            result.next()
            return result.getLong(1)

    def _copy(self, rows: DataFrame, table: str) -> None:
        """Create a table containing exactly ``rows``, and drop it if the load fails.

        If an executor is lost just after a task commits, the retried task writes duplicate rows. A row count
        check detects this and retries the whole copy.
        """
        with cached(rows.repartition(self._connections)) as repartitioned:
            for _ in range(_MAX_COPY_ATTEMPTS):
                repartitioned.limit(0).write.jdbc(
                    self.url, table, "errorifexists", self._properties
                )
                try:
                    repartitioned.write.jdbc(
                        self.url, table, "append", self._properties
                    )
                    if (
                        self._number(f"SELECT COUNT(*) FROM {table}")
                        == repartitioned.count()
                    ):
                        return
                except BaseException:
                    self._drop(table)
                    raise
                self._drop(table)
        raise RuntimeError(
            f"{table} held the wrong number of rows after each of {_MAX_COPY_ATTEMPTS} copies"
        )

    @contextmanager
    def _staged(self, rows: DataFrame) -> Iterator[str]:
        table = f"{self._table}_{uuid.uuid4().hex[:8]}"
        self._copy(rows, table)
        try:
            yield table
        finally:
            self._drop(table)

    @contextmanager
    def _staged_users(self, users: DataFrame) -> Iterator[str]:
        with self._staged(users.select("user_id").toDF(_COLUMNS[0])) as table:
            self._index(table)
            yield table

    def _drop(self, table: str) -> None:
        """Drop a table created by this run. Failures are only logged, so they do not mask the run's outcome."""
        try:
            self.execute(f"DROP TABLE {table}")
        except Py4JJavaError:
            _log.warning("Could not drop %s", table, exc_info=True)


def _range_predicates(column: str, bounds: list[int]) -> list[str]:
    """Return non-overlapping, index-friendly predicates covering all 64-bit IDs. Each bound starts a new range."""
    starts = sorted({-(2**63), *bounds, 2**63})
    return [
        f"{column} BETWEEN {start} AND {end - 1}" for start, end in pairwise(starts)
    ]


def _connections(spark: SparkSession) -> int:
    return int(
        spark.conf.get(f"{JDBC_CONF_PREFIX}connections", str(_DEFAULT_CONNECTIONS))
    )


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[OfferDatabase]:
    """Yield a new Derby database in a local session's JVM. It needs no server and is private to that process."""
    db_uri = urlparse(new_scratch_path(spark, "database"))
    if not re.fullmatch(
        r"local(\[.*\])?", spark.sparkContext.master
    ) or db_uri.scheme not in ("", "file"):
        raise RuntimeError(
            f"Executors cannot reach an embedded database; set {JDBC_CONF_PREFIX}url"
        )
    java = spark._jvm.java
    url = f"jdbc:derby:{db_uri.path}"
    java.lang.System.getProperties().putIfAbsent(
        "derby.stream.error.file", f"{db_uri.path}.log"
    )
    database = OfferDatabase(
        spark, f"{url};create=true", connections=_connections(spark)
    )
    # Disable the lock timeout: Derby takes a table lock for large inserts, which blocks the other tasks.
    database.execute(
        "CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('derby.locks.waitTimeout', '-1')"
    )
    try:
        yield database
    finally:
        # Derby signals a clean shutdown by raising an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};shutdown=true")


def get_configured_database(spark: SparkSession) -> OfferDatabase | None:
    """Return the database configured by ``spark.offerlab.jdbc.*``, or None if no URL is set.

    Supported keys are ``url``, optional ``table`` and ``connections``, and any JDBC option such as ``user`` or
    ``password``.
    """
    settings = {
        key.removeprefix(JDBC_CONF_PREFIX): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(JDBC_CONF_PREFIX)
    }
    if "url" not in settings:
        return None
    options = {
        key: value
        for key, value in settings.items()
        if key not in ("url", "table", "connections")
    }
    return OfferDatabase(
        spark,
        settings["url"],
        settings.get("table", "recommendations"),
        options,
        _connections(spark),
    )
