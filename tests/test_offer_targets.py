"""Tests that the database target behaves like the offer store. The database is embedded, so no server is started."""

import re

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from offerlab.runtime import setting
from offerlab.sources.database import (
    JDBC_CONF_PREFIX,
    OfferDatabase,
    get_configured_database,
    embedded_database,
)
from tests.helpers import assert_rows, make_offers_df, rows, make_users_df

LOWEST, HIGHEST = -(2**63), 2**63 - 1
RETAINED_ROWS = [
    (LOWEST, "Café 'Ω' ", -0.5),
    (2, None, 0.2),
    (2, None, 0.2),
    (2**32 + 1, "x" * 5000, 5e-4),
]
REQUESTED_USER_ROWS = [(1, "OLD", 0.1), (1, "OLD", 0.1), (HIGHEST, "STALE", 0.3)]
NEW = [(1, "NEW", 0.1 + 0.2), (1, None, 0.0)]


@pytest.fixture
def database(spark):
    with embedded_database(spark) as database:
        yield database


def test_jdbc_read_balances_index_ranges_across_configured_connections(
    spark, database, monkeypatch
):
    user_ids = [*range(288), *range(2**62, 2**62 + 12)]
    read = DataFrameReader.jdbc
    predicates = []

    def capture_predicates(reader, *args, **options):
        predicates.extend(options.get("predicates", []))
        return read(reader, *args, **options)

    database.create(
        make_offers_df(spark, [(user, "TEA", 0.5) for user in (*user_ids, None)])
    )
    monkeypatch.setattr(DataFrameReader, "jdbc", capture_predicates)
    with setting(spark, f"{JDBC_CONF_PREFIX}url", database.url), setting(
        spark, f"{JDBC_CONF_PREFIX}connections", 3
    ):
        offers = get_configured_database(spark).offers(
            spread_like=make_users_df(spark, *user_ids)
        )
    partition_sizes = [
        size for _, size in rows(offers.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 301 and partition_sizes == pytest.approx(
        [100] * 3, abs=2
    )
    assert predicates and all(
        re.fullmatch(r'"UserID" (BETWEEN -?\d+ AND \d+|IS NULL)', predicate)
        for predicate in predicates
    )


def test_failed_insert_rolls_back_delete(spark, database):
    database.execute(
        "CREATE TABLE recommendations (UserID INT, MCC VARCHAR(80) NOT NULL, Rating DOUBLE, Remark INT)",
        "INSERT INTO recommendations VALUES (1, 'OLD', 0.5, 7)",
    )
    with pytest.raises(Py4JJavaError, match="cannot accept a NULL"):
        database.replace(make_users_df(spark, 1), make_offers_df(spark, NEW))
    assert_rows(database.offers(), [(1, "OLD", 0.5)])
    database.replace(make_users_df(spark, 1), make_offers_df(spark, NEW[:1]))
    assert_rows(database.offers(), NEW[:1])


def test_task_retry_does_not_duplicate_offers(spark, database, monkeypatch):
    database.create(make_offers_df(spark, RETAINED_ROWS))
    write, retried_tables = DataFrameWriter.jdbc, []

    def repeat_first_append(writer, url, table, mode, properties):
        write(writer, url, table, mode, properties)
        if mode == "append" and not retried_tables:
            retried_tables.append(table)
            write(writer, url, table, mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", repeat_first_append)
    database.append(make_offers_df(spark, NEW))
    assert_rows(database.offers(), RETAINED_ROWS + NEW)
    with pytest.raises(Py4JJavaError, match="does not exist"):
        database.execute(f"DELETE FROM {retried_tables[0]}")


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="plain table name"):
        OfferDatabase(spark, "jdbc:derby:unused", "offers; DROP TABLE offers")
