"""Helpers for building test inputs, comparing results, and querying warehouse folders with DuckDB."""

import importlib
import importlib.util
import math
from pathlib import Path

import duckdb

from offerlab.operators.model import FactorModel
from offerlab.plans.directory import QUERIES
from offerlab.runtime import create_local_df


def make_users_df(spark, *ids):
    return create_local_df(spark, [(id_,) for id_ in ids], "user_id bigint")


def make_offers_df(spark, offers):
    return create_local_df(spark, offers, "user_id bigint, mcc string, rating double")


def make_ratings_df(spark, ratings):
    return create_local_df(
        spark, ratings, "user_id bigint, item_id bigint, rating double"
    )


def make_vectors_df(spark, entity, vectors):
    return create_local_df(
        spark, vectors.items(), f"{entity}_id bigint, features array<double>"
    )


def make_model(spark, rank, users, items):
    return FactorModel(
        rank,
        make_vectors_df(spark, "user", users),
        make_vectors_df(spark, "item", items),
    )


def make_failing_df(frame):
    """Return a DataFrame with the same schema whose tasks fail on execution."""
    return frame.repartition(2).filter(
        "assert_true(spark_partition_id() < 0, 'made-up failure') IS NULL"
    )


def write_lines(path, lines, end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(end.join(lines).encode())
    return str(path)


class FileStreamSource:
    """A file stream source that appends one batch for each job run."""

    def __init__(self, spark, folder, schema):
        self.spark = spark
        self.path = f"{folder}/inbox"
        self.schema = schema

    def run(self, job, batch):
        create_local_df(self.spark, batch, self.schema).write.mode("append").parquet(
            self.path
        )
        stream = self.spark.readStream.schema(self.schema).parquet(self.path)
        query = job(stream).trigger(availableNow=True).start()
        query.awaitTermination()
        return query.lastProgress


def get_reference_sql(name):
    """Return a query's DuckDB reference SQL, or None if it has none."""
    module = f"{QUERIES[name].__module__}_sql"
    return importlib.util.find_spec(module) and getattr(
        importlib.import_module(module), name.upper(), None
    )


def run_duckdb(folder, sql):
    """Run SQL against a warehouse folder and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table.stem} AS FROM '{table}'")
        return connection.sql(sql).to_arrow_table()


def to_tuples(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _order(row):
    exact_keys = [
        (value is None, value) for value in row if not isinstance(value, float)
    ]
    float_keys = [
        (math.isnan(value), 0.0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return [value is None for value in row], exact_keys, float_keys


def rows(frame, *columns):
    """Collect a DataFrame's rows as sorted tuples."""
    return sorted(
        to_tuples((frame.select(*columns) if columns else frame).toArrow()), key=_order
    )


def _values_match(left, right, tolerance):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right


def assert_rows(frame, expected, tolerance=1e-9):
    """Assert that the DataFrame matches the expected tuples in any order, comparing floats within ``tolerance``."""
    actual = rows(frame)
    expected = sorted(expected, key=_order)
    assert len(actual) == len(expected), f"{actual[:20]} != {expected[:20]}"
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            _values_match(*pair, tolerance)
            for pair in zip(row, expected_row, strict=True)
        ), (row, expected_row)


def assert_matches_sql(frame, folder, sql):
    expected = run_duckdb(folder, sql)
    assert [(field.name, field.type) for field in frame.limit(0).toArrow().schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert_rows(frame, to_tuples(expected))
