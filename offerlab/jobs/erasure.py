"""Erase customers from a warehouse by writing a new copy without their rows.

Erased rows are never written to the target folder, so they cannot remain in its staging data or earlier versions.
The source warehouse is not modified. Delete it with your storage tools after verifying the audit report.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlab.functions.digests import table_digest
from offerlab.operators.candidates import requested_users, drop_placeholder_user
from offerlab.runtime import (
    broadcast_if_small,
    map_concurrently,
    materialize,
    union_all,
)
from offerlab.sources.folders import Folder
from offerlab.sources.warehouse import Warehouse

REPORTED_TABLES = (
    "card_transactions",
    "wide_lines",
    "compact_lines",
    "rating_lines",
    "user_factors",
    "stored_offers",
)

_PII_TABLES = (*REPORTED_TABLES, "offer_requests")
_NON_PII_TABLES = ("category_catalog", "catalog_lines", "item_factors")
_ERASURE_MARKER = "_erasure"


def erase_users(source: Warehouse, requests: DataFrame, path: str) -> DataFrame:
    """Copy the warehouse to ``path`` without the requested cardholders' rows, and return a row count audit.

    Each table is written atomically, so a rerun after an interruption writes only the missing tables.
    Raises ``FileExistsError`` if the folder was initialized for other users or another warehouse.
    """
    spark = source.spark
    target = Folder(source.spark, path)
    erased = materialize(
        drop_placeholder_user(requested_users(requests)).toDF("erased_id")
    )
    marker_text = (
        f"{Folder(spark, source.folder).full_path()} without {table_digest(erased)}"
    )
    if not target.count("[^_.]*") and not target.exists(_ERASURE_MARKER):
        target.publish_text(_ERASURE_MARKER, marker_text)
    if (
        not target.exists(_ERASURE_MARKER)
        or target.read_text(_ERASURE_MARKER) != marker_text
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier run of this erasure"
        )
    erased = broadcast_if_small(erased)

    def copy_table(name: str) -> None:
        df = source.whole(name)
        staging_dir = f"_{name}.{uuid.uuid4().hex[:12]}.draft"
        retained = (
            df.join(erased, _extract_user_id(df) == F.col("erased_id"), "anti")
            if name in _PII_TABLES
            else df
        )
        retained.write.parquet(f"{target.path}/{staging_dir}")
        target.rename(staging_dir, f"{name}.parquet")

    table_names = [
        name for name in (*_PII_TABLES, *_NON_PII_TABLES) if source.has(name)
    ]
    map_concurrently(
        spark,
        copy_table,
        [name for name in table_names if not target.exists(f"{name}.parquet")],
    )
    return union_all(
        _audit_erasure(name, source, Warehouse(spark, path), erased)
        for name in REPORTED_TABLES
    )


def _extract_user_id(df: DataFrame) -> Column:
    """Return ``user_id`` if the column exists, otherwise the leading bigint of ``raw_line``, even if malformed."""
    if "user_id" in df.columns:
        return F.col("user_id")
    return F.regexp_extract("raw_line", r"\A *+([+-]?[0-9]++)", 1).try_cast("bigint")


def _audit_erasure(
    name: str, source: Warehouse, target: Warehouse, erased: DataFrame
) -> DataFrame:
    """Return one audit row counting a table's rows and users erased from the source and remaining in the target."""
    source_counts, target_counts = (
        df.groupBy(_extract_user_id(df).alias("owner")).count()
        for df in (source.whole(name), target.whole(name))
    )
    erased_counts = source_counts.join(
        erased, F.col("owner") == F.col("erased_id"), "semi"
    )
    return union_all(
        [erased_counts.toDF("erased_owner", "n_erased"), target_counts]
    ).selectExpr(
        f"'{name}' AS table_name",
        "coalesce(sum(n_erased), 0) AS n_erased",
        "count(erased_owner) AS n_users_erased",
        "coalesce(sum(count), 0) AS n_left",
        "count(owner) AS n_users_left",
        "coalesce(sum(count) FILTER (WHERE owner IS NULL), 0) AS n_ownerless",
    )
