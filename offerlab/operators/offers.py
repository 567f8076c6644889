"""Convert top-k items to offers, which use the catalog description instead of an item id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlab.runtime import union_all


def join_catalog(top_items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the catalog ``description``. Unmatched items are dropped, and duplicate catalog ids yield a row each."""
    return top_items.join(catalog.select("item_id", "description"), "item_id")


def collect_descriptions(catalog_rows: DataFrame) -> DataFrame:
    """Collect each item's ``descriptions`` from parsed catalog rows, in file and line order."""
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("file_name", "file_id", "line_no", "description"))
    )
    return catalog_rows.groupBy("item_id").agg(
        sorted_lines["description"].alias("descriptions")
    )


def with_descriptions(top_items: DataFrame, descriptions: DataFrame) -> DataFrame:
    """Add the ``descriptions`` from ``collect_descriptions``. Unmatched items get an empty array."""
    joined = top_items.join(descriptions, "item_id", "left")
    return joined.select(
        *top_items.columns, F.coalesce("descriptions", F.array()).alias("descriptions")
    )


def to_stored_offers(top_items: DataFrame) -> DataFrame:
    """Convert top items with a description to the stored offer schema, which omits item id and position."""
    passthrough_cols = [
        name
        for name in top_items.columns
        if name not in ("item_id", "position", "description", "score")
    ]
    return top_items.selectExpr(
        *passthrough_cols, "description AS mcc", "score AS rating"
    )


def compare_offers(
    users: DataFrame, old_offers: DataFrame, new_offers: DataFrame
) -> DataFrame:
    """Count the distinct descriptions kept, added and dropped per user between ``old_offers`` and ``new_offers``."""
    old_pairs = old_offers.select("user_id", "mcc").distinct()
    flagged_dfs = [
        old_pairs.join(users, "user_id", "left_semi").selectExpr(
            "user_id", "mcc", "true AS was", "false AS now"
        ),
        new_offers.selectExpr("user_id", "mcc", "false AS was", "true AS now"),
        users.selectExpr("user_id", "NULL AS mcc", "false AS was", "false AS now"),
    ]
    flags = (
        union_all(flagged_dfs)
        .groupBy("user_id", "mcc")
        .agg(F.max("was").alias("was"), F.max("now").alias("now"))
    )
    return flags.groupBy("user_id").agg(
        F.expr("count(mcc) FILTER (WHERE was AND now) AS n_kept"),
        F.expr("count(mcc) FILTER (WHERE now AND NOT was) AS n_added"),
        F.expr("count(mcc) FILTER (WHERE was AND NOT now) AS n_dropped"),
    )
