"""Maintain one description per category as new editions of the catalog file arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlab.jobs.ingest import all_files
from offerlab.sources.feeds import Feed
from offerlab.sources.store import Store, Table

# ``old_description`` and ``action`` record how the latest edition changed each entry.
MERGED_CATALOG = Table(
    "catalog",
    "item_id bigint, description string, old_description string, action string",
)


def init_catalog(store: Store, catalog: DataFrame) -> None:
    """Initialize the table from a loaded catalog. Duplicate ids keep their lowest description by code point."""
    deduplicated = catalog.groupBy("item_id").agg(
        F.min("description").alias("description")
    )
    with store.commit() as commit:
        commit.overwrite(
            MERGED_CATALOG,
            deduplicated.selectExpr(
                "*", "NULL AS old_description", "'inserted' AS action"
            ),
        )


def upsert_edition(store: Store, edition: Feed) -> None:
    """Upsert the last line for each id, even if its description is null. Ids absent from the edition are kept."""
    existing = store.read(MERGED_CATALOG).selectExpr(
        "item_id", "description AS old_description", "true AS listed"
    )
    last_line = F.max(F.struct("file_name", "file_id", "line_no", "description"))
    description = F.expr("IF(new IS NULL, old_description, new.description)")
    action = (
        F.when(F.col("listed").isNull(), "inserted")
        .when(F.col("new").isNull(), "kept")
        .when(F.expr("new.description <=> old_description"), "unchanged")
        .otherwise("updated")
    )
    with all_files(store, [edition]) as (commit, rows):
        joined = existing.join(
            rows.groupBy("item_id").agg(last_line.alias("new")), "item_id", "full"
        )
        commit.overwrite(
            MERGED_CATALOG,
            joined.withColumns({"description": description, "action": action}),
        )
