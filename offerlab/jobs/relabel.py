"""Propagate a new catalog edition to the offer store, which references items by description instead of id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlab.functions.digests import table_digest
from offerlab.jobs.ingest import all_files
from offerlab.runtime import broadcast_if_small, materialize
from offerlab.sources.feeds import Feed
from offerlab.sources.offer_store import OFFERS, OfferStore


def diff_descriptions(catalog: DataFrame, edition_rows: DataFrame) -> DataFrame:
    """Rows (mcc, action, new_mcc): what becomes of each description, which may stand for several items."""
    last_line = F.max(F.struct("file_name", "file_id", "line_no", "description"))
    edition = edition_rows.groupBy("item_id").agg(
        F.array(last_line["description"]).alias("entry")
    )
    items = (
        catalog.selectExpr("item_id", "description AS mcc")
        .dropna()
        .join(edition, "item_id", "left")
    )
    descriptions = items.groupBy("mcc").agg(
        F.flatten(F.collect_set("entry")).alias("new")
    )
    action = (
        F.when(F.size("new") == 0, "withdrawn")
        .when(F.array_contains("new", F.col("mcc")), "unchanged")
        .when(F.size("new") > 1, "ambiguous")
        .otherwise("renamed")
    )
    new_mcc = F.when(F.size("new") <= 1, F.get("new", 0)).otherwise(F.col("mcc"))
    return descriptions.select("mcc", action.alias("action"), new_mcc.alias("new_mcc"))


def with_changes(offers: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``action`` and ``new_mcc`` from materialized ``diff_descriptions``. Unmatched offers keep their ``mcc``."""
    is_matched = F.isnotnull("action")
    return offers.join(broadcast_if_small(changes), "mcc", "left").withColumns(
        {
            "new_mcc": F.when(is_matched, F.col("new_mcc")).otherwise(F.col("mcc")),
            "action": F.coalesce("action", F.lit("unmatched")),
        }
    )


def relabel_offers(store: OfferStore, catalog: DataFrame, edition: Feed) -> DataFrame:
    """Rename and withdraw offers according to the diff from ``catalog`` to ``edition``, and return that diff.

    One commit applies the diff and records its digest for idempotency: renaming A to B and B to C twice turns A into C.
    """
    with all_files(store, [edition]) as (commit, rows):
        changes = materialize(diff_descriptions(catalog, rows))
        applied_digests = commit.notes.setdefault("catalog_steps", [])
        digest = table_digest(changes)
        if digest not in applied_digests:
            applied_digests.append(digest)
            renamed = with_changes(store.read(OFFERS), changes).filter(
                "action = 'renamed'"
            )
            delete_keys = changes.filter("action IN ('renamed', 'withdrawn')").select(
                "mcc"
            )
            commit.replace(
                OFFERS, delete_keys, renamed.withColumn("mcc", F.col("new_mcc"))
            )
    return changes
