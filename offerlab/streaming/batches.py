"""Exactly-once writes of streaming micro-batches to a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from offerlab.runtime import cached
from offerlab.sources.store import Commit, Store

_QUERY_ID = "sql.streaming.queryId"


def write_stream_to_store(
    stream: DataFrame,
    store: Store,
    name: str,
    apply_batch: Callable[[Commit, DataFrame], None],
    transform_batch: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Return a writer that runs ``apply_batch`` in one commit per micro-batch. The caller sets a trigger and starts it.

    Each batch is read once. The output of ``transform_batch``, such as counts, is cached for ``apply_batch`` to reuse.

    Spark replays a batch if a run stops before it is checkpointed. To keep writes idempotent, each commit
    records its batch id, and batches that are already committed are skipped.
    """
    progress_key = f"stream.{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = store.spark.sparkContext.getLocalProperty(_QUERY_ID)
        store.reload()
        last_committed = store.notes.get(
            progress_key, {"query_id": query_id, "batch": -1}
        )
        if last_committed["query_id"] != query_id:
            raise RuntimeError(
                f"{store.path} holds batches of {name}, but that stream's saved progress is gone"
            )
        # Skipped batches must still be computed so that a stateful query commits its state.
        with cached(transform_batch(batch_df)) as transformed_df:
            if batch_id > last_committed["batch"]:
                with store.commit() as commit:
                    apply_batch(commit, transformed_df)
                    commit.notes[progress_key] = {
                        "query_id": query_id,
                        "batch": batch_id,
                    }

    writer = stream.writeStream.outputMode("update").foreachBatch(commit_batch)
    return writer.option("checkpointLocation", f"{store.path}/_streams/{name}")
