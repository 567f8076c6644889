"""Replay a stored table through a streaming job to backfill a new store or test restart recovery."""

from collections.abc import Callable, Sequence
from itertools import count, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from offerlab.runtime import new_scratch_path, setting, choose_task_count
from offerlab.sources.folders import Folder

_ROWS_PER_PARTITION = (20_000, 5_000_000)

StreamingJob = Callable[[DataFrame], DataStreamWriter]


def replay(
    df: DataFrame, job: StreamingJob, batches_per_run: Sequence[int] = (1, 2)
) -> None:
    """Feed ``df`` unchanged to the job as a file stream, and block until all rows are processed.

    Rows are assigned to batches by hash, so arrival order is arbitrary. The job is stopped after each
    run's batches, and the next run restarts it from its checkpoint.
    """
    spark = df.sparkSession
    folder = Folder(spark, new_scratch_path(spark, "replay"))
    batch_id_col = F.pmod(F.xxhash64(*df.columns), F.lit(sum(batches_per_run)))
    df.withColumn("delivery", batch_id_col).write.partitionBy("delivery").parquet(
        f"{folder.path}/waiting"
    )
    folder.make("inbox")
    stream = spark.readStream.schema(df.schema).parquet(
        f"{folder.path}/inbox", recursiveFileLookup=True
    )
    batch_ids = count()
    n_partitions = choose_task_count(spark, df.count(), *_ROWS_PER_PARTITION)
    for n_batches in batches_per_run:
        # Spark never repartitions streaming state, so the partition count must be right from the first run.
        with setting(spark, "spark.sql.shuffle.partitions", n_partitions):
            query = job(stream).start()
        try:
            for batch_id in islice(batch_ids, n_batches):
                if folder.exists(f"waiting/delivery={batch_id}"):
                    folder.rename(f"waiting/delivery={batch_id}", f"inbox/{batch_id}")
                query.processAllAvailable()
        finally:
            query.stop()
