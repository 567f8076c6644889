"""Streaming ingestion of raw lines.

The typed table and the quarantine are two partitions of one file sink, so Spark commits a batch to both
atomically and exactly once.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from offerlab.jobs.ingest import typed_table
from offerlab.sources.feeds import QUARANTINE, to_feed_lines
from offerlab.sources.layouts import Layout, parse_and_validate
from offerlab.sources.store import Table


@dataclass(frozen=True)
class StreamLoader:
    """Appends a stream of (file_id, line_no, raw_line) to a typed table and a quarantine table under ``path``."""

    spark: SparkSession
    path: str
    layout: Layout

    def load(self, lines: DataFrame) -> DataStreamWriter:
        """Return a writer that parses each line once and appends it to the typed table or the quarantine."""
        target_table = F.when(
            F.col("reason").isNull(), typed_table(self.layout).name
        ).otherwise(QUARANTINE.name)
        writer = (
            parse_and_validate(to_feed_lines(lines), self.layout)
            .withColumn("table", target_table)
            .writeStream.partitionBy("table")
        )
        return writer.format("parquet").options(
            path=self.path, checkpointLocation=f"{self.path}/_streams/ingest"
        )

    def read(self, table: Table) -> DataFrame:
        """Read the committed rows of the typed table or the quarantine."""
        df = self.spark.read.schema(f"{table.schema}, table string").parquet(self.path)
        return df.filter(F.col("table") == table.name).drop("table")

    def control_totals(self) -> DataFrame:
        """Return loaded and quarantined row counts, distinct users and the loaded date range per transaction file."""
        loaded = self.read(typed_table(self.layout)).select(
            "file_id", "user_id", "txn_date"
        )
        lines = loaded.unionByName(
            self.read(QUARANTINE).select("file_id", "reason"), allowMissingColumns=True
        )
        return lines.groupBy("file_id").agg(
            F.count("user_id").alias("n_loaded"),
            F.count("reason").alias("n_quarantined"),
            F.count_distinct("user_id").alias("n_users"),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
        )
