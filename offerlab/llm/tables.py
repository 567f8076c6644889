"""Read corpus tables, each stored as a ``<name>.parquet`` file or directory in the corpus folder."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings`` from any storage that Spark supports."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")
