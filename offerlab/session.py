"""SparkSession builder and default configuration for offerlab jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split join partitions skewed by the high-volume account, even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # For small jobs, capturing the Python call site of every expression costs more than query planning.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A micro-batch generates more classes than the default codegen cache holds, forcing recompilation on every batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Keep streaming state off-heap and checkpoint only each micro-batch's changes.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    STATE_STORE_SETTING: ROCKSDB_STATE_STORE,
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resources are configured through ``spark-submit``."""
    return (
        SparkSession.builder.appName("offerlab")
        .config(map={**DEFAULT_SPARK_CONF, **(overrides or {})})
        .getOrCreate()
    )
