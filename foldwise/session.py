"""Spark session configuration for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Delete checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Store streaming state on disk so it is not limited by the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Recording a call site for every Column makes plans over wide tables slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "foldwise") -> SparkSession.Builder:
    """Return a builder with the recommended settings; master and memory are left to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=DEFAULT_SPARK_CONF)
