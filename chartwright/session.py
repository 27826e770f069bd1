"""Spark session configuration tuned for these jobs. The settings affect performance only, not results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Joins on a popular song, artist or label rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state has one entry per track, which is too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Iterative and streaming jobs reuse more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def local_settings(cores: int, memory: str = "4g") -> dict[str, str]:
    """Return settings for local mode, where file listing is cheap and shuffles are small."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=256m -Xms2g",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        "spark.ui.showConsoleProgress": "false",
    }


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session; ``settings`` extend and override the defaults."""
    return (
        SparkSession.builder.appName("chartwright")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )
