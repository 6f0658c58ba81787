"""SparkSession creation and default configuration for the library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that must be applied before the session starts.
_STARTUP_SETTINGS = {
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Defaults that the cluster configuration or the caller can override.
DEFAULT_SETTINGS = {
    # Results are in UTC regardless of the session time zone; display them in UTC too.
    "spark.sql.session.timeZone": "UTC",
    # Unlike the default INT96, this type has statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Partition discovery defaults to one task per directory; cap it to reduce startup overhead.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Per-conversation aggregation state outgrows the heap; RocksDB stores it on disk.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "flowsift",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return an isolated session with the configuration of `spark`, overridden by `settings`."""
    session = spark.newSession()
    for key, value in {
        **spark.conf.getAll,
        **settings,
    }.items() - session.conf.getAll.items():
        # Static Spark settings cannot be changed at runtime. File system options are propagated.
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session
