"""Spark session setup for the CLI."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Loops and micro-batches reuse more distinct plans than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Applied only if neither the caller nor the cluster has set a value.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Halves the size of stored documents compared with the default codec.
    "spark.sql.parquet.compression.codec": "zstd",
    # Documents compress well and are costly to parse, so even a small file is worth splitting.
    "spark.sql.files.openCostInBytes": "1m",
    # The default launches a separate file listing task for every daily partition.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. `master` defaults to the one set by `spark-submit`."""
    builder = SparkSession.builder.appName("studylake")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for name, value in _SQL_DEFAULTS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark
