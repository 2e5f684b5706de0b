"""Spark session setup and tuning. None of these settings affect job results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static configs that must be set before the session starts.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads and streams run the same plans for every day or batch, so cache their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Unlike INT96, this encoding has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master and resource sizing are left to ``spark-submit``."""
    builder = SparkSession.builder.appName("daybook")
    spark = builder.config(map={**_STARTUP_CONFIG, **(settings or {})}).getOrCreate()
    apply_default_configs(spark, _DEFAULTS)
    return spark


def apply_default_configs(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    """Apply defaults for configs not set by the cluster or caller, and return the applied keys."""
    current_conf = spark.conf.getAll
    missing_keys = [key for key in defaults if key not in current_conf]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys


def enable_concurrent_writers(spark: SparkSession) -> None:
    """Let a task that writes few partitions keep a file open for each, avoiding a sort."""
    apply_default_configs(spark, {"spark.sql.maxConcurrentOutputFileWriters": "64"})


def parquet_options(spark: SparkSession) -> dict[str, str]:
    """Return writer options for fast Zstandard compression, unless the session sets a codec."""
    if spark.conf.get("spark.sql.parquet.compression.codec", None):
        return {}
    return {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


def get_local_session(
    cores: int, memory: str = "4g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for a single machine and local disk."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.driver.memory": memory,
            # Small inputs run fastest with a small young generation that is reused repeatedly.
            "spark.driver.defaultJavaOptions": "-XX:+UseParallelGC -Xmn512m",
            "spark.buffer.pageSize": "2m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": str(cores),
            # Opening and listing local files is cheap: split small inputs, and list on the driver.
            "spark.sql.files.openCostInBytes": "256k",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
            # A checksum file per data file would double the number of files to create and rename.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            **(settings or {}),
        }
    )
