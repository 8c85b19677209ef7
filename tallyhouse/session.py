"""Spark session settings that the jobs rely on."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Each default applies only if the key is not already set on the session.
DEFAULT_SETTINGS = {
    # Unlike the default encoding, this one has min/max statistics, so time filters skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One user can account for a third of the rows. Split skewed join partitions aggressively,
    # even at the cost of an extra shuffle.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # If every shuffle partition of a dimension is at most this size, use a shuffled hash join
    # to avoid sorting the transactions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM's Unicode case mappings are sufficient, and loading ICU's takes seconds per executor.
    "spark.sql.icu.caseMappings.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Configure an existing session. The time zone must be UTC because all periods are in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # By default, Spark lists landing files and daily partitions with one task each, up to 10,000.
    listing_tasks = max(32, spark.sparkContext.defaultParallelism)
    listing_config = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(listing_tasks)
    }
    _apply_config_defaults(spark, DEFAULT_SETTINGS | listing_config)
    return spark


@contextmanager
def tuned(spark: SparkSession, defaults: dict[str, str]) -> Iterator[None]:
    """Apply extra config defaults within a `with` block. They must not affect query results."""
    applied_keys = _apply_config_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_config_defaults(spark: SparkSession, defaults: dict[str, str]) -> list[str]:
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a configured session. Master and memory come from `settings` or spark-submit."""
    builder = SparkSession.builder.appName("tallyhouse").config(map=settings or {})
    return configure(builder.getOrCreate())
