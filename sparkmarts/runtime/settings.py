"""Spark session settings that the library reads or recommends."""

import re

from pyspark.sql import SparkSession

MIN_HOT_KEY_ROWS = "spark.sparkmarts.minHotKeyRows"
BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold"

_DEFAULT_MIN_HOT_KEY_ROWS = 10_000
_SIZE_PREFIXES = ("", "k", "m", "g", "t", "p")

# These settings do not affect query results.
RECOMMENDED_SETTINGS = {
    # Prevents long-running streams from filling the scratch folder with stale checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Avoids recompilation: a run has more stages than the default cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Only affects how timestamps are displayed.
    "spark.sql.session.timeZone": "UTC",
}


def min_hot_key_rows(spark: SparkSession) -> int:
    """Return the minimum row count at which a hot key is worth splitting across tasks."""
    return int(spark.conf.get(MIN_HOT_KEY_ROWS, str(_DEFAULT_MIN_HOT_KEY_ROWS)))


def broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return Spark's auto-broadcast join threshold in bytes; negative if disabled."""
    size = spark.conf.get(BROADCAST_THRESHOLD).strip().lower()
    number, prefix = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", size).groups()
    return int(number) * 1024 ** _SIZE_PREFIXES.index(prefix)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def session_builder(app_name: str) -> SparkSession.Builder:
    """Return a builder with `RECOMMENDED_SETTINGS`. The library works with any other session too."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
