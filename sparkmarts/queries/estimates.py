"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from sparkmarts.queries.dataset import Dataset
from sparkmarts.runtime.scratch import new_folder
from sparkmarts.sketches.delivery_lag import compute_lag_percentiles
from sparkmarts.sketches.distinct_uids import (
    estimate_distinct_uids,
    store_daily_sketches,
)
from sparkmarts.sketches.heavy_keys import find_heavy_hitters
from sparkmarts.sketches.sampling import UidSample
from sparkmarts.sketches.uid_filter import UidBloomFilter


def approx_distinct_uids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's daily, weekly and overall distinct uids from stored daily sketches."""
    reports = Dataset(spark, data_dir).reports()
    sketches = store_daily_sketches(reports, new_folder(spark, "sketches"))
    return estimate_distinct_uids(sketches.read())


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find uids and sites with at least 1% of the reports, which may indicate placeholders."""
    return find_heavy_hitters(Dataset(spark, data_dir).reports(), ["uid", "site_id"])


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of report arrival lag for each delivery date."""
    return compute_lag_percentiles(Dataset(spark, data_dir).reports("impression_feed"))


def approx_orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate orphans per tag with a stored Bloom filter. Matched events are never flagged."""
    data = Dataset(spark, data_dir)
    bloom_filter = UidBloomFilter(spark, new_folder(spark, "sketches"))
    bloom_filter.build(data.raw("impressions"))
    return bloom_filter.orphans_by_tag(data.events())


def sampled_mart_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 10% sample of impressions with their events, and estimate totals per device type."""
    data = Dataset(spark, data_dir)
    sample = UidSample(spark, new_folder(spark, "sample"))
    sample.draw(data.raw("impressions"), data.events())
    return sample.estimate_totals("hardware")
