"""Queries for the viewer response and site reports."""

from pyspark.sql import DataFrame, SparkSession

from sparkmarts.operators.marts import STANDARD_DIMENSIONS
from sparkmarts.queries.dataset import Dataset
from sparkmarts.reports import mirrors, response, sites


def response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click and conversion rates per market, site and device type."""
    return response.response_rates(Dataset(spark, data_dir).facts(*STANDARD_DIMENSIONS))


def event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions per site along the click-to-registration and view-to-sign-up funnels."""
    return response.event_funnel(Dataset(spark, data_dir).facts("site_id"), "site_id")


def site_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's rolling 7-day impressions and click rate, and its running total."""
    return sites.compute_rolling_week_totals(
        Dataset(spark, data_dir).facts("reg_date", "site_id")
    )


def top_sites_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sites in each market by impression count."""
    return sites.top_sites_per_market(
        Dataset(spark, data_dir).facts("site_id", "mm_dma")
    )


def site_click_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sites with unusual clicks for their device mix (possible fraud or broken tracking)."""
    return sites.detect_click_outliers(
        Dataset(spark, data_dir).facts("site_id", "hardware")
    )


def site_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group mirror and reseller sites that report the same impressions."""
    return mirrors.group_mirror_sites(Dataset(spark, data_dir).reports())


def frequency_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click rates by ad exposure frequency and recency, for setting frequency caps."""
    dimensions = ("fc_imp_chk", "fc_time_chk")
    return response.compute_click_rate_intervals(
        Dataset(spark, data_dir).facts(*dimensions), dimensions
    )
