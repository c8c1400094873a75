"""Queries that run each streaming job until it has processed all available input."""

from pyspark.sql import DataFrame, SparkSession

from sparkmarts.queries.dataset import Dataset
from sparkmarts.runtime.scratch import checkpoint_dataframe, new_folder
from sparkmarts.streaming.events import EventCounts, EventDedup
from sparkmarts.streaming.impressions import DeliveryMetrics, HourlyImpressions
from sparkmarts.streaming.job import union_feeds
from sparkmarts.streaming.layers import LinesToBronze, MartsStream, SilverStream
from sparkmarts.streaming.matching import EventMatching


def stream_csv_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each impression CSV file exactly once and return the bronze table."""
    job = LinesToBronze(spark, new_folder(spark, "bronze"))
    job.catch_up(Dataset(spark, data_dir).stream("impression_lines"))
    return job.bronze.read().drop("batch_id")


def stream_silver_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed reports into silver, keeping the best per uid, and return the table."""
    job = SilverStream(spark, new_folder(spark, "silver"))
    job.catch_up(Dataset(spark, data_dir).stream("impression_feed"))
    return job.silver.read()


def stream_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three daily marts, incrementally updated from both feeds."""
    job = MartsStream(spark, new_folder(spark, "live_marts"))
    job.catch_up(_stream_combined_feeds(Dataset(spark, data_dir)))
    return job.marts.read()


def stream_hourly_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed reports per event-time hour and device type, dropping any over a day late."""
    job = HourlyImpressions(spark, new_folder(spark, "hourly"))
    job.catch_up(Dataset(spark, data_dir).stream("impression_feed"))
    return job.counts.read().drop("reg_date")


def stream_delivery_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the impression feed's volume, error and lateness metrics per ingestion hour."""
    job = DeliveryMetrics(spark, new_folder(spark, "delivery_metrics"))
    job.catch_up(Dataset(spark, data_dir).stream("impression_feed"))
    return job.metrics.read().drop("ingestion_date")


def stream_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed events by the date and site of their matching impression in the extract."""
    data = Dataset(spark, data_dir)
    deduped_impressions = checkpoint_dataframe(data.survivors("reg_date", "site_id"))
    job = EventCounts(spark, new_folder(spark, "event_counts"), deduped_impressions)
    job.catch_up(data.stream("event_feed"))
    return job.counts.read()


def stream_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed events to one row per impression and action."""
    job = EventDedup(spark, new_folder(spark, "actions"))
    job.catch_up(Dataset(spark, data_dir).stream("event_feed"))
    return job.actions.read().drop("first_seen_date")


def stream_event_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed event and whether it matched an impression within the time window."""
    job = EventMatching(spark, new_folder(spark, "matching"))
    job.catch_up(_stream_combined_feeds(Dataset(spark, data_dir)))
    job.close()
    return job.decided.read().drop("batch_id")


def _stream_combined_feeds(data: Dataset) -> DataFrame:
    return union_feeds(data.stream("impression_feed"), data.stream("event_feed"))
