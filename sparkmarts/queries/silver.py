"""Cleaned and deduplicated impressions and events."""

from pyspark.sql import DataFrame, SparkSession

from sparkmarts.operators.dedup import WITHIN_DATE_KEYS, deduplicate_reports
from sparkmarts.operators.events import attach_events
from sparkmarts.operators.repairs import fill_from_duplicates
from sparkmarts.queries.dataset import Dataset


def clean_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all impression reports with normalised text and parsed timestamps."""
    return Dataset(spark, data_dir).reports()


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events with normalised uid and tag."""
    return Dataset(spark, data_dir).events()


def silver_impressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most complete report per uid across all dates."""
    return Dataset(spark, data_dir).survivors()


def silver_impressions_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most complete report per uid and date, matching how daily runs deduplicate."""
    dated_reports = Dataset(spark, data_dir).reports().filter("reg_date IS NOT NULL")
    return deduplicate_reports(dated_reports, keys=WITHIN_DATE_KEYS)


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that match an impression, each with that impression's date."""
    data = Dataset(spark, data_dir)
    return attach_events(data.events(), data.survivors("reg_date"))


def impression_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table for building marts: one row per impression with its event counts."""
    return Dataset(spark, data_dir).facts()


def silver_filled_from_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best report per uid, filling missing fields where its duplicates agree."""
    return fill_from_duplicates(Dataset(spark, data_dir).reports())
