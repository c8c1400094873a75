"""Queries for the daily marts over all dates, and for rollups at other grains."""

from pyspark.sql import DataFrame, SparkSession

from sparkmarts.operators.dedup import deduplicate_reports
from sparkmarts.operators.events import with_event_counts
from sparkmarts.operators.marts import (
    STANDARD_DIMENSIONS,
    STANDARD_MARTS,
    build_classic_marts,
    build_complete_marts,
    define_marts,
    select_mart,
)
from sparkmarts.operators.repairs import normalize_uids, assign_surrogate_uids
from sparkmarts.plans.warehouse import MartTables
from sparkmarts.queries.dataset import Dataset
from sparkmarts.reports import rollups
from sparkmarts.runtime.scratch import new_folder

ADDITIONAL_MARTS = define_marts("osname", "model", "fc_imp_chk", "utmtr")
CUBE_DIMENSIONS = ("reg_date", "mm_dma", "hardware")


def mart_by_hardware(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions and events per date and device type."""
    return _build_standard_mart(Dataset(spark, data_dir), "mart_by_hardware")


def mart_by_site_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions and events per date and site."""
    return _build_standard_mart(Dataset(spark, data_dir), "mart_by_site_id")


def mart_by_mm_dma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions and events per date and market. Events without a market go to market 0."""
    return _build_standard_mart(Dataset(spark, data_dir), "mart_by_mm_dma")


def marts_keep_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three marts with null keys as regular groups, so no event is lost or misattributed."""
    data = Dataset(spark, data_dir)
    return build_complete_marts(
        data.counted_survivors("reg_date", *STANDARD_DIMENSIONS)
    )


def configured_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write marts by operating system, model, ad frequency and the viewer's time of day."""
    facts = Dataset(spark, data_dir).counted_survivors(
        "reg_date", *ADDITIONAL_MARTS.values()
    )
    marts = MartTables(spark, new_folder(spark, "gold"), ADDITIONAL_MARTS)
    marts.write(build_complete_marts(facts.filter("uid IS NOT NULL"), ADDITIONAL_MARTS))
    return marts.read()


def mart_all_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the device mart in long format for all tags, with and without duplicate events."""
    data = Dataset(spark, data_dir)
    return rollups.count_events_by_tag(
        data.survivors("reg_date", "hardware"), data.events(), "hardware"
    )


def mart_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of counts by date, market and device type, including all subtotals."""
    return rollups.cube(
        Dataset(spark, data_dir).facts(*CUBE_DIMENSIONS), CUBE_DIMENSIONS
    )


def weekly_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the three marts by calendar week, with week-over-week growth."""
    return rollups.weekly_marts(marts_keep_null_keys(spark, data_dir))


def hourly_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly time series per device type, for pacing and outage charts."""
    return rollups.build_hourly_series(
        Dataset(spark, data_dir).facts("reg_time_ts", "hardware")
    )


def marts_repaired_uids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the three marts with normalized uids, using surrogates to count all placeholder traffic."""
    data = Dataset(spark, data_dir)
    reports = assign_surrogate_uids(normalize_uids(data.reports()))
    deduplicated = deduplicate_reports(reports, ["reg_date", *STANDARD_DIMENSIONS])
    return build_complete_marts(
        with_event_counts(deduplicated, normalize_uids(data.events()))
    )


def _build_standard_mart(data: Dataset, name: str) -> DataFrame:
    dimension = STANDARD_MARTS[name]
    stacked = build_classic_marts(
        data.counted_survivors("reg_date", dimension), {name: dimension}
    )
    return select_mart(stacked, name, dimension)
