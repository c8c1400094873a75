"""Queries on how late-arriving hourly feed data changes tables built from the extract."""

from pyspark.sql import DataFrame, SparkSession

from sparkmarts.functions.time import utc_date
from sparkmarts.operators.dedup import deduplicate_reports
from sparkmarts.operators.events import orphan_events
from sparkmarts.operators.frames import join_null_safe, union_with_labels, union_all
from sparkmarts.plans.event_batches import EventBatchWriter
from sparkmarts.plans.live_marts import IncrementalMarts
from sparkmarts.plans.merges import upsert_silver
from sparkmarts.plans.recovery import OrphanRecovery
from sparkmarts.plans.scope import ALL_DATES_LABEL, RunScope, date_range
from sparkmarts.plans.warehouse import Warehouse
from sparkmarts.quality import lateness
from sparkmarts.queries.dataset import FIRST_DATE, LAST_DATE, Dataset
from sparkmarts.runtime.scratch import new_folder, materialize


def silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into the silver table, and return the table with each uid's `change_type`."""
    data = Dataset(spark, data_dir)
    silver = Warehouse(spark, new_folder(spark, "warehouse")).silver[
        "impressions_clean"
    ]
    silver.overwrite(data.survivors())
    result = upsert_silver(silver, data.reports("impression_feed"), "feed")
    rewritten = join_null_safe(
        silver.read(result.partitions), result.changes, ["uid"], "left"
    )
    unchanged = silver.read(silver.partitions().difference(result.partitions))
    return union_all([rewritten, unchanged]).fillna("unchanged", ["change_type"])


def silver_events_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extract's events, append daily feed batches, and return silver and orphan rows."""
    data = Dataset(spark, data_dir)
    writer = EventBatchWriter(
        spark, new_folder(spark, "events"), materialize(data.survivors("reg_date"))
    )
    writer.start(data.events())
    feed = data.events("event_feed").withColumn("day", utc_date("ingestion_ts"))
    feed = materialize(feed, partition_by="day")
    days = sorted(day for (day,) in feed.select("day").distinct().collect())
    # Appends are idempotent, so replaying the last batch adds no rows.
    for day in days + days[-1:]:
        writer.append(feed.filter(feed.day == day), day)
    tables = {table.name: table.read() for table in (writer.attached, writer.orphans)}
    return union_with_labels(tables, "table_name")


def marts_late_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extract's marts, refresh the dates affected by the feeds, and return the marts."""
    data = Dataset(spark, data_dir)
    incremental = IncrementalMarts(spark, new_folder(spark, "live_marts"))
    incremental.deliver(data.reports(), data.events(), "extract")
    incremental.deliver(*data.deliveries(), "feed")
    return incremental.marts.read()


def mart_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart rows changed by the feeds, with their count deltas."""
    data = Dataset(spark, data_dir)
    return lateness.mart_restatements(data.reports(), data.events(), *data.deliveries())


def orphan_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the extract's orphans, retry them against the feed, and return their status."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse(spark, new_folder(spark, "warehouse"))
    orphans = orphan_events(data.events(), data.known_uids())
    warehouse.quality["orphan_events"].write_partition(orphans, ALL_DATES_LABEL)
    recovery = OrphanRecovery(warehouse)
    recovery.retry(data.reports("impression_feed"), "feed")
    return recovery.status()


def stale_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled dates made stale by the feeds, and what a rerun would change in each."""
    data = Dataset(spark, data_dir)
    scope = RunScope(date_range(FIRST_DATE, LAST_DATE))
    deduplicated = deduplicate_reports(
        scope.clean_reports(data.raw("impressions")), keys=scope.dedup_keys
    )
    return lateness.stale_dates(scope.dates, deduplicated, *data.deliveries())


def event_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events by hours of delay after their impression, to size the streaming match window."""
    return lateness.compute_event_delays(*Dataset(spark, data_dir).deliveries())
