"""Data quality tables and diagnostic audits, computed over all dates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.operators import events
from sparkmarts.operators.dedup import rank_reports, find_duplicate_keys
from sparkmarts.operators.marts import (
    STANDARD_DIMENSIONS,
    apply_classic_rules,
    aggregate_facts,
)
from sparkmarts.plans.scope import ALL_DATES_LABEL
from sparkmarts.quality import (
    drift,
    duplicates,
    fields,
    orphans,
    quarantine,
    reconciliation,
)
from sparkmarts.queries.dataset import FIRST_DATE, LAST_DATE, Dataset
from sparkmarts.runtime.scratch import checkpoint_dataframe, new_folder


def duplicate_impression_uids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uids that were reported more than once."""
    impressions = Dataset(spark, data_dir).raw("impressions")
    return _add_all_dates_label(
        find_duplicate_keys(impressions, ["uid"], "impression_count")
    )


def dedup_losers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report dropped by deduplication, with its score and rank within its uid."""
    dropped_reports = rank_reports(Dataset(spark, data_dir).reports()).filter(
        "_dedup_rank > 1"
    )
    return _add_all_dates_label(dropped_reports)


def duplicate_event_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (uid, tag) pairs of known impressions that were reported more than once."""
    data = Dataset(spark, data_dir)
    return _add_all_dates_label(
        events.find_duplicate_matched_events(data.events(), data.known_uids())
    )


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events that have no matching impression."""
    data = Dataset(spark, data_dir)
    return _add_all_dates_label(events.orphan_events(data.events(), data.known_uids()))


def orphan_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan events by cause, showing how many a more lenient uid match would recover."""
    data = Dataset(spark, data_dir)
    return orphans.orphan_causes(data.raw("impressions"), data.events())


def completeness_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each report's completeness over nine descriptive fields and list the missing ones."""
    scored = fields.score_completeness(Dataset(spark, data_dir).reports())
    return scored.select("uid", "reg_time_ts", "quality_score", "unfilled_columns")


def daily_field_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each field's daily fill rate before and after deduplication."""
    data = Dataset(spark, data_dir)
    return fields.daily_field_fill(data.reports(), data.survivors())


def unmapped_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the device types missing from the mapping and the tags that the marts ignore."""
    data = Dataset(spark, data_dir)
    return fields.unmapped_values(data.reports(), data.events())


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields with conflicting values for each duplicate uid."""
    return duplicates.duplicate_conflicts(Dataset(spark, data_dir).reports())


def placeholder_uid_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily traffic lost to deduplication when impressions share a placeholder uid."""
    return duplicates.compute_placeholder_losses(Dataset(spark, data_dir).reports())


def dedup_scope_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute, per date, how much daily runs overcount relative to a run over all dates."""
    data = Dataset(spark, data_dir)
    return duplicates.dedup_scope_gap(data.reports(), data.events())


def impression_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows that no scheduled run would count, and return them with a reason."""
    raw = Dataset(spark, data_dir).raw("impressions")
    folder = new_folder(spark, "screening")
    return quarantine.quarantine_invalid_impressions(
        raw, folder, FIRST_DATE, LAST_DATE
    ).quarantined.read()


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile counts across cleaned rows, silver and each mart, and report mismatches."""
    data = Dataset(spark, data_dir)
    aggregates = checkpoint_dataframe(
        aggregate_facts(data.counted_survivors("reg_date", *STANDARD_DIMENSIONS))
    )
    return reconciliation.reconcile_layers(
        data.reports(), aggregates, apply_classic_rules(aggregates)
    )


def daily_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day drift in the distribution of markets, sites and devices."""
    return drift.compute_distribution_drift(
        Dataset(spark, data_dir).survivors("reg_date", *STANDARD_DIMENSIONS)
    )


def site_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a site's impressions spike or drop against its previous week."""
    return drift.detect_volume_anomalies(
        Dataset(spark, data_dir).survivors("reg_date", "site_id")
    )


def _add_all_dates_label(rows: DataFrame) -> DataFrame:
    return rows.withColumn("process_date", F.lit(ALL_DATES_LABEL))
