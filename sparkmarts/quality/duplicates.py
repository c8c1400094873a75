"""Audits of duplicate uids and of the data lost to deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import row_count, sum_columns
from sparkmarts.functions.completeness import SCORED_COLUMNS, null_if_missing
from sparkmarts.functions.text import concat_matching_names
from sparkmarts.operators.dedup import deduplicate_reports, prefilter_duplicate_uids
from sparkmarts.operators.events import with_event_counts
from sparkmarts.operators.frames import union_all
from sparkmarts.operators.placeholders import flag_placeholders
from sparkmarts.runtime.scratch import checkpoint_dataframe
from sparkmarts.schemas import CLEAN_IMPRESSIONS


def duplicate_conflicts(reports: DataFrame) -> DataFrame:
    """Return the row, version and date counts and the conflicting columns of each duplicate uid.

    Missing values do not count as conflicts. A column has multiple populated values exactly when
    its min and max differ, so only the bounded set of distinct dates is collected per uid.
    """
    candidates = prefilter_duplicate_uids(reports.filter("uid IS NOT NULL"))
    versions = candidates.groupBy("uid", "reg_date", *SCORED_COLUMNS).agg(
        row_count("copies")
    )
    normalized = versions.withColumns(
        {name: null_if_missing(name) for name in SCORED_COLUMNS}
    )
    conflict_conditions = {
        name: F.expr(f"min({name}) <> max({name})") for name in SCORED_COLUMNS
    }
    per_uid = normalized.groupBy("uid").agg(
        F.sum("copies").alias("row_count"),
        row_count("version_count"),
        F.expr("bigint(size(collect_set(reg_date))) AS date_count"),
        concat_matching_names(conflict_conditions).alias("conflicting_columns"),
    )
    return per_uid.filter("row_count > 1")


def compute_placeholder_losses(reports: DataFrame) -> DataFrame:
    """Compute the daily traffic lost to deduplicating unrelated impressions with placeholder uids.

    `lost_share` is the fraction of the date's rows that were distinct reports but were dropped.
    """
    placeholders = flag_placeholders(reports).filter("is_placeholder")
    versions = checkpoint_dataframe(
        placeholders.groupBy(*CLEAN_IMPRESSIONS.names).agg(
            row_count("placeholder_rows")
        )
    )
    partial_counts = [
        reports.selectExpr("reg_date", "1L AS row_count"),
        versions.selectExpr(
            "reg_date", "placeholder_rows", "1L AS distinct_placeholder_rows"
        ),
        deduplicate_reports(versions, ["reg_date"]).selectExpr(
            "reg_date", "1L AS surviving_rows"
        ),
    ]
    metrics = [
        "row_count",
        "placeholder_rows",
        "distinct_placeholder_rows",
        "surviving_rows",
    ]
    per_date = (
        union_all(partial_counts)
        .groupBy("reg_date")
        .agg(*sum_columns(metrics))
        .fillna(0, metrics)
    )
    lost_share = F.expr("(distinct_placeholder_rows - surviving_rows) / row_count")
    return per_date.withColumn("lost_share", lost_share)


def dedup_scope_gap(reports: DataFrame, events: DataFrame) -> DataFrame:
    """Compare impression and event counts per date under daily and global deduplication.

    A daily run counts a uid on every date it was reported; a run over all dates counts it only on
    the date of its best report. One aggregation yields both, as the dates per uid are bounded.
    """
    deduplicated = deduplicate_reports(
        reports, ["reg_date"], aggregates={"dates": F.collect_set("reg_date")}
    )
    uid_dates = with_event_counts(deduplicated, events).selectExpr(
        "uid", "event_count", "reg_date AS best_date", "explode(dates) AS reg_date"
    )
    return uid_dates.groupBy("reg_date").agg(
        F.expr("count(uid) AS daily_impressions"),
        F.expr("count(uid) FILTER (WHERE reg_date = best_date) AS overall_impressions"),
        F.expr("sum(event_count) AS daily_events"),
        F.expr("sum(if(reg_date = best_date, event_count, 0)) AS overall_events"),
    )
