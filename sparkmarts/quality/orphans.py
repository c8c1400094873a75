"""Root cause analysis of orphan events, which have no matching impression."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import row_count
from sparkmarts.functions.text import folded

_ORPHAN_CAUSE_SQL = """CASE WHEN uid IS NULL OR uid = '' THEN 'no_uid'
                 WHEN exact IS NOT NULL THEN 'padded_impression_uid'
                 WHEN in_any_case THEN 'case_differs'
                 ELSE 'unknown_uid' END"""


def orphan_causes(impressions: DataFrame, events: DataFrame) -> DataFrame:
    """Count orphan events by tag and cause, i.e. which uid normalization would make them match.

    Each join is against distinct uids, so an orphan is counted once even if several impressions
    match it. Events are pre-aggregated by uid and tag to avoid hot keys in the joins.
    """
    event_counts = events.groupBy("uid", "tag").agg(row_count("events"))
    trimmed_uids = impressions.selectExpr(
        "trim(uid) AS uid", "uid = trim(uid) AS exact"
    )
    uid_lookup = trimmed_uids.groupBy("uid").agg(F.bool_or("exact").alias("exact"))
    lowercase_uids = impressions.select(folded("uid").alias("lowered")).distinct()
    orphans = event_counts.join(uid_lookup, "uid", "left").filter("exact IS NOT TRUE")
    flagged_orphans = orphans.withColumn("lowered", F.lower("uid")).join(
        lowercase_uids.withColumn("in_any_case", F.lit(True)), "lowered", "left"
    )
    return flagged_orphans.groupBy(F.expr(_ORPHAN_CAUSE_SQL).alias("cause"), "tag").agg(
        F.sum("events").alias("event_count"), F.count("uid").alias("uid_count")
    )
