"""Join cleaned events to their impressions.

The join key is the uid, compared exactly. Null uids never match.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from sparkmarts.functions.aggregates import row_count, tag_counts
from sparkmarts.operators.dedup import deduplicate_reports, find_duplicate_keys
from sparkmarts.operators.key_filter import might_contain_uid
from sparkmarts.operators.skew import salted_join
from sparkmarts.runtime.settings import min_hot_key_rows
from sparkmarts.schemas import EVENT_COUNTS


def attach_events(
    events: DataFrame, impressions: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Join events to deduplicated impressions, adding the impression's `reg_date` and `columns`."""
    return salted_join(
        events, impressions.select("uid", "reg_date", *columns), ["uid"], "inner"
    )


def prefilter_join_inputs(
    events: DataFrame, impressions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Bloom-filter stored events and deduplicated impressions to drop most unmatched uids.

    Matching rows are always kept. The larger side is filtered by the smaller first, and the result
    then filters the smaller. Filtering is skipped if each side would fit in a single task.
    """
    sides = [events, impressions]
    row_counts = [df.count() for df in sides]
    if max(row_counts) >= min_hot_key_rows(events.sparkSession):
        larger_index = row_counts.index(max(row_counts))
        for index in (larger_index, 1 - larger_index):
            sides[index] = sides[index].filter(might_contain_uid(sides[1 - index]))
    return sides[0], sides[1]


def orphan_events(events: DataFrame, known_uids: DataFrame) -> DataFrame:
    """Return the events whose uid is not in `known_uids`, which must have one row per uid."""
    return salted_join(events, known_uids.select("uid"), ["uid"], "left_anti")


def find_duplicate_matched_events(
    events: DataFrame, known_uids: DataFrame
) -> DataFrame:
    """Return duplicate (uid, tag) pairs for known uids, with their `event_count`."""
    duplicates = find_duplicate_keys(events, ["uid", "tag"], "event_count")
    return duplicates.join(known_uids.select("uid"), "uid", "left_semi")


def with_event_counts(
    impressions: DataFrame, events: DataFrame, how: str = "left"
) -> DataFrame:
    """Add a count per mart tag and an `event_count` across all tags to deduplicated impressions.

    Events are counted per uid first, so neither side of the join has a hot key, and both are
    already partitioned by uid. A 'full' join also returns a row for each uid that has only events.
    """
    events_with_uid = events.filter("uid IS NOT NULL")
    counts = events_with_uid.groupBy("uid").agg(*tag_counts(), row_count("event_count"))
    zero_filled = [f"nvl({name}, 0L) AS {name}" for name in EVENT_COUNTS.names]
    return impressions.join(counts, "uid", how).selectExpr(
        *impressions.columns, *zero_filled
    )


def impression_facts(
    reports: DataFrame, events: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return each non-null uid's best cleaned report (or just its `columns`) with tag counts."""
    impressions = deduplicate_reports(reports.filter("uid IS NOT NULL"), columns)
    return with_event_counts(impressions, events).drop("event_count")
