"""The mart counts at other grains: by hour, by week, by any tag, and with subtotals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import row_count, sum_columns
from sparkmarts.functions.text import concat_matching_names
from sparkmarts.functions.time import (
    utc_date,
    utc_hour_start,
    utc_hour_sequence,
    week_start,
)
from sparkmarts.runtime.scratch import checkpoint_dataframe
from sparkmarts.schemas import COUNT_COLUMNS, EVENT_TAGS


def build_hourly_series(facts: DataFrame) -> DataFrame:
    """Return counts per `reg_hour` and hardware, zero-filled to 24 hours per date with traffic."""
    timestamped_facts = facts.filter("reg_time_ts IS NOT NULL")
    hourly_groups = timestamped_facts.groupBy(
        utc_hour_start("reg_time_ts").alias("reg_hour"), "hardware"
    )
    counts = checkpoint_dataframe(
        hourly_groups.agg(row_count("impression_count"), *sum_columns(EVENT_TAGS))
    )
    # The collected set is bounded: one element per calendar date.
    dates = counts.agg(F.collect_set(utc_date("reg_hour"))).scalar()
    hour_spine = (
        counts.select("hardware")
        .distinct()
        .withColumn("dates", dates)
        .withColumn("reg_date", F.explode("dates"))
        .select(F.explode(utc_hour_sequence("reg_date")).alias("reg_hour"), "hardware")
    )
    return hour_spine.join(counts, ["reg_hour", "hardware"], "left").fillna(
        0, list(COUNT_COLUMNS)
    )


def weekly_marts(marts: DataFrame) -> DataFrame:
    """Roll up stacked daily marts by calendar week, with `active_days` and week-over-week growth."""
    weekly = (
        marts.filter("reg_date IS NOT NULL")
        .groupBy("mart", week_start("reg_date").alias("week_start"), "dim_value")
        .agg(
            *sum_columns(COUNT_COLUMNS),
            F.expr("int(count_if(impression_count > 0)) AS active_days")
        )
    )
    week_window = Window.partitionBy("dim_value", "mart").orderBy(
        F.unix_date("week_start")
    )
    prev_week_count = F.sum("impression_count").over(week_window.rangeBetween(-7, -7))
    return weekly.withColumn(
        "impression_growth", F.try_divide("impression_count", prev_week_count) - 1
    )


def count_events_by_tag(
    deduped_impressions: DataFrame, events: DataFrame, dimension: str
) -> DataFrame:
    """Build a long-format daily mart counting each tag's events and the impressions with it."""
    event_counts = events.groupBy("uid", "tag").agg(row_count("event_count"))
    return (
        event_counts.join(deduped_impressions, "uid")
        .groupBy("reg_date", dimension, "tag")
        .agg(*sum_columns(["event_count"]), row_count("impressions_with_tag"))
    )


def cube(facts: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Aggregate counts for every subset of `dimensions`.

    The `grouped_by` column distinguishes subtotals from null dimension values.
    """
    # Pre-aggregate to the finest grain so the cube doesn't replicate every fact per grouping set.
    base_counts = facts.groupBy(*dimensions).agg(
        row_count("impression_count"), *sum_columns(EVENT_TAGS)
    )
    grouped_by = concat_matching_names(
        {name: F.grouping(name) == 0 for name in dimensions}
    )
    totals = base_counts.cube(*dimensions).agg(
        grouped_by.alias("grouped_by"), *sum_columns(COUNT_COLUMNS)
    )
    return totals.select("grouped_by", *dimensions, *COUNT_COLUMNS)
