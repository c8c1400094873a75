"""Drift and anomaly checks on deduplicated impressions to catch feed failures and spikes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import row_count
from sparkmarts.operators.frames import aggregate_by_each_dimension
from sparkmarts.operators.marts import STANDARD_DIMENSIONS
from sparkmarts.runtime.scratch import checkpoint_dataframe

_BASELINE_DAYS = 7


def compute_distribution_drift(
    impressions: DataFrame, dimensions: Sequence[str] = STANDARD_DIMENSIONS
) -> DataFrame:
    """Compute the day-over-day drift in value distribution for each dimension and date.

    `distance` is the total variation distance: 0 for identical distributions, 1 for disjoint ones.
    """
    counts = checkpoint_dataframe(
        aggregate_by_each_dimension(
            _drop_null_uid_or_date(impressions),
            dimensions,
            ["reg_date"],
            [row_count("rows")],
        )
    )
    group_keys = ["dimension", "reg_date"]
    # Safe to broadcast: one row per dimension and calendar date.
    totals = F.broadcast(
        counts.groupBy(*group_keys).agg(F.sum("rows").alias("day_rows"))
    )
    # Emit each share twice: once for its own date, and once as the baseline for the next date.
    stacked_shares = counts.join(totals, group_keys).selectExpr(
        "dimension",
        "dim_value",
        "stack(2, reg_date, rows / day_rows, 0D, date_add(reg_date, 1), 0D, rows / day_rows)"
        " AS (reg_date, share, earlier_share)",
    )
    paired_shares = stacked_shares.groupBy(*group_keys, "dim_value").agg(
        F.sum("share").alias("share"), F.sum("earlier_share").alias("earlier_share")
    )
    drift = paired_shares.groupBy(*group_keys).agg(
        F.expr("sum(abs(share - earlier_share)) / 2 AS distance"),
        F.expr("count_if(earlier_share = 0) AS new_values"),
        F.expr("count_if(share = 0) AS lost_values"),
        F.expr("max(share) > 0 AND max(earlier_share) > 0 AS both_days"),
    )
    return drift.filter("both_days").drop("both_days")


def detect_volume_anomalies(
    impressions: DataFrame, factor: float = 3, margin: int = 10
) -> DataFrame:
    """Detect spikes and drops in each site's daily volume against its trailing seven-day median.

    A day is anomalous if either count is at least `factor` times the other plus `margin`. Days
    without traffic for a site count as 0, but a date is evaluated only if it and each of the
    previous seven days have traffic on at least one site.
    """
    by_site_date = (
        _drop_null_uid_or_date(impressions)
        .filter("site_id IS NOT NULL")
        .groupBy("site_id", "reg_date")
    )
    daily_counts = checkpoint_dataframe(by_site_date.agg(row_count("rows")))
    window_dates = _explode_to_window_dates(daily_counts.select("reg_date").distinct())
    # Safe to broadcast: one row per calendar date.
    eligible_dates = F.broadcast(
        window_dates.groupBy("reg_date").count().filter(f"count > {_BASELINE_DAYS}")
    )
    lag_exprs = [f"sum(if(age = {lag}, rows, 0))" for lag in range(_BASELINE_DAYS + 1)]
    median_sql = f"sort_array(array({', '.join(lag_exprs[1:])}))[{_BASELINE_DAYS // 2}]"
    with_baseline = (
        _explode_to_window_dates(daily_counts.repartition("site_id"))
        .join(eligible_dates, "reg_date", "left_semi")
        .groupBy("site_id", "reg_date")
        .agg(
            F.expr(f"{lag_exprs[0]} AS impression_count"),
            F.expr(f"{median_sql} AS baseline"),
        )
    )
    count = F.col("impression_count")
    baseline = F.col("baseline")
    is_spike = count >= factor * baseline + margin
    is_drop = baseline >= factor * count + margin
    anomaly = F.when(is_spike, "spike").when(is_drop, "drop")
    return with_baseline.withColumn("anomaly", anomaly).filter("anomaly IS NOT NULL")


def _drop_null_uid_or_date(impressions: DataFrame) -> DataFrame:
    return impressions.filter("uid IS NOT NULL AND reg_date IS NOT NULL")


def _explode_to_window_dates(df: DataFrame) -> DataFrame:
    """Explode each row to its own date and the next `_BASELINE_DAYS`, with the offset in `age`."""
    exploded = df.withColumn("age", F.expr(f"explode(sequence(0, {_BASELINE_DAYS}))"))
    return exploded.withColumn("reg_date", F.date_add("reg_date", "age"))
