"""Forecast each site's daily impressions as level x weekend factor x linear growth.

Spikes and outages are excluded from the history. Each site's weekend factor and growth are shrunk
towards the network-wide estimates, more strongly for low-volume sites. All estimates come from a
few aggregates per site, so no loop or per-site model is needed.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import row_count
from sparkmarts.runtime.scratch import checkpoint_dataframe

# Prior weight of the network-wide weekend factor, as a pseudo-count of weekend impressions.
_WEEKEND_PRIOR = 25
# The precision of the prior on daily growth: sites differ by about 1.4% a day.
_GROWTH_PRIOR = 5_000

_IS_WEEKEND = "weekday(reg_date) >= 5"
_SEASONAL_FACTOR = f"if({_IS_WEEKEND}, weekend_factor, 1)"
_IS_SPIKE = "impressions > 2 * typical + 4 * sqrt(typical + 1)"
_IS_OUTAGE = "impressions = 0 AND typical >= 5"


def daily_volumes(impressions: DataFrame) -> DataFrame:
    """Count deduplicated impressions per site and date, omitting dates with none."""
    valid = impressions.filter(
        "uid IS NOT NULL AND site_id IS NOT NULL AND reg_date IS NOT NULL"
    )
    return valid.groupBy("site_id", "reg_date").agg(row_count("impressions"))


def forecast_volumes(
    volumes: DataFrame, start: date, end: date, days_ahead: int = 3
) -> DataFrame:
    """Forecast `days_ahead` days of `forecast_count` from `daily_volumes` for `start` to `end`."""
    history = checkpoint_dataframe(_build_baseline_history(volumes, start, end))
    trends = checkpoint_dataframe(
        _compute_trend_stats(
            history.join(_estimate_weekend_factors(history), "site_id"), end
        )
    )
    network_growth = trends.selectExpr(
        "nvl(try_divide(sum(drift), sum(information)), 0)"
    ).scalar()
    growth = (F.col("drift") + _GROWTH_PRIOR * network_growth) / (
        F.col("information") + _GROWTH_PRIOR
    )
    future = _expand_date_range(trends, end + timedelta(1), end + timedelta(days_ahead))
    day_offset = F.date_diff("reg_date", F.lit(end)) - F.col("middle")
    expected = F.expr(f"level * {_SEASONAL_FACTOR}") * F.greatest(
        1 + growth * day_offset, F.lit(0.0)
    )
    return future.select("site_id", "reg_date", expected.alias("forecast_count"))


def with_actuals(forecasts: DataFrame, volumes: DataFrame) -> DataFrame:
    """Add `actual_count` to each forecast, defaulting to 0."""
    return forecasts.join(volumes, ["site_id", "reg_date"], "left").selectExpr(
        "site_id", "reg_date", "nvl(impressions, 0) AS actual_count", "forecast_count"
    )


def _expand_date_range(sites: DataFrame, start: date, end: date) -> DataFrame:
    return sites.withColumn("reg_date", F.explode(F.sequence(F.lit(start), F.lit(end))))


def _build_baseline_history(volumes: DataFrame, start: date, end: date) -> DataFrame:
    """Build a zero-filled daily series for each active site, excluding spikes and outages."""
    observed = volumes.filter(F.col("reg_date").between(start, end))
    calendar = _expand_date_range(observed.select("site_id").distinct(), start, end)
    days = calendar.join(observed, ["site_id", "reg_date"], "left").fillna(
        0, ["impressions"]
    )
    site_median = F.median("impressions").over(Window.partitionBy("site_id"))
    return days.withColumn("typical", site_median).filter(
        f"NOT ({_IS_SPIKE} OR {_IS_OUTAGE})"
    )


def _estimate_weekend_factors(history: DataFrame) -> DataFrame:
    weekday_mean = f"nvl(avg(if({_IS_WEEKEND}, NULL, impressions)), 0)"
    sites = history.groupBy("site_id").agg(
        F.expr(f"sum(if({_IS_WEEKEND}, impressions, 0)) AS seen"),
        F.expr(f"count_if({_IS_WEEKEND}) * {weekday_mean} AS at_weekday_pace"),
    )
    network_factor = sites.selectExpr(
        "if(sum(at_weekday_pace) > 0, (sum(seen) + 1) / (sum(at_weekday_pace) + 1), 1)"
    )
    factor = (F.col("seen") + _WEEKEND_PRIOR * network_factor.scalar()) / (
        F.col("at_weekday_pace") + _WEEKEND_PRIOR
    )
    return sites.select("site_id", factor.alias("weekend_factor"))


def _compute_trend_stats(history: DataFrame, end: date) -> DataFrame:
    """Compute each site's weekday `level` on the `middle` day, and its growth statistics.

    `drift` and `information` are the score and the Fisher information of a Poisson model without
    growth. Their ratio estimates the site's relative growth per day.
    """
    days = history.withColumns(
        {"season": F.expr(_SEASONAL_FACTOR), "t": F.date_diff("reg_date", F.lit(end))}
    )
    level = "sum(impressions) / sum(season)"
    midpoint = "sum(season * t) / sum(season)"
    return days.groupBy("site_id", "weekend_factor").agg(
        F.expr(f"{level} AS level"),
        F.expr(f"{midpoint} AS middle"),
        F.expr(f"sum(impressions * t) - sum(impressions) * {midpoint} AS drift"),
        F.expr(
            f"{level} * (sum(season * t * t) - sum(season * t) * {midpoint}) AS information"
        ),
    )
