"""Unsupervised invalid traffic scoring per site and day.

Six signals are measured as rates. For each, the network baseline and the between-site variance are
estimated, and each site-day gets a z-score that accounts for both that variance and its sample
size (a funnel plot with overdispersion; Spiegelhalter, 2005). This avoids flagging sampling noise
on small sites or benign deviations on large ones.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import row_count, sum_columns
from sparkmarts.functions.completeness import is_populated
from sparkmarts.functions.time import utc_hour_of_day
from sparkmarts.operators.placeholders import flag_placeholders
from sparkmarts.operators.skew import lookup_join
from sparkmarts.runtime.scratch import checkpoint_dataframe

# Each signal's (suspicious cases, total cases), as expressions over the columns of `_count_cases`.
SIGNALS = {
    "repeat": (
        "report_count - placeholders - impressions",
        "report_count - placeholders",
    ),
    "placeholder": ("placeholders", "report_count"),
    "device_mismatch": ("mismatches", "report_count"),
    "quiet_hour": ("quiet_hour_reports", "report_count"),
    "click": ("clicked", "impressions"),
    "multi_click": ("multi_clicked", "clicked"),
}

# Traffic floods are transient, but click fraud on a site persists from day to day.
_PERSISTENT_SIGNALS = ("click", "multi_click")
# A device type is a mismatch if it has less than this share of its operating system's reports.
_MISMATCH_SHARE = 0.01
# An hour is off-peak if its network traffic is below this fraction of the hourly average.
_QUIET_HOUR_TRAFFIC = 0.5
# Days with fewer cases are too noisy for estimating the between-site variance.
_MIN_CASES_FOR_DISPERSION = 20
# A single signal with this z-score gives a score of 0.5.
_SUSPECT_Z_SCORE = 4
# The median of the square of a standard normal variable.
_CHI_SQUARED_MEDIAN = 0.455

_SITE_DAY_KEYS = ["site_id", "reg_date"]


def score_invalid_traffic(reports: DataFrame, events: DataFrame) -> DataFrame:
    """Compute signal shares, a `score` from 0 to 1, and its main driver per site and date.

    `suspect` flags a score of at least 0.5. `main_signal` is the signal with the highest z-score,
    or null if none exceeds its baseline. A share is null if its denominator is zero that day.
    """
    valid_reports = reports.filter("site_id IS NOT NULL AND reg_date IS NOT NULL")
    signals = _unpivot_signals(_count_cases(valid_reports, events))
    shares = [
        f"max(if(signal = '{name}', hits / cases, NULL)) AS {name}_share"
        for name in SIGNALS
    ]
    site_days = _with_excess_z_score(signals.filter("cases > 0")).groupBy(
        *_SITE_DAY_KEYS, "report_count"
    )
    scored = site_days.agg(
        *map(F.expr, shares),
        F.expr(
            f"sum(excess * excess) / (sum(excess * excess) + {_SUSPECT_Z_SCORE**2}) AS score"
        ),
        F.expr(
            "max(if(excess > 0, struct(excess, signal), NULL)).signal AS main_signal"
        ),
    )
    return scored.withColumn("suspect", F.expr("score >= 0.5"))


def _count_cases(reports: DataFrame, events: DataFrame) -> DataFrame:
    reports = reports.withColumn("hour", utc_hour_of_day("reg_time_ts"))
    report_counts = checkpoint_dataframe(
        reports.groupBy("osname", "hardware", "hour").agg(row_count("reports"))
    )
    flagged = lookup_join(
        flag_placeholders(reports),
        _find_mismatched_devices(report_counts),
        ["osname", "hardware"],
        "left",
    )
    uid_counts = flagged.groupBy("uid", "is_placeholder", *_SITE_DAY_KEYS).agg(
        row_count("report_count"),
        F.count_if("is_mismatch").alias("mismatches"),
        F.count_if(F.col("hour").isin(_find_off_peak_hours(report_counts))).alias(
            "quiet_hour_reports"
        ),
    )
    # A real uid has few sites and dates, but a placeholder spans them all, so salt it to avoid
    # skew. Its rows need no join match, as its clicks can't be attributed to a site.
    salt = F.expr("if(is_placeholder, hash(site_id, reg_date), 0)")
    clicks = events.filter("tag = 'fclick'").groupBy("uid").agg(row_count("clicks"))
    return (
        uid_counts.withColumn("salt", salt)
        .join(clicks.withColumn("salt", F.lit(0)), ["uid", "salt"], "left")
        .groupBy(*_SITE_DAY_KEYS)
        .agg(
            *sum_columns(["report_count", "mismatches", "quiet_hour_reports"]),
            F.expr("sum(if(is_placeholder, report_count, 0)) AS placeholders"),
            F.expr("count_if(NOT is_placeholder) AS impressions"),
            F.expr("count_if(NOT is_placeholder AND clicks > 0) AS clicked"),
            F.expr("count_if(NOT is_placeholder AND clicks > 1) AS multi_clicked"),
        )
    )


def _unpivot_signals(site_days: DataFrame) -> DataFrame:
    """Unpivot to one row per site, date and `signal`, with daily and site-wide hits and cases."""
    site_window = Window.partitionBy("site_id")

    def build_signal_struct(signal: str) -> Column:
        hits, cases = map(F.expr, SIGNALS[signal])
        return F.struct(
            F.lit(signal).alias("signal"),
            hits.alias("hits"),
            cases.alias("cases"),
            F.sum(hits).over(site_window).alias("site_hits"),
            F.sum(cases).over(site_window).alias("site_cases"),
        )

    id_columns = [*_SITE_DAY_KEYS, "report_count"]
    nested = site_days.select(
        *id_columns, F.array(*map(build_signal_struct, SIGNALS)).alias("signals")
    )
    return checkpoint_dataframe(nested).select(*id_columns, F.inline("signals"))


def _find_mismatched_devices(report_counts: DataFrame) -> DataFrame:
    known = report_counts.filter(is_populated("osname") & is_populated("hardware"))
    pairs = known.groupBy("osname", "hardware").agg(*sum_columns(["reports"]))
    share = F.col("reports") / F.sum("reports").over(Window.partitionBy("osname"))
    flagged = pairs.select(
        "osname", "hardware", (share < _MISMATCH_SHARE).alias("is_mismatch")
    )
    return checkpoint_dataframe(flagged.filter("is_mismatch"))


def _find_off_peak_hours(report_counts: DataFrame) -> list[int]:
    traffic = dict(report_counts.groupBy("hour").agg(F.sum("reports")).collect())
    threshold = _QUIET_HOUR_TRAFFIC * sum(traffic.values()) / 24
    return [hour for hour, count in traffic.items() if count < threshold]


def _with_excess_z_score(signals: DataFrame) -> DataFrame:
    """Add `excess`, the z-score of a share against its baseline, floored at 0.

    Shares are compared on the arcsine scale, where the sampling variance is 1 / (4 * cases).
    Both broadcast DataFrames have one row per signal.
    """
    baselines = signals.groupBy("signal").agg(
        F.expr("asin(sqrt(sum(hits) / sum(cases))) AS norm")
    )
    with_baseline = signals.join(F.broadcast(baselines), "signal")
    # Use the median so that invalid traffic doesn't inflate the variance estimate.
    excess_variance = f"pow(asin(sqrt(hits / cases)) - norm, 2) / {_CHI_SQUARED_MEDIAN} - 1 / (4 * cases)"
    variances = (
        with_baseline.filter(F.col("cases") >= _MIN_CASES_FOR_DISPERSION)
        .groupBy("signal")
        .agg(
            F.expr(f"greatest(percentile_approx({excess_variance}, 0.5), 0) AS spread")
        )
    )
    # Subtract 0.5 as a continuity correction for small samples.
    daily_z = _z_score("greatest(hits - 0.5D, 0) / cases", "cases")
    # Score the daily share, capped at the site-wide share, using the site's full sample size.
    site_share = "greatest(site_hits - 0.5D, 0) / site_cases"
    site_z = _z_score(f"least(hits / cases, {site_share})", "site_cases")
    excess = F.greatest(
        F.lit(0.0), daily_z, F.when(F.col("signal").isin(*_PERSISTENT_SIGNALS), site_z)
    )
    return with_baseline.join(F.broadcast(variances), "signal", "left").withColumn(
        "excess", excess
    )


def _z_score(share: str, cases: str) -> Column:
    return F.expr(
        f"(asin(sqrt({share})) - norm) / sqrt(nvl(spread, 0) + 1 / (4 * {cases}))"
    )
