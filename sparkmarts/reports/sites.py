"""Site-level trends, rankings and outlier detection."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import click_counts, row_count, sum_columns
from sparkmarts.operators.skew import lookup_join
from sparkmarts.runtime.scratch import checkpoint_dataframe


def compute_rolling_week_totals(facts: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-calendar-day and cumulative totals per site and active date."""
    daily = (
        facts.filter("site_id IS NOT NULL AND reg_date IS NOT NULL")
        .groupBy("site_id", "reg_date")
        .agg(row_count("impression_count"), F.sum("fclick").alias("clicks"))
    )
    date_window = Window.partitionBy("site_id").orderBy(F.unix_date("reg_date"))
    window_7d = date_window.rangeBetween(-6, 0)
    impressions = F.sum("impression_count").over(window_7d)
    clicks = F.sum("clicks").over(window_7d)
    return daily.select(
        "site_id",
        "reg_date",
        "impression_count",
        impressions.alias("impressions_7d"),
        clicks.alias("clicks_7d"),
        (clicks / impressions).alias("click_rate_7d"),
        F.sum("impression_count").over(date_window).alias("impressions_to_date"),
    )


def top_sites_per_market(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each market's `top_n` sites by impressions, with their clicks and market share."""
    site_counts = checkpoint_dataframe(
        facts.filter("mm_dma IS NOT NULL AND site_id IS NOT NULL")
        .groupBy("mm_dma", "site_id")
        .agg(row_count("impression_count"), F.sum("fclick").alias("clicks"))
    )
    # Spark pushes the rank filter below the shuffle, so no task receives all of a market's sites.
    # A sum over the same window would prevent that, so market totals are joined in instead.
    rank_window = Window.partitionBy("mm_dma").orderBy(
        F.desc("impression_count"), "site_id"
    )
    ranked = site_counts.withColumn("site_rank", F.row_number().over(rank_window))
    market_totals = site_counts.groupBy("mm_dma").agg(
        F.sum("impression_count").alias("market_rows")
    )
    return (
        ranked.filter(F.col("site_rank") <= top_n)
        .join(market_totals, "mm_dma")
        .withColumn("market_share", F.expr("impression_count / market_rows"))
        .select(
            "mm_dma",
            "site_rank",
            "site_id",
            "impression_count",
            "clicks",
            "market_share",
        )
    )


def detect_click_outliers(
    facts: DataFrame, min_expected: float = 5, min_z: float = 3
) -> DataFrame:
    """Return sites with far more or fewer clicked impressions than their hardware mix predicts.

    The z-score is only trusted where at least `min_expected` clicked impressions are expected.
    """
    counts = checkpoint_dataframe(
        facts.groupBy("site_id", "hardware").agg(*click_counts())
    )
    click_probability = F.expr("sum(clicked_count) / sum(impression_count) AS p")
    baseline_rates = checkpoint_dataframe(
        counts.groupBy("hardware").agg(click_probability)
    )
    site_scores = (
        lookup_join(
            counts.filter("site_id IS NOT NULL"), baseline_rates, ["hardware"], "inner"
        )
        .groupBy("site_id")
        .agg(
            *sum_columns(["impression_count", "clicked_count"]),
            F.expr("sum(impression_count * p) AS expected_clicked"),
            F.expr("sqrt(sum(impression_count * p * (1 - p))) AS deviation"),
        )
        .withColumn(
            "z_score", F.expr("try_divide(clicked_count - expected_clicked, deviation)")
        )
    )
    is_outlier = (F.col("expected_clicked") >= min_expected) & (
        F.abs("z_score") >= min_z
    )
    return site_scores.filter(is_outlier).drop("deviation")
