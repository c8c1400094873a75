"""Smoothed and market-adjusted click rates for comparing sites across sizes and markets."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import click_counts, sum_columns
from sparkmarts.operators.skew import fits_broadcast, salted_join
from sparkmarts.runtime.scratch import cached, checkpoint_dataframe
from sparkmarts.runtime.settings import shuffle_partitions

# Search space for the prior: the log-odds of its mean and the log of its weight (alpha + beta).
_MEAN_LOG_ODDS_BOUNDS = (-30.0, 30.0)
_LOG_WEIGHT_GRID = range(-12, 20, 2)
_SEARCH_TOLERANCE = 1e-4

_MIN_CELLS_PER_TASK = 20_000


def smoothed_click_rates(facts_df: DataFrame) -> DataFrame:
    """Compute each site's click rate, shrunk towards a beta prior fitted to all sites."""
    site_counts_df = checkpoint_dataframe(
        facts_df.filter("site_id IS NOT NULL").groupBy("site_id").agg(*click_counts())
    )
    alpha, beta = fit_beta_prior(site_counts_df)
    smoothed_rate = (F.col("clicked_count") + alpha) / (
        F.col("impression_count") + alpha + beta
    )
    return site_counts_df.withColumns(
        {
            "prior_alpha": F.lit(alpha),
            "prior_beta": F.lit(beta),
            "smoothed_rate": smoothed_rate,
        }
    )


def fit_beta_prior(site_counts_df: DataFrame) -> tuple[float, float]:
    """Return the alpha and beta maximising the beta-binomial likelihood of per-site `click_counts`.

    The likelihood depends only on the histograms of clicks, non-clicks and impressions per site.
    Counts that sum to at most N have at most about sqrt(2N) distinct values, so all three
    histograms can be collected to the driver regardless of the number of sites.
    """
    exploded_df = site_counts_df.selectExpr(
        "posexplode(array(clicked_count, impression_count - clicked_count, impression_count))"
    )
    histograms: list[dict[int, int]] = [{}, {}, {}]
    for pos, value, site_count in sorted(
        exploded_df.groupBy("pos", "col").count().collect()
    ):
        histograms[pos][value] = site_count
    clicks, non_clicks, impressions = histograms

    def sum_log_rising_factorials(histogram: dict[int, int], x: float) -> float:
        log_gamma_x = math.lgamma(x)
        return sum(
            count * (math.lgamma(x + n) - log_gamma_x) for n, count in histogram.items()
        )

    def log_likelihood(alpha: float, beta: float) -> float:
        return (
            sum_log_rising_factorials(clicks, alpha)
            + sum_log_rising_factorials(non_clicks, beta)
            - sum_log_rising_factorials(impressions, alpha + beta)
        )

    def fit_prior_for_weight(log_weight: float) -> tuple[float, float]:
        def to_alpha_beta(log_odds: float) -> tuple[float, float]:
            weight = math.exp(log_weight)
            return weight / (1 + math.exp(-log_odds)), weight / (1 + math.exp(log_odds))

        return to_alpha_beta(
            _golden_section_search(
                lambda log_odds: log_likelihood(*to_alpha_beta(log_odds)),
                *_MEAN_LOG_ODDS_BOUNDS,
            )
        )

    def profile_log_likelihood(log_weight: float) -> float:
        return log_likelihood(*fit_prior_for_weight(log_weight))

    # The likelihood is unimodal in the mean but not always in the weight, so grid-search it first.
    grid_best = max(_LOG_WEIGHT_GRID, key=profile_log_likelihood)
    step = _LOG_WEIGHT_GRID.step
    return fit_prior_for_weight(
        _golden_section_search(
            profile_log_likelihood, grid_best - step, grid_best + step
        )
    )


def market_adjusted_click_rates(facts_df: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each site's raw click rate and its rate adjusted for market effects.

    Click probability is modelled as a site rate times a market factor, fitted by alternating
    updates. The fit uses counts per site and market, which stay partitioned by site throughout.
    """
    valid_df = facts_df.filter("site_id IS NOT NULL AND mm_dma IS NOT NULL")
    counts_df = checkpoint_dataframe(
        valid_df.groupBy("site_id", "mm_dma").agg(*click_counts())
    )
    factors_df = checkpoint_dataframe(
        counts_df.select("mm_dma").distinct().withColumn("factor", F.lit(1.0))
    )
    can_broadcast = fits_broadcast(factors_df)

    def with_exposure(df: DataFrame, factors_df: DataFrame) -> DataFrame:
        if can_broadcast:
            joined_df = df.join(F.broadcast(factors_df), "mm_dma")
        else:
            joined_df = salted_join(df, factors_df, ["mm_dma"], "inner")
        return joined_df.selectExpr("*", "impression_count * factor AS exposure")

    site_window = Window.partitionBy("site_id")
    site_rate = _safe_divide(
        F.sum("clicked_count").over(site_window), F.sum("exposure").over(site_window)
    )
    market_factor = _safe_divide(
        F.sum("clicked_count"), F.expr("sum(impression_count * rate)")
    )
    # Spark doesn't coalesce a cached DataFrame's partitions, so set the partition count explicitly.
    num_partitions = min(
        counts_df.count() // _MIN_CELLS_PER_TASK + 1,
        shuffle_partitions(facts_df.sparkSession),
    )
    with cached(
        counts_df.repartition(num_partitions, "site_id").sortWithinPartitions("site_id")
    ) as partitioned_df:
        # The last iteration only updates the site rates, in the final aggregation below.
        for _ in range(iterations - 1):
            rates_df = with_exposure(partitioned_df, factors_df).withColumn(
                "rate", site_rate
            )
            factors_df = checkpoint_dataframe(
                rates_df.groupBy("mm_dma").agg(market_factor.alias("factor"))
            )
    return (
        with_exposure(counts_df, factors_df)
        .groupBy("site_id")
        .agg(
            *sum_columns(["impression_count", "clicked_count"]),
            _safe_divide(F.sum("clicked_count"), F.sum("impression_count")).alias(
                "raw_rate"
            ),
            _safe_divide(F.sum("clicked_count"), F.sum("exposure")).alias(
                "adjusted_rate"
            ),
        )
    )


def _safe_divide(dividend: Column, divisor: Column) -> Column:
    return F.coalesce(F.try_divide(dividend, divisor), F.lit(0.0))


def _golden_section_search(
    objective: Callable[[float], float], low: float, high: float
) -> float:
    """Return the argmax of a unimodal function on [low, high], using golden-section search."""
    inv_phi = (math.sqrt(5) - 1) / 2
    left = high - inv_phi * (high - low)
    right = low + inv_phi * (high - low)
    left_value = objective(left)
    right_value = objective(right)
    while high - low > _SEARCH_TOLERANCE:
        if left_value >= right_value:
            high, right, right_value = right, left, left_value
            left = high - inv_phi * (high - low)
            left_value = objective(left)
        else:
            low, left, left_value = left, right, right_value
            right = low + inv_phi * (high - low)
            right_value = objective(right)
    return (low + high) / 2
