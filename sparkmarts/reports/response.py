"""Viewer response rates and conversion funnels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import click_counts, row_count
from sparkmarts.operators.frames import aggregate_by_each_dimension
from sparkmarts.operators.marts import STANDARD_DIMENSIONS
from sparkmarts.schemas import EVENT_TAGS

# Two funnels with cumulative step conditions. Events have no timestamp, so order is not checked.
FUNNEL_STEPS = {
    "clicked": "fclick > 0",
    "registered": "fclick > 0 AND registration > 0",
    "viewed": "vcontent > 0",
    "leads": "vcontent > 0 AND vlead > 0",
    "signed_up": "vcontent > 0 AND vlead > 0 AND (vsignup > 0 OR vregistration > 0)",
}


def response_rates(
    facts: DataFrame, dimensions: Sequence[str] = STANDARD_DIMENSIONS
) -> DataFrame:
    """Compute events per thousand impressions and the response rate per dimension value and tag.

    The response rate is the share of impressions with at least one event of that tag.
    """
    tag_structs_sql = ", ".join(
        f"struct('{tag}' AS tag, sum({tag}) AS event_count, count_if({tag} > 0) AS responding)"
        for tag in EVENT_TAGS
    )
    agg_exprs = [
        row_count("impression_count"),
        F.expr(f"array({tag_structs_sql}) AS tags"),
    ]
    aggregates = aggregate_by_each_dimension(facts, dimensions, [], agg_exprs)
    return aggregates.select("*", F.inline("tags")).selectExpr(
        "dimension",
        "dim_value",
        "tag",
        "impression_count",
        "event_count",
        "1000 * event_count / impression_count AS events_per_thousand",
        "responding / impression_count AS response_rate",
    )


def event_funnel(facts: DataFrame, dimension: str) -> DataFrame:
    """Count the impressions that reach each of the `FUNNEL_STEPS`, per dimension value."""
    step_counts = [
        F.expr(f"count_if({condition}) AS {step}")
        for step, condition in FUNNEL_STEPS.items()
    ]
    return facts.groupBy(dimension).agg(row_count("impression_count"), *step_counts)


def compute_click_rate_intervals(
    facts: DataFrame, dimensions: Sequence[str], z: float = 1.96
) -> DataFrame:
    """Compute the click rate and its Wilson score interval per combination of `dimensions`.

    The interval helps distinguish real differences from noise. The default confidence is 95%.
    """
    impressions = F.col("impression_count")
    rate = F.expr("clicked_count / impression_count")
    midpoint_term = 2 * F.col("clicked_count") + z**2
    margin_term = F.sqrt(z**2 * (z**2 + 4 * impressions * rate * (1 - rate)))
    return (
        facts.groupBy(*dimensions)
        .agg(*click_counts())
        .withColumn("click_rate", rate)
        .withColumn(
            "click_rate_low", (midpoint_term - margin_term) / (2 * (impressions + z**2))
        )
        .withColumn(
            "click_rate_high",
            (midpoint_term + margin_term) / (2 * (impressions + z**2)),
        )
    )
