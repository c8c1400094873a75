"""Column-level checks for completeness and unmapped values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import row_count
from sparkmarts.functions.completeness import (
    SCORED_COLUMNS,
    is_populated,
    quality_score,
)
from sparkmarts.functions.text import concat_matching_names
from sparkmarts.operators.cleaning import HARDWARE_CLASSES, UNKNOWN
from sparkmarts.operators.frames import join_null_safe, union_with_labels
from sparkmarts.schemas import EVENT_TAGS


def score_completeness(reports: DataFrame) -> DataFrame:
    """Add each cleaned report's `quality_score` and the names of its `unfilled_columns`."""
    unfilled_columns = concat_matching_names(
        {name: ~is_populated(name) for name in SCORED_COLUMNS}
    )
    return reports.withColumns(
        {"quality_score": quality_score(), "unfilled_columns": unfilled_columns}
    )


def daily_field_fill(reports: DataFrame, deduplicated: DataFrame) -> DataFrame:
    """Compute the daily fill rate of each scored column before and after deduplication."""
    before = _compute_fill_rates(reports, "clean")
    after = _compute_fill_rates(deduplicated, "silver")
    joined = join_null_safe(before, after, ["reg_date", "column_name"], "left")
    return joined.fillna(0, ["silver_rows"])


def unmapped_values(reports: DataFrame, events: DataFrame) -> DataFrame:
    """Return unclassified hardware values and tags the marts ignore, with row counts and shares."""
    unmapped = {
        "hardware": _find_unknown_values(
            reports, "hardware", [*HARDWARE_CLASSES, UNKNOWN]
        ),
        "tag": _find_unknown_values(events, "tag", EVENT_TAGS),
    }
    return union_with_labels(unmapped, "column_name")


def _compute_fill_rates(df: DataFrame, layer: str) -> DataFrame:
    rate_exprs = [
        F.avg(is_populated(name).cast("int")).alias(name) for name in SCORED_COLUMNS
    ]
    count_column = f"{layer}_rows"
    rate_column = f"{layer}_fill_rate"
    wide = df.groupBy("reg_date").agg(row_count(count_column), *rate_exprs)
    unpivoted = wide.unpivot(
        ["reg_date", count_column], None, "column_name", rate_column
    )
    return unpivoted.select("reg_date", "column_name", count_column, rate_column)


def _find_unknown_values(
    df: DataFrame, column: str, known_values: Sequence[str]
) -> DataFrame:
    counts = df.groupBy(F.col(column).alias("cleaned_value")).agg(
        row_count("row_count")
    )
    value = F.col("cleaned_value")
    share = F.col("row_count") / df.agg(F.count("*")).scalar()
    return counts.filter(value.isNull() | ~value.isin(*known_values)).withColumn(
        "row_share", share
    )
