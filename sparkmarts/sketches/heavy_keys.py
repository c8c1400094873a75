"""Heavy hitter detection in a single scan, without shuffling the raw values."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import row_count, sum_columns

# Per-task sketches are first merged into this many buckets, so no single task merges them all.
_MERGE_BUCKETS = 256


def find_heavy_hitters(
    rows: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the values of each string column that account for at least `min_share` of the rows.

    Returns each `key_value` with a `row_estimate`. The frequent-items sketch is sized for an error
    below a tenth of `min_share`, so values just under the threshold may also be returned.
    Null counts as a value.
    """
    max_tracked = math.ceil(40 / min_share)
    top_k = math.ceil(2 / min_share)
    sketches = [
        F.expr(f"approx_top_k_accumulate({name}, {max_tracked}) AS {name}")
        for name in columns
    ]
    buckets = rows.withColumn("_lane", F.spark_partition_id() % _MERGE_BUCKETS).groupBy(
        "_lane"
    )
    merged = (
        buckets.agg(row_count("rows"), *sketches)
        .unpivot("rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(
            *sum_columns(["rows"]),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        )
    )
    candidates = merged.selectExpr(
        "*", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    return candidates.filter(
        F.col("count") >= 0.9 * min_share * F.col("rows")
    ).selectExpr("column_name", "item AS key_value", "count AS row_estimate")
