"""Distinct impressions per site over any period, from one HyperLogLog sketch per site and day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from sparkmarts.functions.aggregates import row_count, sum_columns
from sparkmarts.functions.time import week_start
from sparkmarts.schemas import BIGINT, DATE, STRING, schema_of
from sparkmarts.sources.tables import Table

SKETCHES_SCHEMA = schema_of(
    site_id=STRING, reg_date=DATE, row_count=BIGINT, uids=BinaryType()
)

# A sketch uses at most 2**13 bytes and has a standard error of about 1.2%.
PRECISION = 13


def store_daily_sketches(
    reports: DataFrame, folder: str, precision: int = PRECISION
) -> Table:
    """Write one uid sketch per site and date to the `uid_sketches` table in `folder`."""
    dated_reports = reports.filter("uid IS NOT NULL AND reg_date IS NOT NULL")
    # Hash uids first because the sketch ignores empty strings, which are valid uids here.
    uid_sketch = F.hll_sketch_agg(F.xxhash64("uid"), precision).alias("uids")
    table = Table(
        reports.sparkSession, f"{folder}/uid_sketches", SKETCHES_SCHEMA, "reg_date"
    )
    table.overwrite(
        dated_reports.groupBy("site_id", "reg_date").agg(
            row_count("row_count"), uid_sketch
        )
    )
    return table


def estimate_distinct_uids(sketches: DataFrame) -> DataFrame:
    """Return exact row counts and estimated distinct uids per site, `grain` and period.

    `grain` is 'day', 'week' or 'all'.
    """
    periods = sketches.withColumn("monday", week_start("reg_date")).selectExpr(
        "*",
        "stack(3, 'day', reg_date, 'week', monday, 'all', NULL) AS (grain, period_start)",
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("uids")).alias("uid_estimate")
    return periods.groupBy("site_id", "grain", "period_start").agg(
        *sum_columns(["row_count"]), estimate
    )
