"""Ingestion lag of reports, which determines how long a date must stay open for reruns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import row_count
from sparkmarts.functions.time import utc_date

PERCENTILES = (50, 90, 99)
# The relative rank error of each percentile is at most 1 / _ACCURACY.
_ACCURACY = 5_000


def compute_lag_percentiles(reports: DataFrame) -> DataFrame:
    """Estimate lag percentiles of cleaned feed rows per `ingestion_date`, in whole seconds."""
    lag = F.unix_seconds("ingestion_ts") - F.unix_seconds("reg_time_ts")
    lag_percentiles = F.percentile_approx(
        lag, [percent / 100 for percent in PERCENTILES], _ACCURACY
    )
    columns = [
        f"lags[{index}] AS lag_p{percent}" for index, percent in enumerate(PERCENTILES)
    ]
    return (
        reports.filter("reg_time_ts IS NOT NULL")
        .groupBy(utc_date("ingestion_ts").alias("ingestion_date"))
        .agg(row_count("row_count"), lag_percentiles.alias("lags"))
        .selectExpr("ingestion_date", "row_count", *columns)
    )
