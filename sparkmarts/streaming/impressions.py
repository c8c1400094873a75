"""Streaming aggregations over the impression feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import row_count, sum_columns
from sparkmarts.functions.completeness import quality_score
from sparkmarts.functions.time import (
    HOUR_MICROS,
    micros_between,
    utc_date,
    utc_hour_start,
)
from sparkmarts.operators.cleaning import clean_impressions
from sparkmarts.plans.merges import add_counts
from sparkmarts.runtime.parallel import run_concurrently
from sparkmarts.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    LOADED_IMPRESSIONS,
    STRING,
    TIMESTAMP,
    schema_of,
)
from sparkmarts.streaming.job import StreamJob, batch_name

# A record is on time if it is ingested within this many hours of the impression's event time.
ON_TIME_HOURS = 24

_HOURLY_KEY_SCHEMA = schema_of(reg_date=DATE, reg_hour=TIMESTAMP, hardware=STRING)
_INGESTION_HOUR_SCHEMA = schema_of(ingestion_date=DATE, ingestion_hour=TIMESTAMP)
_ROW_COUNTS_SCHEMA = schema_of(
    row_count=BIGINT, null_uid_rows=BIGINT, no_time_rows=BIGINT, late_rows=BIGINT
)


class HourlyImpressions(StreamJob):
    """Maintain `counts` of on-time records by event hour and hardware; the rest go to `set_aside`.

    Lateness depends only on each row's own event time and ingestion time. With a watermark, a
    single future-dated record would make all subsequent records late.
    """

    def __init__(
        self, spark: SparkSession, folder: str, on_time_hours: int = ON_TIME_HOURS
    ):
        super().__init__(spark, folder)
        self._tolerance = on_time_hours * HOUR_MICROS
        self.counts = self._table(
            "counts", schema_of(_HOURLY_KEY_SCHEMA, report_count=BIGINT), "reg_date"
        )
        self.set_aside = self._table_by_batch(
            "set_aside", schema_of(LOADED_IMPRESSIONS, reason=STRING)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        lag = micros_between("reg_time_ts", "ingestion_ts")
        rejection_reason = (
            F.when(F.isnull(lag), "no_time")
            .when(lag > self._tolerance, "too_late")
            .when(lag < -self._tolerance, "too_early")
        )
        impressions = clean_impressions(batch).withColumn("reason", rejection_reason)
        counts = (
            impressions.filter("reason IS NULL")
            .withColumn("reg_hour", utc_hour_start("reg_time_ts"))
            .groupBy(*_HOURLY_KEY_SCHEMA.names)
            .agg(row_count("report_count"))
        )
        rejected = impressions.filter("reason IS NOT NULL")
        writes = [
            partial(
                add_counts,
                self.counts,
                counts,
                _HOURLY_KEY_SCHEMA.names,
                batch_name(batch_id),
            ),
            partial(self.set_aside.write_partition, rejected, str(batch_id)),
        ]
        run_concurrently(self.spark, writes)


class DeliveryMetrics(StreamJob):
    """Maintain volume, data quality and lateness `metrics` per ingestion hour.

    Distinct file counts and means are not additive across batches, so sums are stored per hour and
    file. Metrics for the dates affected by a batch are recomputed from those sums.
    """

    def __init__(
        self, spark: SparkSession, folder: str, on_time_hours: int = ON_TIME_HOURS
    ):
        super().__init__(spark, folder)
        self._tolerance = on_time_hours * HOUR_MICROS
        files_schema = schema_of(
            _INGESTION_HOUR_SCHEMA,
            _ROW_COUNTS_SCHEMA,
            source_file=STRING,
            score_sum=BIGINT,
        )
        metrics_schema = schema_of(
            schema_of(_INGESTION_HOUR_SCHEMA, file_count=BIGINT),
            _ROW_COUNTS_SCHEMA,
            mean_score=DOUBLE,
        )
        self._files = self._table("files", files_schema, "ingestion_date")
        self.metrics = self._table("metrics", metrics_schema, "ingestion_date")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        ingestion_cols = {
            "ingestion_date": utc_date("ingestion_ts"),
            "ingestion_hour": utc_hour_start("ingestion_ts"),
        }
        is_late = micros_between("reg_time_ts", "ingestion_ts") > self._tolerance
        file_key = [*ingestion_cols, "source_file"]
        file_metrics = (
            clean_impressions(batch)
            .withColumns(ingestion_cols)
            .groupBy(*file_key)
            .agg(
                row_count("row_count"),
                F.expr("count_if(uid IS NULL) AS null_uid_rows"),
                F.expr("count_if(reg_time_ts IS NULL) AS no_time_rows"),
                F.count_if(is_late).alias("late_rows"),
                F.sum(quality_score()).alias("score_sum"),
            )
        )
        affected_dates = add_counts(
            self._files, file_metrics, file_key, batch_name(batch_id)
        )
        by_hour = self._files.read(affected_dates).groupBy(*ingestion_cols)
        mean_score = F.expr("sum(score_sum) / sum(row_count) AS mean_score")
        hourly_metrics = by_hour.agg(
            row_count("file_count"), *sum_columns(_ROW_COUNTS_SCHEMA.names), mean_score
        )
        self.metrics.replace(hourly_metrics, affected_dates)
