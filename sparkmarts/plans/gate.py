"""Run data quality checks on each date before publishing its marts (write-audit-publish)."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import row_count
from sparkmarts.operators.marts import STANDARD_MARTS, MartDefinitions
from sparkmarts.plans.bronze import load_bronze
from sparkmarts.plans.metrics import TABLE_METRICS
from sparkmarts.plans.runs import in_passes, run_passes
from sparkmarts.plans.scope import date_range
from sparkmarts.plans.warehouse import MartTables, Warehouse
from sparkmarts.runtime.scratch import new_folder
from sparkmarts.schemas import BIGINT, STRING, schema_of
from sparkmarts.sources.inputs import Source
from sparkmarts.sources.tables import Table

# Maps each checked row count to its source table.
_COUNT_METRICS = {
    "impression_rows": "impressions_clean",
    "loser_rows": "deduplicated_impression_rows",
    "event_rows": "events_clean",
}
_CHECKS_SCHEMA = schema_of(
    process_date=STRING, **dict.fromkeys(_COUNT_METRICS, BIGINT), failed_checks=STRING
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for quarantining a date.

    The 'empty' check fails if there are fewer than `min_rows` impressions or events. 'duplicates'
    fails if the ratio of discarded reports to impressions exceeds `max_loser_share`. 'volume' fails
    if the relative change in impressions from the run's previous date exceeds `max_volume_change`.
    """

    min_rows: int = 1
    max_loser_share: float = 0.25
    max_volume_change: float = 0.25

    def failures(self) -> dict[str, str]:
        """Return the SQL failure condition for each check."""
        volume_change = "abs(impression_rows - previous_rows)"
        return {
            "empty": f"least(impression_rows, event_rows) < {self.min_rows}",
            "duplicates": f"loser_rows > {self.max_loser_share} * impression_rows",
            "volume": f"{volume_change} > {self.max_volume_change} * previous_rows",
        }


class QualityGate:
    """Writes marts to `published` for passing dates and quarantines others in `held` for review."""

    def __init__(
        self, spark: SparkSession, folder: str, marts: MartDefinitions = STANDARD_MARTS
    ):
        self._spark = spark
        self._folder = folder
        self.published = Warehouse(spark, folder, marts).gold
        self.held = MartTables(spark, f"{folder}/held", marts)
        self.checks = Table(
            spark, f"{folder}/quality/publish_checks", _CHECKS_SCHEMA, "process_date"
        )

    def run(
        self,
        impressions: Source,
        events: Source,
        first_date: date | str,
        last_date: date | str,
        limits: QualityThresholds = QualityThresholds(),
        *,
        refresh_bronze: bool = False,
        keep_null_keys: bool = False,
    ) -> list[str]:
        """Like `run_backfill`, but stage the marts until checked. Return the quarantined dates.

        Failing dates keep their previously published data. Passing dates leave quarantine.
        """
        dates = date_range(first_date, last_date)
        staging_dir = new_folder(self._spark, "marts")
        warehouse = Warehouse(
            self._spark, self._folder, self.held.definitions, gold_folder=staging_dir
        )
        load_bronze(warehouse, impressions, events, refresh=refresh_bronze)
        run_passes(warehouse, in_passes(dates), keep_null_keys)

        self.checks.replace(
            _run_quality_checks(warehouse.quality["run_metrics"].read(dates), limits),
            dates,
        )
        failures = dict(
            self.checks.read(dates).select("process_date", "failed_checks").collect()
        )
        failed_dates = [day for day in dates if failures[day]]
        passed_dates = [day for day in dates if not failures[day]]
        self.held.write_settled(warehouse.gold.read(failed_dates), dates)
        self.published.write_settled(warehouse.gold.read(passed_dates), passed_dates)
        return failed_dates

    def report(self) -> DataFrame:
        """Return check results per date, with mart row counts `published_rows` and `held_rows`."""
        report = self.checks.read()
        for name, marts in {
            "published_rows": self.published,
            "held_rows": self.held,
        }.items():
            by_date = marts.read().groupBy(F.expr("string(reg_date) AS process_date"))
            report = report.join(by_date.agg(row_count(name)), "process_date", "left")
        return report.fillna(0)


def _run_quality_checks(metrics: DataFrame, limits: QualityThresholds) -> DataFrame:
    count_exprs = [
        F.expr(
            f"bigint(max(metric_value) FILTER (WHERE metric_name = '{TABLE_METRICS[table]}'))"
        )
        for table in _COUNT_METRICS.values()
    ]
    daily_counts = (
        metrics.groupBy("process_date")
        .agg(*count_exprs)
        .toDF("process_date", *_COUNT_METRICS)
    )
    previous_counts = daily_counts.selectExpr(
        "string(date_add(process_date, 1)) AS process_date",
        "impression_rows AS previous_rows",
    )
    failure_exprs = [
        F.when(F.expr(condition), name) for name, condition in limits.failures().items()
    ]
    joined = daily_counts.join(previous_counts, "process_date", "left")
    return joined.withColumn("failed_checks", F.concat_ws(",", *failure_exprs))
