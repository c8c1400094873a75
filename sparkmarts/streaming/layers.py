"""Streaming jobs for the bronze, silver and data mart layers."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.operators.cleaning import clean_events, clean_impressions
from sparkmarts.plans.live_marts import IncrementalMarts
from sparkmarts.plans.merges import upsert_silver
from sparkmarts.plans.warehouse import INVALID_FILES_SCHEMA
from sparkmarts.runtime.parallel import run_concurrently
from sparkmarts.schemas import CLEAN_IMPRESSIONS, IMPRESSIONS, LOADED_IMPRESSIONS
from sparkmarts.sources.inputs import parse_csv_input
from sparkmarts.sources.text_files import add_line_numbers
from sparkmarts.streaming.job import StreamJob, batch_name, split_feeds

log = logging.getLogger(__name__)


class LinesToBronze(StreamJob):
    """Append impression CSV files to `bronze` from a stream of `schemas.LINES` rows.

    All lines of a file must arrive in one batch. Files with invalid headers go to `rejected_files`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.bronze = self._table_by_batch("impressions", LOADED_IMPRESSIONS)
        self.rejected_files = self._table_by_batch(
            "rejected_files", INVALID_FILES_SCHEMA
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        rows, invalid_files = parse_csv_input(batch, IMPRESSIONS)
        partition = str(batch_id)

        def write_bronze() -> None:
            bronze_rows = rows.withColumn("ingestion_ts", F.current_timestamp())
            self.bronze.write_partition(bronze_rows, partition)

        def write_rejected_files() -> None:
            self.rejected_files.write_partition(invalid_files, partition)
            if skipped_count := self.rejected_files.read([partition]).count():
                log.warning(
                    "Batch %d skipped %d files with a bad header",
                    batch_id,
                    skipped_count,
                )

        run_concurrently(self.spark, [write_bronze, write_rejected_files])


class CsvToBronze(LinesToBronze):
    """Append CSV files to `bronze` from a landing directory read by `sources.feeds.stream_text`."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(add_line_numbers(batch), batch_id)


class SilverStream(StreamJob):
    """Upsert the best impression record per uid into `silver`, however late it arrives."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.silver = self._table("impressions_clean", CLEAN_IMPRESSIONS, "reg_date")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        upsert_silver(self.silver, clean_impressions(batch), batch_name(batch_id))


class MartsStream(StreamJob):
    """Update the daily `marts` by passing each batch from `union_feeds` to `IncrementalMarts`."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._live = IncrementalMarts(spark, folder)
        self.marts = self._live.marts

    def process(self, batch: DataFrame, batch_id: int) -> None:
        impressions, events = split_feeds(batch)
        cleaned_impressions = clean_impressions(impressions)
        self._live.deliver(
            cleaned_impressions, clean_events(events), batch_name(batch_id)
        )
