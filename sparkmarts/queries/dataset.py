"""The input dataset for the queries, and the campaign's processing schedule."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from sparkmarts.operators.cleaning import clean_events, clean_impressions
from sparkmarts.operators.dedup import deduplicate_reports
from sparkmarts.operators.events import impression_facts, with_event_counts
from sparkmarts.schemas import (
    EVENTS,
    IMPRESSIONS,
    LINES,
    LOADED_EVENTS,
    LOADED_IMPRESSIONS,
)
from sparkmarts.sources.feeds import stream_parquet
from sparkmarts.sources.inputs import ParquetSource

# The range of scheduled process dates, and the date used by single-run queries.
FIRST_DATE = date(2021, 7, 21)
LAST_DATE = date(2021, 8, 9)
PROCESS_DATE = date(2021, 8, 8)
# Dates of the nightly runs that ingest the feed data delivered after the extract.
NIGHTLY_RUN_DATES = tuple(date(2021, 8, day) for day in range(11, 18))

# A bulk extract, the hourly feeds that follow it, and a separate archive of unparsed CSV files.
TABLE_SCHEMAS = {
    "impressions": IMPRESSIONS,
    "ad_events": EVENTS,
    "impression_feed": LOADED_IMPRESSIONS,
    "event_feed": LOADED_EVENTS,
    "impression_lines": LINES,
    "event_lines": LINES,
}


@dataclass(frozen=True)
class Dataset:
    """A folder containing `<name>.parquet` for each table in `TABLE_SCHEMAS`."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self.folder}/{table}.parquet"

    def raw(self, table: str) -> DataFrame:
        """Read a raw table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Read a table's files as a streaming DataFrame."""
        return stream_parquet(self.spark, self.path(table), TABLE_SCHEMAS[table])

    def source(self, *tables: str) -> ParquetSource:
        """Combine tables into a single input source for a run."""
        return ParquetSource(*map(self.path, tables))

    def extract(self) -> tuple[ParquetSource, ParquetSource]:
        """Return the impression and event sources of the bulk extract."""
        return self.source("impressions"), self.source("ad_events")

    def reports(self, table: str = "impressions") -> DataFrame:
        """Return cleaned impression reports."""
        return clean_impressions(self.raw(table))

    def events(self, table: str = "ad_events") -> DataFrame:
        """Return cleaned events."""
        return clean_events(self.raw(table))

    def deliveries(self) -> tuple[DataFrame, DataFrame]:
        """Return the cleaned feed reports and events delivered after the extract."""
        return self.reports("impression_feed"), self.events("event_feed")

    def known_uids(self) -> DataFrame:
        """Return the distinct impression uids in the extract."""
        return self.raw("impressions").select("uid").distinct()

    def survivors(self, *columns: str) -> DataFrame:
        """Deduplicate the extract to each uid's best report, keeping uid and `columns` (or all)."""
        return deduplicate_reports(self.reports(), columns or None)

    def counted_survivors(self, *columns: str) -> DataFrame:
        """Return the deduplicated reports with event counts, the input to the marts."""
        return with_event_counts(self.survivors(*columns), self.events())

    def facts(self, *columns: str) -> DataFrame:
        """Run `impression_facts` on the extract, selecting `columns` as in `survivors`."""
        return impression_facts(self.reports(), self.events(), columns or None)
