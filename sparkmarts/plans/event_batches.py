"""Append batches of events to silver without modifying existing files."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.operators.key_filter import KeyBloomFilter
from sparkmarts.operators.skew import salted_join
from sparkmarts.plans.merges import add_rows
from sparkmarts.runtime.parallel import run_concurrently
from sparkmarts.runtime.scratch import checkpoint_dataframe
from sparkmarts.schemas import DATE, DATED_EVENTS, EVENTS, schema_of
from sparkmarts.sources.revisions import list_revisions
from sparkmarts.sources.tables import Table

_INITIAL_BATCH = "start"


class EventBatchWriter:
    """Writes cleaned events to `attached`, by impression date, or to `orphans` if unmatched.

    `impressions` must have one row per uid. Every batch scans it without a shuffle, so it should
    be materialized.
    """

    def __init__(self, spark: SparkSession, folder: str, impressions: DataFrame):
        self._spark = spark
        self._survivors = impressions.selectExpr("uid", "reg_date", "true AS known")
        attached_schema, orphan_schema = (
            schema_of(base, batch_date=DATE) for base in (DATED_EVENTS, EVENTS)
        )
        self.attached = Table(
            spark, f"{folder}/events_clean", attached_schema, "reg_date"
        )
        self.orphans = Table(
            spark, f"{folder}/orphan_events", orphan_schema, "batch_date"
        )

    def start(self, events: DataFrame) -> None:
        """Run the one-time initial load of historical events, with a null `batch_date`."""
        self._add(
            events.withColumn("batch_date", F.lit(None).cast(DATE)),
            self._survivors,
            _INITIAL_BATCH,
        )

    def append(self, events: DataFrame, batch_date: date) -> bool:
        """Append a date's batch unless it is already committed, and return whether it was appended.

        Duplicate events are kept. Retrying a partially written batch completes it.
        """
        if batch_date in self.added():
            return False
        events = checkpoint_dataframe(
            events.select(*EVENTS.names, F.lit(batch_date).alias("batch_date"))
        )
        candidate_impressions = self._survivors.filter(
            KeyBloomFilter(events, ["uid"]).may_hold
        )
        self._add(events, candidate_impressions, str(batch_date))
        return True

    def added(self) -> list[date]:
        """Return the sorted dates of the batches committed to both tables."""
        batch_ids = set(list_revisions(self.attached)).intersection(
            list_revisions(self.orphans)
        )
        return sorted(map(date.fromisoformat, batch_ids - {_INITIAL_BATCH}))

    def _add(self, events: DataFrame, impressions: DataFrame, batch_id: str) -> None:
        joined = checkpoint_dataframe(salted_join(events, impressions, ["uid"], "left"))
        writes = [
            partial(add_rows, self.attached, joined.filter("known"), batch_id),
            partial(add_rows, self.orphans, joined.filter("known IS NULL"), batch_id),
        ]
        run_concurrently(self._spark, writes)
