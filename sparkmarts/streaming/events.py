"""Streaming event attribution and deduplication."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import row_count, tag_counts
from sparkmarts.functions.time import utc_date
from sparkmarts.operators.cleaning import clean_events
from sparkmarts.operators.key_filter import KeyBloomFilter
from sparkmarts.operators.skew import lookup_join
from sparkmarts.plans.merges import add_counts, upsert
from sparkmarts.runtime.parallel import run_concurrently
from sparkmarts.runtime.scratch import checkpoint_dataframe
from sparkmarts.schemas import (
    DATE,
    EVENT_COUNTS,
    EVENTS,
    LOADED_EVENTS,
    STRING,
    TIMESTAMP,
    schema_of,
)
from sparkmarts.streaming.job import StreamJob, batch_name


class EventCounts(StreamJob):
    """Maintain event `counts` by impression date and site. Unmatched events go to `orphans`.

    `impressions` must be deduplicated to one row per uid. Every micro-batch scans it without a
    shuffle, so it should be materialised.
    """

    def __init__(self, spark: SparkSession, folder: str, impressions: DataFrame):
        super().__init__(spark, folder)
        self._survivors = impressions.selectExpr(
            "uid", "reg_date", "site_id", "true AS known"
        )
        counts_schema = schema_of(
            schema_of(reg_date=DATE, site_id=STRING), EVENT_COUNTS
        )
        self.counts = self._table("counts", counts_schema, "reg_date")
        self.orphans = self._table_by_batch("orphans", LOADED_EVENTS)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        events = clean_events(batch)
        uid_filter = KeyBloomFilter(
            checkpoint_dataframe(events.select("uid").distinct()), ["uid"]
        )
        matched_impressions = checkpoint_dataframe(uid_filter.matches(self._survivors))
        joined = lookup_join(events, matched_impressions, ["uid"], "left")
        key = ["reg_date", "site_id"]
        counts = (
            joined.filter("known")
            .groupBy(*key)
            .agg(row_count("event_count"), *tag_counts())
        )
        writes = [
            partial(add_counts, self.counts, counts, key, batch_name(batch_id)),
            partial(
                self.orphans.write_partition,
                joined.filter("known IS NULL"),
                str(batch_id),
            ),
        ]
        run_concurrently(self.spark, writes)


class EventDedup(StreamJob):
    """Deduplicate events by (uid, tag) into `actions`, keeping the first-seen timestamp.

    Events without a uid cannot be deduplicated and are dropped. New keys are appended as files and
    later duplicates write nothing. Only an earlier duplicate rewrites its key's date partition.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        actions_schema = schema_of(
            EVENTS, first_seen_ts=TIMESTAMP, first_seen_date=DATE
        )
        self.actions = self._table("actions", actions_schema, "first_seen_date")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        deduped_events = (
            clean_events(batch)
            .filter("uid <> ''")
            .groupBy("uid", "tag")
            .agg(F.min("ingestion_ts").alias("first_seen_ts"))
            .withColumn("first_seen_date", utc_date("first_seen_ts"))
        )
        earliest = F.expr(
            "if(incoming.first_seen_ts < stored.first_seen_ts, incoming, stored)"
        )
        upsert(
            self.actions, deduped_events, EVENTS.names, earliest, batch_name(batch_id)
        )
