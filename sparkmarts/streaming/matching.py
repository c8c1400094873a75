"""Streaming orphan detection: match events to impressions within a bounded time window.

A stream-stream join would pair every event with every impression for its uid and keep all rows for
a placeholder uid in one state partition. Instead, time is bucketed into spans as long as the match
window. Each window overlaps the end of one span and the start of the next, so it contains an
impression if and only if it contains the last one in the first span or the first one in the second.
State is therefore limited to two timestamps per uid and span, and each event looks up a single row.

Each batch writes these min/max timestamps for its own impressions once, to `sightings`. They are
read only for the uids of pending events, and evicted when the latest one is too old to match.
"""

from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.functions.time import HOUR_MICROS
from sparkmarts.operators.cleaning import clean_events
from sparkmarts.operators.key_filter import KeyBloomFilter
from sparkmarts.operators.skew import salted_join
from sparkmarts.runtime.parallel import run_concurrently
from sparkmarts.runtime.scratch import checkpoint_dataframe
from sparkmarts.schemas import BIGINT, BOOLEAN, EVENTS, STRING, TIMESTAMP, schema_of
from sparkmarts.sources import files
from sparkmarts.sources.tables import Table
from sparkmarts.streaming.job import StreamJob, split_feeds

_PENDING_EVENTS_SCHEMA = schema_of(EVENTS, ingestion_ts=TIMESTAMP)
# Timestamps are in microseconds since the Unix epoch.
_SEEN_UIDS_SCHEMA = schema_of(
    uid=STRING, span=BIGINT, first_time=BIGINT, last_time=BIGINT
)
_INITIAL_WATERMARKS = dict.fromkeys(["impressions", "events"], -(2**62))
_INITIAL_PROGRESS = {
    "batch_id": -1,
    "clocks": _INITIAL_WATERMARKS,
    "remembered": {},
    "expired": [],
}


class EventMatching(StreamJob):
    """Writes each event from `union_feeds` to `decided` once its match status is final.

    An event is matched if an impression with the same uid is ingested between `hours_before` before
    it and `hours_after` after it. Each feed must arrive in `ingestion_ts` order, but either may lag
    the other by any amount. An out-of-order batch fails without writing anything, because it could
    invalidate results that are already final.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        hours_before: int = 72,
        hours_after: int = 6,
    ):
        super().__init__(spark, folder)
        if min(hours_before, hours_after) < 0 or hours_before + hours_after == 0:
            raise ValueError(
                "The window must include the event's own time and have a length"
            )
        self._before = hours_before * HOUR_MICROS
        self._after = hours_after * HOUR_MICROS
        self.decided = self._table_by_batch(
            "decided", schema_of(_PENDING_EVENTS_SCHEMA, matched=BOOLEAN)
        )
        self.sightings = self._table_by_batch("sightings", _SEEN_UIDS_SCHEMA)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_progress = self._progress_after(batch_id - 1)
        watermarks = self._advance_clocks(previous_progress["clocks"], batch_df)
        # Maps each batch with unexpired state to an upper bound on its impression timestamps.
        retained_batches = {
            **previous_progress["remembered"],
            str(batch_id): watermarks["impressions"],
        }
        impressions, events = split_feeds(batch_df)
        self.sightings.write_partition(self._sightings_of(impressions), str(batch_id))
        previous_pending = self._waiting_after(batch_id - 1).read()
        pending_events = checkpoint_dataframe(
            clean_events(events)
            .select(_PENDING_EVENTS_SCHEMA.names)
            .unionByName(previous_pending)
        )
        seen_uids = self.sightings.read(retained_batches).filter(
            KeyBloomFilter(pending_events, ["uid"]).may_hold
        )
        match_results = checkpoint_dataframe(self._look_up(pending_events, seen_uids))

        is_window_closed = (
            F.unix_micros("ingestion_ts") + self._after < watermarks["impressions"]
        )
        is_final = F.col("matched") | is_window_closed
        writes = [
            partial(
                self.decided.write_partition,
                match_results.filter(is_final),
                str(batch_id),
            ),
            partial(
                self._waiting_after(batch_id).overwrite, match_results.filter(~is_final)
            ),
            # Eviction is safe only now that the last batch to need this state can't be replayed.
            partial(self.sightings.clear, previous_progress["expired"]),
        ]
        run_concurrently(self.spark, writes)
        expired_batches = [
            partition
            for partition, max_ts in retained_batches.items()
            if max_ts < watermarks["events"] - self._before
        ]
        progress = {
            "batch_id": batch_id,
            "clocks": watermarks,
            "remembered": {
                partition: max_ts
                for partition, max_ts in retained_batches.items()
                if partition not in expired_batches
            },
            "expired": expired_batches,
        }
        files.write_json(self.spark, f"{self._slot(batch_id)}/progress.json", progress)

    def close(self) -> None:
        """Flush the remaining pending events as unmatched once the feeds have ended.

        They are written to the next batch's partition. If the feeds resume, that batch overwrites
        the partition and the events become pending again.
        """
        last_batch_id = max(self._progress_after(slot)["batch_id"] for slot in (0, 1))
        unmatched_events = (
            self._waiting_after(last_batch_id)
            .read()
            .withColumn("matched", F.lit(False))
        )
        self.decided.write_partition(unmatched_events, str(last_batch_id + 1))

    def _slot(self, batch_id: int) -> str:
        """Return one of two alternating state paths, so a replayed batch reads unchanged input."""
        return f"{self.folder}/state_{batch_id % 2}"

    def _waiting_after(self, batch_id: int) -> Table:
        return Table(
            self.spark, f"{self._slot(batch_id)}/waiting", _PENDING_EVENTS_SCHEMA
        )

    def _progress_after(self, batch_id: int) -> dict[str, Any]:
        return (
            files.read_json(self.spark, f"{self._slot(batch_id)}/progress.json")
            or _INITIAL_PROGRESS
        )

    @staticmethod
    def _advance_clocks(
        previous_watermarks: dict[str, int], batch_df: DataFrame
    ) -> dict[str, int]:
        """Return each feed's watermark (latest ingestion time), rejecting out-of-order batches."""
        watermarks = dict(previous_watermarks)
        ingestion_micros = F.unix_micros("ingestion_ts")
        for feed, min_ts, max_ts in (
            batch_df.groupBy("feed")
            .agg(F.min(ingestion_micros), F.max(ingestion_micros))
            .collect()
        ):
            if min_ts < watermarks[feed]:
                seconds_late = (watermarks[feed] - min_ts) / 1e6
                raise ValueError(
                    f"The {feed} are out of order: a batch goes back {seconds_late} s"
                )
            watermarks[feed] = max_ts
        return watermarks

    def _span_of(self, time_expr: str) -> str:
        span_micros = self._before + self._after
        return f"({time_expr} - pmod({time_expr}, {span_micros})) div {span_micros}"

    def _sightings_of(self, impressions: DataFrame) -> DataFrame:
        time_expr = "unix_micros(ingestion_ts)"
        return (
            impressions.filter("uid IS NOT NULL")
            .groupBy("uid", F.expr(f"{self._span_of(time_expr)} AS span"))
            .agg(
                F.expr(f"min({time_expr}) AS first_time"),
                F.expr(f"max({time_expr}) AS last_time"),
            )
        )

    def _look_up(self, events: DataFrame, seen_uids: DataFrame) -> DataFrame:
        boundaries = (
            seen_uids.selectExpr(
                "uid",
                "stack(2, span, last_time, NULL, span - 1, NULL, first_time)"
                " AS (span, last_time, next_time)",
            )
            .groupBy("uid", "span")
            .agg(
                F.max("last_time").alias("last_time"),
                F.min("next_time").alias("next_time"),
            )
        )
        window_start = f"unix_micros(ingestion_ts) - {self._before}"
        window_end = f"unix_micros(ingestion_ts) + {self._after}"
        bucketed_events = events.withColumn("span", F.expr(self._span_of(window_start)))
        return salted_join(
            bucketed_events, boundaries, ["uid", "span"], "left"
        ).selectExpr(
            *_PENDING_EVENTS_SCHEMA.names,
            f"(last_time >= {window_start} OR next_time <= {window_end}) IS TRUE AS matched",
        )
