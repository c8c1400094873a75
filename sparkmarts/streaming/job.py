"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sparkmarts.operators.frames import union_with_labels
from sparkmarts.schemas import BIGINT, LOADED_EVENTS, LOADED_IMPRESSIONS, schema_of
from sparkmarts.sources.tables import Table


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one directory.

    After an interruption, Spark replays the last batch with the same rows and ID. `process` must
    therefore be idempotent: it either overwrites the partition for that ID or merges under a
    revision named after it, so a replay neither loses nor duplicates rows.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    def start(self, stream: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query with a trigger `interval` such as '5 minutes'.

        Without an interval, the query processes all available data and then stops.
        """
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.folder}/_checkpoint")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available new data, blocking until the query finishes."""
        self.start(stream).awaitTermination()

    def _table(self, name: str, schema: StructType, partition_by: str | None) -> Table:
        return Table(self.spark, f"{self.folder}/{name}", schema, partition_by)

    def _table_by_batch(self, name: str, schema: StructType) -> Table:
        return self._table(name, schema_of(schema, batch_id=BIGINT), "batch_id")


def batch_name(batch_id: int) -> str:
    """Return the revision name used to merge a batch into a table."""
    return f"batch-{batch_id}"


def union_feeds(impressions: DataFrame, events: DataFrame) -> DataFrame:
    """Union the two feeds into one stream so that a single checkpoint tracks both."""
    return union_with_labels({"impressions": impressions, "events": events}, "feed")


def split_feeds(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a batch from `union_feeds` into raw impressions and raw events."""
    return (
        batch.filter("feed = 'impressions'").selectExpr(*LOADED_IMPRESSIONS.names),
        batch.filter("feed = 'events'").selectExpr(*LOADED_EVENTS.names),
    )
