"""Incrementally update marts from new, late-arriving and corrected impressions and events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import sum_columns
from sparkmarts.operators.dedup import CROSS_DATE_KEYS, deduplicate_reports
from sparkmarts.operators.events import with_event_counts
from sparkmarts.operators.key_filter import KeyBloomFilter
from sparkmarts.operators.marts import (
    MEASURES,
    STACKED_KEY,
    STANDARD_MARTS,
    MartDefinitions,
    aggregate_facts,
)
from sparkmarts.plans.merges import add_counts, candidates
from sparkmarts.plans.warehouse import MartTables
from sparkmarts.runtime.scratch import checkpoint_dataframe
from sparkmarts.schemas import (
    BIGINT,
    CLEAN_IMPRESSIONS,
    DATE,
    EVENT_COUNTS,
    STRING,
    schema_of,
)
from sparkmarts.sources import files
from sparkmarts.sources.revisions import Revision, list_revisions
from sparkmarts.sources.tables import Partition, Table

_FACTS_SCHEMA = schema_of(CLEAN_IMPRESSIONS, EVENT_COUNTS, delivery=STRING)
_AGGREGATES_SCHEMA = schema_of(
    mart=STRING, reg_date=DATE, dim_value=STRING, **dict.fromkeys(MEASURES, BIGINT)
)


class IncrementalMarts:
    """Keeps stored marts equal to `build_complete_marts` over all deliveries so far.

    Each delivery appends one immutable fact row per uid, holding its top-ranked report, if any,
    and its event counts. Only those uids are looked up in earlier deliveries. Their previous
    contribution is subtracted from the mart aggregates and their updated contribution is added.
    As a result, events are reattributed when a higher-ranked report arrives, unmatched events are
    retained indefinitely until their impression arrives, and impressions are never rewritten.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        definitions: MartDefinitions = STANDARD_MARTS,
    ):
        self.spark = spark
        self.marts = MartTables(spark, f"{folder}/gold", definitions)
        self._facts = Table(spark, f"{folder}/facts", _FACTS_SCHEMA, "delivery")
        self._groups = Table(spark, f"{folder}/groups", _AGGREGATES_SCHEMA, "reg_date")
        self._receipts = f"{folder}/_deliveries"

    def deliver(
        self, reports: DataFrame, events: DataFrame, delivery_id: str
    ) -> list[Partition]:
        """Ingest cleaned reports and events, then rewrite and return the affected date partitions.

        Identical events are indistinguishable from redelivered ones, so `delivery_id` is the
        idempotency key. Retry a failed delivery with the same ID.
        """
        revision = Revision(self._groups, delivery_id)
        marker_path = f"{self._receipts}/{delivery_id}.json"
        if files.read_json(self.spark, marker_path) is not None:
            return []
        dates = revision.partitions
        if not revision.committed:
            facts = with_event_counts(deduplicate_reports(reports), events, "full")
            self._facts.write_partition(facts, delivery_id)
            dates = add_counts(
                self._groups, self._changes(delivery_id), STACKED_KEY, delivery_id
            )
        if dates:
            self.marts.write(
                self._groups.read(dates).filter("survivor_count > 0"), dates
            )
        files.write_json(self.spark, marker_path, dates)
        return dates

    def _changes(self, delivery_id: str) -> DataFrame:
        """Compute a stored delivery's aggregate deltas relative to the committed deliveries."""
        new_facts = self._facts.read([delivery_id])
        committed_ids = list_revisions(self._groups)
        if not committed_ids:
            return self._grouped(new_facts)
        key_filter = KeyBloomFilter(new_facts, CROSS_DATE_KEYS)
        existing_facts = checkpoint_dataframe(
            candidates(self._facts, key_filter, committed_ids)
        )
        before = self._grouped(self._per_uid(existing_facts))
        after = self._grouped(self._per_uid(existing_facts.union(new_facts)))
        signed_counts = after.union(
            before.withColumns({name: -F.col(name) for name in MEASURES})
        )
        deltas = signed_counts.groupBy(*STACKED_KEY).agg(*sum_columns(MEASURES))
        return deltas.filter(" OR ".join(f"{name} <> 0" for name in MEASURES))

    def _per_uid(self, facts: DataFrame) -> DataFrame:
        # Event-only rows have null report columns, so they rank below any real report.
        columns = ["reg_date", "hardware", *self.marts.definitions.values()]
        return deduplicate_reports(
            facts, columns, aggregates={c: F.sum(c) for c in EVENT_COUNTS.names}
        )

    def _grouped(self, facts: DataFrame) -> DataFrame:
        # Drop event-only rows. Cleaned reports always have a `hardware` value, even if 'unknown'.
        return aggregate_facts(
            facts.filter("hardware IS NOT NULL"), self.marts.definitions
        )
