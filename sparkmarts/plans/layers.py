"""Build the silver tables, marts, quality tables and run metrics from bronze.

Regardless of the number of dates in scope, reports are ranked once and events are joined to the
deduplicated impressions once. Every table is derived from these two results. Reports with a unique
uid need no deduplication and go from bronze to silver without a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmarts.operators.cleaning import clean_events
from sparkmarts.operators.dedup import rank_reports
from sparkmarts.operators.events import attach_events, prefilter_join_inputs
from sparkmarts.operators.frames import cross_join_values, union_all
from sparkmarts.operators.key_filter import might_contain_uid
from sparkmarts.operators.marts import apply_classic_rules, aggregate_silver
from sparkmarts.operators.skew import expand_counts
from sparkmarts.plans import metrics
from sparkmarts.plans.audit import InputAudit, audit_bronze
from sparkmarts.plans.scope import RunScope
from sparkmarts.plans.warehouse import Warehouse
from sparkmarts.runtime.parallel import run_concurrently
from sparkmarts.runtime.scratch import (
    checkpoint_dataframe,
    drop_materialized,
    materialize,
)
from sparkmarts.schemas import EVENTS, IMPRESSIONS
from sparkmarts.sources.tables import ROWS_PER_FILE


@dataclass(frozen=True)
class LayerBuilder:
    """Single-use builder that writes all tables downstream of bronze for one run scope."""

    warehouse: Warehouse
    scope: RunScope
    keep_null_keys: bool = False

    def prepare(self) -> DataFrame:
        """Precompute and return the ranked reports that `build` reuses. Modifies no tables."""
        return self._ranked

    def build(self) -> None:
        """Overwrite the scope in every table, then write metrics based on the stored rows."""
        audit = self._audit
        self._together(self._store_orphans, self._deduplicate)
        drop_materialized(self._ranked)
        row_counts = metrics.count_stored_rows(self.warehouse, self.scope)
        marts = self.warehouse.gold.definitions
        self._store(
            "run_metrics",
            metrics.compute_run_metrics(row_counts, audit.metrics, self.scope, marts),
        )

    @cached_property
    def _audit(self) -> InputAudit:
        return audit_bronze(self.warehouse)

    def _reports(self, uid_filter: Column) -> DataFrame:
        raw = self.warehouse.bronze["impressions"].read().selectExpr(*IMPRESSIONS.names)
        return self.scope.clean_reports(raw.filter(uid_filter))

    @cached_property
    def _may_have_rivals(self) -> Column:
        return might_contain_uid(self._audit.repeated_uids)

    @cached_property
    def _ranked(self) -> DataFrame:
        """Ranked reports, materialized by `fate` so later steps can prune partitions and columns."""
        ranked = rank_reports(
            self._reports(self._may_have_rivals), self.scope.dedup_keys
        )
        return materialize(
            ranked.selectExpr("*", "if(_dedup_rank = 1, 'won', 'lost') AS fate"), "fate"
        )

    @cached_property
    def _survivors(self) -> DataFrame:
        return self._stored("impressions_clean")

    @cached_property
    def _attached(self) -> DataFrame:
        """Events and duplicate event pairs (with `event_count`), joined to silver impressions."""
        raw = self.warehouse.bronze["events"].read().selectExpr(*EVENTS.names)
        events = union_all([clean_events(raw), self._audit.repeated_pairs])
        dimensions = sorted(set(self.warehouse.gold.definitions.values()))
        return checkpoint_dataframe(
            attach_events(*prefilter_join_inputs(events, self._survivors), dimensions)
        )

    @property
    def _events(self) -> DataFrame:
        return self._attached.filter("event_count IS NULL").drop("event_count")

    @cached_property
    def _marts(self) -> DataFrame:
        definitions = self.warehouse.gold.definitions
        aggregates = aggregate_silver(self._survivors, self._events, definitions)
        marts = (
            aggregates
            if self.keep_null_keys
            else apply_classic_rules(aggregates, definitions)
        )
        return checkpoint_dataframe(marts)

    def _deduplicate(self) -> None:
        duplicates = self._ranked.filter("fate = 'lost'")
        self._together(self._store_survivors, partial(self._store_losers, duplicates))

    def _store_survivors(self) -> None:
        """Write silver impressions first, so the marts derived from them are never newer."""
        unique_reports = self._reports(~self._may_have_rivals)
        top_ranked = self._ranked.filter("fate = 'won'").select(unique_reports.columns)
        self._store("impressions_clean", unique_reports.union(top_ranked), gather=False)
        duplicate_pairs = self._attached.filter("event_count IS NOT NULL")
        self._together(
            lambda: self.warehouse.gold.write_settled(self._marts, self.scope.dates),
            partial(self._store, "events_clean", self._events, gather=False),
            partial(self._store, "duplicate_event_pairs", duplicate_pairs),
        )

    def _store_losers(self, duplicates: DataFrame) -> None:
        self._store("deduplicated_impression_rows", duplicates, gather=False)
        by_uid = self._stored("deduplicated_impression_rows").groupBy(
            "process_date", "uid"
        )
        max_rank = F.max("_dedup_rank").alias("impression_count")
        self._store("duplicate_impression_uids", by_uid.agg(max_rank))

    def _store_orphans(self) -> None:
        """Write all orphan events under every process date, since they have no date of their own."""
        audit = self._audit
        process_dates = self.scope.labels
        num_tasks = (
            audit.metrics["total_orphan_events"] * len(process_dates) // ROWS_PER_FILE
            + 1
        )
        orphan_counts = cross_join_values(audit.orphans, "process_date", process_dates)
        orphans = expand_counts(
            orphan_counts, "copies", num_tasks, cluster_by="process_date"
        )
        self.warehouse.quality["orphan_events"].replace(
            orphans, process_dates, rebalance=False
        )

    def _store(self, table_name: str, df: DataFrame, *, gather: bool = True) -> None:
        """Overwrite the scope in a table. Use `gather=False` to skip rebalancing large tables."""
        table = self.warehouse.run_tables[table_name]
        partitions = self.scope.partitions_of(table)
        # A single-partition write needs no shuffle to keep the file count low.
        is_multi_partition = partitions is None or len(partitions) > 1
        table.replace(
            self.scope.labelled(df), partitions, rebalance=gather and is_multi_partition
        )

    def _stored(self, table_name: str) -> DataFrame:
        """Read the scope back from a table, so later steps benefit from column pruning."""
        table = self.warehouse.run_tables[table_name]
        return table.read(self.scope.partitions_of(table))

    def _together(self, *steps: Callable[[], object]) -> list:
        return run_concurrently(self.warehouse.spark, steps)
