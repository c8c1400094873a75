"""Run metrics: six row counts for the full input, plus row counts per process date."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import row_count
from sparkmarts.operators.dedup import deduplicate_reports, find_duplicate_keys
from sparkmarts.operators.events import with_event_counts
from sparkmarts.operators.frames import cross_join_values
from sparkmarts.operators.marts import (
    STANDARD_DIMENSIONS,
    STANDARD_MARTS,
    MartDefinitions,
    build_classic_marts,
)
from sparkmarts.plans.audit import input_metrics, repeats_and_orphans
from sparkmarts.plans.inspection import partition_sizes
from sparkmarts.plans.scope import RunScope
from sparkmarts.plans.warehouse import Warehouse
from sparkmarts.runtime.parallel import run_concurrently
from sparkmarts.runtime.scratch import checkpoint_dataframe

# Metric names for the non-mart tables whose rows are counted per process date.
# Consumers look up metrics by name, so the misspelled one must not be corrected.
TABLE_METRICS = {
    "impressions_clean": "impressions_silver_rows_for_process_date",
    "events_clean": "events_for_proccesed_date",
    "duplicate_impression_uids": "duplicated_impression_uids_for_process_date",
    "deduplicated_impression_rows": "duplicated_impression_rows_for_process_date",
    "duplicate_event_pairs": "duplicated_event_pair_groups_for_process_date",
}

# Always 0: by definition, an event belongs to a date only if it has a matching impression.
DATE_ORPHANS_METRIC = "orphan_event_rows_for_process_date"


def count_stored_rows(warehouse: Warehouse, scope: RunScope) -> DataFrame:
    """Return partial `rows` counts that sum to the total per `table_name` and `process_date`."""
    row_counts = partition_sizes(
        map(warehouse.table, [*TABLE_METRICS, *warehouse.gold.tables]), scope
    )
    return row_counts.select(
        "table_name", scope.label("partition_value"), F.col("row_count").alias("rows")
    )


def expected_sizes(
    raw_impressions: DataFrame, events: DataFrame, scope: RunScope
) -> DataFrame:
    """Compute a run's expected `count_stored_rows` result using one narrow aggregation by uid."""
    deduplicated = deduplicate_reports(
        scope.clean_reports(raw_impressions),
        ["reg_date", *STANDARD_DIMENSIONS],
        scope.dedup_keys,
        {"reports": F.count("*")},
    )
    duplicate_tags = find_duplicate_keys(events, ["uid", "tag"], "copies").groupBy(
        "uid"
    )
    with_counts = with_event_counts(deduplicated, events)
    facts = checkpoint_dataframe(
        with_counts.join(duplicate_tags.agg(row_count("repeated_tags")), "uid", "left")
    )
    daily_counts = (
        scope.labelled(facts)
        .groupBy("process_date")
        .agg(
            F.expr("count(*) AS impressions_clean"),
            F.expr("sum(event_count) AS events_clean"),
            F.expr("count_if(reports > 1) AS duplicate_impression_uids"),
            F.expr("sum(reports - 1) AS deduplicated_impression_rows"),
            F.expr("sum(repeated_tags) AS duplicate_event_pairs"),
        )
    )
    marts = scope.labelled(build_classic_marts(facts)).withColumnRenamed(
        "mart", "table_name"
    )
    mart_counts = marts.groupBy("table_name", "process_date").agg(row_count("rows"))
    return mart_counts.unionByName(
        daily_counts.unpivot("process_date", None, "table_name", "rows")
    )


def compute_run_metrics(
    row_counts: DataFrame,
    input_counts: Mapping[str, int],
    scope: RunScope,
    marts: MartDefinitions,
) -> DataFrame:
    """Return `metric_name` and `metric_value` for each `process_date` in scope, even if empty."""
    metric_names = {**TABLE_METRICS, **{mart: f"{mart}_rows" for mart in marts}}
    table_metrics = row_counts.withColumnRenamed("table_name", "metric_name").replace(
        metric_names, subset="metric_name"
    )
    defaults = dict.fromkeys([*metric_names.values(), DATE_ORPHANS_METRIC], 0)
    values_sql = ", ".join(
        f"('{name}', {count}L)" for name, count in {**defaults, **input_counts}.items()
    )
    base_metrics = row_counts.sparkSession.sql(
        f"VALUES {values_sql} AS undated(metric_name, rows)"
    )
    return (
        table_metrics.unionByName(
            cross_join_values(base_metrics, "process_date", scope.labels)
        )
        .groupBy("process_date", "metric_name")
        .agg(F.expr("string(sum(rows)) AS metric_value"))
    )


def compute_dry_run_metrics(
    raw_impressions: DataFrame, events: DataFrame, scope: RunScope
) -> DataFrame:
    """Compute the metrics for a run over these inputs without writing its tables."""
    findings = repeats_and_orphans(raw_impressions, events)
    steps = [
        partial(expected_sizes, raw_impressions, events, scope),
        partial(input_metrics, raw_impressions, events, findings),
    ]
    row_counts, input_counts = run_concurrently(events.sparkSession, steps)
    return compute_run_metrics(row_counts, input_counts, scope, STANDARD_MARTS)
