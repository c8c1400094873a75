"""Reconciliation of mart counts against the upstream layers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import row_count, sum_columns
from sparkmarts.operators.frames import cross_join_values, union_all
from sparkmarts.operators.marts import STANDARD_MARTS
from sparkmarts.plans.scope import RunScope
from sparkmarts.plans.warehouse import Warehouse
from sparkmarts.schemas import EVENT_TAGS

_TOTAL_EVENTS_SQL = " + ".join(EVENT_TAGS)
_RECONCILED_COLUMNS = (
    "clean_rows",
    "loser_rows",
    "silver_rows",
    "silver_uids",
    "counted_events",
    "mart_impressions",
    "mart_events",
)


def reconcile_layers(
    reports: DataFrame, silver_aggregates: DataFrame, marts: DataFrame
) -> DataFrame:
    """Reconcile counts from cleaned reports to the stacked `marts`, per standard mart and date.

    `silver_aggregates` is the output of `aggregate_facts`, which preserves all counts. A date is
    `balanced` if the mart's impression and event counts match silver exactly. This detects data
    dropped by the mart logic; for data missing from stored tables, see `reconcile_warehouse`.
    """
    clean_counts = reports.groupBy("reg_date").agg(
        row_count("clean_rows"), row_count("loser_rows")
    )
    silver_counts = silver_aggregates.selectExpr(
        "mart",
        "reg_date",
        "-survivor_count AS loser_rows",
        "survivor_count AS silver_rows",
        "impression_count AS silver_uids",
        f"{_TOTAL_EVENTS_SQL} AS counted_events",
    )
    return _reconcile_counts(
        [cross_join_values(clean_counts, "mart", list(STANDARD_MARTS)), silver_counts],
        marts,
    )


def reconcile_warehouse(warehouse: Warehouse, scope: RunScope) -> DataFrame:
    """Reconcile the layers within a run's scope, reading each count from its own stored table.

    In addition to the checks in `reconcile_layers`, a date is unbalanced if its silver rows and
    dropped duplicates don't add up to its bronze reports.
    """

    def read_in_scope(name: str) -> DataFrame:
        table = warehouse.table(name)
        return table.read(scope.partitions_of(table))

    count_specs = [
        (
            scope.clean_reports(warehouse.bronze["impressions"].read()),
            [row_count("clean_rows")],
        ),
        (read_in_scope("deduplicated_impression_rows"), [row_count("loser_rows")]),
        (
            read_in_scope("impressions_clean"),
            [row_count("silver_rows"), F.expr("count(uid) silver_uids")],
        ),
        (
            read_in_scope("events_clean"),
            [F.expr(f"count_if(tag IN {EVENT_TAGS}) AS counted_events")],
        ),
    ]
    layer_counts = union_all(
        df.groupBy("reg_date").agg(*exprs) for df, exprs in count_specs
    )
    marts = warehouse.gold
    return _reconcile_counts(
        [cross_join_values(layer_counts, "mart", list(marts.tables))],
        marts.read(scope.dates),
    )


def _reconcile_counts(layer_counts: Sequence[DataFrame], marts: DataFrame) -> DataFrame:
    gold_counts = marts.selectExpr(
        "mart",
        "reg_date",
        "impression_count AS mart_impressions",
        f"{_TOTAL_EVENTS_SQL} AS mart_events",
    )
    totals = (
        union_all([*layer_counts, gold_counts])
        .groupBy("mart", "reg_date")
        .agg(*sum_columns(_RECONCILED_COLUMNS))
        .fillna(0)
    )
    return totals.selectExpr(
        "*",
        """clean_rows = loser_rows + silver_rows AND mart_impressions = silver_uids
           AND mart_events = counted_events AS balanced""",
    )
