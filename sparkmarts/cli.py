"""Command-line interface with one subcommand per scheduled or manual job."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from sparkmarts.operators.csv_lines import check_headers, damaged_lines
from sparkmarts.operators.marts import STANDARD_DIMENSIONS, define_marts
from sparkmarts.plans.bronze import append_bronze
from sparkmarts.plans.erasure import erase_uids
from sparkmarts.plans.export import export_preview, export_tables
from sparkmarts.plans.gate import QualityGate, QualityThresholds
from sparkmarts.plans.inspection import SAMPLE_ROWS, profile_columns
from sparkmarts.plans.nightly import OPEN_DATES, run_night
from sparkmarts.plans.repair import repair_dates
from sparkmarts.plans.runs import (
    DATES_PER_PASS,
    backfill_progress,
    run_backfill,
    run_daily,
)
from sparkmarts.plans.scope import ALL_DATES_LABEL, RunScope, date_range
from sparkmarts.plans.warehouse import SILVER_SCHEMAS, Warehouse
from sparkmarts.quality.reconciliation import reconcile_warehouse
from sparkmarts.queries.catalog import all_queries
from sparkmarts.runtime.settings import session_builder
from sparkmarts.schemas import EVENTS, IMPRESSIONS, LOADED_EVENTS, LOADED_IMPRESSIONS
from sparkmarts.sources.feeds import stream_parquet, stream_text
from sparkmarts.sources.inputs import (
    CsvByNameSource,
    CsvSource,
    LineTableSource,
    ParquetSource,
)
from sparkmarts.sources.text_files import read_lines
from sparkmarts.streaming.job import union_feeds
from sparkmarts.streaming.layers import CsvToBronze, MartsStream

log = logging.getLogger(__name__)

_SOURCES = {
    "csv": CsvSource,
    "csv-by-name": CsvByNameSource,
    "parquet": ParquetSource,
    "lines": LineTableSource,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in `argv`, which defaults to the command-line arguments."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sparkmarts").setLevel(logging.INFO)
    spark = (
        SparkSession.getActiveSession() or session_builder("sparkmarts").getOrCreate()
    )
    args.run(spark, args)


def _run_daily(spark: SparkSession, args: Namespace) -> None:
    """Build all layers for one process date, or for the full history if no date is given."""
    warehouse = run_daily(
        spark, process_date=args.process_date, **_build_run_kwargs(args)
    )
    metrics = warehouse.quality["run_metrics"].read(
        [str(args.process_date or ALL_DATES_LABEL)]
    )
    for metric in sorted(
        metrics.select("process_date", "metric_name", "metric_value").collect()
    ):
        log.info("%s %s=%s", *metric)


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Build all layers for each date in a range."""
    warehouse = run_backfill(
        spark,
        first_date=args.first_date,
        last_date=args.last_date,
        resume=args.resume,
        dates_per_pass=args.dates_per_pass,
        **_build_run_kwargs(args),
    )
    progress = backfill_progress(warehouse, args.first_date, args.last_date)
    for row in sorted(progress.collect()):
        log.info(
            "%s: attempt %s stored %d impressions, %d events and %d mart rows", *row
        )


def _run_gated_backfill(spark: SparkSession, args: Namespace) -> None:
    """Run a backfill, publishing marts only for dates that pass the quality checks."""
    kwargs = _build_run_kwargs(args)
    gate = QualityGate(spark, kwargs.pop("folder"), kwargs.pop("marts"))
    thresholds = QualityThresholds(
        args.min_rows, args.max_loser_share, args.max_volume_change
    )
    for failed_date in gate.run(
        first_date=args.first_date,
        last_date=args.last_date,
        limits=thresholds,
        **kwargs,
    ):
        log.warning("%s is held back; see %s", failed_date, gate.checks.path)


def _run_append(spark: SparkSession, args: Namespace) -> None:
    """Idempotently append a delivery to bronze for subsequent runs."""
    sources = map(_SOURCES[args.format], [args.impressions, args.events])
    append_bronze(_create_warehouse(spark, args), *sources, args.delivery)


def _run_nightly(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load both Parquet feeds into bronze and rebuild the most recent dates."""
    feeds = (
        spark.read.schema(LOADED_IMPRESSIONS).parquet(args.impressions),
        spark.read.schema(LOADED_EVENTS).parquet(args.events),
    )
    warehouse = _create_warehouse(spark, args)
    run_night(
        warehouse,
        *feeds,
        args.night,
        args.open_dates,
        keep_null_keys=args.keep_null_keys,
    )


def _run_reconcile(spark: SparkSession, args: Namespace) -> None:
    """Print the dates whose counts don't reconcile across the warehouse layers."""
    scope = RunScope(date_range(args.first_date, args.last_date))
    mismatches = reconcile_warehouse(_create_warehouse(spark, args), scope).filter(
        "NOT balanced"
    )
    mismatches.orderBy("reg_date", "mart").show(len(scope.dates) * len(args.dimensions))


def _run_repair(spark: SparkSession, args: Namespace) -> None:
    """Compare the warehouse layers with bronze and rebuild the partitions that differ."""
    dates = args.first_date, args.last_date
    report = repair_dates(
        _create_warehouse(spark, args), *dates, keep_null_keys=args.keep_null_keys
    )
    for row in sorted(
        report.filter("repaired").drop("rows_before", "repaired").collect()
    ):
        log.warning("Repaired %s on %s: %d rows missing, %d surplus, now %d", *row)


def _run_erase(spark: SparkSession, args: Namespace) -> None:
    """Delete the uids listed in a Parquet table from all layers and recompute marts and metrics."""
    requests = spark.read.parquet(args.uids)
    row_counts = erase_uids(
        _create_warehouse(spark, args), requests, keep_null_keys=args.keep_null_keys
    )
    for row in sorted(
        row_counts.groupBy("table_name").sum("rows_before", "rows_after").collect()
    ):
        log.info("%s had %d rows and has %d", *row)


def _run_check_csv(spark: SparkSession, args: Namespace) -> None:
    """Print the CSV files a run would skip and the malformed lines that would lose data."""
    for path, schema in [(args.impressions, IMPRESSIONS), (args.events, EVENTS)]:
        lines = read_lines(spark, path)
        check_headers(lines, schema).filter("status <> 'ok'").show(
            args.rows, truncate=False
        )
        malformed_lines = damaged_lines(lines, schema).orderBy("source_file", "line_no")
        malformed_lines.show(args.rows, truncate=False)


def _run_bronze_stream(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming impression CSV files into bronze, loading each exactly once."""
    raw_stream = stream_text(spark, args.impressions)
    CsvToBronze(spark, args.folder).start(raw_stream, args.every).awaitTermination()


def _run_marts_stream(spark: SparkSession, args: Namespace) -> None:
    """Update the marts by streaming Parquet files from two landing directories."""
    feeds = union_feeds(
        stream_parquet(spark, args.impressions, LOADED_IMPRESSIONS),
        stream_parquet(spark, args.events, LOADED_EVENTS),
    )
    MartsStream(spark, args.folder).start(feeds, args.every).awaitTermination()


def _run_export(spark: SparkSession, args: Namespace) -> None:
    """Export warehouse tables as CSV with a header, sorted by date."""
    tables = list(map(_create_warehouse(spark, args).table, args.tables))
    if args.limit is None:
        export_tables(spark, tables, args.to)
        return
    for table in tables:
        sort_columns = [table.partition_by] if table.partition_by else []
        export_preview(table, args.to, sort_columns, args.limit)


def _run_inspect(spark: SparkSession, args: Namespace) -> None:
    """Print a warehouse table's columns, row count, null counts and sample rows."""
    df = _create_warehouse(spark, args).table(args.table).read()
    profile_columns(df).show(len(df.columns), truncate=False)
    (df.orderBy(*args.order_by) if args.order_by else df).show(
        args.rows, truncate=False
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a data directory."""
    result = all_queries()[args.name](spark, args.data)
    if args.to:
        result.write.parquet(args.to)
    else:
        result.show(args.rows, truncate=False)


def _build_run_kwargs(args: Namespace) -> dict:
    return {
        "impressions": _SOURCES[args.format](args.impressions),
        "events": _SOURCES[args.format](args.events),
        "folder": args.warehouse,
        "refresh_bronze": args.refresh,
        "marts": define_marts(*args.dimensions),
        "keep_null_keys": args.keep_null_keys,
    }


def _create_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, define_marts(*args.dimensions))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "sparkmarts", description="Daily advertising marts on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(run=handler)
        return subparser

    input_options = ArgumentParser(add_help=False)
    input_options.add_argument(
        "--impressions", required=True, help="a file, folder or pattern"
    )
    input_options.add_argument(
        "--events", required=True, help="a file, folder or pattern"
    )
    source_options = ArgumentParser(add_help=False, parents=[input_options])
    source_options.add_argument(
        "--format", choices=_SOURCES, default="csv", help="of both inputs"
    )
    warehouse_options = ArgumentParser(add_help=False)
    warehouse_options.add_argument(
        "--warehouse", required=True, help="folder that holds the layers"
    )
    warehouse_options.add_argument(
        "--dimensions", nargs="+", default=STANDARD_DIMENSIONS, help="one per mart"
    )
    build_options = ArgumentParser(add_help=False, parents=[warehouse_options])
    build_options.add_argument(
        "--keep-null-keys",
        action="store_true",
        help="let groups with a missing key keep events",
    )
    run_options = ArgumentParser(
        add_help=False, parents=[source_options, build_options]
    )
    run_options.add_argument(
        "--refresh", action="store_true", help="load bronze again from the inputs"
    )
    date_options = ArgumentParser(add_help=False)
    date_options.add_argument("--first-date", type=date.fromisoformat, required=True)
    date_options.add_argument("--last-date", type=date.fromisoformat, required=True)

    daily_parser = add_command("daily", _run_daily, run_options)
    daily_parser.add_argument(
        "--process-date", type=date.fromisoformat, help="yyyy-MM-dd"
    )

    backfill_parser = add_command("backfill", _run_backfill, run_options, date_options)
    backfill_parser.add_argument(
        "--resume", action="store_true", help="skip dates that are complete"
    )
    backfill_parser.add_argument("--dates-per-pass", type=int, default=DATES_PER_PASS)

    gated_parser = add_command("gated", _run_gated_backfill, run_options, date_options)
    for threshold in fields(QualityThresholds):
        option = f"--{threshold.name.replace('_', '-')}"
        gated_parser.add_argument(
            option, type=threshold.type, default=threshold.default
        )

    append_parser = add_command(
        "append", _run_append, source_options, warehouse_options
    )
    append_parser.add_argument(
        "--delivery", required=True, help="a name, under which it counts once"
    )

    nightly_parser = add_command("night", _run_nightly, input_options, build_options)
    nightly_parser.add_argument(
        "--night", type=date.fromisoformat, required=True, help="yyyy-MM-dd"
    )
    nightly_parser.add_argument(
        "--open-dates", type=int, default=OPEN_DATES, help="how many to rebuild"
    )

    add_command("reconcile", _run_reconcile, warehouse_options, date_options)
    add_command("repair", _run_repair, build_options, date_options)
    erase_parser = add_command("erase", _run_erase, build_options)
    erase_parser.add_argument(
        "--uids", required=True, help="Parquet table with a column uid"
    )

    check_parser = add_command("check-csv", _run_check_csv, input_options)
    check_parser.add_argument(
        "--rows", type=int, default=SAMPLE_ROWS, help="most findings to print"
    )

    stream_options = ArgumentParser(add_help=False)
    stream_options.add_argument(
        "--folder", required=True, help="for the tables and the stream's progress"
    )
    stream_options.add_argument(
        "--every", help="such as '5 minutes'; by default, catch up and stop"
    )
    add_command("live-marts", _run_marts_stream, input_options, stream_options)
    live_bronze_parser = add_command("live-bronze", _run_bronze_stream, stream_options)
    live_bronze_parser.add_argument(
        "--impressions", required=True, help="landing folder of CSV files"
    )

    export_parser = add_command("export", _run_export, warehouse_options)
    export_parser.add_argument("--to", required=True, help="folder for the exports")
    export_parser.add_argument("--tables", nargs="+", default=list(SILVER_SCHEMAS))
    export_parser.add_argument(
        "--limit", type=int, help="export only this many rows of each table"
    )

    inspect_parser = add_command("inspect", _run_inspect, warehouse_options)
    inspect_parser.add_argument("table")
    inspect_parser.add_argument("--rows", type=int, default=SAMPLE_ROWS)
    inspect_parser.add_argument("--order-by", nargs="+", metavar="COLUMN")

    query_options = ArgumentParser(add_help=False)
    query_options.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )
    query_options.add_argument(
        "--to", help="new folder for the whole result as Parquet"
    )
    query_options.add_argument(
        "--rows", type=int, default=20, help="rows to print, without --to"
    )
    query_parsers = add_command("query", _run_query).add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query in all_queries().items():
        query_parsers.add_parser(
            name, parents=[query_options], help=query.__doc__, description=query.__doc__
        )
    return parser
