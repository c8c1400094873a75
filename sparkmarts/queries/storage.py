"""Queries that ingest, compact, export and profile stored tables."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmarts.operators.events import attach_events
from sparkmarts.operators.frames import union_with_labels, union_all
from sparkmarts.operators.marts import (
    STANDARD_DIMENSIONS,
    build_classic_marts,
    stack_marts,
)
from sparkmarts.operators.skew import lookup_join
from sparkmarts.plans import export
from sparkmarts.plans.bronze import load_bronze
from sparkmarts.plans.compaction import compact_by_date, summarize_layout_by_date
from sparkmarts.plans.deliveries import IncrementalBronzeLoader, get_file_arrival_times
from sparkmarts.plans.inspection import SAMPLE_ROWS, profile_columns
from sparkmarts.plans.warehouse import MartTables, Warehouse
from sparkmarts.queries.dataset import Dataset
from sparkmarts.runtime.scratch import checkpoint_dataframe, new_folder
from sparkmarts.schemas import COUNT_COLUMNS, IMPRESSIONS

# Cutoff for the first incremental load, which only includes files that arrived before this time.
FIRST_LOAD_TIME = datetime(2021, 8, 13, tzinfo=UTC)


def bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both inputs into bronze twice and return its rows. The second load reuses the first."""
    inputs = Dataset(spark, data_dir).extract()
    warehouse = Warehouse(spark, new_folder(spark, "warehouse"))
    load_bronze(warehouse, *inputs)
    load_bronze(warehouse, *inputs)
    bronze_rows = union_all(table.read() for table in warehouse.bronze.values())
    return bronze_rows.select(*IMPRESSIONS.names, "tag", "ingestion_ts", "source_file")


def bronze_append_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load early files, then all files twice; return which load ingested each."""
    data = Dataset(spark, data_dir)
    feeds = data.raw("impression_feed"), data.raw("event_feed")
    loader = IncrementalBronzeLoader(spark, new_folder(spark, "bronze"))
    loader.append(*map(partial(_filter_files_arrived_before, FIRST_LOAD_TIME), feeds))
    loader.append(*feeds)
    loader.append(*feeds)
    return loader.loaded_files()


def compact_impressions_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the extract and feed into one cleaned table by date; return row and file counts."""
    data = Dataset(spark, data_dir)
    sources = {"extract": data.raw("impressions"), "feed": data.raw("impression_feed")}
    table = compact_by_date(spark, sources, new_folder(spark, "compacted"))
    return summarize_layout_by_date(table, list(sources))


def export_silver_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both silver tables, export them in full as date-ordered CSV, and read the CSV back."""
    data = Dataset(spark, data_dir)
    silver = Warehouse(spark, new_folder(spark, "warehouse")).silver
    silver["impressions_clean"].overwrite(data.survivors())
    deduped_impressions = silver["impressions_clean"].read()
    silver["events_clean"].overwrite(attach_events(data.events(), deduped_impressions))
    export_folder = new_folder(spark, "export")
    export.export_tables(spark, silver.values(), export_folder)
    exported = {
        name: export.read_export(table, export_folder) for name, table in silver.items()
    }
    return union_with_labels(exported, "table_name")


def export_mart_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts, export the first rows of each as CSV, and read them back in order."""
    marts = _write_marts(Dataset(spark, data_dir))
    export_folder = new_folder(spark, "previews")
    export.export_mart_previews(marts, export_folder)
    previews = {
        name: export.read_export(table, export_folder)
        for name, table in marts.tables.items()
    }
    # Each preview is one small file read sequentially by one task, so the IDs follow file order.
    row_id = F.monotonically_increasing_id()
    rows = stack_marts(previews, marts.definitions).withColumn("place", row_id)
    row_no = F.row_number().over(Window.partitionBy("mart").orderBy("place"))
    return rows.select(
        "mart", row_no.alias("row_no"), "reg_date", "dim_value", *COUNT_COLUMNS
    )


def inspect_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load bronze, export a 100-row preview of the impressions table, and profile the table."""
    warehouse = Warehouse(spark, new_folder(spark, "warehouse"))
    load_bronze(warehouse, *Dataset(spark, data_dir).extract())
    bronze = warehouse.bronze["impressions"]
    export.export_preview(bronze, f"{warehouse.folder}/preview", limit=SAMPLE_ROWS)
    return profile_columns(bronze.read())


def inspect_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the marts and return row and null counts for each stored column."""
    marts = _write_marts(Dataset(spark, data_dir))
    profiles = {
        name: profile_columns(table.read()) for name, table in marts.tables.items()
    }
    return union_with_labels(profiles, "mart").drop("column_no", "data_type")


def _filter_files_arrived_before(time: datetime, feed: DataFrame) -> DataFrame:
    early_files = checkpoint_dataframe(
        get_file_arrival_times(feed).filter(F.col("arrived_ts") < time)
    )
    return lookup_join(feed, early_files, ["source_file"], "left_semi")


def _write_marts(data: Dataset) -> MartTables:
    marts = MartTables(data.spark, new_folder(data.spark, "gold"))
    marts.write(
        build_classic_marts(data.counted_survivors("reg_date", *STANDARD_DIMENSIONS))
    )
    return marts
