"""Compact many small deliveries into one cleaned table partitioned by date."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import row_count, sum_columns
from sparkmarts.operators.cleaning import clean_impressions
from sparkmarts.operators.frames import join_null_safe, union_with_labels
from sparkmarts.schemas import CLEAN_IMPRESSIONS, IMPRESSIONS, STRING, schema_of
from sparkmarts.sources.tables import ROWS_PER_FILE, Table


def compact_by_date(
    spark: SparkSession,
    sources: Mapping[str, DataFrame],
    output_dir: str,
    rows_per_file: int = ROWS_PER_FILE,
) -> Table:
    """Clean the raw impressions in `sources` and write `impressions_by_date` to `output_dir`.

    The `origin` column records each row's source. The file count scales with the size of each
    date: a small date gets a single file, and a large one is written by many tasks.
    """
    raw = {name: df.selectExpr(*IMPRESSIONS.names) for name, df in sources.items()}
    reports = clean_impressions(union_with_labels(raw, "origin"))
    file_counts = reports.groupBy("reg_date").agg(
        F.expr(f"ceil(count(*) / {rows_per_file}) AS files")
    )
    # Include the input partition ID in the hash so that exact duplicates are distributed too.
    file_no = F.expr("pmod(xxhash64(uid, reg_time, spark_partition_id()), files)")
    # Safe to broadcast: one row per calendar date.
    joined = join_null_safe(reports, F.broadcast(file_counts), ["reg_date"], "inner")
    repartitioned = joined.withColumn("file_no", file_no).repartition(
        "reg_date", "file_no"
    )
    schema = schema_of(CLEAN_IMPRESSIONS, origin=STRING)
    table = Table(spark, f"{output_dir}/impressions_by_date", schema, "reg_date")
    table.overwrite(repartitioned, rebalance=False)
    return table


def summarize_layout_by_date(table: Table, origins: list[str]) -> DataFrame:
    """Return `file_count` and each origin's `<origin>_rows` per date of a compacted table."""
    count_cols = [f"{origin}_rows" for origin in origins]
    count_exprs = [
        F.expr(f"count_if(origin = '{origin}') AS {origin}_rows") for origin in origins
    ]
    by_file = (
        table.read().withColumn("file", F.input_file_name()).groupBy("reg_date", "file")
    )
    return (
        by_file.agg(*count_exprs)
        .groupBy("reg_date")
        .agg(*sum_columns(count_cols), row_count("file_count"))
    )
