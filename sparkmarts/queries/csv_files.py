"""Queries that validate and parse the archived CSV files."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkmarts.operators.csv_lines import check_headers, damaged_lines, parse_lines
from sparkmarts.operators.frames import union_with_labels
from sparkmarts.queries.dataset import Dataset
from sparkmarts.runtime.scratch import new_folder
from sparkmarts.schemas import EVENTS, IMPRESSIONS
from sparkmarts.sources.tables import Table


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each file's header allows its columns to be read by position."""
    results = _apply_to_both_inputs(Dataset(spark, data_dir), check_headers)
    return results.select(
        "input_name", "source_file", "status", "missing_columns", "data_lines"
    )


def read_impressions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the impression files that have a valid header."""
    return parse_lines(Dataset(spark, data_dir).raw("impression_lines"), IMPRESSIONS)


def read_events_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the event files that have a valid header."""
    return parse_lines(Dataset(spark, data_dir).raw("event_lines"), EVENTS)


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a quality table of malformed lines that would silently lose data when loaded."""
    malformed = _apply_to_both_inputs(Dataset(spark, data_dir), damaged_lines)
    table = Table(
        spark,
        f"{new_folder(spark, 'quality')}/bad_lines",
        malformed.schema,
        "input_name",
    )
    table.overwrite(malformed)
    return table.read()


def _apply_to_both_inputs(
    data: Dataset, check: Callable[[DataFrame, StructType], DataFrame]
) -> DataFrame:
    results = {
        "impressions": check(data.raw("impression_lines"), IMPRESSIONS),
        "events": check(data.raw("event_lines"), EVENTS),
    }
    return union_with_labels(results, "input_name")
