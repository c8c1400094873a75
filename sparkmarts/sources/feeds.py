"""Streaming readers for landing directories."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from sparkmarts.sources import files
from sparkmarts.sources.inputs import require_path
from sparkmarts.sources.text_files import add_file_metadata

# By default Spark ignores files more than a week older than the newest one it has seen, but a
# copied file can arrive at any time with its original modification time.
_MAX_FILE_AGE = "365000d"


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from `path`, oldest first, with an explicit schema.

    By default, each micro-batch includes every file that has arrived since the previous one.
    """
    return (
        _create_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(_resolve_stream_path(spark, path))
    )


def stream_text(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from `path` with the `add_file_metadata` columns. Files never span batches."""
    return add_file_metadata(
        _create_stream_reader(spark, files_per_batch).text(
            _resolve_stream_path(spark, path)
        ),
        path,
    )


def _create_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch is None:
        return reader
    return reader.option("maxFilesPerTrigger", files_per_batch)


def _resolve_stream_path(spark: SparkSession, path: str) -> str:
    """Convert a single-file path to a glob, since Spark only streams directories and globs."""
    require_path(spark, path)
    return f"{path[:-1]}[{path[-1]}]" if files.is_file(spark, path) else path
