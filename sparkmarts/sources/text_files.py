"""Read text files with file names and line numbers, without forcing a file into a single task."""

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkmarts.operators.skew import lookup_join
from sparkmarts.runtime.scratch import checkpoint_dataframe
from sparkmarts.sources import files


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a text file, directory or glob into the `schemas.LINES` schema."""
    return add_line_numbers(add_file_metadata(spark.read.text(path), path))


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Return each text file's `file_path`, name (`source_file`) and first line (`header`)."""
    first_splits = spark.read.text(path).filter("_metadata.file_block_start = 0")
    lines = first_splits.selectExpr("_metadata.file_path", "value AS header")
    # For a single file, read only the first line. Otherwise, get all headers in one scan.
    if files.is_file(spark, path) and (line := lines.first()):
        headers = spark.sql(
            "SELECT :file_path AS file_path, :header AS header", line.asDict()
        )
    else:
        indexed = lines.withColumn("place", F.monotonically_increasing_id())
        headers = indexed.groupBy("file_path").agg(
            F.min_by("header", "place").alias("header")
        )
    return headers.withColumn(
        "source_file", _file_name(spark, F.col("file_path"), path)
    )


def add_file_metadata(df: DataFrame, path: str) -> DataFrame:
    """Add each line's source file and split offset to a batch or streaming text scan of `path`."""
    return df.select(
        _file_name(df.sparkSession, F.col("_metadata.file_path"), path).alias(
            "source_file"
        ),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("line_text"),
    )


def add_line_numbers(df: DataFrame) -> DataFrame:
    """Add `line_no` to the output of `add_file_metadata`, which must still be in read order.

    Lines within a split get consecutive IDs, which are converted to line numbers using the file's
    cumulative split sizes. Checkpointing ensures that both steps see the same IDs.
    """
    lines = checkpoint_dataframe(df.withColumn("id", F.monotonically_increasing_id()))
    split_key = ["source_file", "split_start"]
    sizes = lines.groupBy(*split_key).agg(
        F.count("*").alias("lines"), F.max("id").alias("last_id")
    )
    last_line_no = F.sum("lines").over(
        Window.partitionBy("source_file").orderBy("split_start")
    )
    offsets = sizes.select(*split_key, (last_line_no - F.col("last_id")).alias("shift"))
    lines_with_offset = lookup_join(
        lines, checkpoint_dataframe(offsets), split_key, "inner"
    )
    return lines_with_offset.selectExpr(
        "source_file", "id + shift AS line_no", "line_text"
    )


def _file_name(spark: SparkSession, url: Column, path: str) -> Column:
    """Return the file path relative to the non-glob prefix of `path`, or else its base name."""
    base_path = re.sub(r"[^/]*[*?\[{].*", "", path) or "."
    folder = files.url_path(spark, base_path).rstrip("/") + "/"
    relative_path = F.substr(url, F.instr(url, folder) + len(folder))
    encoded = F.when(url.contains(folder), relative_path).otherwise(
        F.substring_index(url, "/", -1)
    )
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
