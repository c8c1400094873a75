"""Helpers for writing files directly from tasks, for formats that Spark has no writer for.

Each task attempt writes to unique file names and returns them as rows. Spark commits those rows as
the directory's *manifest*, and readers use only the files it lists. Orphaned files from failed or
speculative attempts are therefore never read, and nothing needs to be renamed or deleted.
"""

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from sparkmarts.sources import files


def prepare_output_folder(spark: SparkSession, path: str) -> str:
    """Return the output directory's URL. Raise FileExistsError if it holds a committed result."""
    if files.exists(spark, f"{path}/manifest/_SUCCESS"):
        raise FileExistsError(f"Already written: {path}")
    return files.url(spark, path)


def new_file_name(file_index: int) -> str:
    """Return a file name unique to this task attempt. Names sort by partition, then file index."""
    task_context = TaskContext.get()
    return f"part-{task_context.partitionId():010d}-{file_index:06d}-{task_context.taskAttemptId()}"


def create_file(folder_url: str, name: str) -> pa.NativeFile:
    """Open a file for writing without compression, regardless of its extension."""
    file_system, folder = FileSystem.from_uri(folder_url)
    file_system.create_dir(folder)
    return file_system.open_output_stream(
        f"{folder}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(folder_url: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reading."""
    file_system, folder = FileSystem.from_uri(folder_url)
    return file_system.open_input_file(f"{folder}/{name}")


def commit_manifest(manifest: DataFrame, path: str) -> None:
    """Run the tasks that write the files, and commit their output rows as the manifest."""
    manifest.write.mode("append").parquet(f"{path}/manifest")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest, one row per file. Raise FileNotFoundError if it was never committed."""
    if not files.exists(spark, f"{path}/manifest/_SUCCESS"):
        raise FileNotFoundError(f"Not written, or not to the end: {path}")
    return spark.read.parquet(f"{path}/manifest")


def repartition_by_file(manifest: DataFrame) -> DataFrame:
    """Repartition a manifest by file, since each small row represents a whole file to process."""
    return manifest.repartitionByRange(max(manifest.count(), 1), "file")
