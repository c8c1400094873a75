"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# The path of each DataFrame returned by `materialize`. Only these can be dropped.
_SCRATCH_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# The tables materialized during the current `materialize_step` call.
_STEP_TABLES: ContextVar[list[DataFrame]] = ContextVar("step_tables")


def get_scratch_folder(spark: SparkSession) -> str:
    """Return the scratch folder shared by all executors, as set by `spark.checkpoint.dir`.

    Only a local session may omit the setting; it falls back to a temporary folder.
    """
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if folder is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="sparkmarts-")
    if checkpoint_dir is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the scratch folder."""
    return f"{get_scratch_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the scratch folder, truncating its lineage."""
    get_scratch_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `rows` to a Parquet table in the scratch folder and return a DataFrame that reads it.

    Unlike a checkpoint, the table is compressed and supports column and partition pruning.
    It remains until `drop_materialized` or the folder's retention policy deletes it.
    """
    spark = rows.sparkSession
    path = new_folder(spark, "rows")
    rows.write.parquet(path, partitionBy=partition_by, compression="zstd")
    table = spark.read.schema(rows.schema).parquet(path)
    _SCRATCH_PATHS[table] = path
    _STEP_TABLES.get([]).append(table)
    return table


def materialize_step(step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `step`, then drop the intermediate tables it materialized.

    Tables materialized earlier or by another thread are kept. Nothing is dropped if the step fails.
    """
    intermediate_tables: list[DataFrame] = []
    token = _STEP_TABLES.set(intermediate_tables)
    try:
        rows = step()
    finally:
        _STEP_TABLES.reset(token)
    result = materialize(rows)
    for table in intermediate_tables:
        if table in _SCRATCH_PATHS:
            drop_materialized(table)
    return result


def drop_materialized(table: DataFrame) -> None:
    """Delete the files of a `materialize` result. Call only once nothing will read them again."""
    spark = table.sparkSession
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(_SCRATCH_PATHS.pop(table))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist(StorageLevel.MEMORY_AND_DISK_DESER)
    try:
        yield rows
    finally:
        rows.unpersist()
