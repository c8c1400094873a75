"""Parquet tables with an explicit schema and support for full or per-partition overwrites."""

import logging
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmarts.sources import files

log = logging.getLogger(__name__)

# A partition value (date, number or label) as it appears in a directory name; None for null.
Partition = str | None

# Target for writers that control their own file sizes: about 100 MB of Parquet.
ROWS_PER_FILE = 2_000_000

# IDs account for most of a table's size, and Spark's default codec compresses them poorly.
_CODEC = "zstd"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_ROW_COUNT_TIMEOUT_SECONDS = 60


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimiser knows is empty, so it can eliminate joins with it."""
    nulls = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*nulls).limit(0)


class WriteResult(NamedTuple):
    """The outcome of a table write: the number of `rows` written, or an `error`."""

    path: str
    mode: str
    rows: int | None
    error: str | None


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files. Concurrent writers are not supported.

    Every read uses the explicit schema, so an empty table is readable and the partition column's
    type does not depend on the stored values. With `sort_by`, each partition is sorted across its
    files, nulls first. Every write is logged and reported to the `on_write` callback.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str | None = None
    sort_by: str | None = None
    on_write: Callable[[WriteResult], None] | None = None

    @property
    def name(self) -> str:
        """The last component of the table path."""
        return self.path.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether the table directory exists."""
        return files.exists(self.spark, self.path)

    def is_complete(self) -> bool:
        """Return whether the last `overwrite` completed, based on the `_SUCCESS` marker."""
        return files.exists(self.spark, f"{self.path}/_SUCCESS")

    def partitions(self) -> set[Partition]:
        """Return the partitions that have a directory, including cleared ones."""
        prefix = f"{self.partition_by}="
        names = files.list_names(self.spark, self.path)
        values = [
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        ]
        return {None if value == _NULL_PARTITION else value for value in values}

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the whole table, or only `partitions` without listing files in the others."""
        if partitions is None:
            folders = [self.path] if self.exists() else []
        else:
            folders = self._stored_folders(partitions)
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*folders).selectExpr(*self.schema.names)

    def gathered(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns and rebalance by the partition column, if there is one.

        A small partition goes to a single task, while a large one is split across several.
        """
        rows = rows.selectExpr(*self.schema.names)
        return rows.hint("rebalance", self.partition_by) if self.partition_by else rows

    def overwrite(self, rows: DataFrame, *, rebalance: bool = True) -> None:
        """Overwrite the whole table. Without `rebalance`, files follow the input partitioning."""
        self._write(rows, "static", rebalance)

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[Partition] | None,
        *,
        rebalance: bool = True,
    ) -> None:
        """Overwrite `partitions` and any others present in `rows`. None means the whole table.

        Spark's dynamic overwrite skips partitions that receive no rows, leaving stale data. These
        are detected by checking whether an old file still exists, and are then truncated.
        """
        if partitions is None:
            self.overwrite(rows, rebalance=rebalance)
            return
        folders = self._stored_folders(partitions)
        old_files = {
            folder: files.find_any_entry(self.spark, folder) for folder in folders
        }
        self._write(rows, "dynamic", rebalance)
        for folder, old_file in old_files.items():
            if old_file and files.exists(self.spark, old_file):
                self._write_no_rows(folder)

    def clear(self, partitions: Collection[Partition]) -> None:
        """Truncate the given partitions."""
        for folder in self._stored_folders(partitions):
            self._write_no_rows(folder)

    def write_partition(self, rows: DataFrame, value: str) -> None:
        """Set the partition column to `value` and overwrite that partition, without a shuffle."""
        partition_rows = rows.selectExpr("*", f"'{value}' AS {self.partition_by}")
        self.replace(partition_rows, [value], rebalance=False)

    def take_files(self, source: "Table", partitions: Collection[Partition]) -> None:
        """Append by moving files from `source`, which must have the same schema and partitioning.

        For a partitioned table, only the files in `partitions` are moved.
        """
        folders = (
            source._stored_folders(partitions) if self.partition_by else [source.path]
        )
        moved_count = 0
        for folder in folders:
            target = self.path + folder.removeprefix(source.path)
            for name in files.list_names(self.spark, folder):
                if name.endswith(".parquet"):
                    files.move(self.spark, f"{folder}/{name}", f"{target}/{name}")
                    moved_count += 1
        if moved_count:
            log.info("Added %d files to %s (append)", moved_count, self.path)

    def _stored_folders(self, partitions: Collection[Partition]) -> list[str]:
        names = sorted(
            {
                f"{self.partition_by}={_format_partition_value(value)}"
                for value in partitions
            }
        )
        return [
            f"{self.path}/{name}"
            for name in files.filter_existing_names(self.spark, self.path, names)
        ]

    def _write(self, rows: DataFrame, overwrite_mode: str, rebalance: bool) -> None:
        observation = Observation()
        try:
            writer = self._writer(rows, observation, rebalance)
            writer.option("partitionOverwriteMode", overwrite_mode).parquet(self.path)
        except Exception as error:
            cause = f"{type(error).__name__}: {error}"
            log.error("Could not write %s (overwrite): %s", self.path, cause)
            self._report(WriteResult(self.path, "overwrite", None, cause))
            raise
        count = _get_observed_row_count(observation)
        log.info("Wrote %s rows to %s (overwrite)", count, self.path)
        self._report(WriteResult(self.path, "overwrite", count, None))

    def _writer(
        self, rows: DataFrame, observation: Observation, rebalance: bool
    ) -> DataFrameWriter:
        partition_cols = [self.partition_by] if self.partition_by else []
        rows = rows.selectExpr(*self.schema.names)
        if self.sort_by:
            rows = rows.repartitionByRange(*partition_cols, self.sort_by)
        elif rebalance:
            rows = self.gathered(rows)
        # Count rows in the write tasks so that a recomputed shuffle does not inflate the total.
        rows = rows.observe(observation, F.count("*").alias("rows"))
        if self.sort_by:
            rows = rows.sortWithinPartitions(*partition_cols, self.sort_by)
        return (
            rows.write.mode("overwrite")
            .option("compression", _CODEC)
            .partitionBy(*partition_cols)
        )

    def _report(self, result: WriteResult) -> None:
        if self.on_write:
            self.on_write(result)

    def _write_no_rows(self, partition_folder: str) -> None:
        empty_df = empty_dataframe(self.spark, self.schema).drop(self.partition_by)
        empty_df.write.mode("overwrite").parquet(partition_folder)


def _get_observed_row_count(observation: Observation) -> int | None:
    """Return the observed row count, or None on timeout.

    Spark may drop the event carrying the count under load; the timeout keeps the job from hanging.
    """
    deadline = time.monotonic() + _ROW_COUNT_TIMEOUT_SECONDS
    future = observation._jo.future()
    while not future.isCompleted():
        if time.monotonic() > deadline:
            return None
        time.sleep(0.005)
    return observation.get["rows"]


def _format_partition_value(partition: Partition) -> str:
    return _NULL_PARTITION if partition is None else partition
