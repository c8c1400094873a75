"""Incremental, idempotent bronze ingestion: each file is appended once, even if redelivered."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import row_count
from sparkmarts.operators.frames import union_with_labels
from sparkmarts.operators.skew import lookup_join
from sparkmarts.runtime.parallel import run_concurrently
from sparkmarts.runtime.scratch import checkpoint_dataframe
from sparkmarts.schemas import (
    INT,
    LOADED_EVENTS,
    LOADED_IMPRESSIONS,
    STRING,
    TIMESTAMP,
    schema_of,
)
from sparkmarts.sources.tables import Table

_FILE_KEY = ["input_name", "source_file"]
_LEDGER_SCHEMA = schema_of(input_name=STRING, source_file=STRING, arrived_ts=TIMESTAMP)


def get_file_arrival_times(df: DataFrame) -> DataFrame:
    """Return the earliest ingestion time of each `source_file` as `arrived_ts`."""
    return df.groupBy("source_file").agg(F.min("ingestion_ts").alias("arrived_ts"))


class IncrementalBronzeLoader:
    """Maintains two bronze tables and a ledger of ingested files, all partitioned by `load_no`.

    A load is committed once its ledger entry, written last, is complete. An uncommitted load is
    invisible to readers. The next load reuses its number and overwrites its partial output.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._tables = {
            name: Table(
                spark, f"{folder}/{name}", schema_of(schema, load_no=INT), "load_no"
            )
            for name, schema in {
                "impressions": LOADED_IMPRESSIONS,
                "events": LOADED_EVENTS,
            }.items()
        }
        self._ledger = Table(
            spark, f"{folder}/ledger", schema_of(_LEDGER_SCHEMA, load_no=INT), "load_no"
        )

    def append(self, impressions: DataFrame, events: DataFrame) -> int:
        """Append files not yet ingested as the next load, and return the number of new files."""
        inputs = {"impressions": impressions, "events": events}
        loads = self._complete_loads()
        input_files = union_with_labels(
            {n: get_file_arrival_times(df) for n, df in inputs.items()}, "input_name"
        )
        new_files = checkpoint_dataframe(
            input_files.join(self._ledger.read(loads), _FILE_KEY, "left_anti")
        )
        file_counts = dict(new_files.groupBy("input_name").count().collect())
        load_no = max(map(int, loads), default=0) + 1

        def write_input(name: str) -> None:
            if name not in file_counts:
                self._tables[name].clear([str(load_no)])
                return
            files_to_load = new_files.filter(F.col("input_name") == name).select(
                "source_file"
            )
            new_rows = lookup_join(
                inputs[name], files_to_load, ["source_file"], "left_semi"
            )
            self._tables[name].write_partition(new_rows, str(load_no))

        run_concurrently(self.spark, [partial(write_input, name) for name in inputs])
        self._ledger_entry(load_no).overwrite(new_files)
        return sum(file_counts.values())

    def read(self, input_name: str) -> DataFrame:
        """Read the committed rows of 'impressions' or 'events'."""
        return self._tables[input_name].read(self._complete_loads())

    def loaded_files(self) -> DataFrame:
        """Return the ledger with each file's bronze `row_count`."""
        bronze = {name: self.read(name).select("source_file") for name in self._tables}
        row_counts = (
            union_with_labels(bronze, "input_name")
            .groupBy(_FILE_KEY)
            .agg(row_count("row_count"))
        )
        ledger = self._ledger.read(self._complete_loads())
        return ledger.join(row_counts, _FILE_KEY, "left").fillna(0, ["row_count"])

    def _ledger_entry(self, load_no: int | str) -> Table:
        return Table(
            self.spark, f"{self._ledger.path}/load_no={load_no}", _LEDGER_SCHEMA
        )

    def _complete_loads(self) -> list[str]:
        loads = sorted(self._ledger.partitions(), key=int)
        if loads and not self._ledger_entry(loads[-1]).is_complete():
            loads.pop()
        return loads
