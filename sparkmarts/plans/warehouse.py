"""Table definitions for each layer of the warehouse."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkmarts.operators.marts import (
    STANDARD_MARTS,
    MartDefinitions,
    validate_definitions,
    mart_schema,
    select_mart,
    stack_marts,
)
from sparkmarts.runtime.parallel import run_concurrently
from sparkmarts.runtime.scratch import checkpoint_dataframe
from sparkmarts.schemas import (
    BIGINT,
    BOOLEAN,
    CLEAN_IMPRESSIONS,
    DATED_EVENTS,
    EVENTS,
    INT,
    LOADED_EVENTS,
    LOADED_IMPRESSIONS,
    STRING,
    schema_of,
)
from sparkmarts.sources.tables import Partition, Table, WriteResult

# Callback that receives the table name (e.g. 'bronze_events', 'run_metrics') and the write result.
WriteListener = Callable[[str, WriteResult], None]

SILVER_SCHEMAS = {"impressions_clean": CLEAN_IMPRESSIONS, "events_clean": DATED_EVENTS}

# Each table is partitioned by `process_date`, which is a string because it may be 'ALL'.
QUALITY_SCHEMAS = {
    "duplicate_impression_uids": schema_of(uid=STRING, impression_count=BIGINT),
    "deduplicated_impression_rows": schema_of(
        CLEAN_IMPRESSIONS, _quality_score=INT, _dedup_rank=BIGINT
    ),
    "duplicate_event_pairs": schema_of(EVENTS, event_count=BIGINT),
    "orphan_events": EVENTS,
    "run_metrics": schema_of(metric_name=STRING, metric_value=STRING),
}

# CSV files with an invalid header. `loaded` can be true only if the source reads columns by name.
INVALID_FILES_SCHEMA = schema_of(
    source_file=STRING, status=STRING, missing_columns=STRING, loaded=BOOLEAN
)


class MartTables:
    """Mart tables partitioned by `reg_date`, sorted by dimension, and read and written stacked."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        definitions: MartDefinitions = STANDARD_MARTS,
        on_write: WriteListener | None = None,
    ):
        validate_definitions(definitions)
        self.spark = spark
        self.folder = folder
        self.definitions = definitions
        self.tables = {
            name: Table(
                spark,
                f"{folder}/{name}",
                mart_schema(dimension),
                partition_by="reg_date",
                sort_by=dimension,
                on_write=on_write and partial(on_write, name),
            )
            for name, dimension in definitions.items()
        }

    def write(
        self, stacked: DataFrame, dates: Collection[Partition] | None = None
    ) -> None:
        """Overwrite the `dates` partitions of every mart, or all partitions by default."""
        self.write_settled(checkpoint_dataframe(stacked), dates)

    def write_settled(
        self, stacked: DataFrame, dates: Collection[Partition] | None
    ) -> None:
        """Like `write`, for input that is already materialized and can be scanned once per mart."""

        def write_mart(name: str) -> None:
            self.tables[name].replace(
                select_mart(stacked, name, self.definitions[name]), dates
            )

        run_concurrently(
            self.spark, [partial(write_mart, name) for name in self.tables]
        )

    def read(self, dates: Collection[Partition] | None = None) -> DataFrame:
        """Read all marts into one stacked DataFrame, optionally limited to `dates`."""
        marts = {name: table.read(dates) for name, table in self.tables.items()}
        return stack_marts(marts, self.definitions)


class Warehouse:
    """The bronze, silver, gold and quality tables under one root folder.

    Jobs that stage tables elsewhere can override the input `bronze_folder` or the `gold_folder`.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        marts: MartDefinitions = STANDARD_MARTS,
        *,
        bronze_folder: str | None = None,
        gold_folder: str | None = None,
        on_write: WriteListener | None = None,
    ):
        def make_table(
            name: str, path: str, schema: StructType, partition_by: str | None = None
        ) -> Table:
            return Table(
                spark,
                path,
                schema,
                partition_by,
                on_write=on_write and partial(on_write, name),
            )

        def make_quality_table(
            name: str, schema: StructType, partition_by: str
        ) -> Table:
            full_schema = schema_of(schema, **{partition_by: STRING})
            return make_table(
                name, f"{self.folder}/quality/{name}", full_schema, partition_by
            )

        self.spark = spark
        self.folder = folder.rstrip("/")
        self.bronze_folder = bronze_folder or f"{self.folder}/bronze"
        self.bronze = {
            name: make_table(f"bronze_{name}", f"{self.bronze_folder}/{name}", schema)
            for name, schema in {
                "impressions": LOADED_IMPRESSIONS,
                "events": LOADED_EVENTS,
            }.items()
        }
        self.silver = {
            name: make_table(name, f"{self.folder}/silver/{name}", schema, "reg_date")
            for name, schema in SILVER_SCHEMAS.items()
        }
        self.gold = MartTables(
            spark, gold_folder or f"{self.folder}/gold", marts, on_write
        )
        self.quality = {
            name: make_quality_table(name, schema, "process_date")
            for name, schema in QUALITY_SCHEMAS.items()
        }
        self.faulty_files = make_quality_table(
            "faulty_files", INVALID_FILES_SCHEMA, "input_name"
        )

    @property
    def run_tables(self) -> dict[str, Table]:
        """The silver, gold and quality tables written by a run, keyed by name."""
        return {**self.silver, **self.gold.tables, **self.quality}

    def table(self, name: str) -> Table:
        """Look up a table in any layer. Bronze tables are named 'impressions' and 'events'."""
        tables = {**self.bronze, **self.run_tables, "faulty_files": self.faulty_files}
        if name not in tables:
            raise ValueError(
                f"There is no table {name!r}; choose from {', '.join(tables)}"
            )
        return tables[name]
