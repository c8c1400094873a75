"""Helpers for building small test inputs and comparing results. All reports are synthetic."""

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sparkmarts.operators.cleaning import clean_impressions
from sparkmarts.plans.warehouse import Warehouse
from sparkmarts.queries import sql
from sparkmarts.queries.dataset import TABLE_SCHEMAS
from sparkmarts.runtime.settings import BROADCAST_THRESHOLD, MIN_HOT_KEY_ROWS
from sparkmarts.schemas import EVENTS, IMPRESSIONS
from sparkmarts.sources import files
from sparkmarts.sources.inputs import ParquetSource
from sparkmarts.sources.tables import Table

# Force the large-data code paths on small inputs: hot-key handling and no broadcast joins.
LARGE_DATA_SETTINGS = {
    MIN_HOT_KEY_ROWS: 10,
    BROADCAST_THRESHOLD: -1,
    "spark.sql.shuffle.partitions": 24,
}

_COMPLETE_REPORT = {
    "reg_time": "2021-08-01 12:00:00",
    "fc_imp_chk": 0,
    "fc_time_chk": 1,
    "utmtr": 2,
    "mm_dma": 501,
    "osname": "Android",
    "model": "Pixel",
    "hardware": "Tablet",
    "site_id": "news.example",
}


class Interrupted(Exception):
    """Simulates a crash of the process running a job."""


def report(uid: str | None, day: int | None = None, **fields) -> dict:
    """Build a fully populated raw report for a `day` in August 2021, with `fields` as overrides."""
    time_override = {} if day is None else {"reg_time": f"2021-08-{day:02d} 12:00:00"}
    return {**_COMPLETE_REPORT, "uid": uid, **time_override, **fields}


def arrow_table(rows: Iterable[Mapping | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema, timestamp_utc=False))


def create_df(
    spark: SparkSession, rows: Iterable[Mapping | tuple], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def create_clean_impressions(spark: SparkSession, *reports: Mapping) -> DataFrame:
    return clean_impressions(create_df(spark, reports, IMPRESSIONS))


def events(spark: SparkSession, *pairs: tuple) -> DataFrame:
    return create_df(spark, pairs, EVENTS)


def write_parquet(
    path: Path, rows: Iterable[Mapping | tuple], schema: StructType
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(rows, schema), path)
    return str(path)


def to_multiset(rows: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return rows as a multiset, for comparisons that ignore order and floating-point noise.

    For a DataFrame, `columns` optionally selects the columns to include.
    """
    if isinstance(rows, DataFrame):
        table = (rows.select(*columns) if columns else rows).toArrow()
        rows = zip(*(column.to_pylist() for column in table.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def snapshot_warehouse(warehouse: Warehouse) -> dict:
    return {
        name: to_multiset(table.read()) for name, table in warehouse.run_tables.items()
    }


def write_small_inputs(
    input_dir: Path, impression_rows, event_rows
) -> list[ParquetSource]:
    return [
        ParquetSource(
            write_parquet(input_dir / "shown.parquet", impression_rows, IMPRESSIONS)
        ),
        ParquetSource(write_parquet(input_dir / "actions.parquet", event_rows, EVENTS)),
    ]


def run_sql(data_dir: str, statement: str) -> duckdb.DuckDBPyRelation:
    """Run a SQL statement in DuckDB against `data_dir`, expanding `$name` references to other statements."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).to_view(name)
    return connection.sql(sql.expand_references(statement))


def expected_rows(data_dir: str, name: str) -> Counter:
    """Run the SQL statement called `name` and return its rows as a multiset."""
    return to_multiset(run_sql(data_dir, f"FROM ${name}").fetchall())


def list_data_files(directory: str) -> set[Path]:
    """Recursively list the Parquet data files in a directory. Every write produces new file names."""
    return {
        path
        for path in Path(directory).rglob("*.parquet")
        if "_revisions" not in path.parts
    }


def interrupt_after_writing(monkeypatch, table_name: str) -> None:
    """Make the next `Table.replace` on `table_name` raise `Interrupted` after a partial write."""
    original_replace = Table.replace

    def fail_after_partial_write(
        table: Table, df: DataFrame, partitions, **options
    ) -> None:
        if table.name != table_name:
            original_replace(table, df, partitions, **options)
            return
        monkeypatch.setattr(Table, "replace", original_replace)
        original_replace(table, df.limit(1), partitions, **options)
        raise Interrupted(table_name)

    monkeypatch.setattr(Table, "replace", fail_after_partial_write)


def interrupt_after_moving(monkeypatch) -> None:
    """Make the next append raise `Interrupted` after moving only one file into the table."""
    original_move = files.move

    def fail_after_first_move(*args) -> None:
        monkeypatch.setattr(files, "move", original_move)
        original_move(*args)
        raise Interrupted

    monkeypatch.setattr(files, "move", fail_after_first_move)


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value
