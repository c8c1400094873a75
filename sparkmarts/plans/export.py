"""Export stored tables as CSV."""

import logging
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from sparkmarts.plans.warehouse import MartTables
from sparkmarts.runtime.parallel import run_concurrently
from sparkmarts.schemas import EVENT_TAGS
from sparkmarts.sources.tables import Table

log = logging.getLogger(__name__)

PREVIEW_ROWS = 1_000

# Partition directory value used for nulls. It sorts before all digits and letters.
_NULL_SENTINEL = "-none-"

# Standard CSV for compatibility with other tools: quotes are doubled, whitespace is preserved,
# timestamps are in UTC, and both nulls and empty strings are written as empty fields.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}


def export_table(table: Table, folder: str) -> bool:
    """Export a full table to `<name>.csv` in `folder`, overwriting any previous export.

    A partitioned table gets one subdirectory per value, such as `part=2021-08-08`, and the files
    also keep the partition column. Reading the files in path order therefore yields rows sorted by
    that column, nulls first, regardless of the file count. No shuffle is needed: each task writes
    the rows it reads. Logs a warning and returns False if the table doesn't exist.
    """
    if not _is_exportable(table):
        return False
    if table.partition_by is None:
        _write_csv(table.read().write, table, folder)
        return True
    partition_value = F.col(table.partition_by).cast("string")
    if isinstance(table.schema[table.partition_by].dataType, IntegralType):
        partition_value = F.lpad(partition_value, 19, "0")
    df = table.read().withColumn(
        "part", F.coalesce(partition_value, F.lit(_NULL_SENTINEL))
    )
    _write_csv(df.write.partitionBy("part"), table, folder)
    return True


def export_preview(
    table: Table, folder: str, order: Sequence[str] = (), limit: int = PREVIEW_ROWS
) -> bool:
    """Like `export_table`, but write one file of the first `limit` rows by `order`.

    Without `order`, the selected rows are arbitrary.
    """
    if not _is_exportable(table):
        return False
    df = table.read().orderBy(*order) if order else table.read()
    _write_csv(df.limit(limit).write, table, folder)
    return True


def export_tables(spark: SparkSession, tables: Iterable[Table], folder: str) -> None:
    """Export tables concurrently, skipping any that don't exist."""
    run_concurrently(spark, [partial(export_table, table, folder) for table in tables])


def export_mart_previews(
    marts: MartTables, folder: str, limit: int = PREVIEW_ROWS
) -> None:
    """Export the first rows of each stored mart, sorted by date and dimension."""

    def export_mart(name: str) -> None:
        order = ["reg_date", marts.definitions[name], *EVENT_TAGS]
        export_preview(marts.tables[name], folder, order, limit)

    run_concurrently(marts.spark, [partial(export_mart, name) for name in marts.tables])


def read_export(table: Table, folder: str) -> DataFrame:
    """Read a table's CSV export. Empty strings become null; all other values are unchanged."""
    reader = table.spark.read.options(**_CSV_OPTIONS, multiLine="true").schema(
        table.schema
    )
    return reader.csv(_get_export_path(table, folder), recursiveFileLookup=True)


def _is_exportable(table: Table) -> bool:
    if not table.exists():
        log.warning("Not exported, because there is no such table: %s", table.path)
        return False
    return True


def _get_export_path(table: Table, folder: str) -> str:
    # The suffix prevents an export from overwriting a stored table.
    return f"{folder}/{table.name}.csv"


def _write_csv(writer: DataFrameWriter, table: Table, folder: str) -> None:
    path = _get_export_path(table, folder)
    writer.mode("overwrite").options(
        **_CSV_OPTIONS, partitionOverwriteMode="static"
    ).csv(path)
    log.info("Wrote the export %s", path)
