"""Raw input sources: Parquet tables, CSV files, and CSV text stored line by line."""

from dataclasses import dataclass
from pathlib import PurePosixPath
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmarts.operators.csv_lines import (
    CSV_DIALECT,
    validate_headers,
    check_headers,
    infer_file_layouts,
    parse_lines,
    parse_lines_by_name,
)
from sparkmarts.operators.frames import union_all
from sparkmarts.operators.skew import lookup_join
from sparkmarts.runtime.scratch import checkpoint_dataframe
from sparkmarts.schemas import LINES
from sparkmarts.sources import files
from sparkmarts.sources.text_files import read_headers, read_lines


class RawInput(NamedTuple):
    """Input rows (the schema columns plus `source_file`) and any CSV files with invalid headers.

    `faulty_files` has the columns `source_file`, `status`, `missing_columns` and `loaded`.
    """

    rows: DataFrame
    faulty_files: DataFrame | None = None


class Source(Protocol):
    """An input source for impressions or events."""

    def check(self, spark: SparkSession, schema: StructType) -> None:
        """Raise if the input does not exist or is missing columns, without scanning it."""

    def read(self, spark: SparkSession, schema: StructType) -> RawInput:
        """Read the input with the given schema."""


def require_path(spark: SparkSession, path: str) -> None:
    """Raise FileNotFoundError if nothing matches the path or glob."""
    if not files.glob_exists(spark, path):
        raise FileNotFoundError(f"Input not found: {path}")


def require_columns(df: DataFrame, schema: StructType, name: str) -> None:
    """Raise ValueError listing any `schema` columns missing from `df` (case-insensitive)."""
    actual_columns = {column.lower() for column in df.columns}
    missing_columns = [
        column for column in schema.names if column not in actual_columns
    ]
    if missing_columns:
        raise ValueError(f"{name} lacks the columns {', '.join(missing_columns)}")


class ParquetSource:
    """One or more Parquet tables or globs. `source_file` is set to the stem of each input path."""

    def __init__(self, *paths: str):
        if not paths:
            raise ValueError("A Parquet source needs at least one path")
        self.paths = paths

    def check(self, spark: SparkSession, schema: StructType) -> None:
        for path in self.paths:
            require_path(spark, path)
            # Infer the schema from the files; an explicit one would read missing columns as null.
            require_columns(spark.read.parquet(path), schema, path)

    def read(self, spark: SparkSession, schema: StructType) -> RawInput:
        def read_with_source_file(path: str) -> DataFrame:
            df = spark.read.schema(schema).parquet(path)
            return df.withColumn("source_file", F.lit(PurePosixPath(path).stem))

        return RawInput(union_all(map(read_with_source_file, self.paths)))


@dataclass(frozen=True)
class CsvSource:
    """A CSV file, directory or glob. Each file has a header and one record per line.

    Files with invalid headers are skipped and reported. Reading fails if all headers are invalid.
    """

    path: str

    def check(self, spark: SparkSession, schema: StructType) -> None:
        require_path(spark, self.path)

    def read(self, spark: SparkSession, schema: StructType) -> RawInput:
        headers = checkpoint_dataframe(
            validate_headers(read_headers(spark, self.path), schema)
        )
        valid_files = headers.filter("status = 'ok'").select("file_path", "source_file")
        invalid_files = _get_invalid_files(headers, loaded=False)
        if valid_files.isEmpty() and (example := invalid_files.first()):
            reason = f"{example['status']} {example['missing_columns']}".strip()
            raise ValueError(
                f"No usable header in {self.path}; {example['source_file']}: {reason}"
            )
        records = (
            spark.read.schema(schema)
            .options(**CSV_DIALECT, header="true")
            .csv(self.path)
        )
        records_with_path = records.select("*", "_metadata.file_path")
        rows = lookup_join(records_with_path, valid_files, ["file_path"], "inner")
        return RawInput(rows.drop("file_path"), invalid_files)


@dataclass(frozen=True)
class CsvByNameSource:
    """Like `CsvSource`, but no file is skipped: see `csv_lines.parse_lines_by_name`."""

    path: str

    def check(self, spark: SparkSession, schema: StructType) -> None:
        require_path(spark, self.path)

    def read(self, spark: SparkSession, schema: StructType) -> RawInput:
        lines = read_lines(spark, self.path)
        layouts = checkpoint_dataframe(infer_file_layouts(lines, schema))
        return RawInput(
            parse_lines_by_name(lines, layouts, schema),
            _get_invalid_files(layouts, loaded=True),
        )


@dataclass(frozen=True)
class LineTableSource:
    """CSV files that were archived as a Parquet table of lines (see `schemas.LINES`)."""

    path: str

    def check(self, spark: SparkSession, schema: StructType) -> None:
        ParquetSource(self.path).check(spark, LINES)

    def read(self, spark: SparkSession, schema: StructType) -> RawInput:
        return parse_csv_input(spark.read.schema(LINES).parquet(self.path), schema)


def parse_csv_input(lines: DataFrame, schema: StructType) -> RawInput:
    """Parse CSV lines from files with valid headers and report the invalid files."""
    invalid_files = _get_invalid_files(check_headers(lines, schema), loaded=False)
    return RawInput(parse_lines(lines, schema), invalid_files)


def _get_invalid_files(headers: DataFrame, *, loaded: bool) -> DataFrame:
    return headers.filter("status <> 'ok'").withColumn("loaded", F.lit(loaded))
