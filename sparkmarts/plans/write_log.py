"""A queryable audit log of a run's table writes, complementing the application log."""

from pyspark.sql import DataFrame, SparkSession

from sparkmarts.schemas import BIGINT, STRING, schema_of
from sparkmarts.sources.tables import WriteResult

_WRITE_LOG_SCHEMA = schema_of(
    table_name=STRING,
    status=STRING,
    write_mode=STRING,
    row_count=BIGINT,
    path=STRING,
    error=STRING,
)


class WriteLog:
    """An `on_write` callback that records each write. Entries remain available if the run fails."""

    def __init__(self):
        self._entries: list[tuple] = []

    def __call__(self, table_name: str, result: WriteResult) -> None:
        status = "failed" if result.error else "written"
        self._entries.append(
            (table_name, status, result.mode, result.rows, result.path, result.error)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return one row per write. Failed writes have an `error` and a null `row_count`."""
        return spark.createDataFrame(self._entries, _WRITE_LOG_SCHEMA)
