"""Exactly-once merges and appends for Parquet tables.

Updating multiple Parquet files is not atomic. That is harmless when they can be rebuilt from other
tables, but an interrupted merge would lose or duplicate rows. A revision therefore writes its rows
to a staging area, publishes them to the table, and finally writes a commit marker in `receipts/`.
"""

import re
from collections.abc import Collection
from typing import Any

from pyspark.sql import DataFrame

from sparkmarts.sources import files
from sparkmarts.sources.tables import Partition, Table, empty_dataframe


class Revision:
    """A named change to a table, committed by `fill`, `apply` or `leave_unchanged`.

    Creating a revision recovers any earlier interrupted one, so create it before reading the
    table. `partitions` is None until any process has committed a revision with this name.
    """

    def __init__(self, table: Table, name: str):
        if not re.fullmatch(r"[\w.-]+", name):
            raise ValueError(
                f"A revision name takes letters, digits, '_', '.' and '-': {name!r}"
            )
        self._table = table
        self._name = name
        recover_pending_revision(table)
        self.partitions: list[Partition] | None = _read_metadata(
            table, f"receipts/{name}"
        )

    @property
    def committed(self) -> bool:
        """Whether this revision has already been committed."""
        return self.partitions is not None

    def fill(self, df: DataFrame) -> None:
        """Run the initial load of a partitioned table, skipping staging as no data is at risk."""
        _write_metadata(
            self._table, "pending", {"name": self._name, "partitions": None}
        )
        self._table.replace(df, [])
        self._commit(list(self._table.partitions()))

    def apply(
        self, df: DataFrame, replacing: Collection[Partition] | None = ()
    ) -> None:
        """Write `df`, overwriting the partitions in `replacing`, or the whole table if it is None.

        `df` may be derived from the table itself. Other partitions keep their files, and their new
        rows are appended by moving the staged files in. `df` is not shuffled, so its partitioning
        determines the file layout.
        """
        staging_table = _get_staging_table(self._table)
        staging_table.overwrite(df, rebalance=False)
        partitions = list(staging_table.partitions().union(replacing or ()))
        replaced = None if replacing is None else list(replacing)
        pending = {"name": self._name, "partitions": partitions, "replaced": replaced}
        _write_metadata(self._table, "pending", pending)
        _publish(self._table, partitions, replaced)
        self._commit(partitions)

    def leave_unchanged(self) -> None:
        """Commit without modifying the table."""
        self._commit([])

    def _commit(self, partitions: list[Partition]) -> None:
        _write_metadata(self._table, f"receipts/{self._name}", partitions)
        self.partitions = partitions


def recover_pending_revision(table: Table) -> None:
    """Complete an interrupted `apply`, or roll back an interrupted `fill`."""
    pending = _read_metadata(table, "pending")
    if (
        pending is None
        or _read_metadata(table, f"receipts/{pending['name']}") is not None
    ):
        return
    if pending["partitions"] is None:
        table.clear(table.partitions())
        _write_metadata(table, "pending", None)
    else:
        _publish(table, pending["partitions"], pending["replaced"])
        _write_metadata(table, f"receipts/{pending['name']}", pending["partitions"])


def list_revisions(table: Table) -> list[str]:
    """Return the sorted names of the table's committed revisions."""
    commit_markers = files.list_names(table.spark, f"{_folder(table)}/receipts")
    return [
        name.removesuffix(".json") for name in commit_markers if name.endswith(".json")
    ]


def discard_staged(table: Table) -> None:
    """Clear the staging area. The table must have no pending revision."""
    _truncate(_get_staging_table(table))


def clear_revisions(table: Table) -> None:
    """Clear the revision history of a table that is about to be rebuilt."""
    _truncate(Table(table.spark, _folder(table), table.schema))


def _publish(
    table: Table, partitions: list[Partition], replaced: list[Partition] | None
) -> None:
    """Publish staged data idempotently: replacements are copied and appended files are moved."""
    staging_table = _get_staging_table(table)
    if replaced != []:
        table.replace(staging_table.read(replaced), replaced, rebalance=False)
    if replaced is not None:
        table.take_files(staging_table, set(partitions).difference(replaced))


def _read_metadata(table: Table, name: str) -> Any:
    return files.read_json(table.spark, f"{_folder(table)}/{name}.json")


def _write_metadata(table: Table, name: str, content: Any) -> None:
    files.write_json(table.spark, f"{_folder(table)}/{name}.json", content)


def _truncate(table: Table) -> None:
    if table.exists():
        table.overwrite(empty_dataframe(table.spark, table.schema))


def _get_staging_table(table: Table) -> Table:
    return Table(
        table.spark, f"{_folder(table)}/staged", table.schema, table.partition_by
    )


def _folder(table: Table) -> str:
    if table.partition_by:
        return f"{table.path}/_revisions"
    # Overwriting an unpartitioned table clears its whole directory, so store revisions outside it.
    return f"{table.path.removesuffix(table.name)}_revisions/{table.name}"
