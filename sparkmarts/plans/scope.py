"""The dates a run covers, and the deduplication keys and partitions derived from them."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.time import is_report_time_on
from sparkmarts.operators.cleaning import clean_impressions
from sparkmarts.operators.dedup import CROSS_DATE_KEYS, WITHIN_DATE_KEYS
from sparkmarts.sources.tables import Table

ALL_DATES_LABEL = "ALL"


def date_range(first_date: date | str, last_date: date | str) -> tuple[str, ...]:
    """Return the dates from `first_date` to `last_date`, inclusive, as yyyy-MM-dd strings."""
    start = date.fromisoformat(str(first_date))
    end = date.fromisoformat(str(last_date))
    if end < start:
        raise ValueError(f"The last date, {end}, is before the first, {start}")
    return tuple(
        str(start + timedelta(offset)) for offset in range((end - start).days + 1)
    )


@dataclass(frozen=True)
class RunScope:
    """The process dates of a run, each deduplicated independently.

    If `dates` is None, the run covers the full history and deduplicates across dates.
    """

    dates: tuple[str, ...] | None = None

    @property
    def dedup_keys(self) -> tuple[str, ...]:
        """The key columns used to deduplicate reports."""
        return CROSS_DATE_KEYS if self.dates is None else WITHIN_DATE_KEYS

    @property
    def labels(self) -> tuple[str, ...]:
        """The `process_date` partition values for quality results."""
        return (ALL_DATES_LABEL,) if self.dates is None else self.dates

    def label(self, date_col: str) -> Column:
        """Derive `process_date` from `date_col`, or use `ALL_DATES_LABEL` for the full history."""
        value = f"'{ALL_DATES_LABEL}'" if self.dates is None else f"string({date_col})"
        return F.expr(f"{value} AS process_date")

    def labelled(self, df: DataFrame) -> DataFrame:
        """Add `process_date` based on `reg_date`, unless the column already exists."""
        return (
            df
            if "process_date" in df.columns
            else df.select("*", self.label("reg_date"))
        )

    def partitions_of(self, table: Table) -> tuple[str, ...] | None:
        """Return the partitions of `table` in scope, or None if the whole table is in scope."""
        return self.labels if table.partition_by == "process_date" else self.dates

    def clean_reports(self, raw: DataFrame) -> DataFrame:
        """Filter raw impression reports to this scope and clean them."""
        if self.dates is not None:
            raw = raw.filter(is_report_time_on("reg_time", self.dates))
        return clean_impressions(raw)
