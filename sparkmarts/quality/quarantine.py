"""Quarantine for impression rows that no scheduled daily run would count."""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.time import parse_report_time, utc_date
from sparkmarts.runtime.parallel import run_concurrently
from sparkmarts.schemas import IMPRESSIONS, STRING, schema_of
from sparkmarts.sources.tables import Table


class QuarantineResult(NamedTuple):
    """The accepted and quarantined tables. Every input row is in exactly one of them."""

    accepted: Table
    quarantined: Table


def add_rejection_reason(
    raw: DataFrame, first_date: date | str, last_date: date | str
) -> DataFrame:
    """Add a `reason` column with the first check each raw impression fails, or null if valid."""
    reason = (
        F.when(F.isnull("reg_time"), "no_time")
        .when(F.isnull("_time"), "bad_time")
        .when(~utc_date("_time").between(first_date, last_date), "outside_schedule")
        .when(F.isnull("uid"), "no_uid")
    )
    parsed = raw.withColumn("_time", parse_report_time("reg_time"))
    return parsed.withColumn("reason", reason).drop("_time")


def quarantine_invalid_impressions(
    raw: DataFrame, folder: str, first_date: date | str, last_date: date | str
) -> QuarantineResult:
    """Write valid and invalid rows to separate tables in `folder`, preserving their raw values."""
    spark = raw.sparkSession
    accepted = Table(spark, f"{folder}/accepted", IMPRESSIONS)
    quarantined = Table(
        spark, f"{folder}/quarantine", schema_of(IMPRESSIONS, reason=STRING)
    )
    validated = add_rejection_reason(raw, first_date, last_date)
    # Rebalance to avoid small files: invalid rows are only a small fraction of each input file.
    invalid_rows = validated.filter("reason IS NOT NULL").hint("rebalance")
    valid_rows = validated.filter("reason IS NULL")
    writes = [
        partial(accepted.overwrite, valid_rows),
        partial(quarantined.overwrite, invalid_rows),
    ]
    run_concurrently(spark, writes)
    return QuarantineResult(accepted, quarantined)
