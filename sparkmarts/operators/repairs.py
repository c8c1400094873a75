"""Optional repairs for the limitations of exact deduplication. Not applied by the daily job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.completeness import (
    SCORED_COLUMNS,
    null_if_missing,
    is_populated,
)
from sparkmarts.functions.text import folded, concat_matching_names
from sparkmarts.operators.dedup import deduplicate_reports, prefilter_duplicate_uids
from sparkmarts.operators.placeholders import flag_placeholders
from sparkmarts.schemas import CLEAN_IMPRESSIONS, IMPRESSIONS

# Never fill the timestamp from a duplicate, as that would move the impression to another date.
_FILLABLE_COLUMNS = tuple(name for name in SCORED_COLUMNS if name != "reg_time_ts")


def normalize_uids(df: DataFrame) -> DataFrame:
    """Trim uids, normalize their case, and convert blank uids to null."""
    return df.withColumn("uid", F.nullif(folded("uid"), F.lit("")))


def assign_surrogate_uids(reports: DataFrame) -> DataFrame:
    """Replace placeholder uids in cleaned reports with a surrogate key based on a content hash.

    Unrelated impressions are then counted separately, while exact duplicates still count once.
    Surrogate uids match no events, so a placeholder's events are no longer all attributed to one
    arbitrary impression.
    """
    row_json = F.to_json(
        F.struct(*(name for name in IMPRESSIONS.names if name != "uid"))
    )
    surrogate_uid = F.concat(F.lit("ANONYMOUS-"), F.md5(row_json))
    uid = F.when(F.col("is_placeholder"), surrogate_uid).otherwise(F.col("uid"))
    return flag_placeholders(reports).withColumn("uid", uid).drop("is_placeholder")


def fill_from_duplicates(reports: DataFrame) -> DataFrame:
    """Return the top-ranked report per non-null uid, filling missing values from its duplicates.

    A column is filled only if all its populated values agree, which also avoids merging unrelated
    reports that share a placeholder uid. `borrowed_columns` lists the columns that were filled.
    """
    with_uid = reports.filter("uid IS NOT NULL")
    candidates = prefilter_duplicate_uids(with_uid).withColumns(
        {name: null_if_missing(name) for name in _FILLABLE_COLUMNS}
    )
    fill_exprs = [
        F.expr(f"if(min({c}) = max({c}), min({c}), NULL) AS {c}")
        for c in _FILLABLE_COLUMNS
    ]
    fill_values = candidates.groupBy("uid").agg(F.struct(*fill_exprs).alias("agreed"))
    fill_flags = {
        name: ~is_populated(name) & F.isnotnull(f"agreed.{name}")
        for name in _FILLABLE_COLUMNS
    }
    return (
        deduplicate_reports(with_uid)
        .join(fill_values, "uid", "left")
        .withColumn("borrowed_columns", concat_matching_names(fill_flags))
        .withColumns(
            {name: F.coalesce(f"agreed.{name}", name) for name in _FILLABLE_COLUMNS}
        )
        .select(*CLEAN_IMPRESSIONS.names, "borrowed_columns")
    )
