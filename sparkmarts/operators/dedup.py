"""Deduplicate impression reports.

The most complete report is kept. Ties are broken by every remaining column, so the result is
deterministic regardless of row order or partitioning. Uids are compared exactly, and all
null uids form one group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import row_count
from sparkmarts.functions.completeness import quality_score
from sparkmarts.functions.time import utc_date
from sparkmarts.operators.frames import union_all
from sparkmarts.operators.skew import lookup_join, add_row_number
from sparkmarts.runtime.scratch import checkpoint_dataframe
from sparkmarts.schemas import CLEAN_IMPRESSIONS

CROSS_DATE_KEYS = ("uid",)
# The uid comes first because Spark sorts much faster when the leading key has high cardinality.
WITHIN_DATE_KEYS = ("uid", "reg_date")

# Equally complete reports are ordered by these columns, ascending with nulls last.
TIE_BREAK_COLUMNS = (
    "reg_time_ts",
    "site_id",
    "hardware",
    "osname",
    "model",
    "mm_dma",
    "utmtr",
    "fc_imp_chk",
    "fc_time_chk",
    "reg_time",
)


def deduplicate_reports(
    reports: DataFrame,
    columns: Sequence[str] | None = None,
    keys: Sequence[str] = CROSS_DATE_KEYS,
    aggregates: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return the best cleaned report per key, with any `aggregates` over all the key's reports.

    Partial aggregation means each task shuffles one row per key, however often the key occurs.
    Passing `columns` returns only the keys and those columns, which reduces the shuffle size.
    """
    aggregates = aggregates or {}
    output_columns = (
        CLEAN_IMPRESSIONS.names
        if columns is None
        else list(dict.fromkeys([*keys, *columns]))
    )
    best_reports = (
        reports.withColumn(
            "_report", _ranking_key(_get_tie_break_columns(output_columns))
        )
        .groupBy(*keys)
        .agg(
            F.expr("min(_report) AS _report"),
            *[value.alias(name) for name, value in aggregates.items()],
        )
    )
    flattened = best_reports.selectExpr(*keys, "_report.*", *aggregates)
    if "reg_date" not in keys:
        flattened = flattened.withColumn("reg_date", utc_date("reg_time_ts"))
    return flattened.selectExpr(*output_columns, *aggregates)


def get_best_before_and_after(
    reports: DataFrame, late_reports: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each uid's best report `before` and `after` adding late reports, in one aggregation.

    Both are structs with `reg_time_ts` and `columns`. `before` is null for a new uid.
    """
    ranking_key = _ranking_key(_get_tie_break_columns(columns))
    inputs = [
        reports.select("uid", ranking_key.alias("before")),
        late_reports.select("uid", ranking_key.alias("late")),
    ]
    agg_exprs = "min(before) AS before", "least(min(before), min(late)) AS after"
    return union_all(inputs).groupBy("uid").agg(*map(F.expr, agg_exprs))


def outranks(left: str, right: str) -> Column:
    """Return whether the cleaned report in struct column `left` ranks strictly above `right`."""
    return _ranking_key(TIE_BREAK_COLUMNS, f"{left}.") < _ranking_key(
        TIE_BREAK_COLUMNS, f"{right}."
    )


def rank_reports(
    reports: DataFrame, keys: Sequence[str] = CROSS_DATE_KEYS
) -> DataFrame:
    """Add `_quality_score` and `_dedup_rank` to cleaned reports; rank 1 is the best per key."""
    order = [F.desc("_quality_score"), *map(F.asc_nulls_last, TIE_BREAK_COLUMNS)]
    scored = reports.withColumn("_quality_score", quality_score())
    return add_row_number(scored, keys, order, "_dedup_rank")


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    """Return the keys that occur more than once, including null keys, with their row counts."""
    return df.groupBy(*keys).agg(row_count(count_column)).filter(f"{count_column} > 1")


def prefilter_duplicate_uids(reports: DataFrame, more_than: int = 1) -> DataFrame:
    """Filter to uids whose report count exceeds `more_than`, ahead of more expensive processing.

    Counts are per uid hash, so collisions can cause false positives but never false negatives.
    """
    hashed = reports.withColumn("_uid_hash", F.xxhash64("uid"))
    duplicate_hashes = (
        hashed.groupBy("_uid_hash")
        .count()
        .filter(F.col("count") > more_than)
        .drop("count")
    )
    return lookup_join(
        hashed, checkpoint_dataframe(duplicate_hashes), ["_uid_hash"], "left_semi"
    ).drop("_uid_hash")


def _get_tie_break_columns(columns: Sequence[str]) -> Sequence[str]:
    """Return the tie-breakers up to the last in `columns`; later ones can't affect `columns`."""
    last_index = max(
        (index for index, name in enumerate(TIE_BREAK_COLUMNS) if name in columns),
        default=0,
    )
    return TIE_BREAK_COLUMNS[: last_index + 1]


def _ranking_key(tie_break_columns: Sequence[str], prefix: str = "") -> Column:
    """Build a struct of the quality score and `tie_break_columns` that sorts best report first."""
    sort_fields = [
        F.expr(field)
        for name in tie_break_columns
        for field in (
            f"{prefix}{name} IS NULL AS _no_{name}",
            f"{prefix}{name} AS {name}",
        )
    ]
    return F.struct((-quality_score(prefix)).alias("_score"), *sort_fields)
