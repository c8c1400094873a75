"""Completeness checks and scoring for cleaned impression reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmarts.schemas import CLEAN_IMPRESSIONS, STRING

# Descriptive report fields, in the order they appear in audit output.
SCORED_COLUMNS = (
    "site_id",
    "hardware",
    "osname",
    "model",
    "mm_dma",
    "utmtr",
    "fc_imp_chk",
    "fc_time_chk",
    "reg_time_ts",
)

# Placeholders that collectors write for missing values.
NULL_LIKE_VALUES = ("", "null", "none", "nan", "unknown")


def is_populated(col_name: str) -> Column:
    """Check that a cleaned column isn't null or null-like. Zero is valid; never returns null."""
    return F.expr(_is_populated_sql(col_name, col_name))


def null_if_missing(col_name: str) -> Column:
    """Replace values in a cleaned column that fail `is_populated` with null."""
    return F.expr(f"if({_is_populated_sql(col_name, col_name)}, {col_name}, NULL)")


def quality_score(prefix: str = "") -> Column:
    """Count the scored columns that are populated (0 to 9).

    Pass a `prefix` such as 'stored.' to score the fields of that struct instead.
    """
    conditions = [_is_populated_sql(name, prefix + name) for name in SCORED_COLUMNS]
    return F.expr(" + ".join(f"int({condition})" for condition in conditions))


def _is_populated_sql(col_name: str, value_sql: str) -> str:
    if CLEAN_IMPRESSIONS[col_name].dataType != STRING:
        return f"{value_sql} IS NOT NULL"
    # Cleaned text is already lowercase, but decoding '+' or stripping 'www.' can expose new spaces.
    null_literals = ", ".join(f"'{value}'" for value in NULL_LIKE_VALUES)
    return f"{value_sql} IS NOT NULL AND trim({value_sql}) NOT IN ({null_literals})"
