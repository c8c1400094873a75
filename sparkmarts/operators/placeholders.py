"""Detect placeholder uids from the data instead of a hardcoded list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import row_count
from sparkmarts.functions.completeness import is_populated
from sparkmarts.operators.dedup import prefilter_duplicate_uids
from sparkmarts.operators.skew import lookup_join
from sparkmarts.runtime.scratch import checkpoint_dataframe

# Even with mirrors and resellers, a real impression appears on only a few sites.
MAX_SITES_PER_UID = 5


def get_uid_site_pairs(reports: DataFrame) -> DataFrame:
    """Return the distinct pairs of non-null `uid` and populated `site_id`."""
    pairs = (
        reports.select("uid", "site_id")
        .filter("uid IS NOT NULL")
        .filter(is_populated("site_id"))
    )
    return pairs.distinct()


def count_sites_per_uid(pairs: DataFrame) -> DataFrame:
    """Compute `site_count` per uid from the output of `get_uid_site_pairs`."""
    return pairs.groupBy("uid").agg(row_count("site_count"))


def flag_placeholders(
    reports: DataFrame, max_sites: int = MAX_SITES_PER_UID
) -> DataFrame:
    """Add `is_placeholder`, true if the uid is null or appears on more than `max_sites` sites."""
    candidates = prefilter_duplicate_uids(reports, more_than=max_sites)
    placeholder_uids = count_sites_per_uid(get_uid_site_pairs(candidates)).filter(
        F.col("site_count") > max_sites
    )
    joined = lookup_join(
        reports, checkpoint_dataframe(placeholder_uids), ["uid"], "left"
    )
    is_placeholder = "uid IS NULL OR site_count IS NOT NULL AS is_placeholder"
    return joined.selectExpr(*reports.columns, is_placeholder)
