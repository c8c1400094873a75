"""Detection of mirror and reseller sites, which report the same impressions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.completeness import is_populated
from sparkmarts.operators.components import connected_components
from sparkmarts.operators.dedup import prefilter_duplicate_uids
from sparkmarts.operators.placeholders import (
    MAX_SITES_PER_UID,
    count_sites_per_uid,
    get_uid_site_pairs,
)
from sparkmarts.operators.skew import lookup_join
from sparkmarts.runtime.scratch import checkpoint_dataframe


def group_mirror_sites(
    reports: DataFrame, max_sites: int = MAX_SITES_PER_UID
) -> DataFrame:
    """Return each populated `site_id` with its `group_id` and `group_size`.

    Groups are the connected components of sites that share a uid, identified by their lowest
    `site_id`. A uid seen on more than `max_sites` sites is a placeholder and creates no edges.
    """
    pairs = checkpoint_dataframe(get_uid_site_pairs(prefilter_duplicate_uids(reports)))
    shared_uids = count_sites_per_uid(pairs).filter(
        F.col("site_count").between(2, max_sites)
    )
    shared_pairs = lookup_join(
        pairs, checkpoint_dataframe(shared_uids.select("uid")), ["uid"], "left_semi"
    )
    # Linking each of a uid's few sites to the lowest gives the same components as linking all pairs.
    edges = shared_pairs.groupBy("uid").agg(
        F.min("site_id").alias("lowest"),
        F.explode(F.collect_list("site_id")).alias("site_id"),
    )
    members = connected_components(edges.drop("uid")).toDF("site_id", "group_id")
    sites = reports.select("site_id").filter(is_populated("site_id")).distinct()
    site_groups = sites.join(members, "site_id", "left").selectExpr(
        "site_id", "coalesce(group_id, site_id) AS group_id"
    )
    member_counts = checkpoint_dataframe(members.groupBy("group_id").count())
    return lookup_join(site_groups, member_counts, ["group_id"], "left").selectExpr(
        "site_id", "group_id", "nvl(count, 0) + 1 AS group_size"
    )
