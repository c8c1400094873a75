"""Segment sites by device mix using k-means."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import row_count
from sparkmarts.runtime.scratch import checkpoint_dataframe

# A site's profile: the share of its impressions that meet each condition.
PROFILE_FEATURES = {
    "mobile_share": "hardware = 'mobile_phone'",
    "desktop_share": "hardware = 'desktop'",
    "tablet_share": "hardware = 'tablet'",
    "other_share": "hardware NOT IN ('mobile_phone', 'desktop', 'tablet')",
}

_MAX_RESTARTS = 10


def segment_sites(
    impressions: DataFrame, num_segments: int = 5, min_impressions: int = 20
) -> DataFrame:
    """Return the profile and `segment` of each site with enough deduplicated impressions."""
    shares = [
        F.expr(f"avg(int({condition})) AS {name}")
        for name, condition in PROFILE_FEATURES.items()
    ]
    sites = checkpoint_dataframe(
        impressions.filter("uid IS NOT NULL AND site_id IS NOT NULL")
        .groupBy("site_id")
        .agg(row_count("impression_count"), *shares)
        .filter(F.col("impression_count") >= min_impressions)
    )
    profile = F.array(*PROFILE_FEATURES)
    profiles = sites.groupBy(profile.alias("profile")).agg(row_count("weight"))
    first_profiles = sorted(row["profile"] for row in profiles.take(num_segments + 1))
    if len(first_profiles) <= num_segments:
        # Too few distinct profiles to cluster, so assign each its own segment.
        profile_array = F.lit(first_profiles).cast("array<array<double>>")
        return sites.withColumn(
            "segment", (F.array_position(profile_array, profile) - 1).cast("int")
        )
    model = _fit_kmeans(
        profiles.withColumn("features", array_to_vector(F.col("profile"))), num_segments
    )
    return model.transform(sites.withColumn("features", array_to_vector(profile))).drop(
        "features"
    )


def _fit_kmeans(profiles: DataFrame, num_segments: int) -> KMeansModel:
    """Fit k-means, retrying with random centroids in the rare case of an empty cluster."""
    kmeans = KMeans(
        k=num_segments, weightCol="weight", predictionCol="segment", maxIter=200, seed=0
    )
    for attempt in range(_MAX_RESTARTS):
        model = kmeans.fit(profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_segments:
            return model
        kmeans.setInitMode("random").setSeed(attempt + 1)
    raise RuntimeError(
        f"{_MAX_RESTARTS} starts each left one of {num_segments} segments empty"
    )
