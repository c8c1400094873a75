"""Helpers for model tables keyed by `feature` and `dim_value` (the feature value as a string)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.operators.frames import aggregate_by_each_dimension
from sparkmarts.operators.skew import fits_broadcast, lookup_join


def aggregate_features(
    df: DataFrame, features: Sequence[str], *agg_exprs: str
) -> DataFrame:
    """Compute SQL `agg_exprs` over the other columns for each feature value, in a single pass."""
    aggregated_df = aggregate_by_each_dimension(
        df, features, [], list(map(F.expr, agg_exprs))
    )
    return aggregated_df.withColumnRenamed("dimension", "feature")


def with_effects(
    df: DataFrame, model_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Add each feature value's `effect` as `<feature>_effect`. Null or unseen values get null."""
    can_broadcast = fits_broadcast(model_df)
    for feature in features:
        keyed_df = df.withColumn("dim_value", F.col(feature).cast("string"))
        feature_model_df = model_df.filter(F.col("feature") == feature)
        effects_df = feature_model_df.selectExpr(
            "dim_value", f"effect AS {feature}_effect"
        )
        if can_broadcast:
            joined_df = keyed_df.join(F.broadcast(effects_df), "dim_value", "left")
        else:
            joined_df = lookup_join(keyed_df, effects_df, ["dim_value"], "left")
        df = joined_df.drop("dim_value")
    return df
