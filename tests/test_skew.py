"""Skew-aware operators must match the standard ones and distribute hot keys across partitions."""

import pytest
from pyspark import TaskContext
from pyspark.sql import Window
from pyspark.sql import functions as F

from sparkmarts.operators import skew
from sparkmarts.runtime.settings import BROADCAST_THRESHOLD, MIN_HOT_KEY_ROWS
from tests.support import to_multiset

ROW_COUNT = 24_000


@pytest.fixture(autouse=True)
def like_a_cluster(configure):
    configure(MIN_HOT_KEY_ROWS, 500)
    configure(BROADCAST_THRESHOLD, -1)
    configure("spark.sql.shuffle.partitions", 16)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame split equally among exact duplicates, null keys and low-frequency keys."""
    return spark.range(0, ROW_COUNT, numPartitions=16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id % 1000) END AS uid",
        "if(id % 3 = 0, 0, id % 77) AS value",
    )


def largest_task_share(df) -> float:
    partition_sizes = to_multiset(df.select(F.spark_partition_id()))
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = spark.sql(
        "VALUES ('hot', 1), ('hot', 2), ('7', 3), (NULL, 4) AS few(uid, partner)"
    )
    assert to_multiset(
        skew.salted_join(skewed, lookup_df, ["uid"], how)
    ) == to_multiset(skewed.join(lookup_df, "uid", how))


def test_salted_join_distributes_duplicates_and_null_keys(skewed):
    counts_df = skewed.groupBy("uid").count()
    joined_df = skew.salted_join(skewed, counts_df, ["uid"], "left").filter(
        "nvl(count, 1) > 0"
    )
    assert largest_task_share(joined_df) < 0.2


def test_add_row_number_matches_window_function_without_skew(skewed):
    order_by = [F.desc("value")]
    numbered_df = skew.add_row_number(skewed, ["uid"], order_by, "place")
    window_row_number = F.row_number().over(
        Window.partitionBy("uid").orderBy(*order_by)
    )
    assert to_multiset(numbered_df) == to_multiset(
        skewed.withColumn("place", window_row_number)
    )
    assert largest_task_share(numbered_df) < 0.15


def test_add_row_number_is_stable_across_task_retries(skewed):
    def fail_on_first_attempt(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.partitionId() == 1 and task_context.attemptNumber() == 0:
            raise OSError("This executor is lost")

    flaky_df = skewed.coalesce(4).mapInArrow(fail_on_first_attempt, skewed.schema)
    args = ["uid"], [F.asc("value")], "place"
    assert to_multiset(skew.add_row_number(flaky_df, *args)) == to_multiset(
        skew.add_row_number(skewed, *args)
    )


def test_expand_counts_restores_rows_without_skew(skewed):
    counts_df = skewed.groupBy("uid").count().withColumn("day", F.lit(1))
    expanded_df = skew.expand_counts(counts_df, "count", tasks=16, cluster_by="day")
    assert to_multiset(expanded_df, "uid") == to_multiset(skewed, "uid")
    assert largest_task_share(expanded_df) < 0.2


def test_uniformly_distributed_keys_are_not_hot(spark):
    assert skew.hot_key_condition(spark.range(ROW_COUNT), ["id"]) is None


@pytest.mark.parametrize(
    ("threshold", "fits"), [("1m", True), ("100kb", False), ("-1", False)]
)
def test_fits_broadcast_uses_measured_size_in_bytes(spark, configure, threshold, fits):
    configure(BROADCAST_THRESHOLD, threshold)
    large_rows_df = spark.range(5).selectExpr("repeat('x', 50000) AS uid")
    assert skew.fits_broadcast(large_rows_df) is fits
