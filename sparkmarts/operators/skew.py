"""Skew-aware joins and rankings that distribute hot keys across the cluster.

Placeholder uids, null uids and oversized files are common in ad logs. Aggregations handle the skew
through partial aggregation. Joins and windows don't, and adaptive query execution splits neither a
window nor a join whose other side is an aggregate. Results are always exact: the settings only
determine which strategy is used for which rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparkmarts.operators.frames import join_null_safe
from sparkmarts.runtime.scratch import checkpoint_dataframe
from sparkmarts.runtime.settings import (
    broadcast_threshold_bytes,
    min_hot_key_rows,
    shuffle_partitions,
)

# Any key outside the 10,000 most frequent accounts for at most 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
# Expected number of sampled rows for a key at the hot key threshold.
_MIN_SAMPLE_HITS = 100


def hot_key_condition(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on `keys` that matches hot keys, or None if there are none.

    A key is hot if its row count reaches both the average shuffle partition size and
    `min_hot_key_rows`. Counts are estimated from a small sample, and keys are matched by hash.
    A hash collision only changes the strategy used for the affected rows.
    """
    min_rows = min_hot_key_rows(df.sparkSession)
    min_hits = min(_MIN_SAMPLE_HITS, min_rows)
    key_hash = f"xxhash64({', '.join(keys)})"
    sample = (
        df.select(*keys)
        .sample(min_hits / min_rows, seed=0)
        .selectExpr(f"{key_hash} AS hash")
    )
    key_counts = sample.rollup("hash").count().filter(f"count >= {min_hits}")
    hits = dict(key_counts.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS + 1).collect())
    # The rollup's grand total, keyed by None, is the sample size.
    hits_per_partition = hits.pop(None, 0) / shuffle_partitions(df.sparkSession)
    hot_hashes = [
        f"{value}L" for value, count in hits.items() if count >= hits_per_partition
    ]
    return F.expr(f"{key_hash} IN ({', '.join(hot_hashes)})") if hot_hashes else None


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join a possibly skewed `left` to a `right` with few rows per key (inner, left, semi or anti).

    Non-hot keys use a regular join, so `right` isn't reshuffled if it was aggregated by the join
    keys. Hot key rows stay distributed as they were read. Their matches in `right` are broadcast
    if small enough, and otherwise replicated once per salt. The salt is based on the input
    partition ID, so it also distributes exact duplicates and is stable across task retries.
    """
    is_hot = hot_key_condition(left, keys)
    if is_hot is None:
        return left.join(right, list(keys), how)
    hot_right = checkpoint_dataframe(right.filter(is_hot))
    if fits_broadcast(hot_right):
        hot_joined = left.filter(is_hot).join(F.broadcast(hot_right), list(keys), how)
    else:
        num_salts = shuffle_partitions(left.sparkSession)
        salted_left = left.filter(is_hot).withColumn(
            "_salt", F.spark_partition_id() % num_salts
        )
        salted_right = hot_right.withColumn(
            "_salt", F.expr(f"explode(sequence(0, {num_salts - 1}))")
        )
        hot_joined = salted_left.join(salted_right, [*keys, "_salt"], how).drop("_salt")
    return left.filter(~is_hot).join(right, list(keys), how).union(hot_joined)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of `df` is within the broadcast threshold.

    This scans `df`, so it should be stored or checkpointed.
    """
    threshold = broadcast_threshold_bytes(df.sparkSession)
    row_bytes = f"octet_length(string(struct(*))) + {8 * (len(df.columns) + 1)}"
    return df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= threshold


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast join a stored or checkpointed lookup table, or use a salted join if too large."""
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def expand_counts(
    df: DataFrame, count_col: str, tasks: int, cluster_by: str
) -> DataFrame:
    """Replicate each row `count_col` times, distributing the output evenly over `tasks` tasks.

    Counts must be positive. Large counts are split into chunks, which are shuffled before they
    are expanded. Each task gets as few distinct `cluster_by` values as possible.
    """
    chunk_size = min_hot_key_rows(df.sparkSession)
    chunks = df.selectExpr(
        "*", f"explode(sequence(0, {count_col} - 1, {chunk_size})) AS _start"
    )
    repartitioned = chunks.repartitionByRange(
        tasks, cluster_by, F.xxhash64(*chunks.columns)
    )
    copy_index = F.expr(
        f"explode(sequence(1, least({count_col} - _start, {chunk_size})))"
    )
    return repartitioned.withColumn("_copy", copy_index).drop(
        count_col, "_start", "_copy"
    )


def add_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], output_col: str
) -> DataFrame:
    """Add `output_col`, a skew-safe, 1-based row number within each key, sorted by `order`."""
    row_number = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint")
    )
    is_hot = hot_key_condition(df, keys)
    if is_hot is None:
        return df.withColumn(output_col, row_number)
    non_hot = df.filter(~is_hot).withColumn(output_col, row_number)
    return non_hot.unionByName(
        _add_row_number_by_range(df.filter(is_hot), keys, order, output_col)
    )


def _add_row_number_by_range(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], output_col: str
) -> DataFrame:
    """Number rows within range partitions, offset by the key's row count in earlier partitions."""
    # The input partition ID is the last range key, so large groups of exact duplicates split too.
    # Checkpoint because range boundaries are resampled on every evaluation.
    partitioned = checkpoint_dataframe(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*keys, *order, "_origin")
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    range_stats = partitioned.groupBy(*keys, "_slice").agg(
        F.count("*").alias("_rows"), F.max("_id").alias("_last_id")
    )
    running_count = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = range_stats.select(
        *keys, "_slice", (running_count - F.col("_last_id")).alias("_shift")
    )
    # Safe to broadcast: one row per hot key, plus one per partition boundary.
    with_offsets = join_null_safe(
        partitioned, F.broadcast(offsets), [*keys, "_slice"], "inner"
    )
    return with_offsets.selectExpr(*df.columns, f"_id + _shift AS {output_col}")
