"""Hilbert curve sharding, so that a filter on any clustering column prunes most shards.

Each dimension is quantised into equal-frequency bins (levels). Rows are sorted by the Hilbert index
of their grid cell and split into contiguous ranges of equal weight. Points that are close on the
curve are close in every dimension, so each shard covers a narrow range of every dimension.
"""

from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparkmarts.llm.frames import with_running_totals
from sparkmarts.operators.frames import union_all
from sparkmarts.runtime.scratch import materialize
from sparkmarts.sources import files

_SHARD_COLUMNS = ("curve_index", "shard", "slot")


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    weight_col: str | None = None,
    ties: Sequence[str] = (),
    bits: int = 10,
) -> DataFrame:
    """Add or replace `curve_index`, `shard` and `slot` (contiguous from 0 within each shard).

    `dimensions` are columns of any orderable scalar type, with nulls first; each gets `2 ** bits`
    levels. Rows in the same cell are ordered by the `ties` columns, then arbitrarily. A dense cell
    may be split across shards. Other columns are preserved.

    Shard row counts differ by at most one. If `weight_col` is given (non-negative integers, with
    null treated as 0), each shard's total weight instead differs from the mean by at most the
    largest weight. Some shards are empty if there are fewer rows than shards. The dimensions are
    read twice, so materialize `df` first if it is expensive to compute.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "Sharding needs a shard, a dimension, and under 64 bits in all"
        )
    quantile_bounds = _compute_quantile_bounds(df, dimensions, 1 << bits)

    def compute_curve_index(*values: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(list(map(_levels, values, quantile_bounds)), bits)
        )

    tiebreaker_cols = [f"tie_{i}" for i in range(len(ties))]
    indexed = df.select(
        F.struct("*").alias("row"),
        F.arrow_udf(compute_curve_index, "bigint")(*dimensions).alias("curve_index"),
        *[F.col(column).alias(name) for column, name in zip(ties, tiebreaker_cols)],
    )
    weights = {
        "place": F.lit(1),
        "before": F.col("row")[weight_col] if weight_col else F.lit(1),
    }
    ordered, totals = with_running_totals(
        materialize(indexed), ["curve_index", *tiebreaker_cols], weights
    )
    shard_expr = (
        f"CAST(before AS DECIMAL(28)) * {num_shards} div {max(totals['before'], 1)}"
    )
    sharded = ordered.withColumn(
        "shard", F.expr(f"int(least({shard_expr}, {num_shards - 1}))")
    )
    shard_offsets = sharded.groupBy("shard").agg(F.min("place").alias("first_place"))
    return sharded.join(F.broadcast(shard_offsets), "shard").select(
        *[F.col("row")[name].alias(name) for name in df.drop(*_SHARD_COLUMNS).columns],
        "curve_index",
        "shard",
        F.expr("place - first_place AS slot"),
    )


def write_shards(sharded: DataFrame, path: str, dimensions: Sequence[str]) -> None:
    """Write `assign_hilbert_shards` output and per-shard min/max statistics to a new directory."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(f"{path}/rows")
    written = sharded.sparkSession.read.schema(sharded.schema).parquet(f"{path}/rows")
    min_max_exprs = [
        F.array(F.min(name), F.max(name)).alias(name) for name in dimensions
    ]
    written.groupBy("shard").agg(*min_max_exprs).write.parquet(f"{path}/ranges")
    files.write_json(
        sharded.sparkSession, f"{path}/schema.json", sharded.schema.jsonValue()
    )


def find_overlapping_shards(
    spark: SparkSession, path: str, bounds: Mapping[str, tuple[Any, Any]]
) -> list[int]:
    """Return the ids of shards whose ranges overlap the inclusive per-dimension `bounds`."""
    ranges = spark.read.parquet(f"{path}/ranges")
    for name, (low, high) in bounds.items():
        ranges = ranges.filter((F.col(name)[0] <= high) & (F.col(name)[1] >= low))
    return sorted(row.shard for row in ranges.select("shard").collect())


def read_shards(
    spark: SparkSession, path: str, bounds: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Read the rows within `bounds`, pruning partitions with `find_overlapping_shards`."""
    schema = StructType.fromJson(files.read_json(spark, f"{path}/schema.json"))
    df = spark.read.schema(schema).parquet(f"{path}/rows")
    for name, (low, high) in bounds.items():
        df = df.filter(F.col(name).between(low, high))
    return df.filter(F.col("shard").isin(find_overlapping_shards(spark, path, bounds)))


def hilbert_index(levels: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Compute each cell's Hilbert index (Skilling, "Programming the Hilbert curve", 2004)."""
    axes = np.array(levels, np.int64)
    # From the highest bit down, rotate and reflect the lower bits into their subcube's orientation.
    for bit in range(bits - 1, 0, -1):
        low_mask = (1 << bit) - 1
        for axis in axes:
            is_set = (axis >> bit & 1).astype(bool)
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(axes.shape[1], np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            # The interleaved bits are a Gray code; XOR each with the previously decoded bit.
            index = index << 1 | (axis >> bit ^ index) & 1
    return index


def _compute_quantile_bounds(
    df: DataFrame, dimensions: Sequence[str], num_levels: int
) -> list[tuple[pa.Array, np.ndarray]]:
    """Return each dimension's exact quantiles and the level that starts after each quantile.

    A value spanning multiple levels is listed once, so there are at most `num_levels` quantiles.
    """
    value_cols = [f"value_{axis}" for axis in range(len(dimensions))]
    value_counts = union_all(
        df.filter(F.isnotnull(column))
        .groupBy(F.lit(axis).alias("axis"), F.col(column).alias(name))
        .count()
        for axis, (column, name) in enumerate(zip(dimensions, value_cols))
    )
    weights = {
        f"below_{n}": F.expr(f"if(axis = {n}, count, 0)")
        for n in range(len(value_cols))
    }
    ranked, totals = with_running_totals(
        materialize(value_counts), ["axis", *value_cols], weights
    )

    def compute_level(offset_expr: str) -> Column:
        scaled = [
            f"({name} + {offset_expr}) * {num_levels - 1} div {n or 1}"
            for name, n in totals.items()
        ]
        return F.expr(f"array({', '.join(scaled)})[axis] + 1")

    boundaries = ranked.filter(compute_level("count") > compute_level("0")).withColumn(
        "next_level", compute_level("count")
    )
    table = (
        boundaries.select("axis", "next_level", *value_cols)
        .toArrow()
        .sort_by("next_level")
    )
    axis_tables = [
        table.filter(pc.equal(table["axis"], axis)) for axis in range(len(value_cols))
    ]
    return [
        (axis_table[name].combine_chunks(), axis_table["next_level"].to_numpy())
        for axis_table, name in zip(axis_tables, value_cols)
    ]


def _levels(values: pa.Array, cuts: tuple[pa.Array, np.ndarray]) -> np.ndarray:
    """Map each value to a level by the fraction of rows below it. Level 0 is reserved for null."""
    quantiles, next_level = cuts
    combined = pa.concat_arrays([quantiles.cast(values.type), values])
    quantile_ranks, value_ranks = np.split(
        pc.rank(combined, tiebreaker="dense").to_numpy(), [len(quantiles)]
    )
    is_not_null = values.is_valid().to_numpy(zero_copy_only=False)
    return (
        np.append(1, next_level)[np.searchsorted(quantile_ranks, value_ranks)]
        * is_not_null
    )
