"""Helpers for combining DataFrames."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    dfs = list(dfs)
    if len(dfs) < 2:
        return dfs[0]
    # Union as a balanced tree, since Spark re-analyses the whole plan at every step.
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def union_with_labels(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending a `label_column` that holds each one's name."""
    return union_all(
        df.select(F.lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def cross_join_values(
    df: DataFrame, column_name: str, values: Sequence[str]
) -> DataFrame:
    """Cross join `df` with a small list of literal values, stored in `column_name`."""
    return df.withColumn(column_name, F.explode(F.lit(list(values))))


def aggregate_by_each_dimension(
    df: DataFrame,
    dimensions: Sequence[str],
    keys: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate by `keys` and each of the `dimensions` in a single pass, using grouping sets.

    The result has the `dimension` name, the keys, the dimension value as a string in `dim_value`,
    and the aggregates. Nulls form their own group.
    """
    grouping_sets = df.groupingSets(
        [[*keys, name] for name in dimensions], *keys, *dimensions
    )
    cases = " ".join(f"WHEN grouping({name}) = 0 THEN '{name}'" for name in dimensions)
    grouped = grouping_sets.agg(F.expr(f"CASE {cases} END AS dimension"), *aggregates)
    value = F.coalesce(*[F.expr(f"string({name})") for name in dimensions]).alias(
        "dim_value"
    )
    return grouped.select(
        "dimension", *keys, value, *grouped.columns[-len(aggregates) :]
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on `keys` with null-safe equality, keeping the key columns from `left`."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )
