"""DataFrame helpers shared by the corpus operators: row keys, running totals and bounded groups."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmarts.llm.batches import sizes_to_offsets
from sparkmarts.operators.frames import union_all
from sparkmarts.operators.skew import lookup_join
from sparkmarts.runtime.scratch import materialize

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def key_documents(docs: DataFrame) -> DataFrame:
    """Return each document's join `key`, `text` and original `row`, nested to avoid name clashes.

    The key combines the id with a hash of the text, so results join back to the correct row even
    when ids are null or duplicated. Rows share a key only if both fields match.
    """
    text = F.col("text").cast("string")
    key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
    )
    return docs.select(
        key.cast(KEY_TYPE).alias("key"), text, F.struct("*").alias("row")
    )


def with_running_totals(
    df: DataFrame, order: Sequence[str], weights: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add a column for each entry in `weights`, summing it over all preceding rows by `order`.

    Also returns the grand totals. Rows are range-partitioned and summed within each partition; only
    the partition totals are collected. Null weights count as 0, and ties are ordered arbitrarily.
    """
    names = list(weights)

    def add_prefix_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        running_totals = dict.fromkeys(names, 0)
        for batch in batches:
            for name in names:
                prefix_sums = running_totals[name] + sizes_to_offsets(
                    batch[f"_own_{name}"].to_numpy()
                )
                batch = batch.append_column(name, pa.array(prefix_sums[:-1]))
                running_totals[name] = prefix_sums[-1]
            yield batch

    weight_columns = {
        f"_own_{name}": F.zeroifnull(weights[name].cast("bigint")) for name in names
    }
    # Append the input partition id to the range key so that heavily skewed keys are split too.
    partitioned = (
        df.withColumns({**weight_columns, "_range": F.spark_partition_id()})
        .repartitionByRange(*order, "_range")
        .sortWithinPartitions(*order)
        .withColumn("_range", F.spark_partition_id())
    )
    schema = partitioned.withColumns(
        dict.fromkeys(names, F.lit(None).cast("bigint"))
    ).schema
    summed = materialize(partitioned.mapInArrow(add_prefix_sums, schema))

    subtotals = summed.groupBy("_range").agg(
        *[F.sum(f"_own_{name}").alias(name) for name in names]
    )
    subtotals = subtotals.toArrow().sort_by("_range")
    offsets = {name: sizes_to_offsets(subtotals[name].to_numpy()) for name in names}
    offset_columns = {f"_shift_{name}": offsets[name][:-1] for name in names}
    offsets_df = df.sparkSession.createDataFrame(
        pa.table({"_range": subtotals["_range"], **offset_columns})
    )
    result = summed.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, *[F.expr(f"{name} + _shift_{name} AS {name}") for name in names]
    )
    return result, {name: int(offsets[name][-1]) for name in names}


def split_oversized_cells(
    df: DataFrame,
    cell_keys: Sequence[str],
    weight: Column,
    max_weight: int,
    refinements: Iterable[Callable[[DataFrame], DataFrame]],
) -> DataFrame:
    """Split each cell (rows grouped by `cell_keys`) whose total `weight` exceeds `max_weight`.

    `refinements` are applied in order to the cells that are still oversized, stopping early if none
    remain. Weights use partial aggregation, so an oversized cell is never shuffled to one task.
    """
    finished_dfs = []
    for refine in refinements:
        cell_flags = df.groupBy(*cell_keys).agg(
            (F.sum(weight) > max_weight).alias("is_crowded")
        )
        oversized_cells = materialize(
            cell_flags.filter("is_crowded").select(*cell_keys)
        )
        if oversized_cells.isEmpty():
            break
        finished_dfs.append(lookup_join(df, oversized_cells, cell_keys, "left_anti"))
        df = materialize(
            refine(lookup_join(df, oversized_cells, cell_keys, "left_semi"))
        )
    return union_all([*finished_dfs, df])
