"""Test Hilbert curve indexing, shard balancing and data skipping."""

import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from sparkmarts.llm.queries import document_shards, read_table
from sparkmarts.llm.sharding import (
    hilbert_index,
    assign_hilbert_shards,
    read_shards,
    find_overlapping_shards,
    write_shards,
)
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    add_conflicting_columns,
)
from tests.support import to_multiset


def validate_and_count_shard_rows(rows: list) -> Counter:
    """Assert that slots are contiguous and shards are in curve order; return per-shard counts."""
    shard_sizes = Counter()
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    for row in sorted_rows:
        assert row.slot == shard_sizes[row.shard]
        shard_sizes[row.shard] += 1
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in rows
    )
    return shard_sizes


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_bins_are_equal_depth_for_skewed_values(spark):
    values = [None, *(n**5 for n in range(70))]
    sharded_df = assign_hilbert_shards(
        spark.createDataFrame(pa.table({"x": values})), ["x"], 2, bits=3
    )
    assert to_multiset(sharded_df, "x", "curve_index") == to_multiset(
        zip(values, [0, *(1 + n // 10 for n in range(70))])
    )


def test_query_distributes_rows_evenly_across_shards(spark, medium_data):
    docs = read_table(spark, medium_data, "documents").collect()
    rows = document_shards(spark, medium_data).collect()
    texts = {doc.doc_id: doc.text.encode() for doc in docs}
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows")
        for doc_id, text in texts.items()
    ]
    assert to_multiset(row[:4] for row in rows) == to_multiset(expected)
    shard_sizes = validate_and_count_shard_rows(rows)
    assert (
        sorted(shard_sizes) == list(range(24))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


@pytest.mark.parametrize("shards", [1, 7, 500])
def test_preserves_and_balances_edge_case_and_duplicate_rows(spark, configure, shards):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    input_df = create_df(
        spark, make_edge_case_documents() + [(1, "copy", "en", "a", 4)] * 300
    )
    docs = add_conflicting_columns(input_df, "shard", "place", "before")
    sharded_df = assign_hilbert_shards(
        docs, ["lang", "source", "n_chars", "count"], shards
    )
    assert to_multiset(sharded_df.drop("curve_index", "shard", "slot")) == to_multiset(
        docs.drop("shard")
    )
    shard_sizes = validate_and_count_shard_rows(sharded_df.collect())
    assert np.ptp([shard_sizes[shard] for shard in range(shards)]) <= 1


def test_shard_weights_are_balanced_within_max_row_weight(spark):
    weights = [None, 0, *random.Random(0).choices(range(100), k=2_000)]
    sharded_df = assign_hilbert_shards(
        spark.createDataFrame(pa.table({"w": weights})), ["w"], 9, "w"
    )
    shard_weights = [
        total for _, total in sharded_df.groupBy("shard").sum("w").collect()
    ]
    assert len(shard_weights) == 9 and all(
        abs(total - np.mean(shard_weights)) < 99 for total in shard_weights
    )


def test_filter_on_either_dimension_skips_most_shards(spark, folder):
    points = spark.range(4096).selectExpr(
        "id % 64 AS x", "format_string('%02d', id div 64) AS y"
    )
    write_shards(assign_hilbert_shards(points, ["x", "y"], 16), folder, ["x", "y"])
    x_bounds = {"x": (2, 9)}
    y_bounds = {"y": ("50", "60")}
    for bounds, max_shards in [(x_bounds, 4), (y_bounds, 4), (x_bounds | y_bounds, 1)]:
        assert len(find_overlapping_shards(spark, folder, bounds)) <= max_shards
        predicate = " AND ".join(
            f"{column} BETWEEN {lower!r} AND {upper!r}"
            for column, (lower, upper) in bounds.items()
        )
        assert to_multiset(read_shards(spark, folder, bounds), "x", "y") == to_multiset(
            points.filter(predicate)
        )
