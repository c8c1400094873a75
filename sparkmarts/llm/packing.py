"""Packing documents into training sequences using Karmarkar-Karp multiway differencing.

Documents are split into pieces that fit the capacity, and each full-length piece becomes its own
sequence. The rest are hashed into groups of a few thousand, and each group is partitioned into
context windows of near-equal load (Karmarkar and Karp, "The differencing method of set
partitioning", 1982). The number of windows is increased until none exceeds the capacity.
"""

import heapq
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmarts.llm.batches import to_binary_array, sizes_to_offsets, concat_ranges
from sparkmarts.llm.expressions import uniform_hash
from sparkmarts.llm.tokens import Vocabulary
from sparkmarts.runtime.scratch import materialize
from sparkmarts.runtime.settings import shuffle_partitions

_PIECES_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long"
_PLACEMENT_COLUMNS = ("sequence_id", "offset")


def tokenize_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    filler_fraction: float = 0.125,
) -> DataFrame:
    """Tokenize each `text` and split it into pieces of at most `capacity` tokens.

    Differencing can only balance windows as finely as the smallest pieces allow, so for a
    `filler_fraction` of the documents the last piece is repeatedly halved, down to 1/64 of the
    capacity. On prose, this reduces padding from about 3% to under 1%.

    Each piece has the `doc_id`, its `start` and `length` within the document's `doc_tokens` tokens,
    and its `ids` as little-endian 32-bit integers. A null or empty text yields only the end token.
    Every row is a document, even if its id is null or duplicated. Other columns are ignored.
    """

    def get_piece_starts(num_tokens: int, is_filler: bool) -> list[int]:
        starts = list(range(0, num_tokens, capacity))
        while is_filler and num_tokens - starts[-1] > max(capacity // 64, 1):
            starts.append((starts[-1] + num_tokens) // 2)
        return starts

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in vocabulary.encode(batches):
            ids = batch["ids"].values.to_numpy()
            doc_offsets = batch["ids"].offsets.to_numpy()
            token_counts = np.diff(doc_offsets)
            starts = list(
                map(
                    get_piece_starts,
                    token_counts.tolist(),
                    batch["is_filler"].to_pylist(),
                )
            )
            doc_indices = np.repeat(np.arange(len(starts)), list(map(len, starts)))
            flat_starts = np.concatenate(starts)
            piece_offsets = np.append(
                doc_offsets[doc_indices] + flat_starts, doc_offsets[-1]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": flat_starts,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(
                        ids.astype("<u4", copy=False), piece_offsets
                    ),
                    "doc_tokens": token_counts[doc_indices],
                }
            )

    is_filler = uniform_hash(F.col("doc_id"), F.col("text")) < filler_fraction
    texts = docs.selectExpr("bigint(doc_id)", "string(text)").withColumn(
        "is_filler", is_filler
    )
    return texts.mapInArrow(tokenize_and_split, _PIECES_SCHEMA)


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, group_size: int = 4096
) -> DataFrame:
    """Add or replace each piece's `sequence_id` and `offset`, packing contiguously from offset 0.

    Only `length` is read, and it must be from 1 to `capacity`; other columns are passed through.
    Sequence ids are unique but not consecutive. Groups have about `group_size` pieces, regardless
    of duplicates; larger groups need slightly less padding but take longer per piece.
    """
    nested = pieces.drop(*_PLACEMENT_COLUMNS).select(F.struct("*").alias("row"))
    indexed = materialize(nested.withColumn("id", F.monotonically_increasing_id()))
    num_groups = max(math.ceil(indexed.count() / group_size), 1)

    def pack_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        rows = group.sort_by("id")["row"].combine_chunks()
        lengths = rows.field("length").fill_null(0).to_numpy().astype(np.int64)
        window_ids = assign_windows(lengths, capacity)
        order = np.argsort(window_ids, kind="stable")
        window_ids = window_ids[order]
        prefix_sums = sizes_to_offsets(lengths[order])[:-1]
        offset = prefix_sums - prefix_sums[np.searchsorted(window_ids, window_ids)]
        sequence_id = window_ids * num_groups + key[0].as_py()
        return pa.table(
            [rows.take(order), sequence_id, offset], ["row", *_PLACEMENT_COLUMNS]
        )

    schema = indexed.selectExpr(
        "row", *[f"bigint(NULL) AS {name}" for name in _PLACEMENT_COLUMNS]
    ).schema
    grouped = indexed.withColumn("group", F.pmod(F.hash("id"), F.lit(num_groups)))
    # Assign groups round-robin; hash partitioning would give some tasks several times as many.
    partitioned = grouped.repartitionById(
        min(num_groups, shuffle_partitions(pieces.sparkSession)), "group"
    )
    return (
        partitioned.groupBy("group")
        .applyInArrow(pack_group, schema)
        .select("row.*", *_PLACEMENT_COLUMNS)
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Aggregate pieces into one row per `sequence_id` with `doc_ids`, `lengths` and padded `ids`."""
    piece = F.struct("offset", "doc_id", "length", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(piece)).alias("all")
    )
    ids = F.aggregate(
        "all.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        F.col("all.doc_id").alias("doc_ids"),
        F.col("all.length").alias("lengths"),
        F.rpad(ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
    )


def assign_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Return a zero-based window id for each item, such that no window exceeds `capacity`."""
    if ((lengths < 1) | (lengths > capacity)).any():
        raise ValueError(f"The length of a piece must be from 1 to {capacity}")
    is_full = lengths == capacity
    window_ids = np.cumsum(is_full) - 1
    partial_lengths = lengths[~is_full]
    # No two items longer than half the capacity can share a window.
    num_windows = max(
        math.ceil(partial_lengths.sum() / capacity),
        int((2 * partial_lengths > capacity).sum()),
    )
    while num_windows:
        subset_ids = difference(partial_lengths, num_windows)
        overflow_ratio = np.bincount(subset_ids, partial_lengths).max() / capacity - 1
        if overflow_ratio <= 0:
            window_ids[~is_full] = is_full.sum() + subset_ids
            break
        # Grow by half the overflow ratio, capped at 2%, to avoid overshooting a count that fits.
        num_windows += math.ceil(num_windows * min(overflow_ratio / 2, 0.02))
    return window_ids


def difference(lengths: np.ndarray, num_subsets: int) -> np.ndarray:
    """Partition items into `num_subsets` subsets with near-equal sums and return their subset ids.

    Each item starts as its own partial partition. The two partitions with the largest load spread
    are merged, pairing the heaviest subset of one with the lightest of the other, until one
    remains. Empty subsets aren't stored; the rest are tracked by load and a representative item.
    """
    items = np.arange(len(lengths))
    parents = items.copy()
    heap = list(
        zip((-lengths).tolist(), items.tolist(), lengths[:, None], items[:, None])
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tiebreaker, loads, roots = heapq.heappop(heap)
        _, _, other_loads, other_roots = heapq.heappop(heap)
        # Pair subsets in opposite load order: the lightest overlap, the rest pair with empty ones.
        overlap = max(len(loads) + len(other_loads) - num_subsets, 0)
        if overlap:
            loads = loads.copy()
            loads[-overlap:] += other_loads[::-1][:overlap]
            parents[other_roots[::-1][:overlap]] = roots[-overlap:]
            other_loads = other_loads[:-overlap]
            other_roots = other_roots[:-overlap]
        loads = np.concatenate([loads, other_loads])
        order = (-loads).argsort(kind="stable")
        loads = loads[order]
        roots = np.concatenate([roots, other_roots])[order]
        min_load = loads[-1] if len(loads) == num_subsets else 0
        heapq.heappush(heap, (int(min_load - loads[0]), tiebreaker, loads, roots))
    while (parents != parents[parents]).any():
        parents = parents[parents]
    return np.unique(parents, return_inverse=True)[1]
