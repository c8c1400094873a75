"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

By the triangle inequality, the Hamming distance between two fingerprints is at least the difference
of their distances to any fixed fingerprint (a pivot). A table of distances to many pivots therefore
prunes nearly all pairs before exact comparison (Micó, Oncina and Vidal, LAESA, 1994).

To distribute the search, fingerprints are first bucketed into cells. Two that differ in at most d
bits must match on one of any d + 1 bit blocks, so each cell holds those that match on one block.
Oversized cells are split recursively on the remaining bits, which bounds the work per fingerprint
regardless of corpus size without missing any matches.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sparkmarts.llm.batches import as_bytes, slice_by_size
from sparkmarts.llm.frames import key_documents, split_oversized_cells
from sparkmarts.operators.components import connected_components
from sparkmarts.operators.skew import lookup_join
from sparkmarts.runtime.scratch import materialize

_SEED = 42
_PIVOTS = np.array([xxh64_intdigest(f"pivot {i}") for i in range(24)], np.uint64)
_SHINGLES_PER_BATCH = 1 << 15
_MEMBERS_PER_BATCH = 1 << 15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a signed integer.

    Words are split on ASCII whitespace, and A-Z are lowercased. A bit is set if it is set in more
    than half of the shingles' XXH64 hashes, including duplicates. A text with fewer than
    `shingle_words` words forms a single shingle. Null text and text without words hash to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        digests = [_simhash(text.as_py(), shingle_words) for text in as_bytes(texts)]
        return pa.array(np.frombuffer(b"".join(digests), np.int64))

    return F.arrow_udf(compute_fingerprints, "bigint")(text)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_cell_size: int = 512,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` and `component_id` for each row. Other columns are ignored.

    Fingerprints within Hamming distance `max_distance` are linked, and `component_id` is the
    smallest id in the connected component. Texts without words and rows with a null id are linked
    like any others; `component_id` is null only if every id in the component is null.
    `max_cell_size` limits the fingerprints searched together and does not affect the result.
    """
    members = _assign_groups(docs, shingle_words, max_distance, max_cell_size)
    return members.selectExpr(
        "key.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_cell_size: int = 512,
) -> DataFrame:
    """Keep exactly one unmodified row per group, as defined by `find_near_duplicate_groups`.

    The row with the smallest id is kept (nulls last), with ties broken by a hash of the text.
    Among rows with the same id and text, the choice is arbitrary.
    """
    members = _assign_groups(docs, shingle_words, max_distance, max_cell_size)
    key_counts = members.groupBy("key", F.expr("key = keeper AS stays")).count()
    duplicate_keys = materialize(
        key_counts.filter("NOT stays OR count > 1").drop("count")
    )
    keyed_docs = key_documents(docs).drop("text")
    deduplicated = keyed_docs.join(duplicate_keys, "key", "left_anti")
    tied_keys = duplicate_keys.filter("stays")
    if not tied_keys.isEmpty():
        deduplicated = deduplicated.union(
            lookup_join(keyed_docs, tied_keys, ["key"], "left_semi").dropDuplicates(
                ["key"]
            )
        )
    return deduplicated.select("row.*")


def link_fingerprints(
    distinct_fingerprints: DataFrame, max_distance: int, max_cell_size: int
) -> DataFrame:
    """Return edges (`one`, `other`) spanning each connected component of the similarity graph.

    At most one edge is emitted per cell member, however many pairs are within `max_distance`.
    """
    if max_cell_size < 2**max_distance:
        raise ValueError(
            f"At distance {max_distance} a cell must hold {2**max_distance} or more"
        )

    def subdivide(members: DataFrame) -> DataFrame:
        return members.mapInArrow(
            partial(_split_cells, blocks=max_distance + 1),
            "mask long, bits long, fingerprint long",
        )

    cell_keys = ["mask", "bits"]
    initial_cells = subdivide(
        distinct_fingerprints.selectExpr("0L AS mask", "fingerprint")
    )
    split_steps = repeat(lambda members: subdivide(members).distinct())
    cells = split_oversized_cells(
        initial_cells, cell_keys, F.lit(1), max_cell_size, split_steps
    ).groupBy(*cell_keys)
    candidate_cells = cells.agg(F.collect_list("fingerprint").alias("members")).filter(
        "size(members) > 1"
    )
    search = partial(_search_cells, max_distance=max_distance)
    # The spanning edges depend on how cells are batched, so materialize them to keep them stable.
    return materialize(
        candidate_cells.select("members").mapInArrow(search, "one long, other long")
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, max_distance: int, max_cell_size: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `keeper` (the key of its group's canonical row)."""
    fingerprint_col = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    hashed_docs = materialize(key_documents(docs).select("key", fingerprint_col))
    min_key = F.min(F.struct(F.isnull("key.doc_id").alias("is_last"), "key")).alias(
        "first"
    )
    distinct_fingerprints = materialize(
        hashed_docs.groupBy("fingerprint").agg(min_key, F.count("*").alias("copies"))
    )
    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance, max_cell_size)
    )
    with_roots = distinct_fingerprints.join(
        components.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    groups = with_roots.groupBy("root").agg(
        F.min("first")["key"].alias("keeper"), F.sum("copies").alias("size")
    )
    canonical_keys = lookup_join(
        with_roots, materialize(groups.filter("size > 1")), ["root"], "inner"
    )
    canonical_keys = materialize(canonical_keys.select("fingerprint", "keeper"))
    members = lookup_join(hashed_docs, canonical_keys, ["fingerprint"], "left")
    return members.withColumn("keeper", F.coalesce("keeper", "key"))


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = [
        islice(words, shift, None) for shift in range(min(shingle_words, len(words)))
    ]
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _split_cells(
    batches: Iterable[pa.RecordBatch], blocks: int
) -> Iterator[pa.RecordBatch]:
    """Split the bits outside `mask` into blocks and assign each member to one subcell per block."""
    bit_masks = np.int64(1) << np.arange(64)
    for batch in batches:
        masks = batch["mask"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy()
        for mask in np.unique(masks):
            members = fingerprints[masks == mask]
            for block in np.array_split(bit_masks[(bit_masks & mask) == 0], blocks):
                subcell_masks = np.full(
                    len(members), mask | np.bitwise_or.reduce(block)
                )
                yield pa.record_batch(
                    {
                        "mask": subcell_masks,
                        "bits": members & subcell_masks,
                        "fingerprint": members,
                    }
                )


def _search_cells(
    batches: Iterable[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cell_sizes = batch["members"].value_lengths().to_numpy()
        for cell_slice in slice_by_size(cell_sizes, _MEMBERS_PER_BATCH):
            members = batch["members"][cell_slice].flatten().to_numpy()
            nodes, node_ids = np.unique(members, return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in _find_close_pairs(
                members.view(np.uint64), cell_sizes[cell_slice], max_distance
            ):
                _union_sets(roots, node_ids[left], node_ids[right])
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"one": nodes[non_roots], "other": nodes[roots[non_roots]]}
            )


def _find_close_pairs(
    members: np.ndarray, cell_sizes: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for members of the same cell within `max_distance`.

    Members are sorted by distance to the first pivot, and each scans forward only while that bound
    allows a match. Each batch has at most one pair per left-hand member.
    """
    pivot_distances = np.bitwise_count(members[:, None] ^ _PIVOTS).astype(np.int8)
    # Offset each cell by more than the maximum Hamming distance so that pairs never cross cells.
    sort_keys = (
        256 * np.repeat(np.arange(len(cell_sizes)), cell_sizes) + pivot_distances[:, 0]
    )
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    pivot_distances = pivot_distances[order]
    members = members[order]
    scan_lengths = np.searchsorted(
        sort_keys, sort_keys + max_distance, "right"
    ) - np.arange(len(sort_keys))
    for step in range(1, scan_lengths.max()):
        left = np.flatnonzero(scan_lengths > step)
        left = left[
            np.abs(pivot_distances[left] - pivot_distances[left + step]).max(axis=1)
            <= max_distance
        ]
        left = left[
            np.bitwise_count(members[left] ^ members[left + step]) <= max_distance
        ]
        yield order[left], order[left + step]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each node pair in place, keeping `roots` fully path-compressed."""
    while (roots[left] != roots[right]).any():
        pair_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*pair_roots), np.minimum(*pair_roots))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
