"""Benchmark contamination detection using size-partitioned MinHash containment search.

A short item has near-zero Jaccard similarity with a long document that contains it, so plain
MinHash misses it. As in LSH Ensemble (Zhu et al., 2016), items are partitioned by size, which turns
a containment threshold into a similarity bound. The partition of size u holds items with more than
u / 2 and at most u shingles, and is probed with the MinHashes of each window of u shingles.

Suppose a document contains a fraction t of an item's shingles, at any positions. For one hash
function, the item's minimum shingle is among them with probability t, and is then the minimum of
its window with probability at least 1/3. This determines the number of hash functions needed for a
given false negative rate, regardless of document length. Candidates are verified by exact matching.
"""

import math
import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from sparkmarts.llm.batches import (
    as_bytes,
    sizes_to_offsets,
    rebatch_by_bytes,
    concat_ranges,
)
from sparkmarts.llm.frames import KEY_TYPE, key_documents, with_running_totals
from sparkmarts.operators.frames import union_all
from sparkmarts.runtime.scratch import materialize

_WORD_PATTERN = re.compile(r"[^\W_]+")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Index memory per MinHash: the hash value, the item index and its portion of the bitmap.
_BYTES_PER_HASH = 28
_SIGNATURE_TYPE = pa.list_(pa.int64())
_LEAKS_SCHEMA = f"key {KEY_TYPE}, item_id long, containment double"


@dataclass(frozen=True)
class ContainmentRule:
    """Leak criteria: a document must contain at least `threshold` of an item's distinct shingles.

    Words are lowercased runs of letters and digits. An item with fewer than `shingle_words` words
    has no shingles and never matches. The false negative probability is below `miss_rate`.

    Each index sent to the executors is limited to `index_bytes` plus one item. A larger benchmark
    is split into several indexes, each requiring a pass over the documents; results are identical.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-8
    index_bytes: int = 128 << 20

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"Out of range: {self}")

    def hash_functions(self) -> np.ndarray:
        """Return odd multipliers, each defining a permutation of the shingle hashes."""
        num_hashes = math.ceil(
            math.log(self.miss_rate) / math.log(1 - self.threshold / 3)
        )
        return np.array(
            [xxh3_64_intdigest(str(i)) | 1 for i in range(num_hashes)], np.uint64
        )

    def shingles(self, words: list[str]) -> Iterator[tuple[str, ...]]:
        """Iterate over the shingles starting at each word."""
        return zip(*(islice(words, shift, None) for shift in range(self.shingle_words)))

    def shingle_hashes(self, words: Iterable[str]) -> np.ndarray:
        """Return the hash of the shingle starting at each word."""
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64)
        combined = np.zeros(
            max(len(word_hashes) - self.shingle_words + 1, 0), np.uint64
        )
        for shift in range(self.shingle_words):
            combined *= _HASH_MULTIPLIER
            combined ^= word_hashes[shift : shift + len(combined)]
        return combined


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return `doc_id`, `item_id` and exact `containment` for each item leaked into a document.

    Only ids and `text` are read. Null texts never match, null ids are passed through, and
    duplicate rows are reported once per occurrence.
    """
    return _scan_for_leaks(docs, benchmark, rule).select(
        "key.doc_id", "item_id", "containment"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return each row's `doc_id`, a `contaminated` flag and its top match from `find_leaks`.

    The top match is the `item_id` with the highest `containment`, with ties broken by lowest id.
    Clean documents get a null `item_id` and a `containment` of 0.
    """
    top_match = F.min(F.struct(-F.col("containment"), "item_id", "containment")).alias(
        "worst"
    )
    top_matches = _scan_for_leaks(docs, benchmark, rule).groupBy("key").agg(top_match)
    joined = (
        key_documents(docs).select("key").join(materialize(top_matches), "key", "left")
    )
    return joined.selectExpr(
        "key.doc_id",
        "worst IS NOT NULL AS contaminated",
        "worst.item_id",
        "coalesce(worst.containment, 0) AS containment",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop rows matched by `find_leaks`, leaving the rest as is. An empty benchmark drops none."""
    contaminated_keys = _scan_for_leaks(docs, benchmark, rule).select("key")
    return (
        key_documents(docs).join(contaminated_keys, "key", "left_anti").select("row.*")
    )


def _scan_for_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Scan the documents once per block of benchmark items, without shuffling the documents."""
    texts = key_documents(docs).select("key", "text")
    items = _compute_item_signatures(benchmark, rule)
    item_bytes = F.octet_length("text") + _BYTES_PER_HASH * F.size("signature")
    items, totals = with_running_totals(
        materialize(items), ["size", "item_id"], {"offset": item_bytes}
    )
    leak_dfs = []
    for block in range(totals["offset"] // rule.index_bytes + 1):
        index = _MinHashIndex(
            items.filter(f"offset div {rule.index_bytes} = {block}").toArrow(), rule
        )
        leak_dfs.append(materialize(texts.mapInArrow(index.search, _LEAKS_SCHEMA)))
    return union_all(leak_dfs)


def _compute_item_signatures(benchmark: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Add each item's partition `size` and MinHash `signature`, dropping items with no shingles."""

    def add_signatures(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = rule.hash_functions()
        for batch in rebatch_by_bytes(batches, "text", 1 << 20):
            shingle_sets = [
                np.unique(rule.shingle_hashes(words)) for words in _words(batch["text"])
            ]
            counts = np.array(list(map(len, shingle_sets)))
            hashes, starts = (
                np.concatenate(shingle_sets),
                sizes_to_offsets(counts[counts > 0])[:-1],
            )
            minhashes = np.stack(
                [np.minimum.reduceat(hashes * m, starts) for m in multipliers], axis=1
            )
            sizes = [
                1 << (count - 1).bit_length() for count in counts.tolist() if count
            ]
            yield (
                batch.filter(counts > 0)
                .append_column("size", pa.array(sizes, pa.int64()))
                .append_column(
                    "signature",
                    pa.array(list(minhashes.view(np.int64)), _SIGNATURE_TYPE),
                )
            )

    items = benchmark.selectExpr("bigint(item_id)", "string(text)")
    return items.mapInArrow(
        add_signatures, "item_id long, text string, size long, signature array<long>"
    )


class _SizePartition:
    """Sorted MinHashes for one size partition, with a bitmap prefilter that rejects most probes."""

    def __init__(self, item_indices: np.ndarray, signatures: np.ndarray):
        order = np.argsort(signatures, axis=None)
        self._values = signatures.ravel()[order]
        self._items = item_indices[order // signatures.shape[1]].astype(np.int32)
        self._bitmap = np.zeros(8 << len(order).bit_length(), bool)
        self._bitmap[self._slots(self._values)] = True

    def probe(self, minhashes: np.ndarray) -> Iterator[tuple[int, int]]:
        """Return an (index in `minhashes`, item index) pair for each MinHash match."""
        hits = np.flatnonzero(self._bitmap[self._slots(minhashes)])
        starts = np.searchsorted(self._values, minhashes[hits])
        counts = np.searchsorted(self._values, minhashes[hits], "right") - starts
        return zip(
            np.repeat(hits, counts).tolist(),
            self._items[concat_ranges(starts, counts)].tolist(),
        )

    def _slots(self, minhashes: np.ndarray) -> np.ndarray:
        return minhashes.view(np.int64) & (len(self._bitmap) - 1)


class _MinHashIndex:
    """MinHash index over one block of benchmark items, sent to every executor."""

    def __init__(self, items: pa.Table, rule: ContainmentRule):
        self._rule = rule
        self._functions = rule.hash_functions()
        self._ids = items["item_id"].combine_chunks()
        self._texts = items["text"].combine_chunks()
        signatures = (
            items["signature"].combine_chunks().flatten().to_numpy().view(np.uint64)
        )
        signatures = signatures.reshape(-1, len(self._functions))
        sizes = items["size"].to_numpy()
        self._partitions = {
            size: _SizePartition(
                np.flatnonzero(sizes == size), signatures[sizes == size]
            )
            for size in np.unique(sizes).tolist()
        }

    def search(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the verified leaks found in the document batches."""
        for batch in rebatch_by_bytes(batches, "text", 1 << 19):
            doc_words = _words(batch["text"])
            leaks = [
                (row, item, containment)
                for row, items in self._candidates(doc_words).items()
                for item, containment in self._verify(doc_words[row], sorted(items))
            ]
            if leaks:
                rows, items, containments = map(pa.array, zip(*leaks))
                columns = [batch["key"].take(rows), self._ids.take(items), containments]
                yield pa.record_batch(columns, ["key", "item_id", "containment"])

    def _candidates(self, doc_words: list[list[str]]) -> dict[int, set[int]]:
        """Map each document to the items that share a MinHash with one of its windows.

        Windows can span document boundaries, so a hit counts for every document it overlaps.
        """
        hashes = self._rule.shingle_hashes(chain.from_iterable(doc_words))
        hits = set()
        for multiplier in self._functions:
            minhashes, width = hashes * multiplier, 1
            for size, partition in self._partitions.items():
                # Sizes are powers of two, so each window can reuse the minima of smaller windows.
                minhashes = np.minimum.reduceat(
                    minhashes, np.arange(0, len(minhashes), size // width)
                )
                width = size
                hits.update(
                    (size * window, size, item)
                    for window, item in partition.probe(minhashes)
                )
        doc_ends = sizes_to_offsets(list(map(len, doc_words)))[1:].tolist()
        candidates = defaultdict(set)
        for start, size, item in hits:
            last = min(start + size, len(hashes)) - 1
            for row in range(bisect(doc_ends, start), bisect(doc_ends, last) + 1):
                candidates[row].add(item)
        return candidates

    def _verify(
        self, doc_words: list[str], items: list[int]
    ) -> Iterator[tuple[int, float]]:
        item_shingles = [
            set(self._rule.shingles(words)) for words in _words(self._texts.take(items))
        ]
        matched_shingles = (
            set().union(*item_shingles).intersection(self._rule.shingles(doc_words))
        )
        for item, shingles in zip(items, item_shingles):
            containment = len(shingles & matched_shingles) / len(shingles)
            if containment >= self._rule.threshold:
                yield item, containment


def _words(texts: pa.Array) -> list[list[str]]:
    decoded = (text.decode(errors="replace") for text in as_bytes(texts).to_pylist())
    return [_WORD_PATTERN.findall(text.lower()) for text in decoded]
