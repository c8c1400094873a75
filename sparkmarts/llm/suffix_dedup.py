"""Exact substring deduplication using suffix arrays and longest previous factors (LPF).

A *window* is the substring of `min_length` bytes at a given position. It duplicates an earlier one
if its LPF reaches that length. A single suffix array would be many times the size of the corpus,
so arrays are built per bucket, and only for suffixes that could have such a match:

1. Identical windows have the same anchor (see `anchors`). Only anchors are shuffled, and runs of
   windows whose anchor is unique in the corpus are pruned. The remaining runs are *candidates*.
2. The bytes of each candidate run are extracted as a *segment*. Identical segments are aggregated
   before the shuffle into a count and first position, so heavy duplication collapses to one row.
3. Segments are bucketed by anchor. Oversized buckets are split using longer anchors, and finally
   whole windows, so bucket size does not grow with the corpus.
4. Each bucket's suffixes are sorted, and their LPF values determine which windows are *retained*.
5. Every candidate window that is not retained is removed from its document.

Hashes are used only for bucketing. Matches are determined by comparing bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmarts.llm.anchors import find_anchor_runs
from sparkmarts.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    rebatch_by_bytes,
    flatten_bytes,
    slice_by_size,
    concat_ranges,
)
from sparkmarts.llm.expressions import let
from sparkmarts.llm.frames import KEY_TYPE, key_documents, split_oversized_cells
from sparkmarts.llm.previous_factors import longest_previous_factors, build_suffix_array
from sparkmarts.runtime.scratch import drop_materialized, materialize

# Anchor length as a fraction of the window, for the initial pass and each later bucket split.
_ANCHOR_FRACTIONS = (0.4, 0.84, 0.96, 1.0)
_SUFFIXES_PER_BATCH = 1 << 13
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_RUNS_SCHEMA = f"anchor long, salt long, is_repeated boolean, key {KEY_TYPE}, start int, windows int"
_SEGMENTS_SCHEMA = f"anchor long, bytes binary, key {KEY_TYPE}, start int, copies long"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))


def find_duplicate_spans(
    docs: DataFrame,
    min_length: int = 200,
    keep_first: bool = True,
    max_bucket_size: int = 100_000,
) -> DataFrame:
    """Return `doc_id`, `removed_spans` and `kept_bytes` for each row. Other columns are ignored.

    A byte of `text` is removed if it is covered by a substring of `min_length` UTF-8 bytes that
    also occurs at an earlier position, or at any other position if `keep_first` is false. Matches
    may overlap or be in the same document, but never cross document boundaries, and are evaluated
    on the original input. Spans are maximal and sorted, with `start` and `end` as byte offsets.

    Positions are ordered by `doc_id` (nulls first), then by a hash of the text. Rows that tie on
    both have no relative order, so they get the same result. Null text is treated as empty.
    `max_bucket_size` limits the number of suffixes sorted together and does not affect the
    result.
    """
    annotated = _with_spans(docs, min_length, keep_first, max_bucket_size)
    kept_bytes = F.array_join(
        _extract_retained_parts(F.col("row.text"), F.col("spans")), ""
    ).cast("binary")
    return annotated.select(
        "key.doc_id",
        F.col("spans").alias("removed_spans"),
        kept_bytes.alias("kept_bytes"),
    )


def remove_duplicate_spans(
    docs: DataFrame, min_length: int = 200, max_bucket_size: int = 100_000
) -> DataFrame:
    """Remove duplicate spans from `text`, keeping first occurrences (see `find_duplicate_spans`).

    All columns are preserved, and `n_chars`, if present, is set to the new length. Characters split
    by a span boundary are removed entirely. Rows whose whole text is covered by a span are dropped.
    Rows without spans are unchanged, including those with null or empty text.
    """
    row, spans = F.col("row"), F.col("spans")
    dtypes = dict(docs.dtypes)

    def with_text(text: Column) -> Column:
        updated_row = row.withField("text", text)
        if "n_chars" not in dtypes:
            return updated_row
        return updated_row.withField("n_chars", F.length(text).cast(dtypes["n_chars"]))

    retained_text = F.array_join(
        F.transform(
            _extract_retained_parts(row["text"], spans), _trim_partial_characters
        ),
        "",
    )
    first_span = F.get(spans, 0)
    is_fully_removed = first_span["end"] - first_span["start"] == F.octet_length(
        row["text"]
    )
    retained_docs = _with_spans(docs, min_length, True, max_bucket_size).filter(
        first_span.isNull() | ~is_fully_removed
    )
    result = F.when(first_span.isNull(), row).otherwise(let(retained_text, with_text))
    return retained_docs.select(result.alias("row")).select("row.*")


def _with_spans(
    docs: DataFrame, window: int, keep_first: bool, max_bucket_size: int
) -> DataFrame:
    """Return each document's `key`, its original `row` and the `spans` to remove."""
    if window < 1:
        raise ValueError(f"The length of a repeat must be positive: {window}")
    keyed_docs = key_documents(docs)
    texts = keyed_docs.select("key", "text").filter(F.octet_length("text") >= window)
    initial_length, *refined_lengths = [
        max(round(fraction * window), 1) for fraction in _ANCHOR_FRACTIONS
    ]

    candidates = _checkpoint_with_shuffle_cleanup(
        _find_candidate_runs(texts, window, initial_length)
    )
    segments = _checkpoint_with_shuffle_cleanup(
        _deduplicate_segments(_extract_segments(texts, candidates, window))
    )
    window_count = F.octet_length("bytes") - (window - 1)
    split_steps = [
        partial(_refine_segments, window=window, anchor_bytes=length)
        for length in refined_lengths
    ]
    buckets = (
        split_oversized_cells(
            segments, ["anchor"], window_count, max_bucket_size, split_steps
        )
        .groupBy("anchor")
        .agg(
            F.collect_list(F.struct("bytes", "key", "start", "copies")).alias(
                "segments"
            ),
            F.sum(window_count).alias("windows"),
        )
    )
    find_retained = partial(
        _find_retained_windows, window=window, keep_first=keep_first
    )
    retained_runs = buckets.mapInArrow(
        find_retained, f"key {KEY_TYPE}, start int, windows int"
    )
    spans = _checkpoint_with_shuffle_cleanup(
        _compute_removed_spans(candidates, retained_runs, window)
    )
    drop_materialized(candidates)
    drop_materialized(segments)
    annotated = keyed_docs.drop("text").join(spans, "key", "left")
    return annotated.withColumn("spans", F.coalesce("spans", F.array()))


def _checkpoint_with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Materialize `df` and have Spark delete its shuffle files as soon as the write completes.

    By default Spark waits for garbage collection, so shuffle files from every step accumulate on
    disk, each shuffle about the size of the corpus. The session config is restored afterwards.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def _find_candidate_runs(texts: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    """Return the `runs` whose anchor occurs more than once, grouped by document `key`."""
    # Sort so that a retried task produces the same batches and salts.
    runs = texts.sortWithinPartitions("key").mapInArrow(
        partial(_list_runs, window=window, anchor_bytes=anchor_bytes), _RUNS_SCHEMA
    )
    counted_runs = runs.withColumn(
        "peers", F.expr("count(*) OVER (PARTITION BY anchor, salt)")
    )
    candidates = counted_runs.filter("is_repeated OR peers > 1").groupBy("key")
    return candidates.agg(
        F.collect_set(F.struct("anchor", "start", "windows")).alias("runs")
    )


def _list_runs(
    batches: Iterable[pa.RecordBatch], window: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield all anchor runs, flagging those whose anchor repeats within the batch as candidates.

    Only one run per anchor in each batch needs matching across batches, and it gets salt 0. The
    rest get distinct salts to avoid skew.
    """
    for batch in rebatch_by_bytes(batches, "text", 1 << 24):
        runs = find_anchor_runs(*flatten_bytes(batch["text"]), window, anchor_bytes)
        anchors = np.unique_all(runs.anchor)
        salt = 1 + np.arange(len(runs.anchor))
        salt[anchors.indices] = 0
        yield pa.record_batch(
            {
                "anchor": runs.anchor,
                "salt": salt,
                "is_repeated": runs.recurs
                | (anchors.counts[anchors.inverse_indices] > 1),
                "key": batch["key"].take(runs.text),
                "start": runs.start.astype(np.int32),
                "windows": runs.windows.astype(np.int32),
            }
        )


def _extract_segments(
    texts: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    def extract_segment(content: Column, run: Column) -> Column:
        return run.withField(
            "bytes", content.substr(run["start"] + 1, run["windows"] + window - 1)
        )

    segments = let(
        F.col("text").cast("binary"),
        lambda content: F.transform("runs", lambda run: extract_segment(content, run)),
    )
    return texts.join(candidates, "key").select(
        "key", F.inline(segments), F.lit(1).alias("copies")
    )


def _deduplicate_segments(segments: DataFrame) -> DataFrame:
    deduplicated = segments.groupBy("anchor", "bytes").agg(
        F.min(F.struct("key", "start")).alias("first"), F.sum("copies").alias("copies")
    )
    return deduplicated.select("anchor", "bytes", "first.*", "copies")


def _refine_segments(segments: DataFrame, window: int, anchor_bytes: int) -> DataFrame:
    def split_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "bytes", 1 << 15):
            data, offsets = flatten_bytes(batch["bytes"])
            runs = find_anchor_runs(data, offsets, window, anchor_bytes)
            sizes = runs.windows + window - 1
            content = data[concat_ranges(offsets[runs.text] + runs.start, sizes)]
            yield pa.record_batch(
                {
                    "anchor": runs.anchor,
                    "bytes": to_binary_array(content, sizes_to_offsets(sizes)),
                    "key": batch["key"].take(runs.text),
                    "start": (batch["start"].to_numpy()[runs.text] + runs.start).astype(
                        np.int32
                    ),
                    "copies": batch["copies"].take(runs.text),
                }
            )

    return _deduplicate_segments(segments.mapInArrow(split_segments, _SEGMENTS_SCHEMA))


def _find_retained_windows(
    batches: Iterable[pa.RecordBatch], window: int, keep_first: bool
) -> Iterator[pa.RecordBatch]:
    """Yield runs of retained windows. Small buckets share a suffix array; results are unaffected."""
    for batch in batches:
        for bucket_slice in slice_by_size(
            batch["windows"].to_numpy(), _SUFFIXES_PER_BATCH
        ):
            content, keys, starts, copies = (
                batch["segments"][bucket_slice].flatten().flatten()
            )
            data, offsets = flatten_bytes(content)
            window_counts = np.diff(offsets) - window + 1
            segment_ids = np.repeat(np.arange(len(window_counts)), window_counts)
            window_starts = concat_ranges(starts.to_numpy(), window_counts)
            positions = (_rank_document_keys(keys)[segment_ids] << 32) + window_starts

            order, lcp = build_suffix_array(
                data, concat_ranges(offsets[:-1], window_counts), window
            )
            is_retained = np.empty(len(order), bool)
            is_retained[order] = (
                longest_previous_factors(positions[order], lcp, window) == 0
            )
            if not keep_first:
                is_retained[order] &= (
                    longest_previous_factors(-positions[order], lcp, window) == 0
                )
                is_retained &= copies.to_numpy()[segment_ids] == 1

            run_starts = np.flatnonzero(
                np.diff(positions[is_retained], prepend=-2) != 1
            )
            yield pa.record_batch(
                {
                    "key": keys.take(segment_ids[is_retained][run_starts]),
                    "start": window_starts[is_retained][run_starts].astype(np.int32),
                    "windows": np.diff(run_starts, append=is_retained.sum()).astype(
                        np.int32
                    ),
                }
            )


def _rank_document_keys(keys: pa.StructArray) -> np.ndarray:
    """Return dense ranks for the keys, consistent with Spark's sort order."""
    id_ranks, hash_ranks = (
        pc.rank(field, null_placement="at_start", tiebreaker="dense").to_numpy()
        for field in keys.flatten()
    )
    return np.unique((id_ranks << 32) + hash_ranks, return_inverse=True)[1]


def _compute_removed_spans(
    candidates: DataFrame, retained_runs: DataFrame, window: int
) -> DataFrame:
    """Return, per document `key`, the spans covered by candidate windows that were not retained."""

    def boundaries_to_spans(boundaries: np.ndarray) -> list[tuple[int, int]]:
        # Retained runs are contained in candidate runs, so each run boundary toggles removal.
        positions, counts = np.unique(boundaries, return_counts=True)
        starts, ends = (positions[counts % 2 == 1].reshape(-1, 2) + [0, window - 1]).T
        overlaps = np.flatnonzero(starts[1:] <= ends[:-1])
        return list(
            zip(
                np.delete(starts, overlaps + 1).tolist(),
                np.delete(ends, overlaps).tolist(),
            )
        )

    def compute_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = pa.array(
                [
                    boundaries_to_spans(bounds.values.to_numpy())
                    for bounds in batch["edges"]
                ],
                _SPANS_TYPE,
            )
            span_batch = pa.record_batch({"key": batch["key"], "spans": spans})
            yield span_batch.filter(pc.greater(spans.value_lengths(), 0))

    runs = (
        candidates.selectExpr("key", "inline(runs)")
        .drop("anchor")
        .unionByName(retained_runs)
    )
    run_boundaries = runs.groupBy("key").agg(
        F.expr("flatten(collect_list(array(start, start + windows))) AS edges")
    )
    return run_boundaries.mapInArrow(
        compute_spans, f"key {KEY_TYPE}, spans array<struct<start: int, end: int>>"
    )


def _extract_retained_parts(text: Column, spans: Column) -> Column:
    """Return the bytes outside the spans as strings, which may start or end mid-character."""

    def extract_parts(content: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(content))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: content.substr(start + 1, end - start).cast("string"),
        )

    return let(F.coalesce(text, F.lit("")).cast("binary"), extract_parts)


def _trim_partial_characters(part: Column) -> Column:
    """Trim incomplete UTF-8 sequences, which decode to replacement characters, from both ends."""

    def trim(sanitized: Column) -> Column:
        replacement_char = F.lit("\N{REPLACEMENT CHARACTER}")
        raw_bytes = part.cast("binary")
        # Up to three leading continuation bytes can occur; each becomes a replacement character.
        continuation_hex = F.regexp_extract(
            F.hex(raw_bytes.substr(1, 3)), "^([89AB].)*", 0
        )
        is_truncated = sanitized.endswith(replacement_char) & ~part.endswith(
            replacement_char
        )
        start = (F.length(continuation_hex) / 2).cast("int")
        return sanitized.substr(
            start + 1, F.length(sanitized) - start - is_truncated.cast("int")
        )

    return let(F.make_valid_utf8(part), trim)
