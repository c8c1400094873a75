"""Language identification using prediction by partial matching (PPM).

Each language has a tree of the byte contexts seen in its training texts. A text is scored against
each tree, with the statistics frozen, and assigned the language with the shortest code length.
Escapes follow method C with full exclusion (Moffat, "Implementing the PPM data compression
scheme", 1990). Contexts are counted in Spark. Scoring needs no shuffle, and takes one pass over the
texts for each block of languages whose trees are sent to the executors together.

An n-gram (`gram`) is a byte and its preceding context, packed into an integer, last byte lowest.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmarts.llm.batches import sizes_to_offsets, flatten_bytes, chunk_by_size
from sparkmarts.llm.expressions import uniform_hash
from sparkmarts.runtime.scratch import drop_materialized, materialize

UNDETERMINED = "und"

_MAX_LANGUAGES = 10_000
_BLOCK_BYTES = 1 << 21
# Approximate n-gram limit per scoring pass; remaining languages are deferred to the next pass.
_GRAMS_PER_PASS = 2_000_000
# Code lengths are summed in fixed point so a text's total doesn't depend on the rest of its batch.
_UNITS_PER_BIT = 1 << 24
_COUNTS_SCHEMA = "lang string, gram long, count long"
_PREDICTION_TYPE = "struct<lang: string, score: double, bits: double>"


class _TreeLevel(NamedTuple):
    """The nodes and edges at one depth of a context tree, each sorted in ascending order."""

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    # Total count in the parent context of this context's symbols, excluded there after an escape.
    excluded: np.ndarray


class ContextTree:
    """Frozen PPM statistics for one language, built from its highest-order n-gram counts."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_TreeLevel] = []
        for depth in range(order + 1):
            edges, edge_ids = np.unique(
                ngrams & _low_bytes_mask(depth + 1), return_inverse=True
            )
            edge_counts = np.bincount(edge_ids, counts)
            contexts, _, node_ids, num_symbols = np.unique_all(edges >> 8)
            parent_counts = np.zeros(len(edges))
            if depth:
                parent = self._levels[-1]
                parent_counts = parent.counts[
                    np.searchsorted(parent.grams, edges & _low_bytes_mask(depth))
                ]
            totals = np.bincount(node_ids, edge_counts)
            excluded = np.bincount(node_ids, parent_counts)
            self._levels.append(
                _TreeLevel(edges, edge_counts, contexts, totals, num_symbols, excluded)
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the bits needed to encode each n-gram's last byte, including any escapes."""
        bits = np.zeros(len(ngrams))
        pending = np.ones(len(ngrams), bool)
        num_excluded_symbols = excluded_count = np.zeros(len(ngrams))
        for depth, level in reversed(list(enumerate(self._levels))):
            suffixes = ngrams & _low_bytes_mask(depth + 1)
            node, has_node = _search_sorted(level.contexts, suffixes >> 8)
            edge, has_edge = _search_sorted(level.grams, suffixes)
            num_symbols = level.kinds[node] * has_node
            escape_count = num_symbols - num_excluded_symbols
            total_count = level.totals[node] * has_node - excluded_count + escape_count
            frequency = np.where(has_edge, level.counts[edge], escape_count)
            # A context with no symbols left after exclusion is skipped at no cost.
            coded = pending & (escape_count > 0)
            bits[coded] += np.log2(total_count[coded] / frequency[coded])
            pending &= ~has_edge
            num_excluded_symbols = num_symbols
            excluded_count = level.excluded[node] * has_node
        bits[pending] += np.log2(256 - num_excluded_symbols[pending])
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """N-gram `counts`, plus the number of n-grams per language in `sizes`, sorted by language."""

    order: int
    counts: DataFrame
    sizes: dict[str, int]

    @cached_property
    def trees(self) -> dict[str, ContextTree]:
        """All context trees, loaded into this process. Not required for scoring a DataFrame."""
        return self.trees_of(list(self.sizes))

    def trees_of(self, langs: list[str]) -> dict[str, ContextTree]:
        """Build the full context tree for each language in `langs`."""
        counts = self.counts.filter(F.col("lang").isin(langs)).toArrow()
        trees = {}
        for lang in langs:
            lang_counts = counts.filter(pc.equal(counts["lang"], lang))
            trees[lang] = ContextTree(
                lang_counts["gram"].to_numpy(),
                lang_counts["count"].to_numpy(),
                self.order,
            )
        return trees

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the code length in bits of each text (rows) under each language (columns)."""
        return _compute_code_lengths(texts, self.trees, self.order)


def train_language_model(
    labelled_docs: DataFrame, order: int = 3, texts_per_language: int = 5_000
) -> LanguageModel:
    """Train a model on deduplicated `text` and `lang` pairs, ignoring nulls and empty texts.

    Contexts have up to `order` bytes. A language with more than `texts_per_language` distinct texts
    is downsampled by hash to about that many full texts. N-grams are never pruned, so each tree is
    independent of other languages' texts. The counts are written with `materialize`, so a model
    trained within a `materialize_step` is only valid until that step ends.
    """
    if not 0 <= order <= 6:
        raise ValueError(f"The order must be from 0 to 6: {order}")
    pairs = labelled_docs.selectExpr("string(lang)", "string(text)")
    valid_pairs = pairs.filter("lang IS NOT NULL AND text <> ''")
    distinct_counts = valid_pairs.groupBy("lang").agg(
        F.count_distinct(F.xxhash64("text"))
    )
    lang_sizes = distinct_counts.limit(_MAX_LANGUAGES + 1).collect()
    if len(lang_sizes) > _MAX_LANGUAGES:
        raise ValueError(
            f"More than {_MAX_LANGUAGES} different labels can't all be languages"
        )
    if not lang_sizes:
        return LanguageModel(
            order, labelled_docs.sparkSession.createDataFrame([], _COUNTS_SCHEMA), {}
        )
    num_texts = F.create_map(*[F.lit(value) for row in lang_sizes for value in row])[
        F.col("lang")
    ]
    sample = valid_pairs.filter(
        uniform_hash(F.col("text")) < texts_per_language / num_texts
    ).distinct()
    counts = materialize(
        sample.mapInArrow(partial(_count_ngrams, order=order), _COUNTS_SCHEMA)
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
    )
    return LanguageModel(
        order, counts, dict(sorted(counts.groupBy("lang").count().collect()))
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace three prediction columns, computed solely from each row's full `text`.

    `lang_pred` is the language with the shortest code length, with ties broken by name. `score` is
    its posterior probability among the trained languages, and `bits_per_byte` measures its fit.
    The values are "und", 0 and null if the text is null or has no letters, or if the model has no
    languages.
    """
    row = F.col("row")
    for name in ("lang_pred", "score", "bits_per_byte"):
        row = row.withField(name, F.col(name))
    return _predict_languages(docs, model).select(row.alias("row")).select("row.*")


def filter_known_languages(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = 8.0,
) -> DataFrame:
    """Return the rows whose text is in one of the trained languages, unchanged.

    A row is dropped if its text is null or has no letters, or if the best language scores below
    `min_score` or needs more than `max_bits_per_byte` (by default, fails to compress the text).
    If the model has no languages, every text containing a letter is kept.
    """
    if not model.sizes:
        return docs.filter(_has_letter(F.col("text").cast("string")))
    fits_model = F.col("bits_per_byte") <= max_bits_per_byte
    return (
        _predict_languages(docs, model)
        .filter(fits_model & (F.col("score") >= min_score))
        .select("row.*")
    )


def _predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each input `row` as a struct, plus the columns described in `identify_languages`.

    Rows are materialized between passes so that a task holds only one block of trees in memory.
    """
    text = F.col("row.text").cast("string")
    initial_best = F.struct(F.lit(UNDETERMINED), F.lit(1), F.lit(np.inf)).cast(
        _PREDICTION_TYPE
    )
    df = docs.select(F.struct("*").alias("row"), initial_best.alias("best"))
    previous_df = None
    for pass_index, langs in enumerate(
        chunk_by_size(model.sizes, model.sizes.get, _GRAMS_PER_PASS)
    ):
        if pass_index:
            df = materialize(df)
            if previous_df is not None:
                drop_materialized(previous_df)
            previous_df = df
        scorer = _make_language_scorer(model.trees_of(list(langs)), model.order)
        df = df.withColumn("best", scorer(text, "best.lang", "best.score", "best.bits"))
    is_scorable = _has_letter(text) if model.sizes else F.lit(False)
    return df.select(
        "row",
        F.when(is_scorable, F.col("best.lang"))
        .otherwise(UNDETERMINED)
        .alias("lang_pred"),
        F.when(is_scorable, F.col("best.score")).otherwise(0).alias("score"),
        F.when(is_scorable, F.try_divide("best.bits", F.octet_length(text))).alias(
            "bits_per_byte"
        ),
    )


def _make_language_scorer(
    trees: dict[str, ContextTree], order: int
) -> Callable[..., Column]:
    """Build a UDF that scores a text against `trees` and updates its best prediction so far."""

    def update_prediction(
        texts: pa.Array, lang: pa.Array, score: pa.Array, bits: pa.Array
    ) -> pa.Array:
        new_bits = _compute_code_lengths(texts, trees, order)
        previous_bits = bits.to_numpy()
        min_bits = np.minimum(new_bits.min(axis=1), previous_bits)
        # Sum the likelihoods of all languages scored so far, relative to the best one.
        total = np.exp2(min_bits[:, None] - new_bits).sum(axis=1)
        total += np.exp2(min_bits - previous_bits) / score.to_numpy()
        best_lang = pc.if_else(
            min_bits < previous_bits,
            pa.array(list(trees)).take(new_bits.argmin(axis=1)),
            lang,
        )
        columns = [best_lang, pa.array(1 / total), pa.array(min_bits)]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "bits"])

    return F.arrow_udf(update_prediction, _PREDICTION_TYPE)


def _compute_code_lengths(
    texts: pa.Array, trees: dict[str, ContextTree], order: int
) -> np.ndarray:
    total_costs = np.zeros((len(texts), len(trees)), np.int64)
    for ngrams, offsets in _iter_ngram_blocks(texts, order):
        encoded = pa.array(ngrams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy()
        for column, tree in enumerate(trees.values()):
            costs = np.rint(tree.code_lengths(distinct) * _UNITS_PER_BIT).astype(
                np.int64
            )
            total_costs[:, column] += np.diff(
                sizes_to_offsets(costs.take(codes))[offsets]
            )
    return total_costs / _UNITS_PER_BIT


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for ngrams, _ in _iter_ngram_blocks(texts, order):
                distinct, counts = pc.value_counts(ngrams).flatten()
                langs = pa.repeat(lang, len(distinct))
                yield pa.record_batch(
                    {"lang": langs, "gram": distinct, "count": counts}
                )


def _iter_ngram_blocks(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of n-grams, one n-gram per byte, with the text offsets within each block.

    Each text is left-padded with the byte 0xFF, which never occurs in UTF-8.
    """
    data, offsets = flatten_bytes(texts)
    padded = np.concatenate([np.zeros(order, np.uint8), data])
    for start in range(0, len(data), _BLOCK_BYTES):
        size = min(_BLOCK_BYTES, len(data) - start)
        ngrams = np.zeros(size, np.int64)
        for position in range(start, start + order + 1):
            ngrams <<= 8
            ngrams |= padded[position : position + size]
        for context_length in range(order):
            pad_indices = offsets - start + context_length
            pad_indices = pad_indices[(pad_indices >= 0) & (pad_indices < size)]
            ngrams[pad_indices] |= _low_bytes_mask(order + 1) - _low_bytes_mask(
                context_length + 1
            )
        yield ngrams, np.clip(offsets - start, 0, size)


def _low_bytes_mask(count: int) -> int:
    return (1 << 8 * count) - 1


def _search_sorted(
    sorted_values: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return an in-bounds index for each target, and a mask of the targets that were found."""
    index = np.minimum(np.searchsorted(sorted_values, targets), len(sorted_values) - 1)
    return index, sorted_values[index] == targets
