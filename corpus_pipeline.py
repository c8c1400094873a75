"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory described in
`sparkmarts.llm.queries`. All stages except the last preserve their input columns.
Every stage handles nulls in any column, duplicate rows, extra columns and empty input.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sparkmarts.llm.decontamination import decontaminate
from sparkmarts.llm.language import filter_known_languages, train_language_model
from sparkmarts.llm.packing import tokenize_into_pieces, pack_pieces
from sparkmarts.llm.queries import TOKENIZER_FILE, read_table
from sparkmarts.llm.simhash import drop_near_duplicates
from sparkmarts.llm.suffix_dedup import remove_duplicate_spans
from sparkmarts.llm.tokens import Vocabulary
from sparkmarts.runtime.scratch import drop_materialized, materialize_step


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labelled documents and drop texts in unknown languages.

    Null texts and texts with no letters are also dropped. Unlabelled documents can still be kept.
    """
    return filter_known_languages(docs, train_language_model(docs))


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate spans of 200+ bytes, keeping the first occurrence. Drop rows left empty."""
    return remove_duplicate_spans(docs, min_length=200)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain 80% of a benchmark item's five-word shingles."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a 2,048-token sequence.

    Use `sparkmarts.llm.packing.assemble_sequences` to get one padded row per sequence.
    """
    pieces = tokenize_into_pieces(docs, Vocabulary.load(TOKENIZER_FILE, end_id=1))
    return pack_pieces(pieces).selectExpr("*", "crc32(ids) AS ids_crc32")


STAGES = [
    ("language_id", language_id),
    ("simhash_near_dedup", near_dedup),
    ("suffix_array_dedup", suffix_dedup),
    ("benchmark_decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents, materializing each result in the shared directory.

    Each intermediate result is deleted once the next is written, so corpus copies don't accumulate.
    """
    docs = raw_docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialize_step(partial(stage, spark, docs, sf_dir))
        if docs is not raw_docs:
            drop_materialized(docs)
        docs = result
    return docs
