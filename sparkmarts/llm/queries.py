"""Queries that run each corpus operator with production settings on a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `pages` (page_id, url,
html) and `benchmark` (item_id, text), each as `<name>.parquet`. Queries return digests of the
operator output to keep results small relative to the corpus.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.llm.capture_index import build_capture_index
from sparkmarts.llm.decontamination import flag_contamination
from sparkmarts.llm.language import identify_languages, train_language_model
from sparkmarts.llm.packing import tokenize_into_pieces, pack_pieces
from sparkmarts.llm.quality import clean_lines, with_text_metrics
from sparkmarts.llm.sharding import assign_hilbert_shards
from sparkmarts.llm.simhash import find_near_duplicate_groups
from sparkmarts.llm.suffix_dedup import find_duplicate_spans
from sparkmarts.llm.token_files import read_token_files, write_token_files
from sparkmarts.llm.tokens import Vocabulary
from sparkmarts.llm.url_filter import (
    classify_urls,
    label_by_host_words,
    train_url_model,
)
from sparkmarts.llm.warc import write_archives
from sparkmarts.runtime.scratch import new_folder, materialize

TOKENIZER_FILE = "byte_bpe_50k.json"
NUM_SHARDS = 24

# Allow/block rules for site sections. These override the model's prediction.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and index the pages, returning each capture with its position in URL order."""
    archive_dir = new_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    record_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return build_capture_index(spark, archive_dir).select(
        *record_cols, "url_key", "position", "capture_no"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 2,048-token sequences."""
    pieces = tokenize_into_pieces(
        read_table(spark, data_dir, "documents"), Vocabulary.load(TOKENIZER_FILE, 1)
    )
    return pack_pieces(
        pieces.selectExpr(
            "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
        )
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a 20% holdout.

    Documents with a null id are in neither split: they are not trained on, and `held_out` is null.
    """
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", "crc32(string(doc_id)) % 5 = 0 AS held_out"
    )
    model = train_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).drop("text", "lang")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of equal row count, clustered by language, source and size."""
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "lang",
        "source",
        "octet_length(coalesce(text, '')) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    dimensions = ["lang", "source", "size"]
    sharded = assign_hilbert_shards(
        materialize(docs), dimensions, NUM_SHARDS, ties=["text_crc32", "doc_id"]
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "curve_index",
    )


def token_file_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token files and read them back using the document boundaries."""
    token_dir = new_folder(spark, "tokens")
    vocabulary = Vocabulary.load(TOKENIZER_FILE, end_id=0)
    write_token_files(read_table(spark, data_dir, "documents"), token_dir, vocabulary)
    return (
        read_token_files(spark, token_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents containing 80% of a benchmark item's five-word shingles, and identify it."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block pages by `URL_RULES`, falling back to a tree model trained on weak labels."""
    pages = read_table(spark, data_dir, "pages")
    return classify_urls(pages, train_url_model(label_by_host_words(pages)), URL_RULES)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark documents as `kept` if they pass the length, repetition and line-level checks."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = clean_lines(with_text_metrics(docs)).drop("text", "clean_text")
    return scored.withColumn("kept", F.expr("kept AND NOT base_failed"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and connected component at Hamming distance <= 3."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all occurrences of duplicate 200-byte substrings."""
    spans = find_duplicate_spans(
        read_table(spark, data_dir, "documents"), keep_first=False
    )
    span_stats = spans.selectExpr(
        "*",
        "aggregate(removed_spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed",
    )
    return span_stats.selectExpr(
        "doc_id",
        "n_removed + length(kept_bytes) AS n_bytes",
        "n_removed",
        "bigint(size(removed_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )
