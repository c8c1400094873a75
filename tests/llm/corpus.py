"""Helpers for building small test corpora. All texts and addresses are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "de": "sch ein ung keit ber ach über lich zu ge".split(),
    "en": "th ing ed re wh ou ly an st ea".split(),
    "fr": "eau que oi é ment ier aux elle ou è".split(),
}
DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
PAGES_SCHEMA = pa.schema({"page_id": "int64", "url": "string", "html": "string"})
BENCHMARK_SCHEMA = pa.schema({"item_id": "int64", "text": "string"})

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "spans",
    "fingerprint",
    "count",
    "id",
    "group",
    "_range",
    "a.b",
)


def generate_text(seed: object, num_words: int, lang: str = "en") -> str:
    """Generate deterministic pseudo-random text. Different seeds produce no shared passages."""
    rng = random.Random(str(seed))
    word_syllables = (
        rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from tuples, filling omitted trailing values with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(table(rows, schema)).repartition(3)


def add_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)}
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, empty and long texts, duplicate rows and ids."""
    duplicate_text = generate_text("twice", 80)
    return [
        (1, None, "en", "a", None),
        (2, "", None, None, 0),
        (3, " \t\r\n\x0b\x0c ", "en", "a", 7),
        (4, "12 345 !?", "de", "b", 9),
        (5, "One", "en", "b", 3),
        (6, "ÉÉ two words <|endoftext|> 漢字 🙂\x00", "fr", "ü", 30),
        (7, duplicate_text, "en", "a", len(duplicate_text)),
        (7, duplicate_text, "en", "a", len(duplicate_text)),
        (8, generate_text("first of two", 70, "de"), "de", "a", 1),
        (8, generate_text("second of two", 70, "fr"), "fr", "a", 1),
        (None, generate_text("no id", 60), "en", "c", 5),
        (None, generate_text("no id either", 60), None, "c", 5),
        (None, None, None, None, None),
        (-9, generate_text("long", 40_000), "en", "a", 300_000),
    ]
