"""Line-level quality filtering: remove non-prose lines and reject documents that lose too much text.

Only built-in row-level expressions are used, so no shuffle or Python worker is needed. A *word* is
a sequence of characters other than ASCII whitespace, and *lines* are delimited by line feeds.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmarts.llm.expressions import let

_RULE_NAMES = ("navigation", "boilerplate", "punctuation")
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SENTENCE_END_PATTERN = r"""[.!?:;…。！？؟।]["'”’»)\]]*\s*$"""
_NOISY_PUNCTUATION_PATTERN = r"[!?#*$%&<>~^=+]{2,}"
_MENU_SEPARATOR_PATTERN = r"\||\s[>»›•·]\s"

# Navigation link labels, matched only against a whole line.
MENU_ITEMS = (
    "home",
    "menu",
    "search",
    "about us",
    "contact us",
    "log in",
    "login",
    "sign in",
    "sign up",
    "register",
    "next",
    "previous",
    "read more",
    "back to top",
    "skip to content",
    "share",
)
# Phrases that identify a short line as a legal notice or other site boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "terms of use",
    "terms of service",
    "licensed under",
    "spdx-license-identifier",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
    "©",
)


@dataclass(frozen=True)
class LineRules:
    """Line removal rules and the maximum fraction a document may lose. Blank lines are always kept.

    - *navigation*: the line is one of the `menu_items`, or has separators like "|" or ">" and
      averages at most `max_words_per_link` words per part.
    - *boilerplate*: it has at most `max_boilerplate_words` and one of the `boilerplate_phrases`.
    - *punctuation*: it has fewer than `min_unfinished_words` and no terminal punctuation, or
      it has more than `max_noise_per_word` sequences like "!!" or "###" per word.
    """

    menu_items: tuple[str, ...] = MENU_ITEMS
    max_words_per_link: int = 3
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_boilerplate_words: int = 30
    min_unfinished_words: int = 10
    max_noise_per_word: float = 0.3
    max_lost_share: float = 0.5

    def broken_by(self, line: Column, word_count: Column) -> Column:
        """Return the name of the first rule the line violates, or null if it passes all rules."""
        is_menu = let(
            F.regexp_count(line, F.lit(_MENU_SEPARATOR_PATTERN)),
            lambda n_seps: (n_seps > 0)
            & (word_count - n_seps <= self.max_words_per_link * (n_seps + 1)),
        )
        is_link = (word_count <= self.max_words_per_link) & line.rlike(
            rf"(?iu)^\s*{_regex_alternation(self.menu_items)}\s*$"
        )
        is_boilerplate = (word_count <= self.max_boilerplate_words) & line.rlike(
            f"(?iu){_regex_alternation(self.boilerplate_phrases)}"
        )
        is_fragment = (word_count < self.min_unfinished_words) & ~line.rlike(
            _SENTENCE_END_PATTERN
        )
        is_noisy = (
            F.regexp_count(line, F.lit(_NOISY_PUNCTUATION_PATTERN))
            > self.max_noise_per_word * word_count
        )
        return (
            F.when(word_count == 0, None)
            .when(is_link | is_menu, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(is_fragment | is_noisy, "punctuation")
        )


def clean_lines(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Apply `rules` to every line of `text`, and add or replace the result columns.

    These are `clean_text`; the removed line counts `n_navigation_lines`, `n_boilerplate_lines` and
    `n_punctuation_lines`; `lost_share`, the fraction of characters removed, ignoring blank lines;
    and the `kept` flag. Null text is treated as empty. A text without words has a `lost_share` of
    0 but is not kept. Rows are evaluated independently, and other columns are preserved.
    """

    def classify_line(line: Column) -> Column:
        return let(
            F.regexp_count(line, F.lit(_WORD_PATTERN)),
            lambda word_count: F.struct(
                line.alias("line"),
                F.when(word_count > 0, F.length(line)).otherwise(0).alias("chars"),
                rules.broken_by(line, word_count).alias("broken"),
            ),
        )

    def summarize_lines(lines: Column) -> Column:
        def filter_by_violation(rule: str | None) -> Column:
            return F.filter(lines, lambda line: line["broken"].eqNullSafe(rule))

        total_chars = _array_sum(lines["chars"])
        kept_chars = _array_sum(filter_by_violation(None)["chars"])
        return F.struct(
            F.array_join(filter_by_violation(None)["line"], "\n").alias("clean_text"),
            *[
                F.size(filter_by_violation(rule))
                .cast("bigint")
                .alias(f"n_{rule}_lines")
                for rule in _RULE_NAMES
            ],
            ((total_chars - kept_chars) / F.greatest(total_chars, F.lit(1))).alias(
                "lost_share"
            ),
            (
                (kept_chars > 0)
                & (total_chars - kept_chars <= rules.max_lost_share * total_chars)
            ).alias("kept"),
        )

    return _with_struct_fields(
        docs,
        let(
            F.transform(F.split(_text_or_empty(), "\n"), classify_line), summarize_lines
        ),
    )


def with_text_metrics(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add or replace quality metrics computed over the full `text`. All counts are 0 for null text.

    The metrics are `n_words`; `word_chars`, the code points in words; `n_symbols`, occurrences of
    `#*$%&|<>`; `n_dup_lines`, non-blank lines that duplicate an earlier line; and `n_repeat_words`,
    words covered by a trigram that occurs more than once. `base_failed` is true if there are fewer
    than `min_words` words, or if `n_repeat_words` exceeds `max_repeat_percent` of them.
    """
    lines = F.filter(
        F.split(_text_or_empty(), "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    duplicate_line_count = let(
        lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
    )

    def compute_metrics(words: Column, repeat_count: Column) -> Column:
        word_count = F.size(words).cast("bigint")
        failed = (word_count < min_words) | (
            100 * repeat_count > max_repeat_percent * word_count
        )
        return F.struct(
            word_count.alias("n_words"),
            F.length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
            F.regexp_count(_text_or_empty(), F.lit("[#*$%&|<>]"))
            .cast("bigint")
            .alias("n_symbols"),
            duplicate_line_count.cast("bigint").alias("n_dup_lines"),
            repeat_count.alias("n_repeat_words"),
            failed.alias("base_failed"),
        )

    metrics = let(
        F.regexp_extract_all(_text_or_empty(), F.lit(_WORD_PATTERN), 0),
        lambda words: let(
            _count_repeated_words(words),
            lambda repeat_count: compute_metrics(words, repeat_count),
        ),
    )
    return _with_struct_fields(docs, metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated trigrams, matching by hash first and then verifying by text."""

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def pack_hash_and_position(pos: Column) -> Column:
        return F.shiftleft(F.xxhash64(*get_trigram(pos)), 32) + pos

    def resolve_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(pos)).alias("words"), pos.alias("at")
        )

    packed_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3), pack_hash_and_position
    )
    candidates = _keep_duplicates_by_key(
        packed_hashes, lambda packed: F.shiftright(packed, 32)
    )
    duplicates = _keep_duplicates_by_key(
        F.transform(candidates, resolve_trigram), lambda trigram: trigram["words"]
    )
    positions = F.flatten(
        F.transform(duplicates["at"], lambda pos: F.array(pos, pos + 1, pos + 2))
    )
    return (
        F.when(F.size(words) > 3, F.size(F.array_distinct(positions)))
        .otherwise(0)
        .cast("bigint")
    )


def _keep_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort primarily by that key."""

    def filter_sorted(sorted_items: Column) -> Column:
        def has_duplicate_key(item: Column, index: Column) -> Column:
            return key(item).isin(
                key(F.get(sorted_items, index - 1)), key(F.get(sorted_items, index + 1))
            )

        return F.filter(sorted_items, has_duplicate_key)

    return let(F.sort_array(items), filter_sorted)


def _with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into columns. It is evaluated only once, even with a downstream filter."""
    field_names = docs.select(F.inline(F.array(struct_col))).columns
    passthrough_cols = [
        docs[f"`{name.replace('`', '``')}`"] for name in docs.drop(*field_names).columns
    ]
    return docs.select(*passthrough_cols, F.inline(F.array(struct_col)))


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _array_sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda acc, x: acc + x)


def _regex_alternation(phrases: tuple[str, ...]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"
