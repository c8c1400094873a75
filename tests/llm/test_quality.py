"""Test text metrics against a Python reference, and line rules on hand-written and labelled data."""

import random
import re
from collections import Counter

import pytest

from sparkmarts.llm.quality import clean_lines, with_text_metrics
from sparkmarts.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    add_conflicting_columns,
)
from tests.support import to_multiset

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
SENTENCE = "This line is ordinary prose, and it ends like a sentence."


def reference_measures(text: str | None) -> tuple:
    word_pattern, text = r"[^\x20\x09-\x0D]+", text or ""
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    base_failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_metrics_match_reference_for_edge_case_and_random_texts(spark):
    rng = random.Random(0)
    fragments = [*"ab#🙂\xa0\x85\x1c\n\n\r\x0b", *[" a ", " b "] * 5]
    rows = [(n, "".join(rng.choices(fragments, k=n % 90))) for n in range(500)]
    distinct_words = [f"w{n}" for n in range(25)]
    rows += [
        (n, " ".join(distinct_words + ["x"] * n)) for n in (24, 25, 26)
    ] + make_edge_case_documents()
    metrics_df = with_text_metrics(
        add_conflicting_columns(create_df(spark, rows), "n_words")
    )
    assert to_multiset(metrics_df, "doc_id", *MEASURES) == to_multiset(
        (r[0], *reference_measures(r[1])) for r in rows
    )


# The low-quality lines below are synthetic.
@pytest.mark.parametrize(
    ("line", "removed"),
    [
        ("Home | Our products | Contact", (1, 0, 0)),
        ("Shop > Shoes > Red", (1, 0, 0)),
        (" Read More ", (1, 0, 0)),
        ("© Example. All Rights Reserved.", (0, 1, 0)),
        ("a caption", (0, 0, 1)),
        ("BUY!! NOW!! and### more$$$ today.", (0, 0, 1)),
        ('She said "so."\r', (0, 0, 0)),
        ("A line of ten words or more needs no stop", (0, 0, 0)),
        ("It holds whenever x > y, as the proof above shows.", (0, 0, 0)),
        (" ", (0, 0, 0)),
    ],
)
def test_each_rule_removes_only_matching_lines(spark, line, removed):
    text = f"{SENTENCE}\n{line}\n{SENTENCE}"
    row = clean_lines(create_df(spark, [(1, text)])).first()
    assert (
        row.n_navigation_lines,
        row.n_boilerplate_lines,
        row.n_punctuation_lines,
    ) == removed
    assert row.kept and row.clean_text == (
        f"{SENTENCE}\n{SENTENCE}" if any(removed) else text
    )


def test_rejects_documents_with_over_half_removed_or_no_words(spark):
    rows = [
        (1, "Stay.\nleave"),
        (2, "Stay.\nleaves"),
        (3, None),
        (4, " \n"),
        (None, "Stay."),
    ]
    cleaned_df = clean_lines(add_conflicting_columns(create_df(spark, rows), "kept"))
    assert to_multiset(cleaned_df, "doc_id", "lost_share", "kept") == to_multiset(
        [
            (1, 0.5, True),
            (2, 6 / 11, False),
            (3, 0.0, False),
            (4, 0.0, False),
            (None, 0.0, True),
        ]
    )


def test_query_matches_reference_metrics_and_labels(spark, medium_data):
    quality_df = quality_verdicts(spark, medium_data)
    docs = read_table(spark, medium_data, "documents").collect()
    assert to_multiset(quality_df, "doc_id", *MEASURES) == to_multiset(
        (d[0], *reference_measures(d.text)) for d in docs
    )
    assert quality_df.filter("base_failed AND kept").isEmpty()
    labelled_df = quality_df.join(read_table(spark, medium_data, "labels"), "doc_id")
    confusion_matrix = to_multiset(
        labelled_df.filter("NOT base_failed"), "quality", "kept"
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
