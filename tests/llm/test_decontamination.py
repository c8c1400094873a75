"""Test benchmark leak detection against a brute-force comparison of all document-item pairs."""

import random
import re

import pytest

from sparkmarts.llm.decontamination import (
    ContainmentRule,
    flag_contamination,
    decontaminate,
    find_leaks,
)
from sparkmarts.llm.queries import benchmark_contamination, read_table
from tests.llm.corpus import (
    BENCHMARK_SCHEMA,
    create_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset


def shingles(text: str | None) -> set[str]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {" ".join(words[i : i + 5]) for i in range(len(words) - 4)}


def expected_leaks(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    shingled_items = [
        (item_id, shingles(text)) for item_id, text in items if shingles(text)
    ]
    shingled_docs = [(doc[0], shingles(doc[1])) for doc in docs]
    scored_pairs = [
        (doc_id, item_id, len(doc & item) / len(item))
        for doc_id, doc in shingled_docs
        for item_id, item in shingled_items
    ]
    return [pair for pair in scored_pairs if pair[2] >= 0.8]


@pytest.mark.parametrize("index_bytes", [128 << 20, 30_000])
def test_finds_full_truncated_and_split_items_of_varying_length(spark, index_bytes):
    rng = random.Random(0)
    items = [
        (n, generate_text(("item", n), num_words))
        for n, num_words in enumerate([*range(3, 40), 70, 300])
    ]
    docs = []
    for n in range(400):
        words = rng.choice(items)[1].split()
        split_index = rng.randrange(len(words))
        injected_words = [
            words,
            words[:split_index],
            words[:split_index] + [generate_text(n, 200)] + words[split_index:],
        ][n % 3]
        docs.append(
            (
                n,
                f"{generate_text(-n, rng.randint(0, 900))}\n{' '.join(injected_words)} {generate_text(n, n % 7)}",
            )
        )
    expected = expected_leaks(docs, items)
    assert len(expected) > 150 and any(
        containment < 1 for _, _, containment in expected
    )
    rule = ContainmentRule(index_bytes=index_bytes)
    leaks = find_leaks(
        create_df(spark, docs), create_df(spark, items, BENCHMARK_SCHEMA), rule
    )
    assert to_multiset(leaks) == to_multiset(expected)


def test_threshold_is_inclusive_and_matching_ignores_case_and_punctuation(spark):
    words = generate_text("item", 14, "fr").split()
    docs = [
        (1, " ".join(words[:12])),
        (2, " ".join(words[:11])),
        (3, ",\n“".join(words).upper()),
    ]
    items = [(9, " ".join(words)), (8, " ".join(words))]
    assert to_multiset(
        flag_contamination(
            create_df(spark, docs), create_df(spark, items, BENCHMARK_SCHEMA)
        )
    ) == to_multiset([(1, True, 8, 0.8), (2, False, None, 0.0), (3, True, 8, 1.0)])


def test_edge_case_rows_are_decontaminated_by_text_not_id(spark, as_if_large):
    rows = make_edge_case_documents()
    suffixes = [" ".join(rows[n][1].split()[-6:]) for n in (6, 8, 10, 13)]
    items = [
        (None, suffixes[0]),
        (1, suffixes[1]),
        (1, suffixes[2]),
        (2, suffixes[3]),
        (3, None),
        (4, "One"),
    ]
    docs = add_conflicting_columns(create_df(spark, rows), "item_id", "containment")
    benchmark = add_conflicting_columns(
        create_df(spark, items, BENCHMARK_SCHEMA), "doc_id", "size"
    )
    assert to_multiset(find_leaks(docs, benchmark)) == to_multiset(
        expected_leaks(rows, items)
    )
    clean_rows = [row for n, row in enumerate(rows) if n not in (6, 7, 8, 10, 13)]
    expected = add_conflicting_columns(
        create_df(spark, clean_rows), "item_id", "containment"
    )
    assert to_multiset(decontaminate(docs, benchmark)) == to_multiset(expected)


def test_empty_benchmark_keeps_all_documents(spark):
    docs = create_df(spark, make_edge_case_documents())
    assert to_multiset(
        decontaminate(docs, create_df(spark, [], BENCHMARK_SCHEMA))
    ) == to_multiset(docs)


def test_query_flags_contaminated_documents(spark, medium_data):
    docs, items = (
        read_table(spark, medium_data, t).collect() for t in ("documents", "benchmark")
    )
    contaminated_ids = {doc_id for doc_id, _, _ in expected_leaks(docs, items)}
    flags = to_multiset(
        benchmark_contamination(spark, medium_data), "doc_id", "contaminated"
    )
    assert contaminated_ids and flags == to_multiset(
        (doc.doc_id, doc.doc_id in contaminated_ids) for doc in docs
    )
