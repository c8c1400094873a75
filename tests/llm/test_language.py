"""Test PPM code lengths against a byte-level reference coder, and language identification."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from sparkmarts.llm import language
from sparkmarts.llm.language import (
    identify_languages,
    filter_known_languages,
    train_language_model,
)
from sparkmarts.llm.queries import language_predictions, read_table
from tests.llm.corpus import (
    SYLLABLES,
    create_df,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset

TRAINING_DOCUMENTS = [
    (n, generate_text(n, 200, lang), lang) for lang in SYLLABLES for n in range(5)
]


def reference_bits(training_texts: list[str], text: str, order: int) -> float:
    def get_context_byte_pairs(content: str) -> list[tuple[bytes, int]]:
        padded = b"\xff" * order + content.encode()
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, byte in (
        pair for content in training_texts for pair in get_context_byte_pairs(content)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in get_context_byte_pairs(text):
        excluded = set()
        for start in range(order + 1):
            candidates = {
                b: n
                for b, n in counts_by_context[context[start:]].items()
                if b not in excluded
            }
            if candidates:
                total = sum(candidates.values()) + len(candidates)
                bits += math.log2(total / candidates.get(byte, len(candidates)))
            if byte in candidates:
                break
            excluded |= set(candidates)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(create_df(spark, TRAINING_DOCUMENTS))


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_coder(spark, monkeypatch, order):
    trained_model = train_language_model(create_df(spark, TRAINING_DOCUMENTS), order)
    monkeypatch.setattr(language, "_BLOCK_BYTES", 50)
    texts = [
        generate_text("new", 40, "fr"),
        "",
        "t",
        "th",
        "Unseen: 漢字 🙂",
        generate_text(0, 30),
        "é",
    ]
    samples = [
        [text for _, text, label in TRAINING_DOCUMENTS if label == lang]
        for lang in SYLLABLES
    ]
    expected = [
        [reference_bits(sample, text, order) for sample in samples] for text in texts
    ]
    assert trained_model.code_lengths(pa.array(texts)) == pytest.approx(
        np.array(expected), abs=1e-4
    )


@pytest.mark.parametrize("context", [b"ing", b"zth", b"???", b"\xff\xff\xff"])
def test_context_probabilities_sum_to_one(model, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(-model.trees["en"].code_lengths(ngrams)).sum() == pytest.approx(1)


def test_predicts_language_of_held_out_documents(spark, medium_data):
    labels = read_table(spark, medium_data, "documents").select("doc_id", "lang")
    held_out = (
        language_predictions(spark, medium_data)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    is_correct = [row.lang == row.lang_pred for row in held_out.collect()]
    assert len(is_correct) > 100 and np.mean(is_correct) > 0.98


def test_prediction_uses_entire_text(spark, model):
    mixed_docs = create_df(
        spark, [(1, f"{generate_text(1, 3_000, 'de')} {generate_text(1, 9_000, 'fr')}")]
    )
    assert identify_languages(mixed_docs, model).first().lang_pred == "fr"


def test_returns_prediction_for_every_edge_case_row(spark, model):
    docs = add_conflicting_columns(
        create_df(spark, make_edge_case_documents()), "score"
    )
    rows = identify_languages(docs, model).collect()
    assert len(rows) == len(make_edge_case_documents())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred in SYLLABLES) == has_letter == (0 < row.score <= 1)
        assert has_letter or (row.lang_pred, row.score, row.bits_per_byte) == (
            "und",
            0,
            None,
        )


def test_breaks_ties_alphabetically(spark):
    tied_model = train_language_model(
        create_df(spark, [(1, "same", "b"), (2, "same", "a")])
    )
    row = identify_languages(create_df(spark, [(1, "some")]), tied_model).first()
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_filter_keeps_only_known_languages(spark, model):
    rows = [
        (1, generate_text(9, 20, "de")),
        (2, None),
        (3, "123"),
        (4, "漢字" * 50),
        (None, generate_text(9, 9)),
    ]
    docs = add_conflicting_columns(create_df(spark, rows), "score")
    assert to_multiset(filter_known_languages(docs, model)) == to_multiset(
        docs.filter("coalesce(doc_id, 1) = 1")
    )


def test_empty_model_predicts_undetermined_and_keeps_texts_with_letters(spark):
    docs = create_df(spark, [(1, "words"), (2, "", "en"), (3, None, "en")])
    empty_model = train_language_model(docs)
    assert to_multiset(identify_languages(docs, empty_model), "lang_pred") == {
        ("und",): 3
    }
    assert to_multiset(filter_known_languages(docs, empty_model), "doc_id") == {(1,): 1}


def test_model_trained_on_small_sample_distinguishes_languages(spark):
    docs = create_df(
        spark,
        [
            (n, generate_text(n, 50, lang), lang)
            for lang in SYLLABLES
            for n in range(60)
        ],
    )
    small_model = train_language_model(docs, texts_per_language=10)
    assert identify_languages(docs, small_model).filter("lang <> lang_pred").isEmpty()


@pytest.mark.parametrize(
    "filler", [None, "", generate_text(-1, 30, "de")], ids=["null", "empty", "copy"]
)
def test_empty_or_duplicate_rows_do_not_dilute_training_sample(spark, filler):
    single_row, duplicate_rows = (
        [(n, filler, "de") for n in range(num_rows)] for num_rows in (1, 3_000)
    )
    baseline_model = train_language_model(
        create_df(spark, TRAINING_DOCUMENTS + single_row), texts_per_language=10
    )
    model_with_duplicates = train_language_model(
        create_df(spark, TRAINING_DOCUMENTS + duplicate_rows), texts_per_language=10
    )
    texts = pa.array([generate_text("new", 40, lang) for lang in SYLLABLES])
    assert list(model_with_duplicates.trees) == list(SYLLABLES)
    assert (
        model_with_duplicates.code_lengths(texts) == baseline_model.code_lengths(texts)
    ).all()


def test_identifies_rare_language_despite_class_imbalance(spark):
    majority_rows = [(n, generate_text(n, 200), "en") for n in range(300)]
    minority_rows = [(n, generate_text(n, 200, "fr"), "fr") for n in range(2)]
    trained_model = train_language_model(
        create_df(spark, majority_rows + minority_rows)
    )
    held_out = create_df(
        spark, [(1, generate_text("new", 50, lang), lang) for lang in ("en", "fr")]
    )
    assert (
        identify_languages(held_out, trained_model)
        .filter("lang <> lang_pred")
        .isEmpty()
    )


def test_long_text_with_rare_label_does_not_affect_other_languages(spark, model):
    # Synthetic text: random ideographs with more than half a million distinct n-grams.
    passage = "".join(
        map(chr, np.random.default_rng(0).integers(0x4E00, 0xA000, 250_000))
    )
    trained_model = train_language_model(
        create_df(spark, [*TRAINING_DOCUMENTS, (9, passage * 8, "zh")])
    )
    rows = [
        (n, generate_text(f"new{n}", 60, lang), lang)
        for lang in SYLLABLES
        for n in range(10)
    ]
    clean_docs = create_df(spark, rows)
    assert to_multiset(
        filter_known_languages(clean_docs, trained_model)
    ) == to_multiset(clean_docs)
    texts = pa.array([text for _, text, _ in rows])
    assert (
        trained_model.code_lengths(texts)[:, :-1] == model.code_lengths(texts)
    ).all()
    padded = b"\xff" * 3 + (passage + passage[0]).encode()
    assert trained_model.sizes["zh"] == len(
        {padded[i : i + 4] for i in range(len(padded) - 3)}
    )


def test_scoring_one_language_per_pass_matches_single_pass(spark, monkeypatch):
    relabelled_rows = [
        (n, text, "twin") for n, text, lang in TRAINING_DOCUMENTS if lang == "de"
    ]
    trained_model = train_language_model(
        create_df(spark, TRAINING_DOCUMENTS + relabelled_rows)
    )
    texts = [
        None,
        "",
        "123",
        "e",
        "漢字",
        *(generate_text("new", 20, lang) for lang in SYLLABLES),
    ]
    docs = add_conflicting_columns(
        create_df(spark, list(enumerate(texts))), "score", "best"
    )
    expected = identify_languages(docs, trained_model).orderBy("doc_id").collect()
    expected_filtered = to_multiset(filter_known_languages(docs, trained_model))

    language_batches = []
    original_trees_of = language.LanguageModel.trees_of

    def spy_trees_of(self, langs):
        language_batches.append(langs)
        return original_trees_of(self, langs)

    monkeypatch.setattr(language.LanguageModel, "trees_of", spy_trees_of)
    monkeypatch.setattr(language, "_GRAMS_PER_PASS", 1)
    rows = identify_languages(docs, trained_model).orderBy("doc_id").collect()
    assert language_batches == [[lang] for lang in [*SYLLABLES, "twin"]]
    for row, expected_row in zip(rows, expected, strict=True):
        assert row.asDict() == expected_row.asDict() | {
            "score": pytest.approx(expected_row.score, rel=1e-12)
        }
    assert to_multiset(filter_known_languages(docs, trained_model)) == expected_filtered
