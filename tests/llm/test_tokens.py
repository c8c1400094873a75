"""Tests that word-by-word encoding matches tokenizing the full text."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sparkmarts.llm import tokens
from sparkmarts.llm.queries import TOKENIZER_FILE
from sparkmarts.llm.tokens import Vocabulary
from tests.llm.corpus import generate_text

TEXT_FRAGMENTS = [
    *"aZs'.,!7_é×ßЖω漢🙂\x00\x1c\x7f\t\r\x0b\x85\xa0 　́ÿ",
    *[" ", " ", " ", "\n", "\n", "'ll", "the", " word", "<|endoftext|>"],
]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_token_ids_match_full_text_encoding(name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 12)))
        for _ in range(20_000)
    ]
    batches = [[None, *texts, "a" * 20_000], [None, ""], ["plain words only"], ["?!"]]
    vocabulary = Vocabulary.load(name, end_id=7)
    encoded = list(
        vocabulary.encode(pa.record_batch({"own": b, "text": b}) for b in batches)
    )
    assert [text for batch in encoded for text in batch["own"].to_pylist()] == sum(
        batches, []
    )
    reference = Tokenizer.from_str(vocabulary.definition).encode_batch(
        [text or "" for texts in batches for text in texts], add_special_tokens=False
    )
    actual = [ids for batch in encoded for ids in batch["ids"].to_pylist()]
    assert actual == [[*encoding.ids, 7] for encoding in reference]


@pytest.mark.parametrize("room", [0, 20_000, 1 << 20])
def test_token_ids_are_independent_of_word_cache_size(monkeypatch, room):
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", room)
    texts = [f"{generate_text(n % 20, 100, 'fr')} {n % 7}?! 漢字" for n in range(30)]
    vocabulary = Vocabulary.load(TOKENIZER_FILE, end_id=7)
    encoded = vocabulary.encode(pa.record_batch({"text": [text]}) for text in texts)
    reference = Tokenizer.from_str(vocabulary.definition).encode_batch(
        texts, add_special_tokens=False
    )
    assert [batch["ids"][0].as_py() for batch in encoded] == [
        [*encoding.ids, 7] for encoding in reference
    ]
