"""Encode full texts as token ids, using a tokenizer file from the `tokenizers` library.

Most words in a corpus are repeats. Byte-level BPE never merges across word boundaries, so each task
encodes a distinct word once and reuses its ids. The result is identical to encoding the full text,
which is the fallback for all other tokenizer types.
"""

import codecs
import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from sparkmarts.llm.batches import (
    as_bytes,
    to_binary_array,
    rebatch_by_bytes,
    flatten_bytes,
    slice_by_size,
)

# Words are deduplicated within batches of this size. All other steps use smaller slices.
_BATCH_BYTES = 16 << 20
_BYTES_PER_BATCH = 1 << 19
# Size limit of a task's word-to-ids cache, kept across batches. Frequent words are cached early.
_REMEMBERED_BYTES = 48 << 20
# Fixed tokenizer overhead per text, even an empty one, expressed in bytes of text.
_BYTES_PER_CALL = 64
# An optional space followed by Latin, Greek or Cyrillic letters, which forms a single pre-token.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ]+$"
# This byte never occurs in UTF-8, so no BPE merge involves it.
_SEPARATOR = b"\xff"
_WORDS_PER_CALL = 128
_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition, serialized with each task, and its end-of-document id."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def load(cls, name: str, end_id: int, folder: str | None = None) -> "Vocabulary":
        """Read a tokenizer's JSON file from `folder`, which defaults to $TOKENIZER_DIR."""
        path = Path(folder or os.environ["TOKENIZER_DIR"], name)
        return cls(path.read_text(encoding="utf-8"), end_id)

    def largest_id(self) -> int:
        """Return the largest possible token id, including the end id."""
        return max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )

    def encode(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the `text` column with `ids`, terminated by the end id. Null counts as empty."""
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        can_encode_by_word = _is_plain_byte_level_bpe(json.loads(self.definition))
        encode_texts = (
            _WordEncoder(tokenizer).encode
            if can_encode_by_word
            else partial(_encode_full_texts, tokenizer)
        )
        for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
            passthrough = batch.drop_columns("text")
            for ids in encode_texts(batch["text"]):
                offsets = ids.offsets.to_numpy()
                terminated_ids = np.insert(
                    ids.values.to_numpy(), offsets[1:], self.end_id
                )
                terminated_ids = pa.LargeListArray.from_arrays(
                    offsets + np.arange(len(offsets)), terminated_ids
                )
                yield passthrough[: len(ids)].append_column("ids", terminated_ids)
                passthrough = passthrough[len(ids) :]


def _is_plain_byte_level_bpe(definition: dict) -> bool:
    """Check for plain byte-level BPE, where splitting with `_find_word_boundaries` is safe."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    separator = _SEPARATOR.decode("latin-1")
    return (
        definition["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and [token for token in model["vocab"] if separator in token] == [separator]
        and all(map(_is_plain_special_token, definition["added_tokens"]))
    )


def _is_plain_special_token(token: dict) -> bool:
    """Check whether an added token looks like <|this|> and matches regardless of context."""
    is_context_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return (
        not is_context_sensitive
        and re.fullmatch(r"<[\w|/]+>", token["content"]) is not None
    )


def _encode_full_texts(
    tokenizer: Tokenizer, texts: pa.Array
) -> Iterator[pa.LargeListArray]:
    """Tokenize each text in full, yielding the token ids in small batches."""
    texts = as_bytes(texts)
    for row_slice in slice_by_size(
        pc.binary_length(texts).to_numpy() + _BYTES_PER_CALL, _BYTES_PER_BATCH
    ):
        decoded_texts = [
            text.decode(errors="replace") for text in texts[row_slice].to_pylist()
        ]
        encodings = tokenizer.encode_batch_fast(decoded_texts, add_special_tokens=False)
        yield pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)


class _WordEncoder:
    """Encodes texts word by word, using a size-limited cache of each word's token ids."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> Iterator[pa.LargeListArray]:
        """Yield the same token ids as `_encode_full_texts`, using the word cache."""
        words, word_offsets = _dictionary_encode_words(texts)
        ids_by_word = self._ids_of(words.dictionary)
        for row_slice in slice_by_size(
            pc.binary_length(texts).fill_null(0).to_numpy(), _BYTES_PER_BATCH
        ):
            slice_offsets = word_offsets[row_slice.start : row_slice.stop + 1]
            ids = ids_by_word.take(words.indices[slice_offsets[0] : slice_offsets[-1]])
            yield pa.LargeListArray.from_arrays(
                ids.offsets.take(slice_offsets - slice_offsets[0]), ids.values
            )

    def _ids_of(self, distinct_words: pa.Array) -> pa.LargeListArray:
        cache_indices = np.array(pc.index_in(distinct_words, self._words).fill_null(-1))
        cache_misses = np.flatnonzero(cache_indices < 0)
        is_plain = pc.match_substring_regex(
            distinct_words.take(cache_misses).view(pa.string()), _PLAIN_WORD_PATTERN
        )
        is_plain = is_plain.to_numpy(zero_copy_only=False)
        plain_ids = _encode_plain_words(
            self._tokenizer, distinct_words.take(cache_misses[is_plain])
        )
        fallback_batches = _encode_full_texts(
            self._tokenizer, distinct_words.take(cache_misses[~is_plain])
        )
        cache_misses = np.concatenate([cache_misses[is_plain], cache_misses[~is_plain]])
        cache_indices[cache_misses] = len(self._ids) + np.arange(len(cache_misses))
        words = pa.concat_arrays([self._words, distinct_words.take(cache_misses)])
        ids = pa.concat_arrays([self._ids, plain_ids, *fallback_batches])
        if words.nbytes + ids.nbytes <= _REMEMBERED_BYTES:
            self._words, self._ids = words, ids
        return ids.take(cache_indices)


def _dictionary_encode_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words as one dictionary-encoded array, and the texts' offsets into it."""
    data, text_offsets = flatten_bytes(texts)
    word_boundaries = [np.zeros(1, np.int64)]
    for row_slice in slice_by_size(np.diff(text_offsets), _BYTES_PER_BATCH):
        offsets = text_offsets[row_slice.start : row_slice.stop + 1]
        word_boundaries.append(
            offsets[0]
            + _find_word_boundaries(
                data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )[1:]
        )
    word_boundaries = np.concatenate(word_boundaries)
    return to_binary_array(data, word_boundaries).dictionary_encode(), np.searchsorted(
        word_boundaries, text_offsets
    )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets where the tokenizer always splits, regardless of the wider context."""
    ends_non_whitespace = (data > ord(" ")) & (data < 0x7F)
    # No two-byte whitespace character has a lead byte in this range.
    ends_non_whitespace[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    is_newline = data == ord("\n")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ends_non_whitespace[:-1] & (
        (data[1:] == ord(" ")) | is_newline[1:]
    )
    is_boundary[1:-1] |= is_letter[:-1] & (
        (data[1:] == ord(".")) | (data[1:] == ord(","))
    )
    is_boundary[2:-1] |= ends_non_whitespace[:-2] & is_newline[1:-1] & is_letter[2:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _encode_plain_words(tokenizer: Tokenizer, words: pa.Array) -> pa.LargeListArray:
    """Encode words that need no pre-tokenization directly with the BPE model, many per call."""
    bpe_tokenizer = Tokenizer(tokenizer.model)
    alphabet = _byte_alphabet()

    def encode_chunk(start: int) -> list[int]:
        joined = (
            _SEPARATOR.join(words[start : start + _WORDS_PER_CALL].to_pylist())
            + _SEPARATOR
        )
        byte_level_text, _ = codecs.charmap_decode(joined, "strict", alphabet)
        return bpe_tokenizer.encode_batch_fast(
            [byte_level_text], add_special_tokens=False
        )[0].ids

    encoded_chunks = map(encode_chunk, range(0, len(words), _WORDS_PER_CALL))
    ids = np.fromiter(chain.from_iterable(encoded_chunks), np.uint32)
    separator_indices = np.flatnonzero(
        ids == bpe_tokenizer.token_to_id(alphabet[_SEPARATOR[0]])
    )
    offsets = np.concatenate(
        [[0], separator_indices - np.arange(len(separator_indices))]
    )
    return pa.LargeListArray.from_arrays(offsets, np.delete(ids, separator_indices))


def _byte_alphabet() -> str:
    """Return the BPE byte-to-character map: visible bytes as is, the rest from U+0100 upwards."""
    substitutes = map(chr, count(0x100))
    characters = map(chr, range(256))
    return "".join(
        c if c.isprintable() and c != " " else next(substitutes) for c in characters
    )
