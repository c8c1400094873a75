"""Test that sequence packing preserves all tokens, respects capacity and keeps padding low."""

import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparkmarts.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    difference,
    assign_windows,
    pack_pieces,
)
from sparkmarts.llm.queries import TOKENIZER_FILE, packed_pieces, read_table
from sparkmarts.llm.tokens import Vocabulary
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    add_conflicting_columns,
)

VOCABULARY = Vocabulary.load(TOKENIZER_FILE, end_id=1)


def expected_pieces(rows: list[tuple], capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_str(VOCABULARY.definition)
    pieces = []
    for row in rows:
        token_ids = np.array(
            [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(token_ids), capacity):
            piece_tokens = token_ids[start : start + capacity]
            pieces.append(
                (
                    row[0],
                    start,
                    len(piece_tokens),
                    piece_tokens.tobytes(),
                    len(token_ids),
                )
            )
    return pieces


def validate_and_sum_pack_sizes(pieces: list) -> dict[int, int]:
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    return sequence_lengths


def reference_differencing_sums(lengths: list[int], num_subsets: int) -> list[int]:
    """Return subset sums from textbook Karmarkar-Karp differencing, with explicit empty subsets."""
    partitions = [[length] + [0] * (num_subsets - 1) for length in lengths]
    while len(partitions) > 1:
        *partitions, left, right = sorted(
            partitions, key=lambda sums: max(sums) - min(sums)
        )
        partitions.append(
            [a + b for a, b in zip(sorted(left), sorted(right, reverse=True))]
        )
    return sorted(total for total in partitions[0] if total)


@pytest.mark.parametrize("count", [1, 2, 3, 7, 30, 50])
def test_differencing_matches_reference_sums(count):
    lengths = np.random.default_rng(count).integers(1, 10**9, 40)
    sums = np.bincount(difference(lengths, count), lengths)
    assert sorted(sums) == reference_differencing_sums(lengths.tolist(), count)


def test_window_count_increases_when_capacity_is_exceeded():
    lengths = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(assign_windows(lengths, 16), lengths)) == [14, 16]
    assert sorted(np.bincount(assign_windows(lengths, 15), lengths)) == [8, 11, 11]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_windows_are_non_empty_and_within_capacity(lengths):
    window_sizes = np.bincount(assign_windows(np.array(lengths, np.int64), 20), lengths)
    assert all(0 < size <= 20 for size in window_sizes)


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 20"):
        assign_windows(np.array([3, 21]), 20)


def test_query_packs_every_token_once_with_low_padding(spark, medium_data):
    rows = read_table(spark, medium_data, "documents").collect()
    packed_rows = packed_pieces(spark, medium_data).collect()
    token_bytes_by_doc = {
        doc_id: token_bytes
        for doc_id, _, _, token_bytes, _ in expected_pieces(rows, 10**9)
    }
    covered_bytes = Counter()
    for doc_id, start, length, digest, doc_tokens, _, _ in sorted(packed_rows):
        assert (4 * start, 4 * doc_tokens) == (
            covered_bytes[doc_id],
            len(token_bytes_by_doc[doc_id]),
        )
        assert digest == zlib.crc32(
            token_bytes_by_doc[doc_id][4 * start :][: 4 * length]
        )
        covered_bytes[doc_id] += 4 * length
    assert covered_bytes == {
        doc_id: len(token_bytes) for doc_id, token_bytes in token_bytes_by_doc.items()
    }
    sequence_lengths = validate_and_sum_pack_sizes(packed_rows).values()
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) > 0.985 * 2048 * len(
        sequence_lengths
    )


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = make_edge_case_documents() + [(None, "same")] * 300
    pieces = tokenize_into_pieces(
        add_conflicting_columns(create_df(spark, rows), "ids"), VOCABULARY, 64, 0
    )
    packed_df = pack_pieces(
        add_conflicting_columns(pieces, "offset"), 64, group_size=200
    )
    packed_rows = packed_df.collect()
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df, 9, 64).collect()
    }
    actual_pieces = Counter()
    for piece in packed_rows:
        token_bytes = sequences[piece.sequence_id].ids[4 * piece.offset :][
            : 4 * piece.length
        ]
        actual_pieces[(*piece[:3], bytes(token_bytes), piece.doc_tokens)] += 1
    assert actual_pieces == Counter(expected_pieces(rows, 64))
    for sequence_id, num_tokens in validate_and_sum_pack_sizes(packed_rows).items():
        assert np.frombuffer(sequences[sequence_id].ids, "<u4")[
            num_tokens:
        ].tolist() == [9] * (64 - num_tokens)
        assert sum(sequences[sequence_id].lengths) == num_tokens
