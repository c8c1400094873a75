"""Round-trip tests for Elias-Fano encoding and token files."""

import io
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sparkmarts.llm import tokens
from sparkmarts.llm.elias_fano import EliasFano
from sparkmarts.llm.queries import TOKENIZER_FILE, read_table, token_file_documents
from sparkmarts.llm.token_files import read_token_files, write_token_files
from sparkmarts.llm.tokens import Vocabulary
from tests.llm.corpus import (
    create_df,
    make_edge_case_documents,
    add_conflicting_columns,
)
from tests.support import to_multiset


def encode_documents(rows: list[tuple], end_id: int) -> list[np.ndarray]:
    tokenizer = Tokenizer.from_str(Vocabulary.load(TOKENIZER_FILE, end_id).definition)
    encodings = tokenizer.encode_batch(
        [row[1] or "" for row in rows], add_special_tokens=False
    )
    return [np.array([*encoding.ids, end_id], "<u4") for encoding in encodings]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 40) | st.integers(0, 2**64 - 1)), st.integers(1, 400))
def test_elias_fano_round_trips_sorted_integers(values, repeats):
    values = np.repeat(np.array(sorted(values), np.uint64), repeats)
    encoded = EliasFano.read(io.BytesIO(EliasFano.encode(values).to_bytes()))
    indices = np.random.default_rng(0).permutation(len(values))
    assert encoded.take(indices).tolist() == values[indices].tolist()


def test_elias_fano_size_is_near_optimal():
    boundaries = np.cumsum(np.random.default_rng(0).geometric(1 / 1000, 100_000))
    encoded = EliasFano.encode(boundaries)
    assert 8 * len(encoded.to_bytes()) / len(boundaries) < np.log2(1000) + 2.3
    assert (encoded.take(np.arange(len(boundaries))) == boundaries).all()


def test_elias_fano_rejects_unsorted_input_and_out_of_range_index():
    with pytest.raises(ValueError, match="ascending"):
        EliasFano.encode(np.array([2, 1]))
    with pytest.raises(IndexError):
        EliasFano.encode(np.array([1, 2])).take(np.array([2]))


def test_query_matches_reference_tokenizer(spark, medium_data):
    rows = sorted(read_table(spark, medium_data, "documents").collect())
    encoded = encode_documents(rows, 0)
    starts = accumulate(map(len, encoded), initial=0)
    expected = [
        (r.doc_id, start, len(ids), zlib.crc32(ids))
        for r, start, ids in zip(rows, starts, encoded)
    ]
    assert to_multiset(token_file_documents(spark, medium_data)) == to_multiset(
        expected
    )


@pytest.mark.parametrize(
    ("end_id", "width", "tasks"), [(0, "<u2", 4), (70_000, "<u4", 1)]
)
def test_edge_case_documents_form_contiguous_array_across_part_files(
    spark, folder, configure, monkeypatch, end_id, width, tasks
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", tasks)
    monkeypatch.setattr(tokens, "_BATCH_BYTES", 500)
    rows = [*make_edge_case_documents(), (-(2**63), "lowest"), (2**63 - 1, "highest")]
    docs_df = add_conflicting_columns(create_df(spark, rows), "ids", "tie")
    write_token_files(
        docs_df,
        folder,
        Vocabulary.load(TOKENIZER_FILE, end_id),
        300 if tasks > 1 else 10**9,
    )

    actual = sorted(
        read_token_files(spark, folder).collect(), key=lambda row: row.start
    )
    expected = [
        (row[0], ids.tobytes())
        for row, ids in zip(rows, encode_documents(rows, end_id))
    ]
    assert to_multiset((row.doc_id, bytes(row.ids)) for row in actual) == to_multiset(
        expected
    )
    non_null_doc_ids = sorted(row[0] for row in rows if row[0] is not None)
    assert [row.doc_id for row in actual] == [None, None, None, *non_null_doc_ids]
    parts = [np.fromfile(part, width) for part in sorted(Path(folder).glob("*.ids"))]
    assert np.concatenate(parts).astype("<u4").tobytes() == b"".join(
        row.ids for row in actual
    )
    assert [row.start + row.n_tokens for row in actual] == [
        *accumulate(r.n_tokens for r in actual)
    ]


def test_reads_only_committed_output_and_rejects_overwrite(spark, folder):
    docs_df = create_df(spark, [(1, "one")])
    vocabulary = Vocabulary.load(TOKENIZER_FILE, 0)
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, folder)
    write_token_files(docs_df, folder, vocabulary)
    Path(folder, "part-of-a-lost-attempt.ids").write_bytes(b"cut sh")
    assert read_token_files(spark, folder).count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, folder, vocabulary)
