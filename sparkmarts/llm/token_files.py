"""Store a corpus as a flat array of token ids, with Elias-Fano encoded document boundaries.

The array is split into parts, ordered by file name. Each part consists of two files:

- `<file>.ids`: the concatenated ids, little-endian, 16-bit if the vocabulary fits, else 32-bit.
- `<file>.index`: a header with the 8-byte magic `TOKEF001`, the bytes per id and the first
  `doc_id`, followed by two `EliasFano` sequences. The first holds each document's start offset and
  the final end offset. The second holds the difference between each `doc_id` and the first one.
  Documents with a null `doc_id` come first and are omitted from the second sequence.

Each boundary takes about 2 + log2(mean length) bits, compared with 64 in a plain offset table.
"""

import struct
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sparkmarts.llm.batches import (
    to_binary_array,
    sizes_to_offsets,
    slice_by_size,
    chunk_by_size,
)
from sparkmarts.llm.elias_fano import EliasFano
from sparkmarts.llm.task_files import (
    prepare_output_folder,
    commit_manifest,
    create_file,
    new_file_name,
    open_file,
    read_manifest,
    repartition_by_file,
)
from sparkmarts.llm.tokens import Vocabulary
from sparkmarts.sources import files

_MAGIC = b"TOKEF001"
_HEADER_FORMAT = "<8sBq"
_DOCUMENTS_PER_BATCH = 1 << 14
_TOKENS_PER_BATCH = 1 << 20


class PartIndex(NamedTuple):
    """The contents of an index file. Document i spans the tokens from boundary i up to i + 1."""

    id_bytes: int
    first_doc_id: int
    boundaries: EliasFano
    doc_id_gains: EliasFano

    @classmethod
    def of(cls, id_bytes: int, lengths: np.ndarray, doc_ids: np.ndarray) -> "PartIndex":
        """Build an index from document lengths. `doc_ids` apply to the trailing documents."""
        first_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
        deltas = (doc_ids - first_doc_id).view(np.uint64)
        return cls(
            id_bytes,
            first_doc_id,
            EliasFano.encode(sizes_to_offsets(lengths)),
            EliasFano.encode(deltas),
        )

    @classmethod
    def read(cls, folder_url: str, file_name: str) -> "PartIndex":
        """Load the index of a part."""
        with open_file(folder_url, f"{file_name}.index") as source:
            magic, id_bytes, first_doc_id = struct.unpack(
                _HEADER_FORMAT, source.read(struct.calcsize(_HEADER_FORMAT))
            )
            if magic != _MAGIC:
                raise ValueError(
                    f"Not an index of token ids: {folder_url}/{file_name}.index"
                )
            return cls(
                id_bytes, first_doc_id, EliasFano.read(source), EliasFano.read(source)
            )

    def to_bytes(self) -> bytes:
        """Serialize the index in the format expected by `read`."""
        header = struct.pack(_HEADER_FORMAT, _MAGIC, self.id_bytes, self.first_doc_id)
        return header + self.boundaries.to_bytes() + self.doc_id_gains.to_bytes()

    def doc_ids(self, doc_indices: np.ndarray) -> pa.Array:
        """Return the `doc_id` at each of the given indices, which must be in ascending order."""
        delta_indices = doc_indices - (
            self.boundaries.count - 1 - self.doc_id_gains.count
        )
        deltas = self.doc_id_gains.take(delta_indices[delta_indices >= 0]).view(
            np.int64
        )
        null_ids = pa.nulls(len(doc_indices) - len(deltas), pa.int64())
        return pa.concat_arrays([null_ids, pa.array(deltas + self.first_doc_id)])


def write_token_files(
    docs_df: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    tokens_per_part: int = 1 << 27,
) -> None:
    """Write the token ids of each full `text`, followed by the end id, in ascending `doc_id` order.

    Null text is treated as empty. Null ids sort first, rows with the same id are ordered by a hash
    of their text, and duplicate rows are kept. Other columns are ignored. Each task starts a new
    part after about `tokens_per_part` tokens. Empty input produces a manifest with no parts.
    """
    folder_url = prepare_output_folder(docs_df.sparkSession, path)
    id_bytes = 2 if vocabulary.largest_id() < 1 << 16 else 4

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = chunk_by_size(
            vocabulary.encode(batches), lambda b: len(b["ids"].values), tokens_per_part
        )
        for part_number, part in enumerate(parts):
            file_name = new_file_name(part_number)
            lengths = []
            doc_ids = []
            with create_file(folder_url, f"{file_name}.ids") as sink:
                for batch in part:
                    sink.write(batch["ids"].values.to_numpy().astype(f"<u{id_bytes}"))
                    lengths.append(batch["ids"].value_lengths().to_numpy())
                    doc_ids.append(np.array(batch["doc_id"].drop_null()))
            lengths = np.concatenate(lengths)
            doc_ids = np.concatenate(doc_ids)
            with create_file(folder_url, f"{file_name}.index") as sink:
                sink.write(PartIndex.of(id_bytes, lengths, doc_ids).to_bytes())
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "documents": [len(lengths)],
                    "tokens": [lengths.sum()],
                }
            )

    # The hash breaks ties on doc_id, and the input partition id limits skew from duplicate rows.
    texts_df = docs_df.selectExpr(
        "bigint(doc_id)",
        "string(text)",
        "xxhash64(text) AS tie",
        "spark_partition_id() AS origin",
    )
    partitioned_df = texts_df.repartitionByRange("doc_id", "tie", "origin")
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "tie").select(
        "doc_id", "text"
    )
    commit_manifest(
        sorted_df.mapInArrow(
            write_partition, "file string, documents long, tokens long"
        ),
        path,
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    Token ids are returned as little-endian 32-bit integers, regardless of their stored width.
    """
    folder_url = files.url(spark, path)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                yield from _read_part(folder_url, part["file"], part["start"])

    parts_df = read_manifest(spark, path).selectExpr(
        "file", "sum(tokens) OVER (ORDER BY file) - tokens AS start"
    )
    return repartition_by_file(parts_df).mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _read_part(
    folder_url: str, file_name: str, part_offset: int
) -> Iterator[pa.RecordBatch]:
    index = PartIndex.read(folder_url, file_name)
    num_docs = index.boundaries.count - 1
    id_bytes = index.id_bytes
    with open_file(folder_url, f"{file_name}.ids") as source:
        for batch_start in range(0, num_docs, _DOCUMENTS_PER_BATCH):
            doc_indices = np.arange(
                batch_start, min(batch_start + _DOCUMENTS_PER_BATCH, num_docs) + 1
            )
            boundaries = index.boundaries.take(doc_indices).view(np.int64)
            for row_slice in slice_by_size(np.diff(boundaries), _TOKENS_PER_BATCH):
                offsets = boundaries[row_slice.start : row_slice.stop + 1]
                num_tokens = offsets[-1] - offsets[0]
                buffer = source.read_at(id_bytes * num_tokens, id_bytes * offsets[0])
                ids = np.frombuffer(buffer, f"<u{id_bytes}", num_tokens).astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": index.doc_ids(doc_indices[row_slice]),
                        "start": part_offset + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(ids, offsets - offsets[0]),
                    }
                )
