"""Read and write pages as WARC 1.1 archives (ISO 28500), including revisit records.

Each record is a separate gzip member, so it can be read directly from its offset. Two extension
fields store the ids from the page table: `WARC-Page-ID` and `WARC-Refers-To-Page-ID`.
"""

import base64
import hashlib
import time
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from sparkmarts.llm.batches import rebatch_by_bytes, chunk_by_size
from sparkmarts.llm.task_files import (
    prepare_output_folder,
    commit_manifest,
    create_file,
    new_file_name,
    open_file,
    read_manifest,
    repartition_by_file,
)
from sparkmarts.operators.skew import lookup_join
from sparkmarts.runtime.scratch import materialize
from sparkmarts.sources import files

# Capture metadata parsed from a WARC record, plus the record's location.
CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "record_type": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "refers_to": pa.int64(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)

_PLACEHOLDER_URL = "about:blank"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_DOUBLE_CRLF = b"\r\n\r\n"


def write_archives(
    pages_df: DataFrame,
    path: str,
    fetched_at: Column | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 1 << 30,
) -> None:
    """Write one record for each row of `page_id`, `url` and `html`. Other columns are ignored.

    The payload is the UTF-8 encoded html, or empty if null. Payloads of at least
    `min_revisit_bytes` are deduplicated: the row with the largest page id is written as a response
    record and the rest as revisit records. Null ids sort lowest, and all rows tied for the largest
    id are written as responses.

    A null url is written as "about:blank", and invalid URL characters are percent-encoded. If
    `fetched_at` is omitted or null, the date defaults to the Unix epoch. Each task starts a new
    archive after about `archive_bytes` of uncompressed data. Empty input produces no archives.
    """
    folder_url = prepare_output_folder(pages_df.sparkSession, path)
    epoch_seconds = F.lit(None) if fetched_at is None else F.unix_seconds(fetched_at)
    captures_df = pages_df.select(
        F.struct(
            F.col("page_id").cast("bigint").alias("page_id"),
            F.coalesce(F.col("url"), F.lit(_PLACEHOLDER_URL)).alias("url"),
            F.zeroifnull(epoch_seconds.cast("bigint")).alias("seconds"),
        ).alias("capture"),
        F.coalesce(F.col("html"), F.lit("")).cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256, because the SHA-1 used in record digests has known collisions.
    captures_df = captures_df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    payload_groups_df = (
        captures_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("capture").alias("original"), F.count("*").alias("copies"))
    )
    originals_df = materialize(payload_groups_df.where("copies > 1").drop("copies"))
    records_df = lookup_join(captures_df, originals_df, ["content"], "left").selectExpr(
        "capture",
        "payload",
        "if(original.page_id <=> capture.page_id, NULL, original) AS original",
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in rebatch_by_bytes(batches, "payload", 1 << 22)
            for row in batch.to_pylist()
        )
        archives = chunk_by_size(
            (_build_capture_record(**row) for row in rows), len, archive_bytes
        )
        for archive_number, archive in enumerate(archives):
            file_name = f"{new_file_name(archive_number)}.warc.gz"
            with create_file(folder_url, file_name) as sink:
                sink.write(
                    zlib.compress(
                        _build_warcinfo_record(folder_url, file_name), wbits=_GZIP_WBITS
                    )
                )
                for num_captures, record in enumerate(archive, 1):
                    sink.write(zlib.compress(record, wbits=_GZIP_WBITS))
            yield pa.record_batch({"file": [file_name], "captures": [num_captures]})

    commit_manifest(
        records_df.mapInArrow(write_partition, "file string, captures long"), path
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read each page's `CAPTURE_SCHEMA` columns and `payload`, which is null for revisits."""
    folder_url = files.url(spark, path)
    schema = CAPTURE_SCHEMA.append(pa.field("payload", pa.binary()))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name in (
            file_name for batch in batches for file_name in batch["file"].to_pylist()
        ):
            for chunk in chunk_by_size(
                read_captures(folder_url, file_name), lambda row: row["length"], 1 << 21
            ):
                yield pa.RecordBatch.from_pylist(list(chunk), schema)

    archives_df = repartition_by_file(read_manifest(spark, path))
    return archives_df.mapInArrow(read_partition, from_arrow_schema(schema))


def read_captures(folder_url: str, file_name: str) -> Iterator[dict[str, Any]]:
    """Yield the `read_archives` rows for one archive. Raises if it is corrupt or truncated."""
    with open_file(folder_url, file_name) as source:
        for offset, length, record in _iter_gzip_members(source):
            headers, body = _parse_headers(record)
            if headers["WARC-Type"] == "warcinfo":
                continue
            http_headers, payload = _parse_headers(
                body[: int(headers["Content-Length"])]
            )
            digest = base64.b32decode(
                headers["WARC-Payload-Digest"].removeprefix("sha1:")
            )
            is_response = headers["WARC-Type"] == "response"
            if is_response and hashlib.sha1(payload).digest() != digest:
                raise ValueError(
                    f"The payload at {offset} of {file_name} doesn't match its digest"
                )
            page_id, refers_to = headers.get("WARC-Page-ID"), headers.get(
                "WARC-Refers-To-Page-ID"
            )
            yield {
                "page_id": page_id and int(page_id),
                "url": headers["WARC-Target-URI"],
                "timestamp": headers["WARC-Date"],
                "record_type": headers["WARC-Type"],
                "payload_bytes": (
                    len(payload) if is_response else int(http_headers["Content-Length"])
                ),
                "payload_digest": digest.hex(),
                "refers_to": refers_to and int(refers_to),
                "file": file_name,
                "offset": offset,
                "length": length,
                "payload": payload if is_response else None,
            }


def _build_capture_record(
    capture: dict, payload: bytes, original: dict | None
) -> bytes:
    digest = f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    record_id, url, date = _capture_identity(digest, **capture)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": capture["page_id"],
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http;msgtype=response",
    }
    http_headers = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if not original:
        return _serialize_record(headers, http_headers + payload)
    record_id, url, date = _capture_identity(digest, **original)
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": record_id,
        "WARC-Refers-To-Target-URI": url,
        "WARC-Refers-To-Date": date,
        "WARC-Refers-To-Page-ID": original["page_id"],
    }
    return _serialize_record(headers, http_headers)


def _build_warcinfo_record(folder_url: str, file_name: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(f"{folder_url}/{file_name}"),
        "WARC-Date": _format_warc_date(time.time()),
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        headers, b"software: sparkmarts\r\nformat: WARC File Format 1.1\r\n"
    )


def _capture_identity(
    digest: str, page_id: int | None, url: str, seconds: int
) -> tuple[str, str, str]:
    """Return a deterministic record id, URL and date, so a revisit can derive its original's."""
    return (
        _record_id(f"{page_id} {seconds} {digest} {url}"),
        quote(url, _URL_SAFE_CHARS),
        _format_warc_date(seconds),
    )


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _format_warc_date(epoch_seconds: float) -> str:
    return time.strftime("%Y-%m-%dT%H:%M:%SZ", time.gmtime(epoch_seconds))


def _serialize_record(headers: dict[str, Any], block: bytes) -> bytes:
    return (
        _serialize_headers("WARC/1.1", {**headers, "Content-Length": len(block)})
        + block
        + _DOUBLE_CRLF
    )


def _serialize_headers(start_line: str, headers: dict[str, Any]) -> bytes:
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _DOUBLE_CRLF


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    raw_headers, _, body = message.partition(_DOUBLE_CRLF)
    return (
        dict(line.split(": ", 1) for line in raw_headers.decode().split("\r\n")[1:]),
        body,
    )


def _iter_gzip_members(source: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    source = pa.BufferedInputStream(source, 1 << 20)
    offset, buffer = 0, b""
    while buffer := buffer or source.read(1 << 14):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        length = 0
        while not decompressor.eof:
            if not buffer:
                raise EOFError(f"The archive ends within its record at {offset}")
            chunks.append(decompressor.decompress(buffer))
            length += len(buffer) - len(decompressor.unused_data)
            buffer = (
                decompressor.unused_data if decompressor.eof else source.read(1 << 14)
            )
        yield offset, length, b"".join(chunks)
        offset += length
