"""Round-trip and byte-level tests for WARC archives. The capture index is checked against a plain sort."""

import gzip
import hashlib
import re
from collections import Counter
from operator import itemgetter
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparkmarts.llm.capture_index import build_capture_index, merge_runs, url_key
from sparkmarts.llm.queries import archived_captures, read_table
from sparkmarts.llm.warc import read_archives, read_captures, write_archives
from tests.llm.corpus import (
    PAGES_SCHEMA,
    create_df,
    generate_text,
    add_conflicting_columns,
)
from tests.support import to_multiset

RECORD_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)
# Synthetic test data, including line breaks that mimic a WARC record terminator.
EDGE_CASE_PAGES = [
    (1, "http://a.example/1", "é" * 500),
    (5, "http://a.example/5", "é" * 500),
    (5, "http://a.example/5", "é" * 500),
    (0, None, "é" * 500),
    (None, "http://a.example/", "é" * 500),
    (-1, "", "x" * 1000),
    (0, "no scheme", "x" * 1000),
    (6, "http://b.example/", "x" * 999),
    (7, "http://b.example/", "x" * 999),
    (8, "http://ü.example/\r\nWARC-Type: warcinfo\r\n\r\n", "\r\n\r\nWARC/1.1\r\n\r\n"),
    (9, "http://c.example/", None),
    (10, "http://c.example/", ""),
    (None, None, None),
    (11, "http://c.example/long", generate_text("long", 100_000)),
]


def expected_records(pages: list[tuple]) -> list[tuple]:
    records = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        matching_ids = [
            other_id
            for other_id, _, text in pages
            if text == html and other_id is not None
        ]
        refers_to = (
            max(matching_ids)
            if len(payload) >= 1000 and max(matching_ids) != page_id
            else None
        )
        record_type = "response" if refers_to is None else "revisit"
        records.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                record_type,
                refers_to,
            )
        )
    return records


@pytest.fixture(scope="module")
def odd_archives(spark, tmp_path_factory) -> Path:
    archive_dir = tmp_path_factory.mktemp("warc") / "a b"
    write_archives(
        add_conflicting_columns(
            create_df(spark, EDGE_CASE_PAGES, PAGES_SCHEMA), "payload"
        ),
        str(archive_dir),
    )
    return archive_dir


@settings(deadline=None, database=None)
@given(st.lists(st.lists(st.integers(0, 9)).map(sorted), max_size=20))
def test_loser_tree_merge_is_stable(runs):
    tagged_runs = [
        [(value, run_index) for value in run] for run_index, run in enumerate(runs)
    ]
    assert list(merge_runs(tagged_runs, lambda item: item[0])) == sorted(
        sum(tagged_runs, [])
    )


@pytest.mark.parametrize(
    ("url", "key"),
    [
        ("HTTPS://me@WWW.Example.org:443/A/?b=2&a=1#top", "org,example)/a/?a=1&b=2"),
        ("http://m.example.org:8080?x", "org,example,m:8080)/?x"),
        ("", ")/"),
    ],
)
def test_url_keys(url, key):
    assert url_key(url) == key


def test_query_returns_one_record_per_page(spark, medium_data):
    pages = read_table(spark, medium_data, "pages").collect()
    assert to_multiset(
        archived_captures(spark, medium_data), *RECORD_COLUMNS
    ) == to_multiset(expected_records(pages))


def test_edge_case_pages_round_trip(spark, odd_archives):
    records_df = read_archives(spark, str(odd_archives))
    assert to_multiset(records_df, *RECORD_COLUMNS) == to_multiset(
        expected_records(EDGE_CASE_PAGES)
    )
    assert to_multiset(
        build_capture_index(spark, str(odd_archives)), *RECORD_COLUMNS
    ) == to_multiset(records_df, *RECORD_COLUMNS)
    payloads = {
        bytes(row.payload)
        for row in records_df.filter("record_type = 'response'").collect()
    }
    assert payloads == {(html or "").encode() for _, _, html in EDGE_CASE_PAGES}


def test_indexed_records_are_gzip_members_and_revisits_reference_responses(
    spark, odd_archives
):
    response_ids, referenced_ids = set(), set()
    for entry in build_capture_index(spark, str(odd_archives)).collect():
        member = (odd_archives / entry.file).read_bytes()[entry.offset :][
            : entry.length
        ]
        header, _, block = gzip.decompress(member).partition(b"\r\n\r\n")
        fields = dict(re.findall(r"\n([\w-]+): ([^\r]*)", header.decode()))
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and fields["WARC-Type"] == entry.record_type
        )
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        if entry.record_type == "response":
            response_ids.add(fields["WARC-Record-ID"])
        else:
            referenced_ids.add(fields["WARC-Refers-To"])
    assert len(referenced_ids) == 2 and referenced_ids < response_ids


def test_truncated_archive_raises_eof_error(odd_archives, tmp_path):
    (tmp_path / "short.warc.gz").write_bytes(
        next(odd_archives.glob("*.gz")).read_bytes()[:-5]
    )
    with pytest.raises(EOFError):
        list(read_captures(tmp_path.as_uri(), "short.warc.gz"))


def test_capture_numbers_are_sequential_across_archives_runs_and_ranges(
    spark, folder, as_if_large
):
    pages = [
        (n, f"http://www.example.org/{n % 3 and n % 50}", "hot" * 400)
        for n in range(900)
    ]
    fetched_at = F.timestamp_seconds(F.col("page_id") * 7 % 100 * 86_400)
    write_archives(
        create_df(spark, pages, PAGES_SCHEMA), folder, fetched_at, archive_bytes=60_000
    )
    index = (
        build_capture_index(spark, folder, run_size=40, range_size=30)
        .orderBy("position")
        .collect()
    )
    assert [entry.position for entry in index] == list(range(900))
    assert (
        len({entry.file for entry in index}) > 6
        and len({e.timestamp for e in index}) == 100
    )
    assert index == sorted(index, key=lambda entry: (entry.url_key, entry.timestamp))
    assert to_multiset(map(itemgetter(*RECORD_COLUMNS), index)) == to_multiset(
        expected_records(pages)
    )
    capture_counts = Counter()
    for entry in index:
        capture_counts[entry.url_key] += 1
        assert entry.capture_no == capture_counts[entry.url_key]
