"""Streams run in multiple micro-batches, interrupted and resumed, must match the batch results."""

import os
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.errors import StreamingQueryException

from sparkmarts.queries import streams
from sparkmarts.queries.dataset import TABLE_SCHEMAS, Dataset
from sparkmarts.schemas import IMPRESSIONS, LOADED_EVENTS, LOADED_IMPRESSIONS
from sparkmarts.sources.feeds import stream_parquet, stream_text
from sparkmarts.streaming.events import EventDedup
from sparkmarts.streaming.impressions import DeliveryMetrics, HourlyImpressions
from sparkmarts.streaming.job import StreamJob, union_feeds
from sparkmarts.streaming.layers import CsvToBronze, MartsStream, SilverStream
from sparkmarts.streaming.matching import EventMatching
from tests.support import (
    Interrupted,
    to_multiset,
    list_data_files,
    expected_rows,
    create_df,
    report,
    run_sql,
    write_parquet,
)

BOTH_FEEDS = ("impression_feed", "event_feed")
START = datetime(2021, 8, 10)
ONE_MICROSECOND = timedelta(microseconds=1)


class StreamCase(NamedTuple):
    job: Callable[..., StreamJob]
    feeds: tuple[str, ...]
    table: str


CASES = {
    "stream_silver_impressions": StreamCase(
        SilverStream, ("impression_feed",), "silver"
    ),
    "stream_marts": StreamCase(MartsStream, BOTH_FEEDS, "marts"),
    "stream_delivery_metrics": StreamCase(
        DeliveryMetrics, ("impression_feed",), "metrics"
    ),
    "stream_event_dedup": StreamCase(EventDedup, ("event_feed",), "actions"),
}


@pytest.fixture
def run_with_a_stop(spark, odd_data, folder):
    """Stream one file per trigger and simulate a crash after the second batch is written but
    before Spark commits it to the checkpoint, so the restarted job replays that batch.
    """

    def run(job_class, feeds, *args) -> StreamJob:
        paths = {feed: Dataset(spark, odd_data).path(feed) for feed in feeds}
        sources = [
            stream_parquet(spark, paths[feed], TABLE_SCHEMAS[feed], 1) for feed in feeds
        ]
        stream_df = union_feeds(*sources) if feeds == BOTH_FEEDS else sources[0]

        class FailingJob(job_class):
            def process(self, batch, batch_id):
                super().process(batch, batch_id)
                if batch_id == 1:
                    raise Interrupted

        with pytest.raises(StreamingQueryException, match="Interrupted"):
            FailingJob(spark, folder, *args).catch_up(stream_df)
        job = job_class(spark, folder, *args)
        job.catch_up(stream_df)
        return job

    return run


def assert_table_matches_sql(table, data_dir, sql_name):
    expected = run_sql(data_dir, f"FROM ${sql_name}")
    assert to_multiset(table.read(), *expected.columns) == to_multiset(
        expected.fetchall()
    )


def hours_after_start(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def create_batch(spark, shown=(), followed=()):
    """Build a batch from (uid, timestamp) pairs of impressions (`shown`) and events (`followed`)."""
    reports_df = create_df(
        spark, [report(uid, ingestion_ts=ts) for uid, ts in shown], LOADED_IMPRESSIONS
    )
    events_df = create_df(
        spark, [(uid, "fclick", ts) for uid, ts in followed], LOADED_EVENTS
    )
    return union_feeds(reports_df, events_df)


def test_reports_are_either_counted_by_hour_or_quarantined(
    spark, run_with_a_stop, odd_data
):
    job = run_with_a_stop(HourlyImpressions, ("impression_feed",))
    assert_table_matches_sql(job.counts, odd_data, "stream_hourly_impressions")
    aggregated_count = sum(row.report_count for row in job.counts.read().collect())
    input_count = Dataset(spark, odd_data).raw("impression_feed").count()
    assert aggregated_count + job.set_aside.read().count() == input_count


def test_event_matching_emits_each_event_exactly_once(run_with_a_stop, odd_data):
    job = run_with_a_stop(EventMatching, BOTH_FEEDS)
    job.close()
    assert_table_matches_sql(job.decided, odd_data, "stream_event_matching")


def test_matching_window_bounds_are_inclusive(spark, folder):
    expected_matches = {
        hours_after_start(-6) - ONE_MICROSECOND: False,
        hours_after_start(-6): True,
        hours_after_start(72): True,
        hours_after_start(72) + ONE_MICROSECOND: False,
    }
    job = EventMatching(spark, folder)
    job.process(
        create_batch(spark, [("a", START)], [("a", ts) for ts in expected_matches]), 0
    )
    job.close()
    assert to_multiset(job.decided.read(), "ingestion_ts", "matched") == to_multiset(
        expected_matches.items()
    )


def test_events_are_buffered_only_as_needed_and_expired_reports_are_evicted(
    spark, folder
):
    job = EventMatching(spark, folder)
    job.process(
        create_batch(spark, [("old", START)], [("late", START), ("never", START)]), 0
    )
    assert job.decided.read().isEmpty()

    impressions = [("late", hours_after_start(5)), ("recent", hours_after_start(100))]
    job.process(
        create_batch(spark, impressions, [("waiting", hours_after_start(100))]), 1
    )
    assert to_multiset(job.decided.read(), "uid", "matched") == to_multiset(
        [("late", True), ("never", False)]
    )
    files_before = list_data_files(f"{job.sightings.path}/batch_id=1")
    job.process(create_batch(spark), 2)
    assert to_multiset(job.sightings.read(), "uid") == to_multiset(
        [("late",), ("recent",)]
    )
    assert files_before == list_data_files(f"{job.sightings.path}/batch_id=1")


@pytest.mark.parametrize("late", ["shown", "followed"])
def test_out_of_order_batch_fails_without_writing(spark, folder, late):
    job = EventMatching(spark, folder)
    job.process(
        create_batch(
            spark, [("a", hours_after_start(100))], [("a", hours_after_start(100))]
        ),
        0,
    )
    files_before = list_data_files(folder)
    with pytest.raises(ValueError, match="out of order"):
        job.process(create_batch(spark, **{late: [("b", START)]}), 1)
    assert list_data_files(folder) == files_before


def backdate_file_one_month(path: Path | str) -> None:
    backdated_ts = (datetime.now() - timedelta(days=30)).timestamp()
    os.utime(path, (backdated_ts, backdated_ts))


def test_late_arriving_parquet_file_with_old_mtime_is_read_once(
    spark, tmp_path, folder
):
    job = HourlyImpressions(spark, folder)
    for uid in ("new", "old", None):
        if uid:
            rows = [report(uid, reg_time=None)]
            path = write_parquet(
                tmp_path / "landing" / f"{uid}.parquet", rows, LOADED_IMPRESSIONS
            )
        if uid == "old":
            backdate_file_one_month(path)
        job.catch_up(stream_parquet(spark, f"{tmp_path}/landing", LOADED_IMPRESSIONS))
    assert to_multiset(job.set_aside.read(), "uid") == to_multiset([("new",), ("old",)])


def test_late_arriving_text_file_with_old_mtime_is_read_once(spark, tmp_path, folder):
    job = CsvToBronze(spark, folder)
    for uid in ("new", "old", None):
        if uid:
            Path(tmp_path, f"{uid}.csv").write_text(
                f"{','.join(IMPRESSIONS.names)}\n,{uid}"
            )
        if uid == "old":
            backdate_file_one_month(tmp_path / "old.csv")
        job.catch_up(stream_text(spark, f"{tmp_path}/*.csv"))
    assert to_multiset(job.bronze.read(), "uid") == to_multiset([("new",), ("old",)])


def test_late_duplicate_with_earlier_timestamp_updates_first_seen_ts(spark, folder):
    job = EventDedup(spark, folder)
    for batch_id, ts in enumerate(
        [hours_after_start(48), START, hours_after_start(9_000)]
    ):
        job.process(
            create_df(spark, [(" a", None, ts, "file")], LOADED_EVENTS), batch_id
        )
    assert to_multiset(
        job.actions.read(), "uid", "tag", "first_seen_ts"
    ) == to_multiset([("a", None, START)])


def test_csv_files_are_loaded_once_as_they_land(spark, tmp_path, folder):
    landing_dir = Path(tmp_path, "landing")
    header = ",".join(IMPRESSIONS.names)
    landing_dir.mkdir()
    file_contents = {
        "one.csv": f"{header}\n,a\n,a\n",
        "bad.csv": "uid\nb\n",
        "two.csv": f"{header}\n,c",
    }
    for name, text in file_contents.items():
        Path(landing_dir, name).write_text(text)
        job = CsvToBronze(spark, folder)
        job.catch_up(stream_text(spark, str(landing_dir)))
    loaded_rows = to_multiset(job.bronze.read(), "uid", "source_file")
    assert loaded_rows == {("a", "one.csv"): 2, ("c", "two.csv"): 1}
    assert to_multiset(job.rejected_files.read(), "source_file") == to_multiset(
        [("bad.csv",)]
    )


def test_streaming_csv_read_matches_batch_read(spark, odd_data):
    bronze_df = streams.stream_csv_to_bronze(spark, odd_data).filter(
        "ingestion_ts IS NOT NULL"
    )
    assert to_multiset(bronze_df.drop("ingestion_ts")) == expected_rows(
        odd_data, "read_impressions_csv"
    )
