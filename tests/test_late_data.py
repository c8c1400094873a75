"""Jobs that modify stored tables must be idempotent across interruptions and retries."""

from datetime import date

import pytest
from sparkmarts.plans.compaction import compact_by_date, summarize_layout_by_date
from sparkmarts.plans.deliveries import IncrementalBronzeLoader
from sparkmarts.plans.event_batches import EventBatchWriter
from sparkmarts.plans.live_marts import IncrementalMarts
from sparkmarts.queries import storage
from sparkmarts.queries.dataset import Dataset
from sparkmarts.schemas import BIGINT, CLEAN_IMPRESSIONS, STRING, schema_of
from sparkmarts.sources.tables import Table
from tests.support import (
    Interrupted,
    to_multiset,
    create_clean_impressions,
    list_data_files,
    events,
    interrupt_after_moving,
    interrupt_after_writing,
    report,
    run_sql,
)

COUNTS_SCHEMA = schema_of(day=STRING, clicks=BIGINT)


def august(day: int) -> date:
    return date(2021, 8, day)


def test_incremental_marts_never_rewrite_delivered_impressions(spark, folder):
    incremental = IncrementalMarts(spark, folder)
    incremental.deliver(
        create_clean_impressions(spark, report("a", 1, model=None)),
        events(spark),
        "first",
    )
    fact_files = list_data_files(f"{folder}/facts")
    assert (
        incremental.deliver(
            create_clean_impressions(spark, report("a", 1, model="")),
            events(spark),
            "repeat",
        )
        == []
    )
    incremental.deliver(
        create_clean_impressions(spark, report("a", 2)),
        events(spark, ("a", "vlead")),
        "better",
    )
    assert fact_files < list_data_files(f"{folder}/facts")
    assert to_multiset(incremental.marts.read(), "reg_date", "vlead") == {
        (august(2), 1): 3
    }


def test_event_batches_are_appended_once_as_new_files(spark, folder, monkeypatch):
    writer = EventBatchWriter(
        spark, folder, create_clean_impressions(spark, report("a", 1), report("b", 2))
    )
    batch_df = events(
        spark, ("a", "x"), ("a", "x"), ("b", None), ("c", "x"), (None, "x")
    )
    writer.start(batch_df)
    old_files = list_data_files(folder)
    interrupt_after_moving(monkeypatch)
    with pytest.raises(Interrupted):
        writer.append(batch_df, august(10))
    assert [
        writer.append(batch_df, august(10)),
        writer.append(batch_df, august(10)),
    ] == [True, False]
    assert writer.added() == [august(10)] and old_files < list_data_files(folder)
    assert to_multiset(writer.attached.read(), "batch_date") == {
        (None,): 3,
        (august(10),): 3,
    }
    assert to_multiset(writer.orphans.read(), "uid") == {(None,): 2, ("c",): 2}


def test_incremental_marts_reattribute_events_when_an_impression_is_updated(
    spark, folder, monkeypatch
):
    incremental = IncrementalMarts(spark, folder)
    mart = incremental.marts.tables["mart_by_site_id"]
    reports_df = create_clean_impressions(
        spark, report("a", 1, site_id=None), report("quiet", 2, site_id="q")
    )
    incremental.deliver(
        reports_df, events(spark, ("a", "fclick"), ("early", "fclick")), "first"
    )
    unchanged_files = list_data_files(f"{mart.path}/reg_date=2021-08-02")

    reports_df = create_clean_impressions(
        spark, report("a", 3, site_id="s"), report("early", 4, site_id="e")
    )
    delivery = reports_df, events(spark, ("a", "fclick")), "second"
    interrupt_after_writing(monkeypatch, mart.name)
    with pytest.raises(Interrupted):
        incremental.deliver(*delivery)
    assert set(incremental.deliver(*delivery)) == {
        "2021-08-01",
        "2021-08-03",
        "2021-08-04",
    }
    assert incremental.deliver(*delivery) == []

    assert to_multiset(
        mart.read(), "reg_date", "site_id", "impression_count", "fclick"
    ) == to_multiset(
        [(august(2), "q", 1, 0), (august(3), "s", 1, 2), (august(4), "e", 1, 1)]
    )
    assert unchanged_files < list_data_files(mart.path)


def test_interrupted_load_is_not_visible_and_can_be_retried(
    spark, odd_data, folder, monkeypatch
):
    feeds = [
        Dataset(spark, odd_data).raw(name) for name in ("impression_feed", "event_feed")
    ]
    initial_feeds = [feed.filter("source_file < 'f3'") for feed in feeds]
    loader = IncrementalBronzeLoader(spark, folder)
    assert loader.append(*initial_feeds) == 6

    interrupt_after_writing(monkeypatch, "events")
    with pytest.raises(Interrupted):
        loader.append(*feeds)
    assert to_multiset(loader.read("impressions").drop("load_no")) == to_multiset(
        initial_feeds[0]
    )

    assert [loader.append(*feeds), loader.append(*feeds)] == [14, 0]
    assert to_multiset(loader.read("impressions").drop("load_no")) == to_multiset(
        feeds[0]
    )
    assert to_multiset(loader.read("events").drop("load_no")) == to_multiset(feeds[1])


def test_empty_load_increments_the_load_number(spark, odd_data, folder):
    feeds = [
        Dataset(spark, odd_data).raw(name) for name in ("impression_feed", "event_feed")
    ]
    loader = IncrementalBronzeLoader(spark, folder)
    loader.append(*(feed.limit(0) for feed in feeds))
    loader.append(*feeds)
    assert to_multiset(loader.loaded_files(), "load_no") == {(2,): 20}


def test_compaction_writes_one_file_per_small_partition(spark, odd_data):
    expected_sql = """SELECT reg_date, count(*) FILTER (score IS NULL), count(score), 1
                 FROM (FROM $clean_impressions UNION ALL BY NAME FROM $clean_impression_feed)
                 GROUP BY reg_date"""
    layout_df = storage.compact_impressions_by_date(spark, odd_data)
    assert to_multiset(layout_df) == to_multiset(
        run_sql(odd_data, expected_sql).fetchall()
    )


def test_compaction_splits_large_partitions_and_overwrites_the_table(
    spark, configure, odd_data, folder
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    dataset = Dataset(spark, odd_data)
    compact_by_date(spark, {"earlier": dataset.raw("impression_feed")}, folder)
    table = compact_by_date(
        spark, {"bulk": dataset.raw("impressions")}, folder, rows_per_file=40
    )
    assert to_multiset(table.read(), *CLEAN_IMPRESSIONS.names) == to_multiset(
        dataset.reports()
    )
    layout = summarize_layout_by_date(table, ["bulk"]).collect()
    assert all(row.file_count <= 1 + row.bulk_rows // 40 for row in layout)
    assert max(row.file_count for row in layout) > 1
