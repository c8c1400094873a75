"""Test sketch and sample estimates against exact results."""

import math
from bisect import bisect_left, bisect_right

import pytest

from sparkmarts.queries import estimates
from sparkmarts.queries.dataset import Dataset
from sparkmarts.sketches.sampling import UidSample
from sparkmarts.sketches.uid_filter import UidBloomFilter
from tests.support import to_multiset, list_data_files, run_sql


@pytest.fixture(params=["medium_data", "odd_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_uid_estimates_are_within_tolerance_at_every_grain(spark, data_dir):
    statement = """
        SELECT site_id, grain, period_start, count(*), count(DISTINCT uid)
        FROM (SELECT *, unnest(['day', 'week', 'all']) AS grain,
                  unnest([reg_date, date_trunc('week', reg_date)::DATE, NULL]) AS period_start
              FROM $clean_impressions WHERE uid IS NOT NULL AND reg_date IS NOT NULL)
        GROUP BY ALL"""
    exact_counts = {row[:4]: row[4] for row in run_sql(data_dir, statement).fetchall()}
    approx_counts = {
        row[:4]: row[4]
        for row in estimates.approx_distinct_uids(spark, data_dir).collect()
    }
    assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=0.5)


def test_heavy_keys_include_all_frequent_values_and_no_rare_ones(spark, data_dir):
    reports_df = Dataset(spark, data_dir).reports()
    heavy_keys = estimates.approx_heavy_keys(spark, data_dir).collect()
    for column in ("uid", "site_id"):
        exact_counts = {
            value: count for (value,), count in to_multiset(reports_df, column).items()
        }
        threshold = sum(exact_counts.values()) / 100
        approx_counts = {
            row.key_value: row.row_estimate
            for row in heavy_keys
            if row.column_name == column
        }
        assert {
            value for value, count in exact_counts.items() if count >= threshold
        } <= approx_counts.keys()
        assert all(exact_counts[value] >= threshold / 2 for value in approx_counts)
        assert approx_counts == pytest.approx(
            {value: exact_counts[value] for value in approx_counts}, abs=threshold / 2
        )


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    statement = """
        SELECT ingestion_ts::DATE, list_sort(list(floor(epoch(ingestion_ts - reg_time_ts))))
        FROM $clean_impression_feed WHERE reg_time_ts IS NOT NULL GROUP BY ALL"""
    lags_by_day = dict(run_sql(data_dir, statement).fetchall())
    for day, row_count, *percentiles in estimates.approx_delivery_lag(
        spark, data_dir
    ).collect():
        lags = lags_by_day.pop(day)
        assert row_count == len(lags)
        for quantile, lag in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = bisect_left(lags, lag) + 1
            max_rank = bisect_right(lags, lag)
            tolerance = 0.002 * row_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * row_count <= max_rank + tolerance
            )
    assert not lags_by_day


def test_orphan_estimates_are_within_tolerance_and_never_overcount(spark, data_dir):
    orphan_counts = dict(
        run_sql(data_dir, "FROM $orphan_events").aggregate("tag, count(*)").fetchall()
    )
    estimate_rows = estimates.approx_orphan_events(spark, data_dir).collect()
    tag_counts = to_multiset(Dataset(spark, data_dir).events(), "tag")
    assert {(row.tag,): row.event_count for row in estimate_rows} == tag_counts
    for row in estimate_rows:
        assert (
            0.97 * orphan_counts.get(row.tag, 0) - 3
            <= row.orphan_estimate
            <= orphan_counts.get(row.tag, 0)
        )


def test_saved_bloom_filter_is_compact_and_has_no_false_negatives(
    spark, medium_data, folder
):
    uids_df = Dataset(spark, medium_data).known_uids().dropna()
    UidBloomFilter(spark, folder).build(uids_df)
    orphan_counts_df = UidBloomFilter(spark, folder).orphans_by_tag(
        uids_df.selectExpr("uid", "'any' AS tag")
    )
    assert orphan_counts_df.first().orphan_estimate == 0
    assert (
        sum(file.stat().st_size for file in list_data_files(folder))
        < 5 * uids_df.count()
    )


def test_estimated_totals_are_within_sampling_error(spark, medium_data):
    exact_totals = run_sql(medium_data, "FROM $impression_facts").aggregate(
        "hardware, count(*), count(*) FILTER (fclick > 0)"
    )
    estimates_df = estimates.sampled_mart_estimate(spark, medium_data)
    approx_totals = {row.hardware: row[1:] for row in estimates_df.collect()}
    for hardware, *totals in exact_totals.fetchall():
        for total, estimate in zip(totals, approx_totals.get(hardware, (0, 0))):
            assert abs(estimate - total) <= 15 * math.sqrt(total) + 30


def test_sample_includes_all_reports_and_events_for_each_sampled_uid(
    spark, odd_data, folder
):
    dataset = Dataset(spark, odd_data)
    sample = UidSample(spark, folder, one_in=3)
    sample.draw(dataset.raw("impressions"), dataset.events())
    uids_df = (
        sample.impressions.read()
        .select("uid")
        .union(sample.events.read().select("uid"))
    )
    assert not uids_df.isEmpty()
    assert to_multiset(sample.impressions.read()) == to_multiset(
        dataset.raw("impressions").join(uids_df, "uid", "left_semi"),
        *sample.impressions.schema.names
    )
    assert to_multiset(sample.events.read()) == to_multiset(
        dataset.events().join(uids_df, "uid", "left_semi")
    )
