"""Test audits and reports on small inputs with hand-computed results, focusing on edge cases."""

import csv
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from sparkmarts.quality.quarantine import quarantine_invalid_impressions
from sparkmarts.queries import storage
from sparkmarts.queries.catalog import all_queries
from sparkmarts.queries.dataset import FIRST_DATE, LAST_DATE, TABLE_SCHEMAS
from sparkmarts.schemas import IMPRESSIONS, LOADED_IMPRESSIONS
from tests.support import to_multiset, create_df, report, write_parquet

NO_EVENTS = (0, 0, 0, 0, 0, 0)
ONE_CLICK = (1, 0, 0, 0, 0, 0)


@pytest.fixture
def answer(spark, tmp_path):
    """Return a function that runs a named query on the given tables. Omitted tables are empty."""

    def run_query(name: str, impressions=(), ad_events=(), **feeds):
        tables = {"impressions": impressions, "ad_events": ad_events, **feeds}
        for table, schema in TABLE_SCHEMAS.items():
            write_parquet(tmp_path / f"{table}.parquet", tables.get(table, ()), schema)
        return all_queries()[name](spark, str(tmp_path))

    return run_query


def august(day: int) -> date:
    return date(2021, 8, day)


def test_late_data_marks_published_date_stale_even_if_it_was_empty(answer):
    existing_impressions = [
        report("same", 5),
        report("worse", 6, model=None),
        report("clicked", 9),
    ]
    late_impressions = [
        report("same", 5),
        report("worse", 6),
        report("a", 8),
        report("b", 8),
        report("c", 10),
    ]
    late_events = [("clicked", "x"), ("a", "x"), ("c", "x")]
    assert to_multiset(
        answer(
            "stale_dates",
            existing_impressions,
            impression_feed=late_impressions,
            event_feed=late_events,
        )
    ) == to_multiset(
        [(august(6), 1, 0, 1, 0), (august(8), 0, 2, 0, 1), (august(9), 1, 0, 0, 1)]
    )


def test_event_delays_round_up_to_whole_hours_from_first_impression_ingestion(answer):
    noon = datetime(2021, 8, 10, 12)
    microsecond = timedelta(microseconds=1)
    hour = timedelta(hours=1)
    impressions = [
        report("a", ingestion_ts=noon + hour),
        report("a", ingestion_ts=noon),
    ]
    times = [
        noon - hour,
        noon - microsecond,
        noon,
        noon + microsecond,
        noon + hour,
        noon + hour + microsecond,
    ]
    events = [*(("a", "X", time) for time in times), ("b", "x", noon)]
    assert to_multiset(
        answer("event_arrival_delays", impression_feed=impressions, event_feed=events)
    ) == to_multiset(
        [("x", -1, 1), ("x", 0, 2), ("x", 1, 2), ("x", 2, 1), ("x", None, 1)]
    )


def test_frequency_response_matches_reference_wilson_intervals(answer):
    impressions = [report(str(n), fc_imp_chk=n // 10 or None) for n in range(20)]
    clicks = [(uid, "fclick") for uid in "001234"]
    stats_by_frequency = {
        row[0]: row[2:]
        for row in answer("frequency_response", impressions, clicks).collect()
    }
    assert stats_by_frequency[None] == pytest.approx(
        (10, 5, 0.5, 0.2366, 0.7634), abs=1e-4
    )
    assert stats_by_frequency[1] == pytest.approx((10, 0, 0, 0, 0.2775), abs=1e-4)


def test_restatements_reattribute_events_to_more_complete_impression(answer):
    existing_impressions = [
        report("a", site_id=None),
        report("b", site_id="b"),
        report("c", site_id="c"),
    ]
    late_feeds = {
        "impression_feed": [report("a", site_id="a")],
        "event_feed": [("b", "fclick"), ("c", "x")],
    }
    restatements_df = answer(
        "mart_restatements", existing_impressions, [("a", "fclick")], **late_feeds
    ).drop("reg_date")
    assert to_multiset(restatements_df) == to_multiset(
        [
            ("mart_by_site_id", None, "removed", -1, -1, 0, 0, 0, 0, 0),
            ("mart_by_site_id", "a", "added", 1, *ONE_CLICK),
            ("mart_by_site_id", "b", "changed", 0, *ONE_CLICK),
            ("mart_by_mm_dma", "501", "changed", 0, *ONE_CLICK),
            ("mart_by_hardware", "tablet", "changed", 0, *ONE_CLICK),
        ]
    )


def test_reconciliation_detects_loss_and_double_counting_from_null_keys(answer):
    impressions = [report("a", mm_dma=None, site_id=None)] * 2 + [
        report("b", mm_dma=0),
        report(None),
    ]
    events = [("a", "fclick"), ("b", "vlead"), ("b", "other")]
    assert to_multiset(
        answer("layer_reconciliation", impressions, events).drop("reg_date")
    ) == to_multiset(
        [
            ("mart_by_hardware", 4, 1, 3, 2, 2, 2, 2, True),
            ("mart_by_site_id", 4, 1, 3, 2, 2, 2, 1, False),
            ("mart_by_mm_dma", 4, 1, 3, 2, 2, 3, 2, False),
        ]
    )


def test_uid_on_two_dates_is_double_counted_only_with_daily_deduplication(answer):
    impressions = [
        report("a", 1),
        report("a", 2),
        report(None, 3),
        report("b", reg_time=None),
    ]
    assert to_multiset(
        answer("dedup_scope_gap", impressions, [("a", "x"), (" a", "x"), (None, "x")])
    ) == to_multiset(
        [(august(1), 1, 1, 2, 2), (august(2), 1, 0, 2, 0), (august(3), 0, 0, 0, 0)]
    )


def test_duplicate_with_missing_value_is_a_distinct_version_but_not_a_conflict(answer):
    impressions = [
        report(uid, 1) for uid in ("copy", "copy", "gap", "clash", "once", None, None)
    ]
    impressions += [
        report("gap", 1, model="NULL"),
        report("clash", 2, site_id="b", mm_dma=0),
    ]
    assert to_multiset(answer("duplicate_conflicts", impressions)) == to_multiset(
        [
            ("copy", 2, 1, 1, ""),
            ("gap", 2, 2, 1, ""),
            ("clash", 2, 2, 2, "site_id,mm_dma,reg_time_ts"),
        ]
    )


def test_uid_is_flagged_as_placeholder_at_six_distinct_non_missing_sites(answer):
    impressions = [report("five", site_id=site) for site in [*"abcde", "none"]]
    impressions += [report("six", site_id=site) for site in "aabcdef"] + [
        report(None)
    ] * 3
    assert to_multiset(answer("placeholder_uid_losses", impressions)) == to_multiset(
        [(august(1), 16, 10, 7, 2, 5 / 16)]
    )


def test_orphan_event_is_counted_once_under_first_matching_cause(answer):
    impressions = [report(uid) for uid in (" a", "a ", "A", "B ", "known", " ")]
    events = [(uid, "x") for uid in ("a", "a", "b", "c", "C", "known", " ", None)]
    assert to_multiset(
        answer("orphan_causes", impressions, events).drop("tag")
    ) == to_multiset(
        [
            ("padded_impression_uid", 2, 1),
            ("case_differs", 1, 1),
            ("unknown_uid", 2, 2),
            ("no_uid", 2, 1),
        ]
    )


def test_unmapped_values_preserve_whitespace_and_distinguish_null_from_empty(answer):
    impressions = [
        report("a", hardware=hardware)
        for hardware in ("Phone", None, "+", "Mobile++Phone")
    ]
    events = [("z", tag) for tag in (" FClick", None, " ", "", "Hover")]
    assert to_multiset(answer("unmapped_values", impressions, events)) == to_multiset(
        [
            ("hardware", " ", 1, 0.25),
            ("hardware", "mobile  phone", 1, 0.25),
            ("tag", None, 1, 0.2),
            ("tag", "", 2, 0.4),
            ("tag", "hover", 1, 0.2),
        ]
    )


def test_silver_fill_rate_is_null_for_date_with_no_rows_after_deduplication(answer):
    fill_rates_df = answer(
        "daily_field_fill",
        [report("a", 1), report("a", 1, model="NaN"), report("a", 2)],
    )
    assert fill_rates_df.count() == 18
    assert to_multiset(
        fill_rates_df.filter("column_name = 'model'").drop("column_name")
    ) == to_multiset([(august(1), 2, 0.5, 1, 1.0), (august(2), 1, 1.0, 0, None)])


def test_quarantine_records_first_failed_check_and_accepts_valid_rows(
    spark, answer, folder
):
    valid_impressions = [
        report("", reg_time=time)
        for time in ("2021-07-21 00:00:00", "2021-08-09 23:59:59")
    ] * 2
    invalid_cases = [
        (None, "no_time"),
        ("", "bad_time"),
        ("2021-07-20 23:59:59", "outside_schedule"),
        ("2021-08-10 00:00:00", "outside_schedule"),
        ("2021-08-01 00:00:00", "no_uid"),
    ]
    impressions = valid_impressions + [
        report(None, reg_time=time) for time, _ in invalid_cases
    ]
    assert to_multiset(
        answer("impression_quarantine", impressions), "reg_time", "reason"
    ) == to_multiset(invalid_cases)
    result = quarantine_invalid_impressions(
        create_df(spark, impressions, IMPRESSIONS), folder, FIRST_DATE, LAST_DATE
    )
    assert to_multiset(result.accepted.read()) == to_multiset(
        create_df(spark, valid_impressions, IMPRESSIONS)
    )


def test_bronze_preview_is_limited_to_100_rows(answer, folder, monkeypatch):
    monkeypatch.setattr(storage, "new_folder", lambda *_: folder)
    profile_df = answer(
        "inspect_bronze", [report(str(n), model=None) for n in range(101)]
    )
    assert to_multiset(profile_df.filter("null_count > 0")) == to_multiset(
        [("model", 8, "string", 101, 101)]
    )
    (preview_path,) = Path(folder, "preview").rglob("part-*.csv")
    records = list(csv.DictReader(preview_path.read_text().splitlines()))
    assert list(records[0]) == LOADED_IMPRESSIONS.names and len(records) == 100
    assert len({int(record["uid"]) for record in records} & set(range(101))) == 100


def test_every_tag_has_total_and_distinct_counts(answer):
    events = [
        ("a", "Hover"),
        ("a", "hover"),
        ("b", "hover"),
        ("b", None),
        ("b", " "),
        ("z", "x"),
    ]
    mart_df = answer(
        "mart_all_tags", [report(uid, reg_time=None) for uid in "aab"], events
    )
    assert to_multiset(mart_df) == to_multiset(
        [
            (None, "tablet", "hover", 3, 2),
            (None, "tablet", None, 1, 1),
            (None, "tablet", "", 1, 1),
        ]
    )


def test_cube_distinguishes_subtotals_from_null_dimension_values(answer):
    impressions = [report("a", mm_dma=None), report("b"), report(None)]
    cube_df = answer("mart_cube", impressions, [("a", "fclick")])
    assert cube_df.count() == 12
    totals_df = cube_df.filter("reg_date IS NULL AND hardware IS NULL")
    assert to_multiset(totals_df.drop("reg_date", "hardware")) == to_multiset(
        [
            ("", None, 2, *ONE_CLICK),
            ("mm_dma", None, 1, *ONE_CLICK),
            ("mm_dma", 501, 1, *NO_EVENTS),
        ]
    )


def test_weeks_start_on_monday_and_growth_requires_consecutive_weeks(answer):
    impressions = [report(str(n), day) for n, day in enumerate([1, 1, 2, 8, 8, 16])] + [
        report(None, 3)
    ]
    weekly_df = answer("weekly_marts", impressions).filter("mart = 'mart_by_hardware'")
    assert to_multiset(
        weekly_df, "week_start", "impression_count", "active_days", "impression_growth"
    ) == to_multiset(
        [
            (date(2021, 7, 26), 2, 1, None),
            (august(2), 3, 2, 0.5),
            (august(16), 1, 1, None),
        ]
    )


def test_hourly_buckets_are_start_inclusive_and_zero_filled(answer):
    times_by_uid = {"a": "2021-08-01 00:59:59", "b": "2021-08-01 01:00:00", "c": None}
    impressions = [report(uid, reg_time=time) for uid, time in times_by_uid.items()]
    hourly_df = answer(
        "hourly_mart",
        [*impressions, report("d", 3, hardware="Desktop")],
        [("b", "fclick")],
    )
    assert hourly_df.count() == 2 * 2 * 24
    assert to_multiset(
        hourly_df.filter("impression_count + fclick > 0")
    ) == to_multiset(
        [
            (datetime(2021, 8, 1, 0), "tablet", 1, *NO_EVENTS),
            (datetime(2021, 8, 1, 1), "tablet", 1, *ONE_CLICK),
            (datetime(2021, 8, 3, 12), "desktop", 1, *NO_EVENTS),
        ]
    )


def test_repeated_events_increase_events_per_thousand_but_not_response_rate(answer):
    impressions = [report(uid, site_id=None, reg_time=None) for uid in [*"abcd", None]]
    rates_df = answer("response_rates", impressions, [("a", "vlead")] * 3)
    assert rates_df.count() == 3 * 6
    assert to_multiset(
        rates_df.filter("dimension = 'site_id' AND tag IN ('vlead', 'fclick')")
    ) == to_multiset(
        [
            ("site_id", None, "vlead", 4, 3, 750.0, 0.25),
            ("site_id", None, "fclick", 4, 0, 0.0, 0.0),
        ]
    )


def test_rolling_week_window_includes_six_preceding_calendar_days(answer):
    impressions = [
        report("a", 1),
        report("b", 7),
        report("c", 8),
        report("d", 8, site_id=None),
    ]
    assert to_multiset(
        answer("site_rolling_week", impressions, [("a", "fclick")] * 3).drop("site_id")
    ) == to_multiset(
        [
            (august(1), 1, 1, 3, 3.0, 1),
            (august(7), 1, 2, 3, 1.5, 2),
            (august(8), 1, 2, 0, 0.0, 3),
        ]
    )


def test_top_sites_break_ties_by_code_point_and_compute_share_over_all_sites(answer):
    sites = ["é", "z", "z", "", *"abcdefghi", None]
    impressions = [
        report(str(n), site_id=site, mm_dma=0) for n, site in enumerate(sites)
    ]
    tied_rows = [
        (0, rank, site, 1, 0, 1 / 13)
        for rank, site in enumerate(["", *"abcdefgh"], start=2)
    ]
    top_sites_df = answer("top_sites_per_market", impressions, [("1", "fclick")])
    assert to_multiset(top_sites_df) == to_multiset(
        [(0, 1, "z", 2, 1, 2 / 13), *tied_rows]
    )


def test_funnel_step_requires_all_previous_steps(answer):
    tags_by_uid = {
        "a": "fclick fclick registration",
        "b": "registration vlead vsignup",
        "c": "vregistration vlead vcontent",
        "d": "fclick vcontent vsignup",
    }
    events = [(uid, tag) for uid, tags in tags_by_uid.items() for tag in tags.split()]
    funnel_df = answer(
        "event_funnel", [report(uid, site_id=None) for uid in "abcde"], events
    )
    assert to_multiset(funnel_df) == to_multiset([(None, 5, 2, 1, 2, 1, 1)])
