"""Test reports on synthetic cases that the fixture datasets are too small or too uniform to cover."""

import random
from datetime import date

import pytest

from sparkmarts.operators.components import connected_components
from sparkmarts.operators.events import impression_facts
from sparkmarts.quality.drift import compute_distribution_drift, detect_volume_anomalies
from sparkmarts.reports.mirrors import group_mirror_sites
from sparkmarts.reports.sites import detect_click_outliers
from sparkmarts.schemas import INT, schema_of
from tests.support import (
    to_multiset,
    create_clean_impressions,
    events,
    create_df,
    report,
)


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(60), 60)
    star_edges = [(199, leaf) for leaf in range(100, 200)]
    edges_df = create_df(
        spark, [*zip(chain, chain[1:]), *star_edges], schema_of(one=INT, other=INT)
    )
    expected_roots = [(node, 0) for node in range(1, 60)] + [
        (node, 100) for node in range(101, 200)
    ]
    assert to_multiset(connected_components(edges_df)) == to_multiset(expected_roots)


def test_shared_uids_link_sites_unless_they_are_placeholders(spark):
    sites_by_uid = {"x": "cb", "y": "ba", "five": "efghi", "six": "adefgh", None: "ad"}
    sites_by_uid["unfilled"] = ["d", "none"]
    reports = [
        report(uid, site_id=site)
        for uid, sites in sites_by_uid.items()
        for site in sites
    ]
    expected_groups = [
        (site, group[0], len(group))
        for group in ("abc", "d", "efghi")
        for site in group
    ]
    assert to_multiset(
        group_mirror_sites(create_clean_impressions(spark, *reports))
    ) == to_multiset(expected_groups)


def test_flags_spikes_and_zero_volume_days_at_the_threshold(spark):
    daily_counts = {
        "spike": [1] * 7 + [13],
        "almost": [1] * 7 + [12],
        "silent": [10] * 7 + [0],
    }
    impressions = [
        report("any", day, site_id=site)
        for site, counts in daily_counts.items()
        for day, count in enumerate(counts, start=1)
        for _ in range(count)
    ]
    assert to_multiset(
        detect_volume_anomalies(create_clean_impressions(spark, *impressions))
    ) == to_multiset(
        [
            ("spike", date(2021, 8, 8), 13, 1, "spike"),
            ("silent", date(2021, 8, 8), 0, 10, "drop"),
        ]
    )


def test_drift_compares_only_consecutive_days(spark):
    sites_by_day = {1: ["a", None], 2: ["a", "a", "b", "c"], 4: ["z"]}
    impressions = [
        report("any", day, site_id=site)
        for day in sites_by_day
        for site in sites_by_day[day]
    ]
    drift_df = compute_distribution_drift(
        create_clean_impressions(spark, *impressions), ["site_id"]
    )
    assert to_multiset(drift_df) == to_multiset(
        [("site_id", date(2021, 8, 2), 0.5, 2, 1)]
    )


def test_click_outliers_are_adjusted_for_site_device_mix(spark):
    site_hardware = {"always": "Tablet", "never": "Tablet", "explained": "Desktop"}
    reports = [
        report(f"{s}{n}", site_id=s, hardware=site_hardware[s])
        for s in site_hardware
        for n in range(16)
    ]
    clicks = [(row["uid"], "fclick") for row in reports if row["site_id"] != "never"]
    outliers_df = detect_click_outliers(
        impression_facts(
            create_clean_impressions(spark, *reports), events(spark, *clicks)
        )
    )
    assert to_multiset(outliers_df) == to_multiset(
        [("always", 16, 16, 8.0, 4.0), ("never", 16, 0, 8.0, -4.0)]
    )
