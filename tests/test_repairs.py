from sparkmarts.operators.dedup import deduplicate_reports
from sparkmarts.operators.events import with_event_counts
from sparkmarts.operators.repairs import (
    fill_from_duplicates,
    normalize_uids,
    assign_surrogate_uids,
)
from tests.support import to_multiset, create_clean_impressions, events, report


def test_normalized_uids_match_and_placeholder_traffic_is_counted_once(spark):
    sites = [f"site{i}" for i in range(6)]
    reports_df = create_clean_impressions(
        spark,
        *[report("zero", site_id=site) for site in sites] * 2,
        report(" ", site_id="blank"),
        report(" A ", site_id="padded"),
        report("a", site_id="padded"),
    )
    deduplicated_df = deduplicate_reports(
        assign_surrogate_uids(normalize_uids(reports_df))
    )
    clicks_df = normalize_uids(
        events(spark, ("A", "fclick"), ("zero", "fclick"), ("", "fclick"))
    )
    assert to_multiset(
        with_event_counts(deduplicated_df, clicks_df), "site_id", "fclick"
    ) == to_multiset([("padded", 1), ("blank", 0), *((site, 0) for site in sites)])


def test_missing_value_is_filled_only_when_duplicates_agree(spark):
    null_fields = {"osname": None, "utmtr": None, "reg_time": None}
    reports_df = create_clean_impressions(
        spark,
        report("a", mm_dma=None, model="none"),
        report("a", mm_dma=7, model="one", **null_fields),
        report("a", mm_dma=7, model="another", **null_fields),
        report("alone", mm_dma=None),
    )
    filled_df = fill_from_duplicates(reports_df)
    assert to_multiset(
        filled_df, "uid", "mm_dma", "model", "borrowed_columns"
    ) == to_multiset([("a", 7, "none", "mm_dma"), ("alone", None, "pixel", "")])
