from datetime import date

import pytest

from sparkmarts.operators.events import attach_events, with_event_counts
from sparkmarts.operators.marts import (
    STANDARD_DIMENSIONS,
    validate_definitions,
    build_classic_marts,
    build_complete_marts,
    aggregate_facts,
    aggregate_silver,
    define_marts,
)
from sparkmarts.queries.dataset import Dataset
from tests.support import to_multiset, create_clean_impressions, events, report

COMPARED_COLUMNS = ("dim_value", "impression_count", "fclick")


def test_counts_duplicate_events_and_ignores_unknown_tags(spark):
    impressions_df = create_clean_impressions(
        spark, report("a"), report("b"), report(None, hardware="Desktop")
    )
    events_df = events(
        spark, *[("a", "fclick")] * 2, ("b", "vlead"), ("b", "x"), (None, "fclick")
    )
    mart_df = build_classic_marts(
        with_event_counts(impressions_df, events_df), define_marts("hardware")
    )
    assert to_multiset(mart_df) == to_multiset(
        [
            ("mart_by_hardware", date(2021, 8, 1), "tablet", 2, 2, 0, 0, 1, 0, 0),
            ("mart_by_hardware", date(2021, 8, 1), "desktop", 0, 0, 0, 0, 0, 0, 0),
        ]
    )


def test_only_complete_marts_count_events_for_null_keys(spark):
    impressions_df = create_clean_impressions(
        spark, report("a", site_id=None), report("b", site_id="s", reg_time=None)
    )
    facts_df = with_event_counts(
        impressions_df, events(spark, ("a", "fclick"), ("b", "fclick"))
    )
    definitions = define_marts("site_id")
    assert to_multiset(
        build_classic_marts(facts_df, definitions), *COMPARED_COLUMNS
    ) == to_multiset([(None, 1, 0), ("s", 1, 0)])
    assert to_multiset(
        build_complete_marts(facts_df, definitions), *COMPARED_COLUMNS
    ) == to_multiset([(None, 1, 1), ("s", 1, 1)])


@pytest.mark.parametrize(
    ("actions", "clicks_of_zero"),
    [
        ([], [0]),
        ([("zero", "fclick")], [1]),
        ([("nowhere", "fclick")] * 2, [2]),
        ([("zero", "fclick"), ("nowhere", "fclick"), ("nowhere", "fclick")], [1, 2]),
        ([("zero", "other"), ("nowhere", "other")], [0, 0]),
    ],
)
def test_classic_marts_attribute_null_market_events_to_market_zero(
    spark, actions, clicks_of_zero
):
    impressions_df = create_clean_impressions(
        spark, report("zero", mm_dma=0), report("nowhere", mm_dma=None)
    )
    mart_df = build_classic_marts(
        with_event_counts(impressions_df, events(spark, *actions)),
        define_marts("mm_dma"),
    )
    assert to_multiset(mart_df, *COMPARED_COLUMNS) == to_multiset(
        [(None, 1, 0), *[("0", 1, n) for n in clicks_of_zero]]
    )


def test_classic_marts_do_not_add_a_missing_market_zero_row(spark):
    impressions_df = create_clean_impressions(
        spark, report("nowhere", 1, mm_dma=None), report("zero", 2, mm_dma=0)
    )
    facts_df = with_event_counts(impressions_df, events(spark, ("nowhere", "fclick")))
    assert to_multiset(
        build_classic_marts(facts_df, define_marts("mm_dma")), *COMPARED_COLUMNS
    ) == to_multiset([(None, 1, 0), ("0", 1, 0)])


def test_fact_and_silver_aggregations_match(spark, odd_data):
    dataset = Dataset(spark, odd_data)
    enriched_events_df = attach_events(
        dataset.events(), dataset.survivors(), STANDARD_DIMENSIONS
    )
    silver_agg_df = aggregate_silver(dataset.survivors(), enriched_events_df)
    assert to_multiset(silver_agg_df) == to_multiset(
        aggregate_facts(dataset.counted_survivors())
    )


@pytest.mark.parametrize(
    "definitions",
    [{}, {"../up": "site_id"}, {"by_colour": "colour"}, {"a": "model", "b": "model"}],
)
def test_rejects_invalid_definitions(definitions):
    with pytest.raises(ValueError):
        validate_definitions(definitions)
