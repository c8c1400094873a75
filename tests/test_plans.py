"""Test the physical plan properties that determine query cost at scale."""

import re

import pytest

from sparkmarts.plans.scope import RunScope
from sparkmarts.queries.catalog import all_queries
from sparkmarts.queries.dataset import Dataset
from sparkmarts.runtime.settings import BROADCAST_THRESHOLD

# The number of shuffles that each query needs when nothing is small enough to be broadcast.
EXPECTED_SHUFFLES = {
    "clean_impressions": 0,
    "completeness_scores": 0,
    "silver_impressions": 1,
    "silver_impressions_per_date": 1,
    "duplicate_impression_uids": 1,
    "impression_facts": 2,
    "silver_events": 2,
    "mart_by_hardware": 3,
    "mart_by_site_id": 3,
    "marts_keep_null_keys": 3,
    "response_rates": 3,
    "dedup_scope_gap": 3,
}


@pytest.fixture
def plan_of(configure, capsys):
    configure(BROADCAST_THRESHOLD, -1)

    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", EXPECTED_SHUFFLES)
def test_plan_has_expected_shuffles_and_no_expensive_operators(
    spark, small_data, plan_of, name
):
    plan = plan_of(all_queries()[name](spark, small_data))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == EXPECTED_SHUFFLES[name]
    assert plan.count("impressions.parquet") == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize("name", ["silver_events", "orphan_events"])
def test_impressions_are_shuffled_once_with_hot_keys(
    spark, odd_data, as_if_large, plan_of, configure, name
):
    configure(BROADCAST_THRESHOLD, 200)
    plan = plan_of(all_queries()[name](spark, odd_data))
    # One shuffle per join side for non-skewed keys; events with hot keys are not shuffled.
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2
    assert len(re.findall(r"\(\d+\) BroadcastHashJoin", plan)) == 1
    assert plan.count("impressions.parquet") == 1


def test_deduplication_uses_partial_aggregation_before_the_shuffle(
    spark, small_data, plan_of
):
    assert "partial_min" in plan_of(Dataset(spark, small_data).survivors())


def test_process_date_filter_is_pushed_down_to_parquet(spark, small_data, plan_of):
    reports_df = RunScope(("2021-08-08",)).clean_reports(
        Dataset(spark, small_data).raw("impressions")
    )
    assert "GreaterThanOrEqual(reg_time,2021-08-08)" in plan_of(reports_df)


def test_orphan_events_query_prunes_impression_columns_to_uid(
    spark, small_data, plan_of
):
    plan = plan_of(all_queries()["orphan_events"](spark, small_data))
    assert "ReadSchema: struct<uid:string>" in plan
