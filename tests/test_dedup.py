from datetime import date

import pytest
from pyspark.sql import functions as F

from sparkmarts.operators.dedup import (
    WITHIN_DATE_KEYS,
    deduplicate_reports,
    outranks,
    rank_reports,
)
from sparkmarts.queries.dataset import Dataset
from tests.support import to_multiset, create_clean_impressions, report

# (winner, loser) field overrides for each precedence rule, applied to a fully populated report.
PRECEDENCE_CASES = {
    "more complete beats earlier": ({"day": 2}, {"day": 1, "model": None}),
    "earlier beats later": ({"day": 1, "site_id": "z"}, {"day": 2, "site_id": "a"}),
    "a time beats none": ({"model": None}, {"reg_time": None}),
    "a site beats none": ({"site_id": "none"}, {"site_id": None}),
    "text goes by code point": ({"site_id": "z"}, {"site_id": "é"}),
    "markets go by number": ({"mm_dma": 99}, {"mm_dma": 100}),
    "a code is the only difference": ({"fc_time_chk": -1}, {"fc_time_chk": 0}),
    "raw time comes last": ({"reg_time": "bad"}, {"reg_time": None}),
}


@pytest.fixture
def duels(spark):
    return [
        create_clean_impressions(
            spark,
            *[report(uid, **pair[side]) for uid, pair in PRECEDENCE_CASES.items()]
        )
        for side in (0, 1)
    ]


def test_keeps_highest_ranked_report(duels):
    winners_df, losers_df = duels
    assert to_multiset(deduplicate_reports(losers_df.union(winners_df))) == to_multiset(
        winners_df
    )


def test_ranking_matches_dedup_precedence(duels):
    winners_df, losers_df = duels
    ranked_df = rank_reports(losers_df.union(winners_df))
    assert to_multiset(
        ranked_df.filter("_dedup_rank = 2"), *losers_df.columns
    ) == to_multiset(losers_df)


def test_pairwise_comparison_matches_dedup_precedence(duels):
    winners_df, losers_df = (df.select("uid", F.struct("*")) for df in duels)
    pairs_df = winners_df.join(losers_df, "uid").toDF("uid", "winner", "loser")
    comparisons_df = pairs_df.select(
        outranks("winner", "loser"),
        outranks("loser", "winner"),
        outranks("winner", "winner"),
    )
    assert to_multiset(comparisons_df) == {(True, False, False): len(PRECEDENCE_CASES)}


def test_uids_are_compared_exactly_and_nulls_form_one_group(spark):
    reports_df = create_clean_impressions(
        spark, *map(report, ["a", "a", "A", " a", "", None, None, None])
    )
    assert to_multiset(deduplicate_reports(reports_df), "uid") == to_multiset(
        zip(["a", "A", " a", "", None])
    )


def test_deduplicates_per_date_only_with_within_date_keys(spark):
    reports_df = create_clean_impressions(
        spark, report("a", 1, model=None), report("a", 2), report("a", 2)
    )
    first_date = date(2021, 8, 1)
    second_date = date(2021, 8, 2)
    assert to_multiset(deduplicate_reports(reports_df), "reg_date") == to_multiset(
        [(second_date,)]
    )
    assert to_multiset(
        deduplicate_reports(reports_df, keys=WITHIN_DATE_KEYS), "reg_date"
    ) == to_multiset([(first_date,), (second_date,)])


def test_dedup_is_unaffected_by_exact_duplicates_and_row_order(spark, odd_data):
    reports_df = Dataset(spark, odd_data).reports()
    shuffled_df = reports_df.union(reports_df).repartition(5, "model")
    assert to_multiset(deduplicate_reports(shuffled_df)) == to_multiset(
        deduplicate_reports(reports_df)
    )


@pytest.mark.parametrize("columns", [["reg_date"], ["hardware"], ["site_id", "mm_dma"]])
def test_column_projection_keeps_same_reports(spark, odd_data, columns):
    reports_df = Dataset(spark, odd_data).reports()
    assert to_multiset(deduplicate_reports(reports_df, columns)) == to_multiset(
        deduplicate_reports(reports_df), "uid", *columns
    )
