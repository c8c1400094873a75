"""Test models against brute-force results, simple baselines on holdout data, and synthetic effects."""

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from sparkmarts.models import forecast
from sparkmarts.models.clicks import ClickModel
from sparkmarts.models.hardware import predict_hardware
from sparkmarts.models.invalid_traffic import score_invalid_traffic
from sparkmarts.models.segments import PROFILE_FEATURES, segment_sites
from sparkmarts.operators.cleaning import HARDWARE_CLASSES
from sparkmarts.queries import models
from sparkmarts.schemas import BIGINT, DATE, STRING, schema_of
from tests.support import (
    to_multiset,
    create_clean_impressions,
    events,
    create_df,
    report,
    run_sql,
)

VOLUMES_SCHEMA = schema_of(site_id=STRING, reg_date=DATE, impressions=BIGINT)


@pytest.fixture(scope="module")
def facts(medium_data) -> pd.DataFrame:
    return run_sql(
        medium_data, "SELECT *, fclick > 0 AS clicked FROM $impression_facts"
    ).df()


def log_loss(clicked: pd.Series, probability: pd.Series) -> float:
    return -np.log(np.where(clicked, probability, 1 - probability)).mean()


def test_click_model_outperforms_smoothed_site_rates(spark, medium_data, facts):
    facts = facts.fillna({"site_id": "no site"})
    train_pdf = facts[facts.reg_date < "2021-08-05"]
    holdout_pdf = facts[facts.reg_date >= "2021-08-05"]
    global_rate = train_pdf.clicked.mean()
    site_clicks = train_pdf.groupby("site_id").clicked
    baseline = holdout_pdf.site_id.map(
        (site_clicks.sum() + 20 * global_rate) / (site_clicks.size() + 20)
    ).fillna(global_rate)
    scored_pdf = models.click_model(spark, medium_data).toPandas()
    assert to_multiset(zip(scored_pdf.uid, scored_pdf.clicked)) == to_multiset(
        zip(holdout_pdf.uid, holdout_pdf.clicked)
    )
    assert log_loss(scored_pdf.clicked, scored_pdf.click_probability) < log_loss(
        holdout_pdf.clicked, baseline
    )


def test_saved_click_model_scores_unseen_and_null_values(spark, folder):
    train_df = create_clean_impressions(
        spark, *[report("a", site_id=site) for site in ["good", "bad"] * 50]
    )
    ClickModel.train(train_df.withColumn("clicked", F.expr("site_id = 'good'"))).save(
        folder
    )
    sites = ["bad", "unseen", None, "good"]
    holdout_df = create_clean_impressions(
        spark, *[report("b", site_id=site, mm_dma=None) for site in sites]
    )
    scored_df = ClickModel.load(spark, folder).score(holdout_df)
    probabilities = dict(scored_df.select("site_id", "click_probability").collect())
    assert (
        0
        < probabilities["bad"]
        < probabilities["unseen"]
        == probabilities[None]
        < probabilities["good"]
        < 1
    )


def test_hardware_imputation_outperforms_per_os_mode(spark, medium_data, facts):
    train_mask = (facts.reg_date < "2021-08-05") & facts.hardware.isin(HARDWARE_CLASSES)
    mode_by_os = (
        facts[train_mask]
        .groupby("osname")
        .hardware.agg(lambda hardware: hardware.mode()[0])
    )
    predictions_pdf = models.hardware_imputation(spark, medium_data).toPandas()
    assert sorted(predictions_pdf.uid) == sorted(facts[~train_mask].uid)
    assert predictions_pdf.predicted_hardware.isin(HARDWARE_CLASSES).all()
    labeled_pdf = predictions_pdf.merge(facts[facts.hardware.isin(HARDWARE_CLASSES)])
    baseline = labeled_pdf.osname.map(mode_by_os)
    assert (labeled_pdf.predicted_hardware == labeled_pdf.hardware).sum() > (
        baseline == labeled_pdf.hardware
    ).sum()


def test_imputation_ignores_the_existing_hardware_label(spark):
    train_df = create_clean_impressions(
        spark, *[report("t")] * 3, report("d", model="PC", hardware="Desktop")
    )
    holdout_df = create_clean_impressions(
        spark,
        report("mislabelled", model="PC", hardware="Tablet"),
        report("unseen", osname="new", model="new", site_id=None, hardware="Desktop"),
    )
    predictions = to_multiset(
        predict_hardware(train_df, holdout_df), "uid", "predicted_hardware"
    )
    assert predictions == to_multiset(
        [("mislabelled", "desktop"), ("unseen", "tablet")]
    )


@pytest.mark.parametrize("tables", ["medium_data", "odd_data"])
def test_fitted_prior_likelihood_matches_or_exceeds_grid_search(spark, request, tables):
    sites = models.smoothed_click_rates(
        spark, request.getfixturevalue(tables)
    ).collect()

    def log_beta(a: float, b: float) -> float:
        return math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)

    def log_likelihood(a: float, b: float) -> float:
        return sum(log_beta(a + k, b + n - k) - log_beta(a, b) for _, n, k, *_ in sites)

    ((alpha, beta),) = {(site.prior_alpha, site.prior_beta) for site in sites}
    grid = np.geomspace(0.01, 10_000, 60)
    assert (
        log_likelihood(alpha, beta)
        >= max(log_likelihood(a, b) for a in grid for b in grid) - 1e-3
    )
    for site in sites:
        posterior_mean = (site.clicked_count + alpha) / (
            site.impression_count + alpha + beta
        )
        assert site.smoothed_rate == pytest.approx(posterior_mean)


@pytest.mark.parametrize("tables", ["medium_data", "odd_data"])
def test_market_adjustment_matches_row_level_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    if tables == "odd_data":
        request.getfixturevalue("as_if_large")
    statement = "SELECT site_id, mm_dma, fclick > 0 AS clicked FROM $impression_facts"
    facts_pdf = run_sql(data_dir, statement).df().dropna().assign(factor=1.0)
    for _ in range(10):
        for fitted_col, key, fixed_col in [
            ("rate", "site_id", "factor"),
            ("factor", "mm_dma", "rate"),
        ]:
            totals = facts_pdf.groupby(key)[["clicked", fixed_col]].transform("sum")
            facts_pdf[fitted_col] = (totals.clicked / totals[fixed_col]).where(
                totals[fixed_col] > 0, 0.0
            )
    actual_rows = models.market_adjusted_click_rates(spark, data_dir).collect()
    site_means = facts_pdf.groupby("site_id").mean()
    assert {row.site_id: row.adjusted_rate for row in actual_rows} == pytest.approx(
        dict(site_means.rate)
    )
    assert {row.site_id: row.raw_rate for row in actual_rows} == pytest.approx(
        dict(site_means.clicked)
    )


def test_segments_are_compact_and_assign_sites_to_the_nearest_centroid(
    spark, medium_data, facts
):
    sites_pdf = models.site_segments(spark, medium_data).toPandas()
    site_counts = facts.site_id.value_counts()
    assert dict(zip(sites_pdf.site_id, sites_pdf.impression_count)) == dict(
        site_counts[site_counts >= 20]
    )
    assert set(sites_pdf.segment) == set(range(5))
    profiles = sites_pdf[list(PROFILE_FEATURES)]
    centroids = profiles.groupby(sites_pdf.segment).mean().to_numpy()
    sq_distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(sites_pdf)), sites_pdf.segment]
    assert (assigned_sq_distances == sq_distances.min(axis=1)).mean() >= 0.98
    assert (
        assigned_sq_distances.sum()
        <= ((profiles - profiles.mean()) ** 2).to_numpy().sum() / 2
    )


def test_assigns_one_segment_per_profile_when_fewer_profiles_than_segments(spark):
    site_hardware = {"a": "Tablet", "b": "Tablet", "c": "Desktop"}
    impressions_df = create_clean_impressions(
        spark, *[report(s, site_id=s, hardware=site_hardware[s]) for s in site_hardware]
    )
    segment_by_site = dict(
        segment_sites(impressions_df, min_impressions=1)["site_id", "segment"].collect()
    )
    assert segment_by_site["a"] == segment_by_site["b"] != segment_by_site["c"]


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_data, facts):
    counts = facts.groupby(["site_id", facts.reg_date.dt.date]).size().to_dict()
    rows = models.site_volume_forecast(spark, medium_data).collect()
    assert set(to_multiset((row.site_id,) for row in rows).values()) == {3}
    assert all(
        row.actual_count == counts.get((row.site_id, row.reg_date), 0) for row in rows
    )
    last_week_counts = [
        counts.get((row.site_id, row.reg_date - timedelta(7)), 0) for row in rows
    ]
    naive_error = sum(
        abs(row.actual_count - count) for row, count in zip(rows, last_week_counts)
    )
    assert sum(abs(row.actual_count - row.forecast_count) for row in rows) < naive_error


def test_forecast_learns_weekend_effect_and_ignores_outliers_and_future_data(spark):
    monday = date(2021, 7, 19)
    counts = [1_000] * 5 + [500] * 2 + [1_000, 9_000, 0, 1_000, 1_000] + [77_777] * 3
    volumes_df = create_df(
        spark,
        [("s", monday + timedelta(n), c) for n, c in enumerate(counts)],
        VOLUMES_SCHEMA,
    )
    rows = forecast.forecast_volumes(
        volumes_df, monday, monday + timedelta(11)
    ).collect()
    forecast_from_saturday = [row.forecast_count for row in sorted(rows)]
    assert forecast_from_saturday == pytest.approx([500, 500, 1_000], rel=0.02)


def test_flags_only_sites_with_injected_invalid_traffic(spark):
    rng, reports, clicks = random.Random(3), [], []
    for site in [*(f"plain{i}" for i in range(20)), "clicker", "repeater", "anonymous"]:
        for i in range(100):
            uid = f"{site}-{i}"
            is_placeholder = rng.random() < (0.7 if site == "anonymous" else 0.1)
            is_duplicated = rng.random() < (0.9 if site == "repeater" else 0.05)
            reports += [report("zero" if is_placeholder else uid, site_id=site)] * (
                1 + is_duplicated
            )
            clicks += [(uid, "fclick")] * (
                rng.random() < (0.6 if site == "clicker" else 0.05)
            )
    scores_df = score_invalid_traffic(
        create_clean_impressions(spark, *reports), events(spark, *clicks)
    )
    assert to_multiset(
        scores_df.where("suspect"), "site_id", "main_signal"
    ) == to_multiset(
        [("clicker", "click"), ("repeater", "repeat"), ("anonymous", "placeholder")]
    )


def test_flags_small_site_for_daily_click_fraud_but_not_a_single_day_outlier(spark):
    # Site -> (number of days, impressions per day, clicked impressions per day).
    sites = {
        "faker": (20, 3, 2),
        "lucky": (1, 3, 2),
        **{f"s{n}": (1, 100, 5) for n in range(20)},
    }
    reports, clicks = [], []
    for site, (num_days, num_impressions, num_clicked) in sites.items():
        for day in range(1, num_days + 1):
            uids = [f"{site}-{day}-{i}" for i in range(num_impressions)]
            reports += [report(uid, day, site_id=site) for uid in uids]
            clicks += [(uid, "fclick") for uid in uids[:num_clicked]]
    scores_df = score_invalid_traffic(
        create_clean_impressions(spark, *reports), events(spark, *clicks)
    )
    assert to_multiset(scores_df.where("suspect"), "site_id") == {("faker",): 20}


@pytest.mark.usefixtures("as_if_large")
def test_every_site_and_day_gets_a_traffic_score(spark, odd_data):
    reports = run_sql(
        odd_data, "FROM $clean_impressions WHERE site_id NOTNULL AND reg_date NOTNULL"
    )
    scores_df = models.invalid_traffic_scores(spark, odd_data).where(
        "score BETWEEN 0 AND 1"
    )
    assert to_multiset(scores_df, "site_id", "reg_date", "report_count") == to_multiset(
        reports.aggregate("site_id, reg_date, count(*)").fetchall()
    )
