"""Queries that fit models to the extract."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmarts.models import (
    click_rates,
    clicks,
    forecast,
    hardware,
    invalid_traffic,
    segments,
)
from sparkmarts.operators.cleaning import HARDWARE_CLASSES
from sparkmarts.queries.dataset import FIRST_DATE, Dataset
from sparkmarts.runtime.scratch import checkpoint_dataframe, new_folder

# Classifiers are trained on dates before this one.
FIRST_SCORED_DATE = date(2021, 8, 5)
# The forecast is trained on dates up to and including this one.
LAST_KNOWN_DATE = date(2021, 8, 6)


def click_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a click model on earlier impressions, then load it to score later ones."""
    facts = Dataset(spark, data_dir).facts("reg_date", *clicks.FEATURES)
    examples = checkpoint_dataframe(
        facts.selectExpr("uid", "reg_date", "fclick > 0 AS clicked", *clicks.FEATURES)
    )
    is_training = F.col("reg_date") < FIRST_SCORED_DATE
    model_folder = new_folder(spark, "models")
    clicks.ClickModel.train(examples.filter(is_training)).save(model_folder)
    scored = clicks.ClickModel.load(spark, model_folder).score(
        examples.filter(~is_training)
    )
    return scored.drop(*clicks.FEATURES)


def hardware_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a device type classifier on earlier labeled impressions, and predict all the others."""
    deduplicated = Dataset(spark, data_dir).survivors(
        "reg_date", "hardware", *hardware.FEATURES
    )
    impressions = checkpoint_dataframe(deduplicated.filter("uid IS NOT NULL"))
    is_training = (F.col("reg_date") < FIRST_SCORED_DATE) & F.col("hardware").isin(
        *HARDWARE_CLASSES
    )
    inference_set = impressions.filter(~is_training.eqNullSafe(True))
    predictions = hardware.predict_hardware(
        impressions.filter(is_training), inference_set
    )
    return predictions.select("uid", "hardware", "predicted_hardware")


def smoothed_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate site click rates, shrinking towards a fitted prior to stabilize low-volume sites."""
    return click_rates.smoothed_click_rates(Dataset(spark, data_dir).facts("site_id"))


def market_adjusted_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's click rate, controlling for the markets it serves."""
    facts = Dataset(spark, data_dir).facts("site_id", "mm_dma")
    return click_rates.market_adjusted_click_rates(facts)


def site_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites into five segments by device mix."""
    return segments.segment_sites(
        Dataset(spark, data_dir).survivors("site_id", "hardware")
    )


def site_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each site's volume for the last three scheduled days, alongside the actuals."""
    deduplicated = Dataset(spark, data_dir).survivors("reg_date", "site_id")
    volumes = checkpoint_dataframe(forecast.daily_volumes(deduplicated))
    forecasts = forecast.forecast_volumes(volumes, FIRST_DATE, LAST_KNOWN_DATE)
    return forecast.with_actuals(forecasts, volumes)


def invalid_traffic_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an invalid traffic score for each site and date, with the contributing signals."""
    data = Dataset(spark, data_dir)
    return invalid_traffic.score_invalid_traffic(data.reports(), data.events())
