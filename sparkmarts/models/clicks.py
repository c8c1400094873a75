"""Predict an impression's click probability with an additive log-odds model.

The model is fitted in stages. Each feature value's effect captures the residual left by earlier
stages, and is shrunk towards zero if the value has few impressions. Each stage takes one
aggregation, and the model is stored as a table, so it scales to any number of sites.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from sparkmarts.models.features import aggregate_features, with_effects
from sparkmarts.runtime.scratch import checkpoint_dataframe
from sparkmarts.schemas import DOUBLE, STRING, schema_of
from sparkmarts.sources import files
from sparkmarts.sources.tables import Table, empty_dataframe

# Features within a stage are nearly independent of each other. The second stage fits only the
# residual left by the device and viewer features.
FEATURE_STAGES = (("hardware", "fc_imp_chk", "utmtr", "mm_dma"), ("osname", "site_id"))
FEATURES = tuple(feature for stage in FEATURE_STAGES for feature in stage)

# Weight, in impressions, of the prior that a feature value has no effect.
_PRIOR_IMPRESSIONS = 50
# Log-odds are clipped to keep probabilities away from 0 and 1.
_MAX_LOG_ODDS = 14
_EFFECTS_SCHEMA = schema_of(feature=STRING, dim_value=STRING, effect=DOUBLE)


@dataclass(frozen=True)
class ClickModel:
    """A log-odds intercept and an effect per feature value. Null and unseen values add 0."""

    intercept: float
    features: tuple[str, ...]
    effects: DataFrame

    @classmethod
    def train(cls, training_df: DataFrame) -> Self:
        """Train on rows with the `FEATURES` and `clicked` columns. Scans the input three times."""
        clicks, impressions = training_df.selectExpr(
            "count_if(clicked)", "count(*)"
        ).first()
        intercept = math.log((clicks + 1) / (impressions - clicks + 1))
        model = cls(
            intercept, (), empty_dataframe(training_df.sparkSession, _EFFECTS_SCHEMA)
        )
        for stage_features in FEATURE_STAGES:
            effects_df = checkpoint_dataframe(
                _fit_effects(model.score(training_df), stage_features)
            )
            model = cls(
                intercept,
                model.features + stage_features,
                model.effects.union(effects_df),
            )
        return model

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load a model written by `save`."""
        table = _model_table(spark, folder)
        metadata = files.read_json(spark, f"{table.path}/_model.json")
        if metadata is None:
            raise FileNotFoundError(f"No complete click model in {folder}")
        return cls(metadata["intercept"], tuple(metadata["features"]), table.read())

    def save(self, folder: str) -> None:
        """Save the model as the `click_model` table in `folder`, overwriting any existing one."""
        table = _model_table(self.effects.sparkSession, folder)
        table.overwrite(self.effects)
        metadata = {"intercept": self.intercept, "features": self.features}
        files.write_json(table.spark, f"{table.path}/_model.json", metadata)

    def score(self, df: DataFrame) -> DataFrame:
        """Add a `click_probability` column. `df` must contain the model's feature columns."""
        terms = [
            f"{self.intercept}D",
            *(f"nvl({name}_effect, 0)" for name in self.features),
        ]
        log_odds = (
            f"greatest(least({' + '.join(terms)}, {_MAX_LOG_ODDS}), -{_MAX_LOG_ODDS})"
        )
        return with_effects(df, self.effects, self.features).selectExpr(
            *df.columns, f"1 / (1 + exp(-{log_odds})) AS click_probability"
        )


def _model_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/click_model", _EFFECTS_SCHEMA)


def _fit_effects(scored_df: DataFrame, features: tuple[str, ...]) -> DataFrame:
    stats_df = aggregate_features(
        scored_df,
        features,
        "count(*) AS shown",
        "count_if(clicked) AS clicks",
        "avg(click_probability) AS expected",
    )
    smoothed_clicks = f"(clicks + {_PRIOR_IMPRESSIONS} * expected)"
    smoothed_non_clicks = f"(shown - clicks + {_PRIOR_IMPRESSIONS} * (1 - expected))"
    effect_expr = f"ln({smoothed_clicks} / {smoothed_non_clicks}) - ln(expected / (1 - expected)) AS effect"
    return stats_df.filter("dim_value IS NOT NULL").selectExpr(
        "feature", "dim_value", effect_expr
    )
