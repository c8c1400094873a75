"""Predict device type from operating system, model and site using naive Bayes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmarts.functions.aggregates import sum_columns
from sparkmarts.models.features import aggregate_features, with_effects
from sparkmarts.operators.cleaning import HARDWARE_CLASSES
from sparkmarts.runtime.scratch import checkpoint_dataframe

FEATURES = ("osname", "model", "site_id")

# Pseudo-count that smooths each feature value towards the overall class distribution.
_PRIOR_ROWS = 0.5


def predict_hardware(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add `predicted_hardware`, always one of `HARDWARE_CLASSES`, to the cleaned rows in `df`.

    The model is a table of class counts per feature value. Null and unseen values don't affect
    the prediction, and a row's own hardware is ignored.
    """
    count_exprs = [
        f"count_if(hardware = '{label}') AS {label}" for label in HARDWARE_CLASSES
    ]
    counts = checkpoint_dataframe(aggregate_features(train_df, FEATURES, *count_exprs))
    priors = _compute_class_priors(counts.filter(F.col("feature") == FEATURES[0]))

    # Up to a factor that is the same for all classes, this is P(class | value) / P(class).
    lifts = ", ".join(
        f"{label} / {prior}D + {_PRIOR_ROWS}D" for label, prior in priors.items()
    )
    model = counts.selectExpr("feature", "dim_value", f"array({lifts}) AS effect")
    effects_df = with_effects(df, model, FEATURES)
    return effects_df.select(
        *df.columns, _most_likely_class(priors).alias("predicted_hardware")
    )


def _compute_class_priors(counts: DataFrame) -> dict[str, float]:
    totals = counts.agg(*sum_columns(HARDWARE_CLASSES)).first()
    smoothed = {label: (totals[label] or 0) + 1 for label in HARDWARE_CLASSES}
    return {label: count / sum(smoothed.values()) for label, count in smoothed.items()}


def _most_likely_class(priors: dict[str, float]) -> Column:
    candidates = []
    for index, (label, prior) in enumerate(priors.items()):
        lifts = " * ".join(
            f"nvl({feature}_effect[{index}], 1D)" for feature in FEATURES
        )
        candidates.append(f"struct({prior}D * {lifts} AS odds, '{label}' AS kind)")
    return F.expr(f"greatest({', '.join(candidates)}).kind")
