"""Deterministic sampling of impressions for cheap end-to-end trial runs."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from sparkmarts.functions.aggregates import click_counts
from sparkmarts.operators.cleaning import clean_impressions
from sparkmarts.operators.events import impression_facts
from sparkmarts.runtime.parallel import run_concurrently
from sparkmarts.schemas import EVENTS, IMPRESSIONS
from sparkmarts.sources.tables import Table


class UidSample:
    """A stored sample of 1 / `one_in` of the uids, with all their raw reports and cleaned events.

    Sampling by uid hash selects the same uids from both inputs on every run without a join.
    Deduplication results and event counts for a sampled uid match the full dataset exactly.
    """

    def __init__(
        self, spark: SparkSession, folder: str, one_in: int = 10, seed: int = 0
    ):
        self.impressions = Table(spark, f"{folder}/impressions", IMPRESSIONS)
        self.events = Table(spark, f"{folder}/events", EVENTS)
        self._one_in = one_in
        self._is_sampled = (
            f"uid IS NOT NULL AND pmod(xxhash64({seed}L, uid), {one_in}) = 0"
        )

    def draw(self, raw_impressions: DataFrame, events: DataFrame) -> None:
        """Sample both inputs and overwrite the stored sample."""
        writes = [
            partial(
                self.impressions.overwrite, raw_impressions.filter(self._is_sampled)
            ),
            partial(self.events.overwrite, events.filter(self._is_sampled)),
        ]
        run_concurrently(self.impressions.spark, writes)

    def estimate_totals(self, dimension: str) -> DataFrame:
        """Estimate the full dataset's impressions and clicked impressions per `dimension` value."""
        reports = clean_impressions(self.impressions.read())
        facts = impression_facts(reports, self.events.read(), [dimension])
        sample_counts = facts.groupBy(dimension).agg(*click_counts())
        return sample_counts.selectExpr(
            dimension,
            f"impression_count * {self._one_in} AS impression_estimate",
            f"clicked_count * {self._one_in} AS clicked_estimate",
        )
