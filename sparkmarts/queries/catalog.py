"""Registry of this package's queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sparkmarts.queries import (
    csv_files,
    estimates,
    late_data,
    marts,
    models,
    quality,
    reports,
    runs,
    silver,
    storage,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_BATCH_JOB_MODULES = (runs, storage, csv_files, silver, marts, late_data)
_ANALYSIS_MODULES = (quality, reports, estimates, models)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (*_BATCH_JOB_MODULES, *_ANALYSIS_MODULES, streams)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
