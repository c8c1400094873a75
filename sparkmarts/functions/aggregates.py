"""Aggregate expressions shared across tables."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparkmarts.schemas import EVENT_TAGS


def sum_columns(col_names: Iterable[str]) -> list[Column]:
    """Sum each column, keeping its name as the alias."""
    return [F.expr(f"sum({name}) AS {name}") for name in col_names]


def row_count(alias: str) -> Column:
    """Return the row count as a column named `alias`."""
    return F.expr(f"count(*) AS {alias}")


def tag_counts() -> list[Column]:
    """Return one count per mart tag. Unlike a pivot, conditional counts need only one shuffle."""
    return [F.expr(f"count_if(tag = '{tag}') AS {tag}") for tag in EVENT_TAGS]


def click_counts() -> list[Column]:
    """Count all impression facts (`impression_count`) and those with a click (`clicked_count`)."""
    return [
        row_count("impression_count"),
        F.expr("count_if(fclick > 0) AS clicked_count"),
    ]
