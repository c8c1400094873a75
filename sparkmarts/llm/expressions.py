"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once per row however often `body` references it.

    Spark re-evaluates an expression inside a lambda for each element, and filter pushdown may
    inline a named column into one. Over the words of a long text, that would take quadratic time.
    """
    return F.transform(F.array(value), body)[0]


def uniform_hash(*columns: Column) -> Column:
    """Hash `columns` to a pseudorandom value in [0, 1) that is stable across task retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(1 << 53)) / (1 << 53)
