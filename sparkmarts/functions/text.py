"""Normalisation of free text."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def folded(text: Column | str) -> Column:
    """Trim and lowercase text. Tabs and non-breaking spaces are preserved."""
    return F.lower(F.trim(text))


def default_if_empty(text: Column | str, default: str) -> Column:
    """Replace null or empty text with `default`."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))


def replace_synonyms(text: Column | str, synonyms: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in `synonyms`, leaving the rest unchanged."""
    lookup = F.create_map(*[F.lit(word) for pair in synonyms.items() for word in pair])
    return F.coalesce(F.try_element_at(lookup, text), text)


def strip_prefix(col_name: str, prefix: str) -> Column:
    """Remove one leading `prefix` from a string column, if present."""
    stripped = F.substr(col_name, F.lit(len(prefix) + 1))
    return F.when(F.startswith(col_name, F.lit(prefix)), stripped).otherwise(
        F.col(col_name)
    )


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names of the true conditions, comma-separated in order, or '' if none match."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
